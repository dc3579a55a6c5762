"""Compare term distributions across corpus sources to detect skewed or mislabelled sources.

Each text shard sorts pointers to the start of its terms. Equal terms then form runs in document
order, so a single pass over a run gives the term's document frequency and its count per source.
Only those counts are shuffled. Relative frequencies are fixed-point integers scaled by 10^9, which
makes every result exact and independent of the partitioning.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tollgauge.llm.batches import Columns, map_texts, whole_text
from tollgauge.llm.pointer_sort import sort_pointers
from tollgauge.llm.ragged import factorize, run_starts
from tollgauge.llm.words import split_to_pointers
from tollgauge.operators.joins import join_dimension
from tollgauge.sources.storage import materialize

PAIR = "pair"
TERM = "term"

_SCALE = 1_000_000_000
_SEPARATORS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters
)
_GROUP_COLUMNS = ["lang", "source"]
_SHARD_BYTES = 2 << 20
_TILE_TERMS = 8_192
_TILE_SOURCES = 32


def count_terms(docs: DataFrame) -> DataFrame:
    """Return the `count` and document frequency (`documents`) per `lang`, `source` and `term`.

    A term is a run of ASCII letters and non-ASCII characters. Only A to Z are lowercased.
    """
    texts = docs.select(*_get_group_columns(), "text").sortWithinPartitions(
        _GROUP_COLUMNS
    )
    schema = "lang string, source string, term string, count long, documents long"
    partial_counts = map_texts(texts, _count_term_runs, schema, _SHARD_BYTES)
    sums = [F.sum(name).alias(name) for name in ("count", "documents")]
    return partial_counts.groupBy(*_GROUP_COLUMNS, "term").agg(*sums)


def audit_sources(
    docs: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    smoothing: int = 1,
    tile: tuple[int, int] = (_TILE_TERMS, _TILE_SOURCES),
) -> DataFrame:
    """Return two rankings per `lang` and `source`, as rows of `part`, `item`, `value` and `rank`.

    A language's vocabulary is the V terms that occur in at least `min_documents` of its documents.
    For each source, and for the language overall, a vocabulary term has the smoothed frequency
    1 + floor(10^9 (count + smoothing) / (N + smoothing V)), where N is the sum of the counts. The
    chi-squared distance between frequencies p and q is floor((p - q)^2 / q). Part `pair` sums this
    distance over the vocabulary against each other source in the language. Part `term` lists the
    source's `top_terms` most overrepresented terms relative to its language. Rows are ranked by
    descending value, with ties broken by item in byte order.

    A null `text`, `lang` or `source` is treated as an empty string, and a source with no terms
    still gets `pair` rows. Duplicate rows count as separate documents. Other columns are ignored,
    and empty input gives empty output. Long texts are not truncated. `tile` limits the number of
    terms and sources compared per task.
    """
    term_window = Window.partitionBy("term", "lang")
    term_totals = {
        "spread": F.sum("documents").over(term_window),
        "overall": F.sum("count").over(term_window),
    }
    counts = (
        count_terms(docs)
        .withColumns(term_totals)
        .where(F.col("spread") >= min_documents)
    )
    is_first = (F.col("source") == F.min("source").over(term_window)).alias("is_first")
    counts = materialize(
        counts.select(*_GROUP_COLUMNS, "term", "count", "overall", is_first)
    )

    groups = materialize(_compute_group_totals(docs, counts))
    source_frequency = _smoothed_frequency("count", "total", smoothing)
    frequencies = join_dimension(counts, groups, _GROUP_COLUMNS).withColumn(
        "p", source_frequency
    )
    groups = groups.withColumn("count", F.lit(0)).withColumn("p", source_frequency)
    pairs = _rank_values(_compute_pair_distances(frequencies, groups, *tile), PAIR)
    excess = F.col("p") - F.col("q")
    overrepresented = frequencies.withColumn(
        "q", _smoothed_frequency("overall", "lang_total", smoothing)
    ).where(excess > 0)
    distance = F.call_function("div", excess * excess, "q").alias("value")
    terms = _rank_values(
        overrepresented.select(*_GROUP_COLUMNS, F.col("term").alias("item"), distance),
        TERM,
    )
    return pairs.union(terms.where(F.col("rank") <= top_terms))


def _get_group_columns() -> list[Column]:
    return [whole_text(name).alias(name) for name in _GROUP_COLUMNS]


def _count_term_runs(shard: pa.RecordBatch) -> Columns:
    """Return partial counts, one row per run of equal terms with the same language and source."""
    terms = split_to_pointers(pc.ascii_lower(shard["text"]), _SEPARATORS)
    order, is_run_start = sort_pointers(terms)
    doc_indices = np.repeat(np.arange(len(shard)), terms.counts)[order]
    group_ids = factorize(shard["lang"]) * len(shard) + factorize(shard["source"])
    is_run_start[run_starts(group_ids[doc_indices])] = True
    starts = np.flatnonzero(is_run_start)
    is_run_start[run_starts(doc_indices)] = True
    return {
        **{name: shard[name].take(doc_indices[starts]) for name in _GROUP_COLUMNS},
        "term": terms.strings(order[starts]),
        "count": np.diff(starts, append=len(order)),
        "documents": np.add.reduceat(is_run_start, starts),
    }


def _compute_group_totals(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each group's `total` count and its language's `lang_total`, `terms` and `sources`."""
    group_totals = counts.groupBy(_GROUP_COLUMNS).agg(
        F.sum("count").alias("total"), F.count_if("is_first").alias("terms")
    )
    groups = (
        docs.select(_get_group_columns())
        .distinct()
        .join(group_totals, _GROUP_COLUMNS, "left")
        .fillna(0)
    )
    lang_totals = groups.groupBy("lang").agg(
        F.sum("total"), F.sum("terms"), F.count("*")
    )
    return groups.drop("terms").join(
        lang_totals.toDF("lang", "lang_total", "terms", "sources"), "lang"
    )


def _smoothed_frequency(count_col: str, total_col: str, smoothing: int) -> Column:
    numerator = (F.col(count_col) + smoothing).cast("decimal(19,0)") * _SCALE
    denominator = F.nullifzero(F.col(total_col) + smoothing * F.col("terms"))
    return 1 + F.zeroifnull(
        F.call_function("div", numerator, denominator.cast("decimal(19,0)"))
    )


def _compute_pair_distances(
    frequencies: DataFrame,
    groups: DataFrame,
    terms_per_bucket: int,
    sources_per_block: int,
) -> DataFrame:
    """Sum pairwise distances over tiles, each one term bucket by two source blocks of a language."""
    num_buckets = F.greatest(F.ceil(F.col("terms") / terms_per_bucket), F.lit(1))
    num_blocks = F.ceil(F.col("sources") / sources_per_block)
    tile_keys = ["lang", "bucket", "low", "high"]

    def group_by_tile(df: DataFrame, bucket: Column, *columns: str) -> GroupedData:
        block = F.pmod(F.xxhash64("source"), num_blocks)
        all_blocks = F.sequence(F.lit(0), num_blocks - 1)
        df = df.withColumn("bucket", bucket).withColumn("other", F.explode(all_blocks))
        block_columns = {
            "block": block,
            "low": F.least(block, "other"),
            "high": F.greatest(block, "other"),
        }
        return (
            df.withColumns(block_columns)
            .select(*tile_keys, "source", "p", *columns)
            .groupBy(tile_keys)
        )

    observed = group_by_tile(
        frequencies, F.pmod(F.xxhash64("term"), num_buckets), "term"
    )
    baselines = group_by_tile(
        groups, F.explode(F.sequence(F.lit(0), num_buckets - 1)), "block", "terms"
    )
    schema = "lang string, source string, item string, value long"
    partial_sums = observed.cogroup(baselines).applyInArrow(
        _compute_tile_distances, schema
    )
    return partial_sums.groupBy(*_GROUP_COLUMNS, "item").agg(
        F.sum("value").alias("value")
    )


def _compute_tile_distances(used: pa.Table, unused: pa.Table) -> pa.Table:
    """Compute one tile's partial distance sums for its source pairs.

    `used` holds the observed term frequencies, and `unused` holds each source's baseline frequency
    for a count of 0. The first bucket treats every term in the language as unseen in both sources,
    and each bucket then applies a correction for its own terms.
    """
    tile = unused.slice(0, 1).to_pylist()[0]
    baselines = unused["p"].to_numpy()
    term_ids = factorize(used["term"].combine_chunks())
    frequencies = np.tile(baselines, (term_ids.max(initial=-1) + 1, 1))
    frequencies[term_ids, pc.index_in(used["source"], unused["source"]).to_numpy()] = (
        used["p"].to_numpy()
    )
    baseline_weight = (tile["terms"] if tile["bucket"] == 0 else 0) - len(frequencies)
    distances = np.stack(
        [_chi_squared_term(p[:, None], frequencies).sum(axis=0) for p in frequencies.T]
    )
    distances += baseline_weight * _chi_squared_term(baselines[:, None], baselines)
    sides = (
        np.arange(len(unused))
        if tile["low"] == tile["high"]
        else unused["block"].to_numpy()
    )
    left, right = np.nonzero(sides[:, None] != sides)
    pairs = (
        unused.select(_GROUP_COLUMNS)
        .take(left)
        .append_column("item", unused["source"].take(right))
    )
    return pairs.append_column("value", pa.array(distances[left, right]))


def _chi_squared_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _rank_values(df: DataFrame, part: str) -> DataFrame:
    rank_window = Window.partitionBy(_GROUP_COLUMNS).orderBy(F.desc("value"), "item")
    rank = F.row_number().over(rank_window).alias("rank")
    return df.select(*_GROUP_COLUMNS, F.lit(part).alias("part"), "item", "value", rank)
