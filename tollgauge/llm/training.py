"""Build bounded samples of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.llm.batches import select_id_and_text, whole_text
from tollgauge.operators.rowsets import union_all
from tollgauge.sources.storage import checkpoint

MAX_LABELS = 32


def sample_by_label(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Return a deterministic stratified sample of at most `max_per_label` ids per label.

    `labels` has two columns: a document id and an integer label. Rows with a null in either are
    ignored, and an id with multiple labels gets the highest. The result has `text`, `label` and
    `weight`, the number of labelled ids that each sampled id represents. Texts are deduplicated per
    label so that a heavily duplicated text cannot dominate. An id with multiple texts uses the
    lexicographically greatest.
    """
    valid_labels = labels.toDF("doc_id", "label").dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("label").cast("int")).alias("label")
    )
    label_counts = dict(valid_labels.groupBy("label").count().take(MAX_LABELS + 1))
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")
    weight = F.lit(1.0)
    samples = [valid_labels.limit(0)]
    uniform_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    for label, total in label_counts.items():
        has_label = F.col("label") == label
        weight = F.when(has_label, max(1.0, total / max_per_label)).otherwise(weight)
        # Prefilter by hash to keep the final top-k merge small regardless of the number of tasks.
        candidates = valid_labels.where(
            has_label & (uniform_hash * total <= 2 * max_per_label + 32)
        )
        samples.append(candidates.orderBy(uniform_hash, "doc_id").limit(max_per_label))
    texts = (
        select_id_and_text(docs)
        .join(F.broadcast(union_all(samples)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(whole_text("text")).alias("text"))
    )
    return checkpoint(
        texts.select("text", "label").distinct().withColumn("weight", weight)
    )


def downsample_to_bytes(sample: DataFrame, max_label_bytes: int) -> DataFrame:
    """Downsample and reweight `sample_by_label` rows to about `max_label_bytes` per label."""
    label_sizes = sample.groupBy("label").agg(F.sum(F.octet_length("text"))).collect()
    fraction = F.lit(1.0)
    for label, size in label_sizes:
        if size > max_label_bytes:
            fraction = F.when(
                F.col("label") == label, max_label_bytes / size
            ).otherwise(fraction)
    downsampled_df = sample.where(F.xxhash64("text") / 2.0**64 + 0.5 <= fraction)
    return downsampled_df.withColumn("weight", F.col("weight") / fraction)
