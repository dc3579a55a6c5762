"""Segment customers by usage volume and service mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.draws import DEFAULT_SEED
from tollgauge.models.classifier import repartition_by_key
from tollgauge.operators.rating import meter_name
from tollgauge.operators.rowsets import distinct_events
from tollgauge.sources.storage import checkpoint


def usage_profiles(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the event count and the share of voice and data events for each known customer."""
    event_count = F.count("*")
    profiles = (
        distinct_events(usage, "customer_id", meter_name())
        .groupBy("customer_id")
        .agg(
            event_count.alias("event_count"),
            (F.count_if(F.col("meter") == "minutes") / event_count).alias(
                "voice_share"
            ),
            (F.count_if(F.col("meter") == "gb") / event_count).alias("data_share"),
        )
    )
    return profiles.join(customers.select("customer_id").distinct(), "customer_id")


def usage_segments(
    profiles: DataFrame, k: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `cluster_id` using k-means on the standardised log event count and usage shares."""
    profiles = checkpoint(profiles)
    features = [F.log("event_count"), F.col("voice_share"), F.col("data_share")]
    row_count, *stddevs = profiles.agg(
        F.count("*"), *map(F.stddev_pop, features)
    ).first()
    if not any(stddevs):
        return profiles.withColumn("cluster_id", F.lit(0))

    # Distances are translation-invariant, so the features need scaling but not centring.
    scaled = [feature / stddev for feature, stddev in zip(features, stddevs) if stddev]
    vector = array_to_vector(F.array(*scaled))
    train_df = repartition_by_key(profiles, ["customer_id"], row_count).withColumn(
        "features", vector
    )
    model = KMeans(
        k=k, seed=seed, maxIter=50, tol=0.02, predictionCol="cluster_id"
    ).fit(train_df)
    return model.transform(profiles.withColumn("features", vector)).drop("features")
