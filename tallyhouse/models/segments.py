"""Segment customers by the distribution of their transactions across merchant categories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, count, lit, sqrt

from tallyhouse.domain import MERCHANT_CATEGORIES
from tallyhouse.sources.scratch import materialize


def spending_profiles(facts: DataFrame) -> DataFrame:
    """Return each customer's ``txn_count`` and ``profile`` of shares across known categories."""
    category = col("merchant_category")
    shares = [avg((category == name).cast("double")) for name in MERCHANT_CATEGORIES]
    return (
        facts.filter(category.isin(*MERCHANT_CATEGORIES))
        .groupBy("customer_id")
        .agg(count("*").alias("txn_count"), array(*shares).alias("profile"))
    )


def segment_customers(
    facts: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each customer a k-means ``segment`` and compute the ``distance`` to its centroid."""
    profiles = materialize(spending_profiles(facts), "spending-profiles")
    # Spark's k-means fails unless initialization finds k distinct profiles; each step finds one.
    k = profiles.select("profile").distinct().limit(num_segments).count()
    if k < 2:
        assignments = profiles.withColumn("segment", lit(0))
    else:
        features = profiles.withColumn("features", array_to_vector("profile"))
        model = KMeans(k=k, initSteps=k - 1, seed=seed, maxIter=50, tol=1e-3).fit(
            features
        )
        assignments = model.setPredictionCol("segment").transform(features)

    shares = [col("profile")[i] for i in range(len(MERCHANT_CATEGORIES))]
    centroids = assignments.groupBy("segment").agg(
        array(*map(avg, shares)).alias("mean")
    )
    distance = sqrt(
        sum((share - col("mean")[i]) ** 2 for i, share in enumerate(shares))
    )
    # Safe to broadcast: there is only one row per segment.
    return assignments.join(broadcast(centroids), "segment").select(
        "customer_id", "txn_count", "segment", distance.alias("distance")
    )
