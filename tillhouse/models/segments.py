"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
)

from tillhouse.functions.calendar import utc_day
from tillhouse.functions.lines import has_positive_price
from tillhouse.reports.customers import customer_activity, filter_purchases

_FEATURE_COLUMNS = ("recency_days", "active_days", "spend")


def customer_segments(lines: DataFrame, segments: int = 5, seed: int = 1) -> DataFrame:
    """Return each customer's features and k-means `segment`, numbered from 0 by ascending spend.

    Features are log-transformed and standardised so that an outlier, such as a large reseller, does
    not get its own cluster and force all other customers into another.
    """
    active_days = count_distinct(utc_day()).alias("active_days")
    customers = customer_activity(
        filter_purchases(lines).filter(has_positive_price()), active_days
    )
    segments = customers.select(*_FEATURE_COLUMNS).distinct().limit(segments).count()
    if segments < 2:
        return customers.withColumn("segment", lit(0))

    log_features = [log1p(name) for name in _FEATURE_COLUMNS]
    stats = customers.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    )
    means, stddevs = stats.first()
    scaled = [
        (feature - mean) / (stddev or 1.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    ]
    features_df = customers.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=segments, seed=seed, maxIter=50, tol=0.01).fit(features_df)

    centroid_spends = [
        centroid[_FEATURE_COLUMNS.index("spend")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spends)), key=centroid_spends.__getitem__
    )
    segment = (array_position(lit(clusters_by_spend), col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(features_df).select(
        *customers.columns, segment.alias("segment")
    )
