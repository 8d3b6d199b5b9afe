"""Customer segmentation using k-means on standardised recency, log frequency and log spend."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    greatest,
    inline,
    lit,
    log1p,
    stddev_pop,
    struct,
)

_MODEL_SCHEMA = "array<struct<segment:int,centre:array<double>,mean:array<double>,scale:array<double>>>"


def fit_segments(
    customers: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Fit k-means to `rfm_metrics` and return each `segment` with its `centre` and the feature `mean` and `scale`."""
    features = _features()
    count, mean, stddevs = customers.agg(
        F.count("*"), array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    rows = []
    if count:
        scale = [1 / stddev if stddev > 1e-12 else 0.0 for stddev in stddevs]
        points = customers.select(
            array_to_vector(array(*_standardised_features(mean, scale))).alias(
                "features"
            )
        )
        centres = (
            KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01)
            .fit(points)
            .clusterCenters()
        )
        rows = [
            struct(lit(segment), lit(centre), lit(mean), lit(scale))
            for segment, centre in enumerate(
                sorted(centre.tolist() for centre in centres)
            )
        ]
    return customers.sparkSession.range(1, numPartitions=1).select(
        inline(array(*rows).cast(_MODEL_SCHEMA))
    )


def assign_segments(customers: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each customer to the `segment` with the nearest centre, including customers not seen in training."""

    def build_candidate(
        segment: int, centre: list[float], mean: list[float], scale: list[float]
    ) -> Column:
        distance = sum(
            (value - coord) ** 2
            for value, coord in zip(_standardised_features(mean, scale), centre)
        )
        return struct(distance.alias("distance"), lit(segment).alias("segment"))

    candidates = [build_candidate(**row.asDict()) for row in model.collect()]
    nearest = (
        array_min(array(*candidates))["segment"]
        if candidates
        else lit(None).cast("int")
    )
    return customers.withColumn("segment", nearest)


def _features() -> list[Column]:
    return [
        col("recency_days").cast("double"),
        log1p("frequency"),
        log1p(greatest("monetary", lit(0))),
    ]


def _standardised_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (feature - mean) * scale
        for feature, mean, scale in zip(_features(), means, scales)
    ]
