"""Predict which devices will be offline and cluster the fleet into health segments."""

from datetime import datetime
from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lead,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from fleetloom.functions.times import DAY, to_utc, to_micros, micros_between
from fleetloom.learning.training import (
    DECIMALS,
    DEFAULT_SPLIT_TIME,
    log_odds,
    log1p_clipped,
    build_risk_predictor,
)
from fleetloom.operators.joins import skew_join
from fleetloom.session import materialize
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.staging.devices import read_active_devices, read_device_history

_DEVICES_PER_TASK = 500_000
_MIN_TASKS = 8


def learn_device_offline_risk(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    split: datetime = DEFAULT_SPLIT_TIME,
) -> DataFrame:
    """Predict which devices will be offline at their next pull and therefore miss maintenance.

    The model trains on records whose label was known by ``split``, and scores records pulled at or
    after it.
    """
    device_window = Window.partitionBy("uid").orderBy("pulled_at")
    online = col("online")
    split_time = lit(to_utc(split))
    offline_rate = (count_if(~online).over(device_window) + 1) / (
        count(online).over(device_window) + 2
    )
    features = {
        "online": online,
        "category": col("category"),
        "offline_habit": log_odds(offline_rate),
        "silence": _log_days_since("last_seen"),
    }
    is_training = when(lead("pulled_at").over(device_window) <= split_time, True).when(
        col("pulled_at") >= split_time, False
    )
    examples = read_device_history(spark, landing).select(
        "uid",
        "pulled_at",
        (~lead(online).over(device_window)).alias("label"),
        is_training.alias("is_training"),
        *[feature.alias(name) for name, feature in features.items()],
    )
    predictor = build_risk_predictor(
        "device_offline_risk",
        list(features),
        ["uid", "pulled_at"],
        "offline_next",
        "offline_risk",
    )
    return predictor.run(
        examples.filter("label IS NOT NULL"), Warehouse(spark, warehouse)
    )


def learn_device_health_segments(
    spark: SparkSession, landing: str, warehouse: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster active devices by pending patch count and time since last seen, reboot and audit.

    ``distance`` is the Euclidean distance to the segment's centroid, in standard deviations. The
    centroids and scaling parameters are stored in 'models.device_health_segments'.
    """
    features = {
        "unseen": _log_days_since("last_seen"),
        "unrestarted": _log_days_since("last_reboot"),
        "unaudited": _log_days_since("last_audit_date"),
        "unpatched": log1p_clipped(col("patches_approved_pending")),
    }
    devices = materialize(
        read_active_devices(spark, landing)
        .withColumns(features)
        .select("uid", *features)
        .dropna()
    )
    device_count, *feature_stats = devices.agg(
        count("*"),
        *[
            struct(F.round(avg(name), 9), F.round(stddev_pop(name), 9))
            for name in features
        ],
    ).first()
    scaling = {
        name: (mean or 0.0, sd or 0.0)
        for name, (mean, sd) in zip(features, feature_stats)
    }
    scaled = devices.withColumns(
        {
            name: (col(name) - mean) / sd if sd else lit(0.0)
            for name, (mean, sd) in scaling.items()
        }
    )
    clustered = _cluster_devices(scaled, list(features), segments, device_count)

    centroid_table = Warehouse(spark, warehouse).table("models.device_health_segments")
    centroid_table.replace(
        clustered.groupBy("segment").agg(
            *[avg(name).alias(f"{name}_centre") for name in features],
            *[lit(mean).alias(f"{name}_mean") for name, (mean, _) in scaling.items()],
            *[lit(sd).alias(f"{name}_sd") for name, (_, sd) in scaling.items()],
        )
    )
    distance = sqrt(sum((col(name) - col(f"{name}_centre")) ** 2 for name in features))
    return skew_join(clustered, centroid_table.read(), ["segment"]).select(
        "uid", "segment", F.round(distance, DECIMALS).alias("distance")
    )


def _cluster_devices(
    devices: DataFrame, feature_columns: list[str], segments: int, device_count: int
) -> DataFrame:
    if not device_count:
        return devices.withColumn("segment", lit(0))
    # k-means samples its initial centroids per partition. Partitioning and sorting by uid keeps
    # reruns deterministic, regardless of the input file layout or Spark cluster size.
    points = (
        devices.repartition(
            max(ceil(device_count / _DEVICES_PER_TASK), _MIN_TASKS), "uid"
        )
        .sortWithinPartitions("uid")
        .withColumn("features", array_to_vector(array(*feature_columns)))
    )
    # The block solver fails when there are fewer distinct devices than segments.
    kmeans = KMeans(k=segments, seed=1, maxIter=100, tol=1e-3, solver="row")
    return kmeans.setPredictionCol("segment").fit(points).transform(points)


def _log_days_since(timestamp_column: str) -> Column:
    return log1p_clipped(micros_between(timestamp_column, "pulled_at") / to_micros(DAY))
