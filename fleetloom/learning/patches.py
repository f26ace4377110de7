"""Predict patch failures and install durations.

Both models use features of an event's patch and device: target encodings computed from history up
to the previous day, and the device's latest record from before the event.
"""

from datetime import datetime
from math import log

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    greatest,
    least,
    lit,
    ln,
    percentile_approx,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from fleetloom.functions.times import (
    MILLIS_PER_MINUTE,
    elapsed_millis,
    to_utc,
    to_utc_date,
)
from fleetloom.learning.training import (
    DECIMALS,
    DEFAULT_SPLIT_TIME,
    Predictor,
    log_odds,
    log1p_clipped,
    build_risk_predictor,
    with_target_encoding,
)
from fleetloom.operators.joins import as_of_join
from fleetloom.session import materialize
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.staging.activity import read_latest_events
from fleetloom.staging.devices import read_device_history

# Cold-start priors for patches and devices with no history.
PRIOR_FAILURE_RATE = 0.2
PRIOR_INSTALL_MINUTES = 5

# Predictions are clipped to between one millisecond and one year.
INSTALL_MINUTES_RANGE = (1 / MILLIS_PER_MINUTE, 365 * 24 * 60)

_DEVICE_FEATURES = [
    "device_category",
    "patch_status",
    "reboot_required",
    "patch_backlog",
]


def learn_patch_failure_risk(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    split: datetime = DEFAULT_SPLIT_TIME,
) -> DataFrame:
    """Predict which patch attempts at or after ``split`` will fail, so technicians can act early."""
    events = read_latest_events(
        spark, landing, "patch", "device_uid", "patch_uid", "success"
    )
    examples = history = _build_labeled_history(
        events.withColumn("label", ~events.success), split, "site_id"
    )
    keys = ["device_id", "site_id", "patch_uid"]
    for key in keys:
        examples = with_target_encoding(
            examples, history, key, lit(PRIOR_FAILURE_RATE), weight=5
        )
    log_odds_features = {
        f"{key}_record": log_odds(col(f"{key}_record")) for key in keys
    }
    predictor = build_risk_predictor(
        "patch_failure_risk",
        [*log_odds_features, *_DEVICE_FEATURES],
        ["id"],
        "failed",
        "failure_risk",
    )
    examples = _with_device_state(examples.withColumns(log_odds_features), landing)
    return predictor.run(examples, Warehouse(spark, warehouse))


def learn_install_minutes(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    split: datetime = DEFAULT_SPLIT_TIME,
) -> DataFrame:
    """Predict the duration of each install at or after ``split``, to plan maintenance windows.

    The model is a linear regression on log minutes. A new patch uses its family's target encoding
    as its prior. A family is the set of patches whose titles match once digits are removed.
    """
    detail_fields = [
        "device_uid",
        "patch_uid",
        "title",
        "from_cache",
        "install_start",
        "install_end",
    ]
    minutes = elapsed_millis("install_start", "install_end") / MILLIS_PER_MINUTE
    events = read_latest_events(spark, landing, "patch", *detail_fields).withColumns(
        {
            "actual_minutes": minutes,
            "label": ln(minutes),
            "family": xxhash64(regexp_replace("title", "[0-9]+", "")),
        }
    )
    history = _build_labeled_history(
        events, split, "actual_minutes", "family", "from_cache"
    )
    examples = with_target_encoding(
        history, history, "family", lit(log(PRIOR_INSTALL_MINUTES)), 1
    )
    examples = with_target_encoding(
        examples, history, "patch_uid", col("family_record"), 2
    )

    def format_predictions(scored: DataFrame) -> DataFrame:
        min_minutes, max_minutes = map(lit, INSTALL_MINUTES_RANGE)
        predicted = F.round(
            least(greatest(exp("prediction"), min_minutes), max_minutes), DECIMALS
        )
        return scored.select(
            "id", "actual_minutes", predicted.alias("predicted_minutes")
        )

    def evaluate(predictions: DataFrame) -> dict:
        median = (
            history.filter("is_training")
            .agg(percentile_approx("label", 0.5))
            .first()[0]
        )
        log_actual = ln("actual_minutes")
        errors = predictions.agg(
            avg(F.abs(ln("predicted_minutes") - log_actual)).alias("mean_log_error"),
            avg(F.abs(lit(median) - log_actual)).alias("median_guess_log_error"),
        )
        return errors.first().asDict()

    features = ["patch_uid_record", "from_cache", *_DEVICE_FEATURES]
    estimator = LinearRegression(solver="normal", regParam=1e-3)
    predictor = Predictor(
        "install_minutes", features, estimator, format_predictions, evaluate
    )
    return predictor.run(
        _with_device_state(examples, landing), Warehouse(spark, warehouse)
    )


def _build_labeled_history(
    events: DataFrame, split: datetime, *extra_columns: str
) -> DataFrame:
    return materialize(
        events.dropna(subset=["activity_date", "label"]).select(
            "id",
            "activity_date",
            "device_id",
            "device_uid",
            "patch_uid",
            *extra_columns,
            events.label.cast("double"),
            to_utc_date("activity_date").alias("day"),
            (events.activity_date < lit(to_utc(split))).alias("is_training"),
        )
    )


def _with_device_state(examples: DataFrame, landing: str) -> DataFrame:
    states = read_device_history(examples.sparkSession, landing).select(
        col("uid").alias("device_uid"),
        # Add one microsecond: a record pulled at the exact event time was not yet available.
        timestamp_micros(unix_micros("pulled_at") + 1).alias("known_at"),
        col("category").alias("device_category"),
        "patch_status",
        "reboot_required",
        log1p_clipped(col("patches_approved_pending")).alias("patch_backlog"),
    )
    return as_of_join(examples, states, "device_uid", "activity_date", "known_at")
