"""Predict which alerts will need a ticket."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetloom.functions.alerts import MISSING_PLACEHOLDER
from fleetloom.functions.text import null_if_in
from fleetloom.functions.times import to_utc
from fleetloom.learning.training import DEFAULT_SPLIT_TIME, build_risk_predictor
from fleetloom.reports.alert_contents import classify_alerts
from fleetloom.sinks.warehouse import Warehouse


def learn_alert_ticket_risk(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    split: datetime = DEFAULT_SPLIT_TIME,
) -> DataFrame:
    """Predict which alerts raised at or after ``split`` will need a ticket, for triage.

    To avoid target leakage, features use only what is known when an alert is raised.
    """

    def is_populated(column_name: str):
        return null_if_in(col(column_name), "", MISSING_PLACEHOLDER).isNotNull()

    features = ["priority", "alert_class", "monitor_source", "has_diagnostics"]
    examples = (
        classify_alerts(spark, landing)
        .filter("raised_at IS NOT NULL")
        .withColumns(
            {
                "has_diagnostics": is_populated("diagnostics"),
                "label": is_populated("ticket_number"),
                "is_training": col("raised_at") < lit(to_utc(split)),
            }
        )
        .select("alert_uid", "label", "is_training", *features)
    )
    predictor = build_risk_predictor(
        "alert_ticket_risk", features, ["alert_uid"], "ticketed", "ticket_risk"
    )
    return predictor.run(examples, Warehouse(spark, warehouse))
