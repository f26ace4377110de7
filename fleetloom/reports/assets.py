"""Hardware replacement planning reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, lit, when

from fleetloom.functions.times import DEFAULT_AS_OF, bucket_planning_horizon
from fleetloom.staging.assets import HARDWARE_ASSETS


def warranty_outlook(
    spark: SparkSession, landing: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize the count and cost of each client's deduplicated assets by warranty expiry.

    Returns one row per account, client and band: 'expired', 'within_90_days', 'within_365_days',
    'later' or 'unknown'.
    """
    assets = (
        HARDWARE_ASSETS.rows(spark, landing).drop("export_id", "pulled_at").distinct()
    )
    days_left = datediff("expires", lit(as_of))
    band = when(days_left < 0, "expired").otherwise(bucket_planning_horizon(days_left))
    return assets.groupBy("account_uid", "client", band.alias("band")).agg(
        count("*").alias("assets"),
        count_if("renewal_available").alias("renewable"),
        F.sum("cost").alias("total_cost"),
        F.min("expires").alias("earliest_expiry"),
    )
