"""Entity resolution for devices that were enrolled more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    min_by,
    struct,
)

from fleetloom.functions.text import normalize_match_key
from fleetloom.operators.graphs import connected_components
from fleetloom.operators.joins import skew_join
from fleetloom.sources.landing import read_landed
from fleetloom.staging.devices import flatten_devices


def device_identity_groups(spark: SparkSession, landing: str) -> DataFrame:
    """Group each machine's UIDs and identify the current one so that duplicates can be retired.

    UIDs are linked transitively if they ever shared a hostname within a site or a serial number
    within an account. Each group is identified by its smallest UID.
    """
    snapshots = flatten_devices(read_landed(spark, landing, "device_snapshots"))
    components = connected_components(_link_by_shared_attributes(snapshots)).toDF(
        "uid", "group_uid"
    )
    members = (
        snapshots.groupBy("uid")
        .agg(F.max("last_seen").alias("last_seen"))
        .join(components, "uid", "left")
        .withColumn("group_uid", coalesce("group_uid", "uid"))
    )
    sort_key = expr("struct(last_seen IS NULL, -unix_millis(last_seen), uid)")
    groups = members.groupBy("group_uid").agg(
        count("*").alias("group_size"), min_by("uid", sort_key).alias("current_uid")
    )
    return skew_join(members.drop("last_seen"), groups, ["group_uid"])


def _link_by_shared_attributes(snapshots: DataFrame) -> DataFrame:
    """Link each UID to the smallest UID sharing an attribute value, avoiding all-pairs edges."""

    def build_attribute(scope_col: str, value_col: str):
        value = normalize_match_key(col(value_col)).alias("value")
        return struct(
            lit(value_col).alias("trait"), col(scope_col).alias("scope"), value
        )

    attributes = inline(
        array(
            build_attribute("site_uid", "hostname"),
            build_attribute("account_uid", "udf1"),
        )
    )
    uid_attributes = (
        snapshots.select("uid", attributes).filter("value IS NOT NULL").distinct()
    )
    join_keys = ["trait", "scope", "value"]
    hubs = uid_attributes.groupBy(*join_keys).agg(
        F.min("uid").alias("hub"), count("*").alias("holders")
    )
    return skew_join(uid_attributes, hubs.filter("holders > 1"), join_keys).select(
        "uid", "hub"
    )
