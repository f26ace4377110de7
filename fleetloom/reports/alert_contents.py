"""Reports on alert contents: context, measurements, monitor source and response actions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    bround,
    coalesce,
    col,
    expr,
    lit,
    map_keys,
    when,
    zeroifnull,
)

from fleetloom.functions.alerts import (
    DISK_CLASS,
    MISSING_PLACEHOLDER,
    OFFLINE_CLASS,
    RESOURCE_CLASS,
    SCRIPT_CLASS,
    SERVICE_CLASS,
    context_column_name,
    summarize_diagnostics,
    classify_monitor_source,
    percent_free,
    format_status_line,
)
from fleetloom.functions.text import regexp_extract_or_null, null_if_in
from fleetloom.functions.times import SECOND, floor_timestamp, from_epoch_millis
from fleetloom.operators.json_fields import (
    json_type,
    raw,
    typed_map_field,
    extract_json_fields,
)
from fleetloom.staging.alerts import read_latest_alerts, with_context_map

# Default for a null resolved_by. Existing dashboards filter on this misspelling.
UNKNOWN_RESOLVER = "UKNOWN"


def classify_alerts(
    spark: SparkSession,
    landing: str,
    *extra_fields: str,
    competitor_messages: Sequence[str] = (),
) -> DataFrame:
    """Return each alert's latest record with ``monitor_source`` and any extra context fields."""
    rule_fields = ["alert_class", "status", "service_name", "samples"]
    alerts = read_latest_alerts(spark, landing, "sound", *rule_fields, *extra_fields)
    valid_context = when(alerts.sound, alerts.alert_context)
    source = classify_monitor_source(
        valid_context, *map(col, rule_fields), competitor_messages
    )
    return alerts.withColumn("monitor_source", source)


def alert_monitor_source(
    spark: SparkSession, landing: str, competitor_messages: Sequence[str] = ()
) -> DataFrame:
    """Return the monitor that raised each alert, or null if no rule matches.

    ``competitor_messages`` are additional script messages that indicate another provider's agent.
    """
    alerts = classify_alerts(spark, landing, competitor_messages=competitor_messages)
    return alerts.select("alert_uid", "monitor_source")


def normalize_alerts(spark: SparkSession, landing: str) -> DataFrame:
    """Flatten and classify each alert, filling defaults and summarizing diagnostics in one line."""
    return classify_alerts(spark, landing, "last_triggered").select(
        "alert_uid",
        "priority",
        "resolved",
        coalesce("resolved_by", lit(UNKNOWN_RESOLVER)).alias("resolved_by"),
        floor_timestamp("resolved_on", SECOND).alias("resolved_on"),
        "muted",
        "ticket_number",
        "raised_at",
        zeroifnull("autoresolve_mins").alias("autoresolve_mins"),
        "sends_emails",
        "creates_ticket",
        "alert_class",
        floor_timestamp("last_triggered", SECOND).alias("last_triggered"),
        "monitor_source",
        "device_uid",
        "device_name",
        "site_uid",
        "site_name",
        summarize_diagnostics(col("diagnostics")).alias("diagnostics"),
    )


def alert_context_fields(spark: SparkSession, landing: str) -> DataFrame:
    """Flatten contexts of any class into one typed row per alert and key.

    Each value is stored in the column for its JSON type; arrays and objects remain JSON strings.
    ``column_name`` is the key's column name in the wide tables.
    """
    alerts = with_context_map(read_latest_alerts(spark, landing))
    entries = "arrays_zip(map_keys(context), map_values(context), map_values(types))"
    fields = (
        extract_json_fields(alerts, "alert_context", {"types": typed_map_field()})
        .selectExpr("alert_uid", f"inline({entries}) AS (context_key, value, typed)")
        .withColumn("json_type", json_type(col("typed")))
    )

    def get_value_if_type(*json_types: str):
        return when(fields.json_type.isin(*json_types), fields.value)

    return fields.select(
        "alert_uid",
        "context_key",
        context_column_name(fields.context_key).alias("column_name"),
        "json_type",
        null_if_in(get_value_if_type("string"), MISSING_PLACEHOLDER).alias(
            "text_value"
        ),
        get_value_if_type("number").try_cast("double").alias("number_value"),
        get_value_if_type("boolean").cast("boolean").alias("flag_value"),
        get_value_if_type("array", "object").alias("nested_value"),
    )


def alert_class_measures(spark: SparkSession, landing: str) -> DataFrame:
    """Extract each alert's class-specific measurements: disk, resource, service or script.

    Returns one row per alert. Columns that belong to another class are null.
    """
    disk_fields = ["disk_name", "total_volume", "free_space"]
    other_fields = ["percentage", "resource_type", "service_name", "status", "samples"]
    alerts = read_latest_alerts(
        spark, landing, "alert_class", *disk_fields, *other_fields
    )
    script_sql = f"IF(alert_class = '{SCRIPT_CLASS}' AND samples IS NOT NULL, alert_context, NULL)"
    alerts_with_script = alerts.withColumn("script", expr(script_sql))
    alerts = extract_json_fields(
        alerts_with_script, "script", {"samples_json": raw("samples")}
    )

    def get_value_if_class(alert_class: str, column: str):
        return when(alerts.alert_class == alert_class, alerts[column])

    disk_name, total, free = (
        get_value_if_class(DISK_CLASS, column) for column in disk_fields
    )
    samples = get_value_if_class(SCRIPT_CLASS, "samples")
    offline_status = when(alerts.alert_class == OFFLINE_CLASS, "OFFLINE")
    return alerts.select(
        "alert_uid",
        "alert_class",
        regexp_extract_or_null(disk_name, "([A-Z])").alias("disk_name"),
        total.alias("total_volume"),
        free.alias("free_space"),
        bround(percent_free(free, total), 2).alias("percent_remaining"),
        get_value_if_class(RESOURCE_CLASS, "percentage").alias("usage_percentage"),
        get_value_if_class(RESOURCE_CLASS, "resource_type").alias("resource_type"),
        get_value_if_class(SERVICE_CLASS, "service_name").alias("service_name"),
        offline_status.otherwise(get_value_if_class(SERVICE_CLASS, "status")).alias(
            "status"
        ),
        array_size(map_keys(samples)).alias("sample_count"),
        alerts.samples_json.alias("samples"),
    )


def alert_status_tokens(spark: SparkSession, landing: str) -> DataFrame:
    """Format the samples of each script alert as one readable status line."""
    alerts = read_latest_alerts(spark, landing, "samples").filter("samples IS NOT NULL")
    return alerts.select(
        "alert_uid", format_status_line(alerts.samples).alias("status_text")
    )


def alert_response_actions(spark: SparkSession, landing: str) -> DataFrame:
    """Return one row per alert response action, such as a ticket or an email, with its delay.

    A null ``response_actions`` produces a placeholder row; an empty array produces no rows.
    """
    actions = (
        read_latest_alerts(spark, landing)
        .filter("response_actions IS NULL OR size(response_actions) > 0")
        .selectExpr("*", "posexplode_outer(response_actions) AS (place, action)")
        .withColumn("action_time", from_epoch_millis(col("action.action_time")))
    )
    return actions.selectExpr(
        "alert_uid",
        "coalesce(place, 0) AS action_no",
        "place IS NULL AS is_placeholder",
        "action_time",
        "unix_millis(action_time) - unix_millis(raised_at) AS delay_ms",
        "action.action_type",
        "action.description",
        "action.action_reference",
        "action.action_reference_int",
    )
