"""Column expressions for alert context, diagnostics and response actions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    lower,
    map_entries,
    map_filter,
    map_values,
    regexp_replace,
    replace,
    struct,
    substring,
    to_json,
    transform,
    translate,
    try_divide,
    when,
)

from fleetloom.functions.text import capitalize, matches, null_if_in, strip

# Values of the alert context's '@class' field.
OFFLINE_CLASS = "online_offline_status_ctx"
DISK_CLASS = "perf_disk_usage_ctx"
RESOURCE_CLASS = "perf_resource_usage_ctx"
SERVICE_CLASS = "srvc_status_ctx"
SCRIPT_CLASS = "comp_script_ctx"

# The alert feed's placeholder for a missing value.
MISSING_PLACEHOLDER = "nan"

DIAGNOSTICS_SUMMARY_LENGTH = 500

FIREWALL_DISABLED_PATTERN = r"^(?:(?:private|public|domain)\s)++profile\sis\sdisabled\z"

# Status and alert messages reported by the scripts that detect a competitor's agent.
COMPETITOR_STATUSES = ("Atera Agent is not running.",)
COMPETITOR_ALERTS = (
    "Healthy",
    "Unsupported OS. Requires Server 2012 and up or Windows 8.1 and up.",
)


def classify_monitor_source(
    context_text: Column,
    alert_class: Column,
    status: Column,
    service_name: Column,
    samples: Column,
    competitor_messages: Sequence[str] = (),
) -> Column:
    """Identify the monitor that raised an alert using the first matching rule, or return null.

    ``competitor_messages`` lists additional script messages that indicate a competitor's agent.
    """
    sample_status = get_sample_value(samples, "status")
    sample_alert = get_sample_value(samples, "alert")
    is_stopped = (lower(status) == "stopped") & service_name.isNotNull()
    service_label = replace(replace(lower(service_name), lit("service")), lit(" "))
    is_competitor = matches(context_text, r"(?i)\brmm\b")
    is_competitor |= sample_status.isin(*COMPETITOR_STATUSES) | sample_alert.isin(
        *COMPETITOR_ALERTS
    )
    if competitor_messages:
        is_competitor |= sample_status.isin(*competitor_messages) | sample_alert.isin(
            *competitor_messages
        )
    return (
        when(alert_class == OFFLINE_CLASS, "Offline Alert")
        .when(alert_class == DISK_CLASS, "Disk Usage High")
        .when(alert_class == RESOURCE_CLASS, "CPU High")
        .when(matches(context_text, r"\bSophos\b"), "Sophos Automation Failed")
        .when(is_stopped, concat(capitalize(service_label), lit(" Stopped")))
        .when(sample_status == "Manual Maintenance", "Backup Failed")
        .when(sample_status == "Domain Zone DISABLED!", "Windows Firewall Disabled")
        .when(
            matches(sample_alert, FIREWALL_DISABLED_PATTERN),
            "Windows Firewall Disabled",
        )
        .when(lower(sample_status).contains("webremote"), "WebRemote Error")
        .when(is_competitor, "Competitor RMM Found")
        .when(lower(sample_alert).contains("opendns"), "OpenDNS Automation Failed")
        .when(lower(sample_status).contains("wsus"), "WSUS Misconfigured")
    )


def get_sample_value(samples: Column, name: str) -> Column:
    """Return the value of the first script sample whose lowercased key equals ``name``."""
    matching_samples = map_filter(samples, lambda key, _: lower(key) == name)
    return get(map_values(matching_samples), 0)


def format_status_line(samples: Column) -> Column:
    """Join a script's sample keys and values into one lowercase line.

    Drops the 'status' and 'alert' labels and any token that contains special characters.
    """
    pairs = transform(
        map_entries(samples), lambda pair: array(pair["key"], pair["value"])
    )
    valid_tokens = F.filter(
        flatten(pairs),
        lambda token: matches(token, r"^[\w\s.,-]+\z") & ~token.isin("status", "alert"),
    )
    return array_join(transform(valid_tokens, lambda token: strip(lower(token))), " - ")


def context_column_name(key: Column) -> Column:
    """Map a context key to its column name, e.g. 'sensorID' to 'alert_context_sensor_id'."""
    prefixed = concat(lit("alert_context_"), capitalize(key))
    separated = regexp_replace(prefixed, "[A-Z]+", "_$0")
    column_name = lower(regexp_replace(separated, "_+", "_"))
    return when(key == "@class", "alert_context_class").otherwise(column_name)


def percent_free(free_space: Column, total_volume: Column) -> Column:
    """Return the percentage of free disk space, or null if the total volume is zero."""
    return try_divide(100 * free_space, total_volume)


def summarize_diagnostics(diagnostics: Column) -> Column:
    """Truncate diagnostics to a single line that fits a ticket's summary field; null if empty."""
    truncated = substring(null_if_in(diagnostics, ""), 1, DIAGNOSTICS_SUMMARY_LENGTH)
    return translate(truncated, "\n\r", "  ")


def response_actions_json(actions: Column) -> Column:
    """Serialize response actions to JSON. A null array becomes one placeholder action at time 0."""
    string_fields = [
        "action_type",
        "description",
        "action_reference",
        "action_reference_int",
    ]
    placeholder = struct(
        lit(0).cast("bigint").alias("action_time"),
        *[lit(None).cast("string").alias(name) for name in string_fields],
    )
    return to_json(coalesce(actions, array(placeholder)), {"ignoreNullFields": "false"})
