"""Activity log staging. Pulls overlap, so an event can arrive multiple times with different values."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, upper, when

from fleetloom.functions.patches import (
    JOB_HRESULT_PATTERN,
    PATCH_HRESULT_PATTERN,
    PATCH_FIELD_PATTERNS,
    extract_patch_fields,
    split_lines,
)
from fleetloom.functions.text import regexp_extract_or_null, null_if_in
from fleetloom.functions.times import DAY, from_epoch_seconds, to_micros, micros_between
from fleetloom.operators.dedupe import Deduplicator, drop_copies, latest_per_key
from fleetloom.operators.json_fields import (
    Field,
    epoch_millis,
    flag,
    integer,
    is_object,
    text,
    extract_json_fields,
)
from fleetloom.plans.staging import SnapshotJob
from fleetloom.sinks.snapshots import Source
from fleetloom.sources.landing import read_landed

# Lookback window requested by each pull, in days, by category.
LOOKBACK_DAYS = {"patch": 3, "job": 45}
DEFAULT_LOOKBACK_DAYS = 1

# Fields of ``details`` used by analyses, keyed by alias. Dots in JSON keys are literal, not paths.
DETAIL_FIELDS = {
    "device_uid": text("device.uid"),
    "patch_uid": text("patch_activity.patch_uid"),
    "success": flag("patch_activity.success"),
    "from_cache": flag("patch_activity.from_cache"),
    "install_start": epoch_millis("patch_activity.patch_install_start"),
    "install_end": epoch_millis("patch_activity.patch_install_end"),
    "title": text("patch_update.title"),
    "result": text("patch_activity.result"),
    "job_name": text("job.name"),
    "job_status": text("job.status"),
}

# JSON keys extracted during staging. Column names replace the dots with underscores.
_STAGED_KEY_READERS = {
    "entity": text,
    "uid": text,
    "site.name": text,
    "device.hostname": text,
    "device.uid": text,
    "event.action": text,
    "event.category": text,
    "source.forwarded_ip": text,
    "patch_activity.action": text,
    "patch_activity.from_cache": flag,
    "patch_activity.patch_install_start": epoch_millis,
    "patch_activity.patch_install_end": epoch_millis,
    "patch_activity.patch_uid": text,
    "patch_activity.policy_uid": text,
    "patch_activity.run_date": epoch_millis,
    "patch_activity.success": flag,
    "patch_activity.info": text,
    "patch_update.id": integer,
    "patch_update.uid": text,
    "patch_update.title": text,
    "patch_update.start_date": epoch_millis,
    "patch_update.end_date": epoch_millis,
}
_STAGED_DETAIL_FIELDS = {
    key.replace(".", "_"): reader(key) for key, reader in _STAGED_KEY_READERS.items()
}


def with_activity_date(logs: DataFrame) -> DataFrame:
    """Add the event timestamp as ``activity_date``, or null if the epoch value is invalid."""
    return logs.withColumn("activity_date", from_epoch_seconds(logs.date_s))


def flatten_activity(logs: DataFrame) -> DataFrame:
    """Flatten activity log records, leaving ``details`` as a raw JSON string."""
    return with_activity_date(logs).selectExpr(
        "id",
        "pulled_at",
        "lower(entity) AS entity",
        "category",
        "action",
        "activity_date",
        "site.id AS site_id",
        "site.name AS site_name",
        "device_id",
        "upper(nullif(hostname, '')) AS hostname",
        "user_info.id AS user_id",
        "user_info.user_name",
        "has_std_out",
        "has_std_err",
        "date_s",
        "details",
    )


def with_details(events: DataFrame, *field_names: str) -> DataFrame:
    """Add columns for the requested ``DETAIL_FIELDS`` or ``PATCH_FIELD_PATTERNS`` fields."""
    if not field_names:
        return events
    keys = [
        PATCH_FIELD_PATTERNS[name][0] if name in PATCH_FIELD_PATTERNS else name
        for name in field_names
    ]
    parsed = extract_json_fields(
        events, "details", {key: DETAIL_FIELDS[key] for key in keys}
    )
    patterns = {
        name: PATCH_FIELD_PATTERNS[name]
        for name in field_names
        if name in PATCH_FIELD_PATTERNS
    }
    return parsed.withColumns(
        {
            name: regexp_extract_or_null(col(key), pattern)
            for name, (key, pattern) in patterns.items()
        }
    )


def read_latest_events(
    spark: SparkSession, landing: str, category: str | None = None, *detail_fields: str
) -> DataFrame:
    """Read the latest version of each event with its detail fields, optionally filtered by category.

    A later version may change the category, so the filter runs after deduplication. Details are
    parsed beforehand, and only for matching rows, to keep the raw JSON out of the shuffle.
    """
    category_filter = col("category") == category if category else lit(True)
    events = flatten_activity(read_landed(spark, landing, "activity_logs"))
    events = with_details(
        events.withColumn("details", when(category_filter, events.details)),
        *detail_fields,
    )
    return latest_per_key(events, ["id"], ["pulled_at"]).filter(category_filter)


def is_within_lookback(days: int | Column) -> Column:
    """Check whether an event occurred at most ``days`` before its pull; null if it is undated."""
    return micros_between("activity_date", "pulled_at") <= days * to_micros(DAY)


def is_within_category_lookback() -> Column:
    """Check whether an event is within its category's lookback window; null if it is undated."""
    lookback_cases = [
        when(col("category") == name, days) for name, days in LOOKBACK_DAYS.items()
    ]
    return is_within_lookback(coalesce(*lookback_cases, lit(DEFAULT_LOOKBACK_DAYS)))


def get_recent_events(logs: DataFrame, category: str, lookback_days: int) -> DataFrame:
    """Return a category's flattened events within the lookback window, including duplicates."""
    events = flatten_activity(logs)
    return events.filter(
        (events.category == category) & is_within_lookback(lookback_days)
    )


def parse_patch_events(events: DataFrame) -> DataFrame:
    """Parse the details of flattened patch events and extract fields from the title and result."""
    parsed = _parse_events(events, PATCH_HRESULT_PATTERN, {})
    return parsed.withColumn("device_hostname", null_if_in(parsed.device_hostname, ""))


def parse_job_events(events: DataFrame) -> DataFrame:
    """Parse the details of flattened job events, including the job name and status."""
    job_fields = {name: DETAIL_FIELDS[name] for name in ("job_name", "job_status")}
    return _parse_events(events, JOB_HRESULT_PATTERN, job_fields)


def latest_patch_events(logs: DataFrame) -> DataFrame:
    """Return the latest staged row for each patch event, deduplicating before parsing."""
    recent_events = get_recent_events(logs, "patch", LOOKBACK_DAYS["patch"])
    return parse_patch_events(latest_per_key(recent_events, ["id"], ["pulled_at"]))


def _parse_events(
    events: DataFrame, hresult_pattern: str, extra_fields: Mapping[str, Field]
) -> DataFrame:
    # The entity and site name in ``details`` replace the top-level columns.
    base_events = events.drop("entity", "site_name")
    fields = {
        **_STAGED_DETAIL_FIELDS,
        **extra_fields,
        "result": DETAIL_FIELDS["result"],
        "sound": is_object(),
    }
    patch_columns = extract_patch_fields(col("patch_update_title"), col("result"))
    del patch_columns["hresult"]
    patch_columns = {
        "hresult": regexp_extract_or_null(col("result"), hresult_pattern),
        **patch_columns,
    }
    return (
        extract_json_fields(base_events, "details", fields)
        .withColumns(
            {
                **patch_columns,
                "device_hostname": upper("device_hostname"),
                "patch_activity_info": split_lines(col("patch_activity_info")),
            }
        )
        .selectExpr(
            *base_events.drop("date_s", "details").columns,
            *_STAGED_DETAIL_FIELDS,
            *patch_columns,
            *extra_fields,
            "IF(sound, NULL, details) AS broken_details",
        )
    )


def _broken_details(staged: DataFrame, _: DataFrame) -> DataFrame:
    return staged.filter("broken_details IS NOT NULL").select(
        "id", "pulled_at", "broken_details"
    )


def _build_staging_job(
    parse: Callable[[DataFrame], DataFrame], category: str, days: int
) -> SnapshotJob:
    def transform(
        logs: DataFrame, without_copies: Deduplicator = drop_copies
    ) -> DataFrame:
        return parse(
            without_copies(get_recent_events(logs, category, days), ["id", "pulled_at"])
        )

    return SnapshotJob(
        dataset=f"{category}_activity",
        source=Source("rmm", f"{category}_activity"),
        inputs=("activity_logs",),
        transform=transform,
        record_key=("id",),
        parameters=f"rules={parse.__name__}, lookback_days={days}",
        rejects=_broken_details,
        drops_copies=True,
    )


PATCH_ACTIVITY = _build_staging_job(parse_patch_events, "patch", LOOKBACK_DAYS["patch"])
JOB_ACTIVITY = _build_staging_job(parse_job_events, "job", LOOKBACK_DAYS["job"])


def stage_patch_activity(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    category: str = "patch",
    lookback_days: int = LOOKBACK_DAYS["patch"],
) -> DataFrame:
    """Stage each pull's recent patch events with their details parsed into columns.

    Events with malformed details are kept with null detail fields, and the raw text is quarantined.
    """
    job = _build_staging_job(parse_patch_events, category, lookback_days)
    return job.run_alone(spark, landing, warehouse).drop("broken_details")


def stage_job_activity(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    category: str = "job",
    lookback_days: int = LOOKBACK_DAYS["job"],
) -> DataFrame:
    """Stage each pull's recent automation job events, in the same way as patch events."""
    job = _build_staging_job(parse_job_events, category, lookback_days)
    return job.run_alone(spark, landing, warehouse).drop("broken_details")
