"""OS lifecycle reports: client end-of-support notices and the fleet's end-of-life exposure."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    format_string,
    lit,
    min_by,
    row_number,
    struct,
    try_element_at,
    when,
)

from fleetloom.functions.devices import parse_build_numbers, is_server
from fleetloom.functions.lifecycle import parse_long_cycle_name
from fleetloom.functions.times import (
    DEFAULT_AS_OF,
    bucket_planning_horizon,
    spoken_date,
)
from fleetloom.operators.dedupe import earliest_per_key, top_n_per_key
from fleetloom.operators.joins import skew_join
from fleetloom.sources.landing import read_landed
from fleetloom.staging.devices import (
    read_active_devices,
    read_latest_devices,
    with_health_columns,
    with_os_columns,
)
from fleetloom.staging.lifecycle import (
    OS_LIFECYCLE,
    RELEASE_KEYS,
    parse_release_cycles,
    with_eol_date,
    with_release_columns,
)

NOTICE_LIST_LENGTH = 10
NOTICE_PERIOD = timedelta(days=7)
NOTICE_TEXT = (
    "Support for Windows %s, release %s, ended on %s. %d of your computers still %s it or an older "
    "release. We will start upgrading on %s."
)
WORKSTATION_MARKERS = ("(W)", "(E)(W)")

# The 'eol' list takes precedence over 'newest' in the notice, which matches alphabetical order.
_NOTICE_ORDER = ["list_name", "list_rank"]
_RELEASE_COLUMNS = ["os_build", "release_date", "support_date"]


def lifecycle_release_parse(spark: SparkSession, landing: str) -> DataFrame:
    """Parse model, version, service pack and edition from each cycle's name and label."""
    cycles = parse_release_cycles(read_landed(spark, landing, "lifecycle_feeds"))
    return with_release_columns(
        cycles.select("is_server", "item_no", "cycle", "release_label")
    )


def lifecycle_support_lists(
    spark: SparkSession, landing: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List desktop releases whose support has ended ('eol') and those still supported ('newest').

    Each list is limited to its first ten entries in feed order before being ranked, latest first.
    """
    cycles = parse_release_cycles(read_landed(spark, landing, "lifecycle_feeds"))
    is_eol = cycles.support_date < lit(as_of)
    desktop_cycles = cycles.filter(
        ~cycles.is_server & (cycles.support_date != lit(as_of))
    ).withColumn("list_name", when(is_eol, "eol").otherwise("newest"))
    sort_date = when(is_eol, cycles.support_date).otherwise(cycles.release_date)
    rank_window = Window.partitionBy("list_name").orderBy(
        sort_date.desc_nulls_last(), "item_no"
    )
    return (
        top_n_per_key(
            desktop_cycles, ["list_name"], ["item_no"], NOTICE_LIST_LENGTH, "place"
        )
        .withColumn("list_rank", row_number().over(rank_window))
        .select(*_NOTICE_ORDER, "item_no", "cycle", *_RELEASE_COLUMNS)
    )


def lifecycle_build_picks(
    spark: SparkSession, landing: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Select the workstation release to include in the notice for each Windows version."""
    support_lists = lifecycle_support_lists(spark, landing, as_of)
    parsed = support_lists.withColumns(parse_long_cycle_name(support_lists.cycle))
    workstations = parsed.filter(parsed.edition.isin(*WORKSTATION_MARKERS))
    return earliest_per_key(workstations, ["os_number"], _NOTICE_ORDER).select(
        "os_number", *_NOTICE_ORDER, "release_name", "edition", *_RELEASE_COLUMNS
    )


def lifecycle_advisory(
    spark: SparkSession, landing: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the client notice's text fields; empty unless it covers one or two Windows versions."""

    def get_top_ranked(list_name: str, column: str):
        return min_by(column, when(col("list_name") == list_name, col("list_rank")))

    # collect_list is bounded: there is at most one row per entry in the two capped support lists.
    os_numbers = array_sort(collect_list(struct(*_NOTICE_ORDER, "os_number")))[
        "os_number"
    ]
    notice = lifecycle_build_picks(spark, landing, as_of).agg(
        concat(lit("Windows "), array_join(os_numbers, " and ")).alias("os_phrase"),
        expr("CASE count(*) WHEN 1 THEN '' WHEN 2 THEN 's' END AS plural"),
        get_top_ranked("newest", "release_name").alias("newest_version"),
        spoken_date(get_top_ranked("newest", "release_date")).alias("newest_date_text"),
        get_top_ranked("eol", "release_name").alias("ended_version"),
        spoken_date(get_top_ranked("eol", "support_date")).alias("ended_date_text"),
        spoken_date(lit(as_of + NOTICE_PERIOD)).alias("start_date_text"),
    )
    return notice.filter("plural IS NOT NULL")


def advisory_affected_devices(
    spark: SparkSession, landing: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List desktops running the notice's end-of-support release or an older one.

    Builds are compared numerically by their three components, so 10.0.900 is older than 10.0.1000.
    The edition is ignored.
    """
    return _affected_desktops(spark, landing, as_of).select(
        "uid",
        "site_uid",
        "hostname",
        "os_build",
        "ended_release",
        "ended_build",
        "support_date",
    )


def _affected_desktops(spark: SparkSession, landing: str, as_of: date) -> DataFrame:
    eol_releases = (
        lifecycle_build_picks(spark, landing, as_of)
        .filter("list_name = 'eol'")
        .selectExpr(
            "os_number AS release_info",
            "release_name AS ended_release",
            "os_build AS ended_build",
            "support_date",
        )
    )
    desktops = _windows(
        with_health_columns(read_active_devices(spark, landing))
    ).filter("NOT is_server")
    is_outdated = parse_build_numbers(col("os_build")) <= parse_build_numbers(
        col("ended_build")
    )
    return skew_join(desktops, eol_releases, ["release_info"], condition=is_outdated)


def client_upgrade_notices(
    spark: SparkSession, landing: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Generate an upgrade notice per affected site, Windows version and end-of-support release."""
    start_date = lit(as_of + NOTICE_PERIOD)
    device_count = count("*")
    notice = format_string(
        NOTICE_TEXT,
        col("os_number"),
        col("ended_release"),
        spoken_date(col("support_date")),
        device_count,
        when(device_count == 1, "runs").otherwise("run"),
        spoken_date(start_date),
    )
    return (
        _affected_desktops(spark, landing, as_of)
        .withColumnRenamed("release_info", "os_number")
        .groupBy("site_uid", "os_number", "ended_release", "support_date")
        .agg(
            device_count.alias("devices"),
            start_date.alias("upgrades_start"),
            notice.alias("notice"),
        )
    )


def eol_exposure_by_site(
    spark: SparkSession, landing: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count each site's Windows devices by time remaining until their release's end of life.

    Returns one row per site and band: 'ended', 'within_90_days', 'within_365_days', 'later', or
    'unknown' if no release with an EOL date matches.
    """
    devices = read_active_devices(spark, landing).withColumn(
        "is_server", is_server(col("category"))
    )
    days_left = datediff("eol_date", lit(as_of))
    band = when(days_left <= 0, "ended").otherwise(bucket_planning_horizon(days_left))
    return (
        with_eol_date(_windows(devices), OS_LIFECYCLE.rows(spark, landing))
        .groupBy("site_uid", band.alias("band"))
        .agg(
            count("*").alias("devices"),
            count_if("is_server").alias("servers"),
            F.min("eol_date").alias("earliest_eol"),
        )
    )


def lifecycle_match_gaps(spark: SparkSession, landing: str) -> DataFrame:
    """List Windows OS strings that match no release and therefore show as EOL on the dashboard.

    ``failed_key`` is the first join key that doesn't match on the closest release.
    """
    os_counts = (
        read_latest_devices(spark, landing)
        .groupBy("operating_system", is_server(col("category")).alias("is_server"))
        .agg(count("*").alias("devices"), count_distinct("site_uid").alias("sites"))
    )
    releases = OS_LIFECYCLE.rows(spark, landing).select(
        "os_build", struct(*RELEASE_KEYS).alias("release")
    )
    key_matches = array(
        *[expr(f"({key} = release.{key}) IS TRUE") for key in RELEASE_KEYS]
    )
    first_mismatch = array_position(array_append(key_matches, False), False).cast("int")
    return (
        skew_join(_windows(os_counts), releases, ["os_build"], "left")
        .groupBy("operating_system", "is_server", "devices", "sites")
        .agg(
            try_element_at(lit(RELEASE_KEYS), F.max(first_mismatch)).alias("failed_key")
        )
        .filter("failed_key IS NOT NULL")
        .select("operating_system", "is_server", "failed_key", "devices", "sites")
    )


def _windows(devices: DataFrame) -> DataFrame:
    return with_os_columns(devices).filter("os_type = 'Microsoft'")
