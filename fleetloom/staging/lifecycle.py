"""Stage operating system release cycles from a public lifecycle feed and join devices to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from fleetloom.functions.lifecycle import release_columns
from fleetloom.functions.times import iso_date
from fleetloom.operators.dedupe import latest_per_key
from fleetloom.operators.joins import skew_join
from fleetloom.operators.json_fields import (
    flag,
    text,
    text_elements,
    extract_json_array,
)
from fleetloom.plans.staging import StagingJob
from fleetloom.sinks.snapshots import Source
from fleetloom.sources.landing import read_landed
from fleetloom.sources.pages import explode_items, unpack_items

DESKTOP_PRODUCT = "windows"
SERVER_PRODUCT = "windows-server"
PRODUCT_LIST = "all"

# Join keys between devices and releases, ordered from most to least selective.
RELEASE_KEYS = [
    "os_build",
    "is_server",
    "release_info",
    "os_release_edition",
    "os_is_lts",
]

# Editions covered by a release with no explicit edition, mapped to their cycle suffixes.
EDITION_SUFFIXES = {"Workstation": "-w", "Enterprise": "-e", "Standard": "-s"}
LONG_TERM_SUFFIX = "-ltsc"

CYCLE_FIELDS = {
    "cycle": text("cycle"),
    "release_label": text("releaseLabel"),
    "release_date": text("releaseDate"),
    "support_date": text("support"),
    "eol_date": text("eol"),
    "os_build": text("latest"),
    "os_is_lts": flag("lts"),
    "link": text("link"),
}


def get_latest_documents(feeds: DataFrame, *products: str) -> DataFrame:
    """Return the latest landed document for each of the given products."""
    return latest_per_key(
        feeds.filter(feeds.product.isin(*products)), ["product"], ["pulled_at"]
    )


def parse_release_cycles(feeds: DataFrame) -> DataFrame:
    """Return one row per desktop or server cycle; ``item_no`` is its index in the product's feed."""
    documents = get_latest_documents(feeds, DESKTOP_PRODUCT, SERVER_PRODUCT)
    parsed = extract_json_array(documents, "body", "items").select(
        "pulled_at", (feeds.product == SERVER_PRODUCT).alias("is_server"), "items"
    )
    date_columns = {
        name: iso_date(col(name))
        for name in ("release_date", "support_date", "eol_date")
    }
    return unpack_items(parsed, CYCLE_FIELDS).withColumns(date_columns)


def with_release_columns(cycles: DataFrame) -> DataFrame:
    """Add the columns parsed from the cycle name and release label."""
    return cycles.withColumns(release_columns(cycles.cycle, cycles.release_label))


def expand_editions(releases: DataFrame) -> DataFrame:
    """Explode Standard releases into one row per edition, so devices of any edition match."""
    editions = [
        f"('{edition}', '{suffix}')" for edition, suffix in EDITION_SUFFIXES.items()
    ]
    return _explode_variants(
        releases, "os_release_edition", "os_release_edition = 'Standard'", editions
    )


def expand_long_term_servers(releases: DataFrame) -> DataFrame:
    """Explode LTS server releases into LTS and non-LTS rows, since servers rarely report 'LTS'."""
    channels = [f"(true, '{LONG_TERM_SUFFIX}')", "(false, '')"]
    return _explode_variants(releases, "os_is_lts", "is_server AND os_is_lts", channels)


def _explode_variants(
    releases: DataFrame, column: str, condition: str, variants: list[str]
) -> DataFrame:
    """Explode rows matching ``condition`` into one row per (``column`` value, cycle suffix) pair."""
    variants_expr = f"IF({condition}, array({', '.join(variants)}), NULL)"
    return (
        releases.selectExpr("*", f"inline_outer({variants_expr}) AS (variant, suffix)")
        .withColumn(column, coalesce("variant", column))
        .withColumn("cycle", expr("cycle || coalesce(suffix, '')"))
        .drop("variant", "suffix")
    )


def os_lifecycle(feeds: DataFrame) -> DataFrame:
    """Build the release lookup table that devices are joined to."""
    return (
        with_release_columns(parse_release_cycles(feeds))
        .transform(expand_editions)
        .transform(expand_long_term_servers)
        .select(
            "is_server",
            "item_no",
            "os_release_edition",
            "os_is_lts",
            "cycle",
            "release_date",
            "eol_date",
            "os_build",
            "link",
            "service_pack",
            "release_info",
            "pulled_at",
        )
    )


def with_eol_date(devices: DataFrame, releases: DataFrame) -> DataFrame:
    """Add the earliest ``eol_date`` among a device's matching releases, or null if none match."""
    eol_dates = releases.groupBy(*RELEASE_KEYS).agg(F.min("eol_date").alias("eol_date"))
    return skew_join(devices, eol_dates, RELEASE_KEYS, "left")


OS_LIFECYCLE = StagingJob(
    dataset="os_lifecycle",
    source=Source("lifecycle", "windows"),
    inputs=("lifecycle_feeds",),
    transform=os_lifecycle,
    document="is_server",
)


def stage_os_lifecycle(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Stage desktop and server releases, expanded into edition and long-term support variants.

    A product with a missing or malformed document produces no rows, and its existing rows in the
    table are preserved.
    """
    return OS_LIFECYCLE.run_alone(spark, landing, warehouse).drop("pulled_at")


def stage_product_names(spark: SparkSession, landing: str) -> DataFrame:
    """List every product that the lifecycle feed covers, in the feed's order."""
    feed = get_latest_documents(
        read_landed(spark, landing, "lifecycle_feeds"), PRODUCT_LIST
    )
    names = explode_items(extract_json_array(feed, "body", "items", text_elements))
    return names.selectExpr("item_no", "item AS product_name")
