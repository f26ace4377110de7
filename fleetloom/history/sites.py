"""The published sites table, guarded against data loss from failed extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fleetloom.operators.dedupe import earliest_per_key
from fleetloom.operators.joins import skew_join
from fleetloom.operators.json_fields import elements
from fleetloom.session import run_concurrently, materialize
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.sources.landing import read_landed
from fleetloom.sources.pages import NEXT_PAGE_URL, parse_pages, unpack_items
from fleetloom.staging.sites import SITE_FIELDS

_LISTING_KEYS = ["account_uid", "pulled_at"]
_SITE_COLUMNS = ["account_uid", "site_uid", "pulled_at", "name", "number_of_devices"]


def guarded_site_replace(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the sites from each account's latest complete listing to 'history.sites'.

    Incomplete listings are quarantined with a reason. The affected account retains its previous
    sites, flagged ``is_stale``, even if they are no longer in the landing directory.
    """
    pages = parse_pages(
        read_landed(spark, landing, "site_pages"),
        items=elements("sites"),
        next_url=NEXT_PAGE_URL,
    )
    fields = {
        "site_uid": SITE_FIELDS["uid"],
        **{name: SITE_FIELDS[name] for name in _SITE_COLUMNS[3:]},
    }
    page_items = materialize(
        unpack_items(pages.drop("body", "page_url"), fields, keep_empty=True)
    )
    listings = materialize(validate_listings(page_items, "site_uid", "no_sites"))

    target = Warehouse(spark, warehouse)
    table = target.table("history.sites")
    sites = _build_published_sites(
        page_items, listings, table.read() if table.exists() else None
    )
    run_concurrently(
        spark,
        lambda: target.quarantine(
            "site_listings", listings.filter("reason IS NOT NULL")
        ),
        lambda: table.replace(sites),
    )
    return table.read()


def validate_listings(
    page_items: DataFrame, uid_column: str, empty_reason: str
) -> DataFrame:
    """Return one row per listing with its rejection ``reason``, which is null if it is complete."""
    reason = f"""CASE
        WHEN NOT bool_and(readable) THEN 'unreadable_page'
        WHEN min(page_no) != 0 OR count(DISTINCT page_no) <= max(page_no) THEN 'missing_page'
        WHEN max(IF(next_url IS NULL, NULL, page_no)) = max(page_no) THEN 'cut_short'
        WHEN count({uid_column}) = 0 THEN '{empty_reason}' END"""
    return page_items.groupBy(*_LISTING_KEYS).agg(expr(reason).alias("reason"))


def _build_published_sites(
    page_items: DataFrame, listings: DataFrame, existing_sites: DataFrame | None
) -> DataFrame:
    accounts = listings.groupBy("account_uid").agg(
        expr("max(IF(reason IS NULL, pulled_at, NULL)) AS complete_at"),
        F.max("pulled_at").alias("listed_at"),
    )
    latest_items = skew_join(
        page_items,
        accounts.withColumnRenamed("complete_at", "pulled_at"),
        _LISTING_KEYS,
    )
    incoming_sites = earliest_per_key(
        latest_items.filter("site_uid IS NOT NULL"),
        ["account_uid", "site_uid"],
        ["page_id", "item_no"],
    ).selectExpr(*_SITE_COLUMNS, "listed_at > pulled_at AS is_stale")
    if existing_sites is None:
        return incoming_sites
    retained_sites = (
        skew_join(existing_sites, accounts, ["account_uid"], "left")
        .filter("complete_at IS NULL OR complete_at < pulled_at")
        .selectExpr(
            *_SITE_COLUMNS, "is_stale OR (listed_at > pulled_at) IS TRUE AS is_stale"
        )
    )
    retained_accounts = retained_sites.select("account_uid").distinct()
    return retained_sites.union(
        skew_join(incoming_sites, retained_accounts, ["account_uid"], "left_anti")
    )
