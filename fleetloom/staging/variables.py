"""Staging for variables, which are settings scoped to an account or one of its sites.

A listing is the set of pages for one request, keyed by account, pull and site (null at account scope).
A partial listing would look like deleted variables, so one unreadable page invalidates the listing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, expr, lit

from fleetloom.operators.joins import skew_join
from fleetloom.operators.json_fields import elements, flag, integer, text
from fleetloom.plans.staging import SnapshotJob
from fleetloom.sinks.snapshots import Source
from fleetloom.sources.pages import parse_pages, unpack_items
from fleetloom.staging.accounts import get_accounts_per_pull
from fleetloom.staging.sites import get_sites_per_pull

LISTING_KEYS = ["account_uid", "pulled_at", "site_uid"]
VARIABLE_FIELDS = {
    "id": integer("id"),
    "name": text("name"),
    "value": text("value"),
    "masked": flag("masked"),
}
DEFAULT_OWNER_NAME = "[ACCOUNT]"

_OWNER_JOIN_KEYS = ["scope", "owner_key", "pulled_at"]


def get_complete_listings(pages: DataFrame) -> DataFrame:
    """Return the pages of fully readable listings, with their variables in ``items``."""
    incomplete_listings = (
        parse_pages(pages).filter("NOT readable").select(*LISTING_KEYS).distinct()
    )
    valid_pages = skew_join(
        pages, incomplete_listings, LISTING_KEYS, "left_anti", match_nulls=True
    )
    return parse_pages(valid_pages, items=elements("variables")).drop(
        "body", "readable"
    )


def flatten_variables(
    pages: DataFrame, site_pages: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return one row per variable, joined to its owning site or account from the same pull."""
    listings = _with_owner_key(get_complete_listings(pages))
    listings_with_owner = skew_join(
        listings, _build_owner_lookup(site_pages, accounts), _OWNER_JOIN_KEYS
    )
    return unpack_items(listings_with_owner, VARIABLE_FIELDS).select(
        "page_id",
        "item_no",
        "pulled_at",
        "scope",
        *VARIABLE_FIELDS,
        coalesce("owner_uid", lit(DEFAULT_OWNER_NAME)).alias("site_uid"),
        coalesce("owner_name", lit(DEFAULT_OWNER_NAME)).alias("site_name"),
    )


def get_skipped_listings(staged: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the listings skipped by staging, with ``reason`` 'unreadable_page' or 'no_owner'."""
    staged_pages = staged.selectExpr("page_id", "true AS taken").distinct()
    reason = """CASE WHEN NOT bool_and(readable) THEN 'unreadable_page'
                     WHEN sum(listed) > 0 AND count(taken) = 0 THEN 'no_owner' END"""
    return (
        parse_pages(pages, items=elements("variables"))
        .withColumn("listed", array_size("items"))
        .join(staged_pages, "page_id", "left")
        .groupBy(*LISTING_KEYS)
        .agg(expr(reason).alias("reason"))
        .filter("reason IS NOT NULL")
    )


def _with_owner_key(listings: DataFrame) -> DataFrame:
    return listings.selectExpr(
        "*",
        "IF(site_uid IS NULL, 'account', 'site') AS scope",
        "coalesce(site_uid, account_uid) AS owner_key",
    )


def _build_owner_lookup(site_pages: DataFrame, account_pages: DataFrame) -> DataFrame:
    sites = get_sites_per_pull(site_pages, "name")
    accounts = get_accounts_per_pull(account_pages)
    return (
        sites.selectExpr("'site'", "site_uid", "pulled_at", "site_uid AS uid", "name")
        .union(
            accounts.selectExpr("'account'", "account_uid", "pulled_at", "uid", "name")
        )
        .toDF(*_OWNER_JOIN_KEYS, "owner_uid", "owner_name")
    )


VARIABLES = SnapshotJob(
    dataset="variables",
    source=Source("rmm", "variables"),
    inputs=("variable_pages", "site_pages", "account_pages"),
    transform=flatten_variables,
    rejects=lambda staged, pages, *_: get_skipped_listings(staged, pages),
)


def stage_variables(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Stage account and site variables in one table, and quarantine skipped listings."""
    return VARIABLES.run_alone(spark, landing, warehouse)
