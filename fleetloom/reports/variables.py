"""Effective configuration variables for each site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from fleetloom.operators.dedupe import latest_per_key
from fleetloom.operators.joins import skew_join
from fleetloom.session import materialize
from fleetloom.sources.landing import read_landed
from fleetloom.sources.pages import unpack_items
from fleetloom.staging.variables import (
    LISTING_KEYS,
    VARIABLE_FIELDS,
    get_complete_listings,
)


def effective_site_variables(spark: SparkSession, landing: str) -> DataFrame:
    """Resolve each site's variables per pull, with site values overriding account values.

    ``origin`` is 'site', 'account' or 'override'. A null site value also overrides the account
    value. Duplicate names within a listing resolve to the last occurrence.
    """
    pages = get_complete_listings(read_landed(spark, landing, "variable_pages"))
    # Keep empty listings as rows with a null name so those sites still inherit account variables.
    items = unpack_items(pages, VARIABLE_FIELDS, keep_empty=True)
    variables = materialize(
        latest_per_key(
            items, [*LISTING_KEYS, "name"], ["page_no", "page_id", "item_no"]
        ).select(*LISTING_KEYS, "name", struct("value", "masked").alias("setting"))
    )
    site_variables = variables.filter("site_uid IS NOT NULL")
    account_variables = variables.filter(
        "site_uid IS NULL AND name IS NOT NULL"
    ).selectExpr("account_uid", "pulled_at", "name", "setting AS inherited")
    sites = site_variables.select(*LISTING_KEYS).distinct()
    inherited = skew_join(sites, account_variables, ["account_uid", "pulled_at"])
    return (
        site_variables.filter("name IS NOT NULL")
        .join(inherited, [*LISTING_KEYS, "name"], "full")
        .selectExpr(
            *LISTING_KEYS,
            "name",
            "coalesce(setting, inherited).value AS value",
            "coalesce(setting, inherited).masked AS masked",
            """CASE WHEN inherited IS NULL THEN 'site'
                    WHEN setting IS NULL THEN 'account'
                    ELSE 'override' END AS origin""",
        )
    )
