"""Staging for sites (the clients of each account) from paginated listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetloom.functions.text import mask_secret
from fleetloom.operators.dedupe import earliest_per_key
from fleetloom.operators.json_fields import flag, integer, text
from fleetloom.plans.staging import SnapshotJob
from fleetloom.sinks.snapshots import Source
from fleetloom.sources.pages import extract_page_items, get_unreadable_pages

SITE_FIELDS = {
    "id": integer("id"),
    "uid": text("uid"),
    "account_uid": text("accountUid"),
    "name": text("name"),
    "description": text("description"),
    "notes": text("notes"),
    "on_demand": flag("onDemand"),
    "splashtop_auto_install": flag("splashtopAutoInstall"),
    "proxy_host": text("proxySettings", "host"),
    "proxy_password": text("proxySettings", "password"),
    "proxy_type": text("proxySettings", "type"),
    "proxy_port": integer("proxySettings", "port"),
    "proxy_username": text("proxySettings", "username"),
    "number_of_devices": integer("devicesStatus", "numberOfDevices"),
    "number_of_online_devices": integer("devicesStatus", "numberOfOnlineDevices"),
    "number_of_offline_devices": integer("devicesStatus", "numberOfOfflineDevices"),
    "autotask_company_name": text("autotaskCompanyName"),
    "autotask_company_id": text("autotaskCompanyId"),
    "portal_url": text("portalUrl"),
}


def flatten_sites(pages: DataFrame) -> DataFrame:
    """Return one flattened row per listed site, with the proxy password masked."""
    return (
        extract_page_items(pages, "sites", SITE_FIELDS)
        .withColumn("proxy_password", mask_secret(col("proxy_password")))
        .select("page_id", "item_no", "pulled_at", *SITE_FIELDS)
    )


def get_sites_per_pull(pages: DataFrame, *columns: str) -> DataFrame:
    """Return ``site_uid``, ``pulled_at`` and ``columns`` from each site's first record per pull."""
    fields = {
        "site_uid": SITE_FIELDS["uid"],
        **{name: SITE_FIELDS[name] for name in columns},
    }
    sites = extract_page_items(pages, "sites", fields)
    deduplicated = earliest_per_key(
        sites, ["site_uid", "pulled_at"], ["page_id", "item_no"]
    )
    return deduplicated.filter("site_uid IS NOT NULL").select(
        "site_uid", "pulled_at", *columns
    )


SITES = SnapshotJob(
    dataset="sites",
    source=Source("rmm", "sites"),
    inputs=("site_pages",),
    transform=flatten_sites,
    rejects=lambda _, pages: get_unreadable_pages(pages),
)


def stage_sites(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Stage the site listings and return the rows of all pulls. No plaintext password is stored."""
    return SITES.run_alone(spark, landing, warehouse)
