"""Staging for accounts (service providers), with one response per account and pull."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.operators.dedupe import earliest_per_key
from fleetloom.operators.json_fields import integer, text
from fleetloom.plans.staging import SnapshotJob
from fleetloom.sinks.snapshots import Source
from fleetloom.sources.pages import parse_pages, get_unreadable_pages

ACCOUNT_FIELDS = {
    "id": integer("id"),
    "uid": text("uid"),
    "name": text("name"),
    "currency": text("currency"),
    # The key is misspelled in the source API.
    "billing_email": text("descriptor", "bilingEmail"),
    "device_limit": integer("descriptor", "deviceLimit"),
    "time_zone": text("descriptor", "timeZone"),
    "number_of_devices": integer("devicesStatus", "numberOfDevices"),
    "number_of_online_devices": integer("devicesStatus", "numberOfOnlineDevices"),
    "number_of_offline_devices": integer("devicesStatus", "numberOfOfflineDevices"),
    "number_of_on_demand_devices": integer("devicesStatus", "numberOfOnDemandDevices"),
    "number_of_managed_devices": integer("devicesStatus", "numberOfManagedDevices"),
}


def flatten_accounts(pages: DataFrame) -> DataFrame:
    """Flatten each readable response into one row."""
    accounts_df = parse_pages(pages, **ACCOUNT_FIELDS).filter("readable")
    return accounts_df.select("page_id", "pulled_at", "account_uid", *ACCOUNT_FIELDS)


def get_accounts_per_pull(pages: DataFrame) -> DataFrame:
    """Return the first readable response per account and pull, flattened."""
    return earliest_per_key(
        flatten_accounts(pages), ["account_uid", "pulled_at"], ["page_id"]
    )


ACCOUNT = SnapshotJob(
    dataset="account",
    source=Source("rmm", "account"),
    inputs=("account_pages",),
    transform=flatten_accounts,
    rejects=lambda _, pages: get_unreadable_pages(pages),
)


def stage_account(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Stage the account responses and return the rows of all pulls, with lineage columns."""
    return ACCOUNT.run_alone(spark, landing, warehouse, lineage=True).drop(
        "account_uid"
    )
