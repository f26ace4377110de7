"""Reports on service provider accounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import last, try_divide

from fleetloom.sources.landing import read_landed
from fleetloom.staging.accounts import get_accounts_per_pull


def account_license_usage(spark: SparkSession, landing: str) -> DataFrame:
    """Track each account's device count against its license limit, to plan seat purchases.

    ``growth`` is the change since the account's last pull that reported a count.
    """
    accounts = get_accounts_per_pull(read_landed(spark, landing, "account_pages"))
    preceding_window = Window.partitionBy("account_uid").orderBy("pulled_at")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    devices = accounts.number_of_devices
    limit = accounts.device_limit
    return accounts.select(
        "account_uid",
        "pulled_at",
        devices.alias("devices"),
        "device_limit",
        (limit - devices).alias("free_seats"),
        try_divide(devices, limit).alias("used_share"),
        (devices - last(devices, ignorenulls=True).over(preceding_window)).alias(
            "growth"
        ),
    )
