"""Staging for hardware assets from the asset console's CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetloom.plans.staging import SnapshotJob
from fleetloom.sinks.snapshots import Source
from fleetloom.sources.csv_text import parse_csv_records, cast_field

# CSV header fields in file order, mapped to their column name and data type.
ASSET_COLUMNS = {
    "uid": ("uid", "string"),
    "Name": ("name", "string"),
    "Client": ("client", "string"),
    "Serial": ("serial", "string"),
    "Type": ("type", "string"),
    "Manufacturer": ("manufacturer", "string"),
    "Model": ("model", "string"),
    "User": ("user_name", "string"),
    "AssignedTo": ("assigned_to", "string"),
    "Purchased": ("purchased", "date"),
    "Expires": ("expires", "date"),
    "HasInitiative": ("has_initiative", "boolean"),
    "RenewalAvailable": ("renewal_available", "boolean"),
    "MemoryGb": ("memory_gb", "bigint"),
    "Cost": ("cost", "decimal(18,2)"),
    "Tags": ("tags", "string"),
    "Notes": ("notes", "string"),
}

_EXPORT_KEYS = ["export_id", "pulled_at", "account_uid"]


def parse_asset_records(exports: DataFrame) -> DataFrame:
    """Parse exports into records with raw ``fields``, setting ``problem`` on invalid records."""
    return parse_csv_records(exports, "csv_text", list(ASSET_COLUMNS))


def typed_assets(exports: DataFrame) -> DataFrame:
    """Return one row per valid record, with fields cast to their column types."""
    fields = col("fields")
    columns = [
        cast_field(fields[index], data_type).alias(name)
        for index, (name, data_type) in enumerate(ASSET_COLUMNS.values())
    ]
    assets = (
        parse_asset_records(exports)
        .filter("problem IS NULL")
        .select(*_EXPORT_KEYS, *columns)
    )
    first_tag = "nullif(trim(substring_index(tags, ';', 1)), '') AS first_tag"
    return assets.selectExpr("* EXCEPT (notes)", first_tag, "notes")


def get_invalid_asset_records(exports: DataFrame) -> DataFrame:
    """Return records with the wrong field count and all lines of files with an invalid header."""
    invalid_records = parse_asset_records(exports).filter("problem IS NOT NULL")
    return invalid_records.select(*_EXPORT_KEYS, "record_no", "problem", "record")


HARDWARE_ASSETS = SnapshotJob(
    dataset="hardware_assets",
    source=Source("asset_console", "hardware_assets", "frontend"),
    inputs=("asset_exports",),
    transform=typed_assets,
    record_key=("export_id",),
    rejects=lambda _, exports: get_invalid_asset_records(exports),
    table_renames={"uid": "id"},
)


def stage_hardware_assets(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Stage the asset exports, renaming ``uid`` to ``id`` because it is not a device UID."""
    return HARDWARE_ASSETS.run_alone(spark, landing, warehouse).withColumnRenamed(
        "uid", "id"
    )
