"""Ingestion of raw extract files: response bodies, CSV exports and feed documents."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from fleetloom.functions.times import to_utc
from fleetloom.sources.pages import NEXT_PAGE_URL, parse_pages
from fleetloom.sources.records import (
    activity_from_pages,
    alerts_from_pages,
    archivable_devices,
)
from fleetloom.sources.schemas import LANDED_SCHEMAS

_RECORD_PARSERS = {
    "activity_logs": activity_from_pages,
    "alert_feed": alerts_from_pages,
    "device_snapshots": archivable_devices,
}


def read_pull_files(
    spark: SparkSession, folder: str, table: str, account_uid: str, pulled_at: datetime
) -> DataFrame:
    """Read one pull's files, one document per file, as rows of the landed ``table``.

    A page's file name ends in its 0-based number, as in 'page-3.json'. Alert pages are stored under
    'feed=open' and 'feed=resolved', and a site's variables under 'site=<uid>'. A lifecycle document
    is named after its product, as in 'windows-server.json'.

    Page tables accept malformed files as is, for staging to quarantine. Record tables cannot
    represent them, so there a malformed file raises ``ValueError``.
    """
    file_path = col("_metadata.file_path")
    file_name = col("_metadata.file_name")
    pull_columns = {
        "account_uid": lit(account_uid),
        "pulled_at": lit(to_utc(pulled_at)),
    }
    file_id = xxhash64(file_path, *pull_columns.values())
    page_no = regexp_extract(file_name, r"(\d+)\.\w+$", 1).try_cast("int")
    files_df = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True
    ).withColumns(
        {
            **pull_columns,
            "page_id": file_id,
            "export_id": file_id,
            "page_no": zeroifnull(page_no),
            "http_status": lit(200),
            "body": col("value"),
            "csv_text": col("value"),
            "product": regexp_replace(file_name, r"\.\w+$", ""),
            "feed": regexp_substr(file_path, lit("(?<=/feed=)[^/]+")),
            "site_uid": regexp_substr(file_path, lit("(?<=/site=)[^/]+")),
            "page_url": file_path,
        }
    )
    columns = StructType.fromDDL(LANDED_SCHEMAS[table]).names
    if table in _RECORD_PARSERS:
        if (
            malformed_page := parse_pages(files_df)
            .filter("NOT readable")
            .select("page_url")
            .first()
        ):
            raise ValueError(f"{malformed_page.page_url} is not a whole JSON object")
        files_df = _RECORD_PARSERS[table](files_df)
    elif "page_url" in columns:
        files_df = _with_requested_urls(files_df)
    return files_df.select(*columns)


def land_pull_files(
    spark: SparkSession,
    landing: str,
    folder: str,
    table: str,
    account_uid: str,
    pulled_at: datetime,
) -> None:
    """Append one pull's files to a table in the landing folder."""
    df = read_pull_files(spark, folder, table, account_uid, pulled_at)
    df.write.mode("append").parquet(f"{landing}/{table}.parquet")


def _with_requested_urls(pages: DataFrame) -> DataFrame:
    """Set ``page_url`` from the previous page's next link, as files don't record their own URL."""
    links_df = (
        parse_pages(pages, next_url=NEXT_PAGE_URL)
        .groupBy(
            struct("site_uid").alias("listing"), (col("page_no") + 1).alias("page_no")
        )
        .agg(F.min("next_url").alias("requested"))
    )
    keyed_df = pages.withColumn("listing", struct("site_uid"))
    joined_df = keyed_df.join(links_df, ["listing", "page_no"], "left")
    return joined_df.withColumn("page_url", coalesce("requested", "page_url"))
