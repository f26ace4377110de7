"""Validity, freshness and pagination checks for landed API responses."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    count,
    count_if,
    explode,
    expr,
    lit,
    timestamp_micros,
)

from fleetloom.functions.text import mask_json_passwords
from fleetloom.functions.times import HOUR, to_utc, to_micros, micros_between
from fleetloom.operators.graphs import shortest_hops
from fleetloom.operators.joins import skew_join
from fleetloom.operators.json_fields import elements
from fleetloom.session import materialize, materialize_with_totals
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.sources.landing import read_landed
from fleetloom.sources.pages import NEXT_PAGE_URL, parse_pages

# Maps each response table to the JSON array expected in its response bodies.
EXPECTED_ARRAYS = {
    "device_pages": "devices",
    "site_pages": "sites",
    "variable_pages": "variables",
    "account_pages": None,
}
PAGINATED_TABLES = ["device_pages", "site_pages"]

# Feeds pulled per account, and shared feeds whose rows have no account.
ACCOUNT_FEEDS = [*EXPECTED_ARRAYS, "alert_feed", "asset_exports"]
SHARED_FEEDS = ["activity_logs", "lifecycle_feeds"]


def landing_page_audit(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Classify every landed response, and quarantine the failed and malformed ones.

    ``verdict`` is 'http_error', 'bad_json', 'no_array', 'empty' or 'ok'. A truncated body is
    'bad_json', even if it starts with complete records.
    """

    def count_page_items(table: str, array_key: str | None) -> DataFrame:
        pages = read_landed(spark, landing, table)
        parsed = (
            parse_pages(pages, items=elements(array_key))
            if array_key
            else parse_pages(pages)
        )
        return parsed.selectExpr(
            f"'{table}' AS source",
            "page_id",
            "account_uid",
            "pulled_at",
            "http_status",
            "readable",
            "array_size(items) AS items" if array_key else "1 AS items",
            "IF(readable, NULL, body) AS body",
        )

    pages = reduce(
        DataFrame.union, [count_page_items(*entry) for entry in EXPECTED_ARRAYS.items()]
    )
    audit = materialize(
        pages.selectExpr(
            "* EXCEPT (readable, items)",
            """CASE WHEN http_status != 200 THEN 'http_error'
                    WHEN NOT readable THEN 'bad_json'
                    WHEN items IS NULL THEN 'no_array'
                    WHEN items = 0 THEN 'empty'
                    ELSE 'ok' END AS verdict""",
            "bigint(IF(readable, coalesce(items, 0), NULL)) AS item_count",
        )
    )
    invalid = audit.filter("item_count IS NULL").withColumn(
        "body", mask_json_passwords(audit.body)
    )
    Warehouse(spark, warehouse).quarantine("responses", invalid.drop("item_count"))
    return audit.drop("http_status", "body")


def feed_freshness(
    spark: SparkSession, landing: str, clock: datetime | None = None
) -> DataFrame:
    """Report data freshness per feed and account, to detect extracts that silently stopped.

    A pull is valid (``sound``) if none of its pages is unreadable. ``hours_behind`` is the lag from
    the last valid pull to ``clock``, which defaults to the latest pull of any feed; it is null if
    there is no valid pull. Every account is listed under every per-account feed. Each shared feed
    has a single row with a null account.
    """

    def read_pulls(table: str) -> DataFrame:
        df = read_landed(spark, landing, table)
        account_expr = (
            "account_uid" if table in ACCOUNT_FEEDS else "string(NULL) AS account_uid"
        )
        df = (
            parse_pages(df)
            if table in EXPECTED_ARRAYS
            else df.withColumn("readable", lit(True))
        )
        return df.selectExpr(
            f"'{table}' AS source", account_expr, "pulled_at", "readable"
        )

    feed_keys = ["source", "account_uid"]
    pulls, totals = materialize_with_totals(
        reduce(DataFrame.union, map(read_pulls, ACCOUNT_FEEDS + SHARED_FEEDS))
        .groupBy(*feed_keys, "pulled_at")
        .agg(bool_and("readable").alias("sound")),
        newest="max(unix_micros(pulled_at))",
    )
    accounts = pulls.select("account_uid").dropna().distinct()
    expected_feeds = accounts.select(
        explode(lit(ACCOUNT_FEEDS)).alias("source"), "account_uid"
    ).union(spark.range(1).select(explode(lit(SHARED_FEEDS)), lit(None)))
    now = (
        lit(to_utc(clock))
        if clock
        else timestamp_micros(lit(totals["newest"]).cast("long"))
    )
    return (
        pulls.unionByName(expected_feeds, allowMissingColumns=True)
        .groupBy(*feed_keys)
        .agg(
            count("pulled_at").alias("pulls"),
            count_if("sound").alias("sound_pulls"),
            F.max("pulled_at").alias("last_pull"),
            expr("max(IF(sound, pulled_at, NULL)) AS last_sound_pull"),
        )
        .withColumn(
            "hours_behind", micros_between("last_sound_pull", now) / to_micros(HOUR)
        )
    )


def page_chain_walk(spark: SparkSession, landing: str) -> DataFrame:
    """Follow next-page links from each listing's first page to detect broken pagination.

    ``hops`` is the shortest distance from the first page, or null if the page is unreachable.
    """

    def read_page_links(table: str) -> DataFrame:
        def build_node_key(url_col: str) -> str:
            key_parts = (
                f"'{table}', account_uid, string(unix_micros(pulled_at)), {url_col}"
            )
            return f"IF({url_col} IS NULL, NULL, to_json(array({key_parts})))"

        return parse_pages(
            read_landed(spark, landing, table), next_url=NEXT_PAGE_URL
        ).selectExpr(
            f"'{table}' AS source",
            "page_id",
            "page_no = 0 AS is_first",
            "readable",
            f"{build_node_key('page_url')} AS node",
            f"{build_node_key('next_url')} AS next_node",
        )

    # Key nodes by URL rather than page ID, so duplicate pages don't cause the edges to fan out.
    pages = materialize(reduce(DataFrame.union, map(read_page_links, PAGINATED_TABLES)))
    edges = pages.filter("next_node IS NOT NULL").selectExpr(
        "IF(is_first, NULL, node) AS origin", "next_node AS node", "1L AS hops"
    )
    landed_nodes = pages.selectExpr(
        "node AS next_node", "true AS next_landed"
    ).distinct()
    pages_with_hops = skew_join(pages, shortest_hops(edges), ["node"], "left")
    return skew_join(pages_with_hops, landed_nodes, ["next_node"], "left").selectExpr(
        "source",
        "page_id",
        "int(IF(is_first, 0, hops)) AS hops",
        """CASE WHEN NOT readable THEN 'unreadable'
                WHEN next_node IS NULL THEN 'last'
                WHEN next_landed THEN 'linked'
                ELSE 'dangling' END AS link_state""",
    )
