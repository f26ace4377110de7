"""Landed API responses: ``{"pageDetails": {"nextPageUrl": ...}, "<array>": [...]}``.

A page is readable if its HTTP status is 200 and its entire body is a single valid JSON object.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode, posexplode_outer

from fleetloom.functions.text import mask_json_passwords
from fleetloom.operators.costly import repartition_for_parsing
from fleetloom.operators.json_fields import (
    Field,
    elements,
    is_object,
    text,
    extract_json_fields,
)

NEXT_PAGE_URL = text("pageDetails", "nextPageUrl")


def parse_pages(pages: DataFrame, **fields: Field) -> DataFrame:
    """Add ``readable`` and the given fields of the body, which are null on unreadable pages."""
    body_expr = "IF(http_status = 200, body, NULL)"
    return extract_json_fields(pages, body_expr, {"readable": is_object(), **fields})


def extract_page_items(
    pages: DataFrame, array_key: str, fields: Mapping[str, Field]
) -> DataFrame:
    """Return one row per element of ``array_key`` on readable pages, keeping the page columns."""
    parsed_df = parse_pages(repartition_for_parsing(pages), items=elements(array_key))
    return unpack_items(parsed_df.drop("body", "readable"), fields)


def unpack_items(
    parsed_df: DataFrame, fields: Mapping[str, Field], keep_empty: bool = False
) -> DataFrame:
    """Explode ``items`` into rows with a 0-based ``item_no`` and the fields of each element.

    With ``keep_empty``, rows without elements are kept, with nulls in these columns.
    """
    return extract_json_fields(
        explode_items(parsed_df, keep_empty), "item", fields
    ).drop("item")


def explode_items(parsed_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode the ``items`` column, replacing it with ``item_no`` and ``item``."""
    explode = posexplode_outer if keep_empty else posexplode
    return parsed_df.select("*", explode("items").alias("item_no", "item")).drop(
        "items"
    )


def get_unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return failed and malformed responses with the reason in ``verdict`` and passwords masked."""
    return (
        parse_pages(pages)
        .filter("NOT readable")
        .select(
            "page_id",
            "account_uid",
            "pulled_at",
            "http_status",
            expr("IF(http_status = 200, 'bad_json', 'http_error') AS verdict"),
            mask_json_passwords(col("body")).alias("body"),
        )
    )
