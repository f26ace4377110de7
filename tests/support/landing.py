"""Build small landing directories row by row. Fields that a test doesn't set are null."""

import json
import os
import time
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetloom.sources.schemas import LANDED_SCHEMAS
from fleetloom.staging.assets import ASSET_COLUMNS

START = datetime(2025, 6, 1, tzinfo=UTC)
ASSET_HEADER = ",".join(ASSET_COLUMNS)

_serial_numbers = count(1)


class Landing:
    """A landing directory in which every table exists and is initially empty."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        for table in LANDED_SCHEMAS:
            (folder / f"{table}.parquet").mkdir(parents=True)
            self.add(table)

    def add(self, table: str, *rows: dict) -> Path:
        """Atomically add a Parquet file with a later modification time than all earlier files."""
        part_number = next(_serial_numbers)
        path = Path(self.path) / f"{table}.parquet" / f"part-{part_number:06}.parquet"
        schema = to_arrow_schema(StructType.fromDDL(LANDED_SCHEMAS[table]))
        temp_path = path.with_name(f"_{path.name}")
        pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
        os.utime(temp_path, (time.time(), time.time() + part_number / 100))
        return temp_path.rename(path)


def timestamp_at(days: float = 0, **more: float) -> datetime:
    """Return the timestamp at the given offset from ``START`` (2025-06-01 UTC)."""
    return START + timedelta(days, **more)


def epoch_seconds_at(days: float = 0, **more: float) -> int:
    """Return the epoch seconds at the given offset from ``START``."""
    return int(timestamp_at(days, **more).timestamp())


def millis(days: float = 0, **more: float) -> int:
    """Return the epoch milliseconds at the given offset from ``START``."""
    return round(timestamp_at(days, **more).timestamp() * 1000)


def device(uid: str, day: float = 0, **fields) -> dict:
    """Build a device snapshot row."""
    keys = {
        "id": 1,
        "uid": uid,
        "account_uid": "firm",
        "site_id": 1,
        "site_uid": "site",
    }
    return {**keys, "pulled_at": timestamp_at(day), **fields}


def event(
    event_id: str, day: float = 0, details: dict | str | None = None, **fields
) -> dict:
    """Build an activity log row, by default a patch install with no ingestion delay."""
    defaults = {
        "category": "patch",
        "action": "install",
        "date_s": epoch_seconds_at(day),
        "device_id": 1,
    }
    return {
        "id": event_id,
        "pulled_at": timestamp_at(day),
        "details": _to_json(details),
        **defaults,
        **fields,
    }


def alert(
    uid: str, day: float = 0, context: dict | str | None = None, **fields
) -> dict:
    """Build an alert feed row, by default an open alert with no ingestion delay."""
    defaults = {
        "account_uid": "firm",
        "feed": "open",
        "page_no": 0,
        "timestamp_ms": millis(day),
    }
    keys = {
        "alert_uid": uid,
        "pulled_at": timestamp_at(day),
        "alert_context": _to_json(context),
    }
    return {**keys, **defaults, **fields}


def make_page(
    body: dict | str | None, day: float = 0, page_no: int = 0, **fields
) -> dict:
    """Build an API page row, by default a successful response from the URL 'page/<page_no>'."""
    defaults = {
        "account_uid": "firm",
        "http_status": 200,
        "page_url": f"page/{page_no}",
    }
    keys = {
        "page_id": next(_serial_numbers),
        "pulled_at": timestamp_at(day),
        "page_no": page_no,
    }
    return {**keys, "body": _to_json(body), **defaults, **fields}


def make_export(csv_text: str, day: float = 0, **fields) -> dict:
    """Build a landing row that holds one CSV export."""
    keys = {
        "export_id": next(_serial_numbers),
        "pulled_at": timestamp_at(day),
        "account_uid": "firm",
    }
    return {**keys, "csv_text": csv_text, **fields}


def feed(product: str, body: list | str, day: float = 0) -> dict:
    """Build a lifecycle feed row."""
    return {"product": product, "pulled_at": timestamp_at(day), "body": _to_json(body)}


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    selected_df = frame.select(*columns) if columns else frame
    return sorted(
        (tuple(row.values()) for row in selected_df.toArrow().to_pylist()),
        key=_nulls_first_key,
    )


def _nulls_first_key(row: tuple) -> list:
    return [
        (value is not None, repr(value) if isinstance(value, list | dict) else value)
        for value in row
    ]


def _to_json(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)
