"""Deduplication of events that overlapping pulls deliver more than once.

Processed IDs are stored in a table rather than in the state store, where they could never expire
without letting late duplicates through. The table's Bloom filters prune directories that contain
none of a micro-batch's IDs, so each batch reads roughly just the IDs it overlaps with, and
duplicates are detected no matter how late they arrive.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetloom.operators.dedupe import earliest_per_key
from fleetloom.session import materialize
from fleetloom.sinks.indexed import IndexedTable
from fleetloom.streaming.runner import StreamJob, append_idempotent, is_batch_committed

BatchHandler = Callable[[DataFrame, int], None]


def make_dedup_append_handler(table: IndexedTable, *drop_columns: str) -> BatchHandler:
    """Return a batch handler that appends events not yet in ``table``, omitting ``drop_columns``."""

    def append_new_events(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(table, batch_id):
            append_idempotent(
                table, _deduplicate_batch(batch_df, table).drop(*drop_columns), batch_id
            )

    return append_new_events


def make_dedup_handler(job: StreamJob, handler: BatchHandler) -> BatchHandler:
    """Wrap ``handler`` so that it receives only new events, tracking their IDs in 'seen.<job>'.

    The IDs are committed last, so a batch replayed after a restart yields the same events.
    """
    seen_table = job.warehouse.indexed_table(f"seen.{job.name}")

    def process_new_events(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(seen_table, batch_id):
            new_events = materialize(_deduplicate_batch(batch_df, seen_table))
            handler(new_events, batch_id)
            append_idempotent(
                seen_table, new_events.select("id").hint("rebalance"), batch_id
            )

    return process_new_events


def _deduplicate_batch(batch_df: DataFrame, seen_table: IndexedTable) -> DataFrame:
    return seen_table.unseen(earliest_per_key(batch_df, ["id"], ["pulled_at"]), ["id"])
