"""Streaming query runner and idempotent sinks for exactly-once micro-batch writes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fleetloom.sinks.compaction import compact_appends
from fleetloom.sinks.keyed import KeyedTable
from fleetloom.sinks.tables import Table
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.sources.landing import stream_landed
from fleetloom.streaming.state import state_on_disk


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a file stream.

    By default the query processes all available files and then stops, which suits scheduled runs.
    With ``interval``, such as '1 minute', it keeps running and polls for new files at that interval.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()

_NO_BATCH_ID = -1


@dataclass(frozen=True)
class StreamJob:
    """A streaming job bound to a warehouse. Its checkpoints and tables must be kept together."""

    name: str
    warehouse: Warehouse
    pace: Pace

    def source(self, landing: str, table: str) -> DataFrame:
        """Read a landing table as a streaming DataFrame."""
        return stream_landed(
            self.warehouse.spark, landing, table, self.pace.files_per_batch
        )

    def to_files(
        self, rows: DataFrame, output_name: str, partition_columns: Sequence[str] = ()
    ) -> DataStreamWriter:
        """Return a writer that appends ``rows`` to a Parquet sink, whose log hides uncommitted files."""
        writer = (
            self._writer(rows, output_name)
            .format("parquet")
            .partitionBy(*partition_columns)
        )
        return writer.option("path", self._path(output_name))

    def read_files(self, output_name: str, template_df: DataFrame) -> DataFrame:
        """Read the output that ``to_files`` has committed, using the schema of ``template_df``."""
        return self.warehouse.spark.read.schema(template_df.schema).parquet(
            self._path(output_name)
        )

    def maintain(
        self,
        table: Table,
        rows: DataFrame,
        handler: Callable[[DataFrame, int], object],
        *extra_writers: DataStreamWriter,
    ) -> DataFrame:
        """Update ``table`` by passing each micro-batch and its ID to ``handler``; return its rows.

        The last batch may be replayed after a restart.
        """
        writer = self._writer(rows, "batches").outputMode("update")
        self.run(writer.foreachBatch(handler), *extra_writers)
        if not table.exists():
            handler(self.warehouse.spark.createDataFrame([], rows.schema), _NO_BATCH_ID)
        return table.read()

    def run(self, *writers: DataStreamWriter) -> None:
        """Run the writers concurrently until all queries finish or one fails."""
        interval = self.pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        active_queries = []
        try:
            with state_on_disk(self.warehouse.spark):
                for writer in writers:
                    active_queries.append(writer.trigger(**trigger).start())
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()

    def _writer(self, rows: DataFrame, output_name: str) -> DataStreamWriter:
        checkpoint = self.warehouse.root / "checkpoints" / self.name / output_name
        return rows.writeStream.option("checkpointLocation", checkpoint.path)

    def _path(self, output_name: str) -> str:
        return (self.warehouse.root / "streams" / self.name / output_name).path


def merge_idempotent(
    table: Table,
    rows: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge ``rows`` into ``table``, unless the batch was already committed before a restart."""
    if _should_write_batch(table, batch_id, rows):
        table.merge(rows, keys, combine, {"batch": batch_id})


def append_idempotent(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append ``rows`` to ``table``, unless the batch was already committed before a restart."""
    if _should_write_batch(table, batch_id, rows):
        table.append(rows, {"batch": batch_id})
        compact_appends(table)


def upsert_once(
    table: KeyedTable,
    rows: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    removed: str = "false",
) -> None:
    """Upsert ``rows`` into ``table``, unless the batch was already committed before a restart."""
    if _should_write_batch(table, batch_id, rows):
        table.upsert(rows, keys, {"batch": batch_id}, removed)


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether ``batch_id`` is the last batch committed to ``table``."""
    return table.progress().get("batch") == batch_id


def _should_write_batch(table: Table, batch_id: int, rows: DataFrame) -> bool:
    if not is_batch_committed(table, batch_id):
        return True
    # Spark commits streaming state only when a batch is evaluated, so evaluate skipped batches too.
    rows.write.format("noop").mode("append").save()
    return False
