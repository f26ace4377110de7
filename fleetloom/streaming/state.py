"""Per-key streaming state, stored in RocksDB so that a micro-batch looks up only its own keys."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession

from fleetloom.operators.dedupe import latest_with_aggregates

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = Lock()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless configured otherwise."""
    with _query_start_lock:
        unset_keys = [
            key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def track_latest_by_key(
    df: DataFrame, key: str, order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """For each ``key`` in a micro-batch, emit its latest record across all batches by ``order_by``.

    ``aggregates`` are additional aggregations over all records seen so far for the key.
    """
    return latest_with_aggregates(df, [key], order_by, **aggregates)
