"""Spark session configuration, checkpointing, and concurrent execution of Spark actions."""

import tempfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

STATIC_BROADCAST_CONF = "spark.sql.autoBroadcastJoinThreshold"
ADAPTIVE_BROADCAST_CONF = "spark.sql.adaptive.autoBroadcastJoinThreshold"

# Safe defaults for this workload, applied by ``build_session`` unless overridden.
SAFE_DEFAULTS = {
    # Size estimates for compressed JSON can be 100x too low. Keep the static broadcast threshold
    # small and let AQE decide on larger broadcasts from runtime statistics.
    STATIC_BROADCAST_CONF: "256KB",
    ADAPTIVE_BROADCAST_CONF: "32MB",
    # For the same reason, coalescing shuffled JSON into 1 MB partitions loses too much parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128KB",
    # A landed page is up to 400 KB, so the default 4,096-row batch can exhaust executor memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # The JVM does not JIT-compile longer methods, so wide staging projections would run interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column costs more than planning the wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_MAX_THREADS = 12


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for fleetloom jobs. Any other session with AQE enabled also works."""
    builder = SparkSession.builder.appName("fleetloom")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_safeguards(spark)
    return spark


def apply_safeguards(spark: SparkSession) -> None:
    """Apply the ``SAFE_DEFAULTS`` that are not already set on the session."""
    unset_keys = {key for key in SAFE_DEFAULTS if spark.conf.get(key, None) is None}
    if STATIC_BROADCAST_CONF not in unset_keys:
        # The adaptive threshold falls back to the static one, so an explicit value covers both.
        unset_keys.discard(ADAPTIVE_BROADCAST_CONF)
    for key in unset_keys:
        spark.conf.set(key, SAFE_DEFAULTS[key])


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fleetloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_totals(frame: DataFrame, **totals: str) -> tuple[DataFrame, dict]:
    """Checkpoint ``frame`` and return it with the SQL aggregates observed in the same pass."""
    observation = Observation()
    metrics = [expr(sql).alias(name) for name, sql in totals.items()]
    return materialize(frame.observe(observation, *metrics)), observation.get


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, wait for all, and raise the first failure if any."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        # Wrap each action separately: a wrapper holds a copy of the local properties Spark mutates.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
