"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wé zö".split()

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = """
    block claim count digest host item kept lane length node offset partition path rank row rule
    score sentences size spans text_key token_ids toxic vector verdict wrapper
""".split()


def prose(rng: Random, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def table(spark: SparkSession, rows, schema: str, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``rows`` with ``num_partitions`` partitions."""
    return spark.createDataFrame(list(rows), schema).repartition(num_partitions)


def make_documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return table(spark, rows, "doc_id long, text string", num_partitions)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``COLLIDING_COLUMN_NAMES`` missing from ``df``, with the value 'mine'."""
    return df.withColumns(
        {name: lit("mine") for name in COLLIDING_COLUMN_NAMES if name not in df.columns}
    )
