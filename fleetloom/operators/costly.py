"""Helpers for expressions that cost far more than Spark assumes, such as document parsing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, struct


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that must be evaluated only once per row.

    Predicate pushdown inlines the expression of every column a filter uses, so filtering on parsed
    fields repeats the parse for each reference. Spark cannot inline the output of a generator.
    """
    row = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline_outer(array(row)))


def repartition_for_parsing(documents: DataFrame) -> DataFrame:
    """Repartition large documents when there are too few input files to parse on all cores.

    They compress so well that Spark would assign minutes of work to one task. With enough files, as
    is typical at scale, nothing is shuffled.
    """
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    # Count the files in the JVM, since fetching their names takes one Py4J call per file.
    if documents.isStreaming or len(documents._jdf.inputFiles()) >= num_cores:
        return documents
    return documents.repartition(num_cores)
