"""Mine templates from free-text messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    lit,
    md5,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from fleetloom.functions.alerts import MISSING_PLACEHOLDER
from fleetloom.functions.text import REGEX_FLAGS
from fleetloom.operators.joins import skew_join
from fleetloom.reports.alert_contents import classify_alerts
from fleetloom.session import materialize

WORD_WILDCARD = "<*>"
NUMBER_WILDCARD = "<#>"

# A word is constant if its support exceeds this fraction of the highest support in its message.
CONSTANT_WORD_THRESHOLD = 0.5

_WORD_PATTERN = REGEX_FLAGS + r"\w+"
_NUMBER_PATTERN = REGEX_FLAGS + r"\b\d\w*+(?:[.:-]\d\w*+)*+"


def learn_diagnostics_templates(
    spark: SparkSession, landing: str, min_alerts: int = 3
) -> DataFrame:
    """Find recurring message templates among the alerts that no monitor rule classifies.

    Each row is a candidate for a new rule: a ``template`` such as 'Check <*> ended with code <#>'
    that matches at least ``min_alerts`` alerts, with occurrence counts and an example.
    """
    unclassified = classify_alerts(spark, landing).filter(
        col("monitor_source").isNull()
        & ~col("diagnostics").isin("", MISSING_PLACEHOLDER)
    )
    alerts = unclassified.select("device_uid", "site_uid", "raised_at", "diagnostics")
    return (
        with_template(alerts, "diagnostics")
        .groupBy("template")
        .agg(
            count("*").alias("alerts"),
            count_distinct("device_uid").alias("devices"),
            count_distinct("site_uid").alias("sites"),
            F.min("raised_at").alias("first_raised_at"),
            F.max("raised_at").alias("last_raised_at"),
            F.min("diagnostics").alias("example"),
        )
        .filter(col("alerts") >= min_alerts)
    )


def with_template(df: DataFrame, text_column: str) -> DataFrame:
    """Add a ``template`` column: the full message with numbers and variable words masked.

    Messages are grouped by shape, meaning the same punctuation and masked numbers between their
    words. A word whose support (frequency at its position) is much lower than that of the other
    words is treated as a parameter. This uses only counts and avoids pairwise message comparison.
    """
    normalized = trim(regexp_replace(text_column, REGEX_FLAGS + r"\s+", " "))
    masked = regexp_replace(normalized, _NUMBER_PATTERN, NUMBER_WILDCARD)
    df = materialize(df.withColumns({"_masked": masked, "_message": md5(masked)}))
    messages = df.groupBy("_message", "_masked").agg(count("*").alias("_copies"))

    exploded_words = posexplode(regexp_extract_all("_masked", lit(_WORD_PATTERN), 0))
    words = messages.withColumn(
        "shape", md5(regexp_replace("_masked", _WORD_PATTERN, "w"))
    ).select("_message", "_copies", "shape", exploded_words.alias("place", "word"))
    word_keys = ["shape", "place", "word"]
    support_counts = words.groupBy(*word_keys).agg(F.sum("_copies").alias("support"))
    # Each collected list holds the words of one distinct message, so message length bounds its size.
    scored_messages = (
        skew_join(words, support_counts, word_keys)
        .groupBy("_message")
        .agg(
            sort_array(collect_list(struct("place", "word", "support"))).alias("words"),
            (F.max("support") * CONSTANT_WORD_THRESHOLD).alias("enough"),
        )
    )
    template_words = transform(
        "words",
        lambda token: when(token["support"] > col("enough"), token["word"]).otherwise(
            WORD_WILDCARD
        ),
    )
    separators = split("_masked", _WORD_PATTERN)
    template_parts = zip_with(
        separators, template_words, lambda sep, word: concat_ws("", sep, word)
    )
    templates = messages.join(scored_messages, "_message", "left").select(
        "_message", array_join(template_parts, "").alias("template")
    )
    return skew_join(df.drop("_masked"), templates, ["_message"]).drop("_message")
