"""Extract the main text of web pages using a wrapper inferred from all pages of the same host.

Each task aligns its pages into one partial wrapper per host (see ``wrappers``). These are merged
within salted groups and then per host, so no task has to collect all of a host's pages. A second
pass applies the host's wrapper to each page (see ``article_slots``). Wrappers for the hosts with
the most pages are broadcast. Only those that do not fit in the broadcast are joined to the pages.
"""

from collections.abc import Iterable
from functools import lru_cache
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    length,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from fleetloom.llm.article_slots import extract_article_blocks
from fleetloom.llm.html_tokens import Page
from fleetloom.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    slice_batches,
    sanitize_text,
)
from fleetloom.llm.url_filter import parse_url_parts
from fleetloom.llm.wrappers import Term, generalize, prune_wrapper
from fleetloom.operators.joins import MAX_BROADCAST_BYTES, broadcast_if_small, skew_join
from fleetloom.session import materialize

_WRAPPER_SCHEMA = "host string, pages long, wrapper string"
_NUM_SALTS = 256
_MAX_HOSTS_IN_MEMORY = 256
_PAGES_PER_TRIM = 16
_ENTRY_OVERHEAD_BYTES = 150


def infer_wrappers(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return each ``host``, its count of ``pages`` with text, and its ``wrapper`` as JSON."""
    host = parse_url_parts(col(url_column))["host"]
    sources = pages.select(
        sanitize_text(host).alias("host"), sanitize_text(html_column).alias("html")
    )
    wrappers = map_batches(sources, _align_pages, _WRAPPER_SCHEMA)
    for salt in (spark_partition_id() % _NUM_SALTS, lit(0)):
        grouped = wrappers.withColumn("group", xxhash64("host", salt))
        wrappers = map_groups(
            grouped, "group", _align_wrappers, _WRAPPER_SCHEMA, ["wrapper"]
        )
    return wrappers


def extract_main_text(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks, separated by blank lines.

    Null HTML, or HTML without an article, gives an empty string. Malformed or very long HTML is
    parsed in full. Pages without a host share one wrapper, and a host's only page is extracted
    using its own markup. Duplicate pages each get the same text, and empty input gives an empty
    result. An existing ``text`` column is replaced, and all other columns are preserved.
    """
    shared_wrappers = materialize(
        infer_wrappers(pages, url_column, html_column).filter("pages > 1")
    )
    top_wrappers, overflow_wrappers = _split_broadcast_wrappers(shared_wrappers)
    broadcast_wrappers = pages.sparkSession.sparkContext.broadcast(top_wrappers)

    def extract(
        htmls: pa.Array, hosts: pa.Array, joined_wrappers: pa.Array
    ) -> pa.Array:
        wrappers = map(
            broadcast_wrappers.value.get, hosts.to_pylist(), joined_wrappers.to_pylist()
        )
        texts = [
            "\n\n".join(
                extract_article_blocks(
                    Page(html.as_py()), _deserialize_wrapper(wrapper)
                )
            )
            for html, wrapper in zip(htmls, wrappers)
        ]
        return pa.array(texts, pa.string())

    host_column, wrapper_column = (
        f"{name}_{uuid4().hex}" for name in ("host", "wrapper")
    )
    with_host = pages.withColumn(
        host_column, sanitize_text(parse_url_parts(col(url_column))["host"])
    )
    if overflow_wrappers is None:
        with_host = with_host.withColumn(wrapper_column, lit(None).cast("string"))
    else:
        with_host = skew_join(
            with_host,
            broadcast_if_small(overflow_wrappers.toDF(host_column, wrapper_column)),
            [host_column],
            "left",
        )
    extract_udf = arrow_udf(extract, "string").asNondeterministic()
    text = extract_udf(sanitize_text(html_column), host_column, wrapper_column)
    return with_host.withColumn("text", text).drop(host_column, wrapper_column)


def _split_broadcast_wrappers(
    wrappers: DataFrame,
) -> tuple[dict[str, str], DataFrame | None]:
    """Return the largest hosts' wrappers, up to the broadcast limit, and the overflow, if any."""
    page_count_bin = length(F.bin("pages"))
    entry_bytes = octet_length("host") + octet_length("wrapper") + _ENTRY_OVERHEAD_BYTES
    remaining_bytes = MAX_BROADCAST_BYTES
    cutoff_bin = 0
    for bin_id, bin_bytes in sorted(
        wrappers.groupBy(page_count_bin).agg(F.sum(entry_bytes)).collect()
    )[::-1]:
        if (remaining_bytes := remaining_bytes - bin_bytes) < 0:
            cutoff_bin = bin_id
            break
    top_wrappers = dict(
        wrappers.filter(page_count_bin > cutoff_bin).select("host", "wrapper").collect()
    )
    overflow_wrappers = wrappers.filter(page_count_bin <= cutoff_bin).select(
        "host", "wrapper"
    )
    return top_wrappers, overflow_wrappers if cutoff_bin else None


def _align_pages(batches: Batches) -> Batches:
    pages = (
        (host, Page(html).wrapper)
        for batch in slice_batches(batches, "html")
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist())
    )
    return _align_by_host(
        (host, _strip_blocks(wrapper)) for host, wrapper in pages if wrapper.children
    )


def _align_wrappers(batches: Batches) -> Batches:
    return _align_by_host(
        (host.as_py(), Term.loads(wrapper.as_py()))
        for batch in batches
        for host, wrapper in zip(batch["host"], batch["wrapper"])
    )


def _align_by_host(wrappers: Iterable[tuple[str, Term]]) -> Batches:
    """Merge wrappers by host, flushing all of them whenever too many hosts are buffered."""
    by_host: dict[str, Term] = {}
    for host, wrapper in wrappers:
        if (merged := by_host.setdefault(host, wrapper)) is not wrapper:
            generalize(merged, wrapper)
            if wrapper.count > 1 or merged.count % _PAGES_PER_TRIM == 0:
                prune_wrapper(merged)
        if len(by_host) > _MAX_HOSTS_IN_MEMORY:
            yield _wrappers_to_batch(by_host)
            by_host = {}
    if by_host:
        yield _wrappers_to_batch(by_host)


def _wrappers_to_batch(by_host: dict[str, Term]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "host": list(by_host),
            "pages": [wrapper.count for wrapper in by_host.values()],
            "wrapper": [wrapper.dumps() for wrapper in by_host.values()],
        }
    )


def _strip_blocks(wrapper: Term) -> Term:
    for term in wrapper.walk():
        term.blocks.clear()
    return wrapper


@lru_cache(maxsize=_MAX_HOSTS_IN_MEMORY)
def _deserialize_wrapper(wrapper: str | None) -> Term | None:
    return Term.loads(wrapper) if wrapper else None
