"""Near-duplicate detection for embeddings, using binary codes to select pairs for exact comparison.

Identical vectors with the same label collapse into one *node*. Nodes are bucketed with
random-hyperplane LSH, using more hyperplanes for labels with more nodes and as many hash tables as
the target recall requires. Oversized buckets are split into *tiles*, each pairing two blocks of
bounded size. Only the binary codes are shuffled to the tiles. Each tile uses them to estimate cosine
similarities, and fetches full vectors only for nodes whose confidence bound reaches the threshold.

Each pair is evaluated only in the first bucket it shares. A tile emits a link count and one
connected node per node, so pairs are never materialized. The dense centre of a large cluster of near
duplicates is a *core*, whose link counts are derived from its size without pairwise comparisons.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from fleetloom.llm.binary_codes import CODE_COLUMNS, CODE_SCHEMA, Codes, encode
from fleetloom.llm.tasks import Batches, collect_batches, map_batches, map_groups
from fleetloom.llm.vector_buckets import SimilaritySearch
from fleetloom.llm.vectors import (
    to_list_array,
    matrices_by_length,
    to_matrix,
    normalize_rows,
)
from fleetloom.operators.costly import with_columns_once
from fleetloom.operators.graphs import connected_components
from fleetloom.operators.joins import broadcast_if_small, skew_join
from fleetloom.session import materialize, materialize_with_totals

_LINK_SCHEMA = "node long, peer long, links long"
_NO_CORE = -1
_MIN_SAMPLED_MEMBERS = 4
_ROWS_PER_BLOCK = 256


def cluster_near_duplicate_vectors(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    threshold: float = 0.93,
    recall: float = 0.9999,
    block_rows: int = 4096,
    sample_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Cluster vectors of the same label and length whose cosine similarity reaches ``threshold``.

    Returns one row per input row with vec_id, n_links (number of linked rows), component_id (the
    smallest id in its connected component) and kept (whether that id is its own). Every link meets
    the threshold in double precision. Pairs exactly at the threshold are found with probability
    ``recall``, and more similar pairs almost always.

    The target bucket size is half of ``block_rows`` nodes. Cores are detected from a sample of about
    ``sample_size`` nodes and are only an optimization. Clusters too loose to form a core, or too rare
    to appear in the sample, take time quadratic in their size, distributed across many tasks.

    A row has no links and is kept if its id or label is null, or if its vector is null, empty, all
    zeros or contains a null or non-finite value. Vectors may have any length. Duplicate rows link to
    each other and get the same result. Other columns are ignored, and empty input returns no rows.
    """
    search = SimilaritySearch(threshold, recall, seed)
    keyed = _add_vector_keys(df, id_column, vector_column, label_column)
    nodes, totals = materialize_with_totals(
        keyed.filter("digest IS NOT NULL")
        .groupBy("digest", "family")
        .agg(
            first("vector").alias("vector"),
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id()),
        count="count(*)",
    )
    centres = _find_core_centres(
        nodes, search, totals["count"], sample_size, block_rows // 8
    )
    coded = materialize(_encode_nodes(nodes, search, centres, block_rows / 2))

    tiled = _seats(coded, block_rows)
    sort_keys = ["side", "node"]
    candidates = map_groups(
        tiled, "tile", partial(_filter_candidates, search), tiled.schema, sort_keys
    )
    candidates = skew_join(
        candidates, nodes.select("node", "copies", "vector"), ["node"]
    )
    verified = map_groups(
        candidates, "tile", partial(_verify_candidates, search), _LINK_SCHEMA, sort_keys
    )
    links = (
        verified.unionByName(_build_core_links(coded, nodes)) if centres else verified
    )
    return _assign_components(keyed, nodes, materialize(links))


def drop_near_duplicate_vectors(
    df: DataFrame, id_column: str = "vec_id", **options
) -> DataFrame:
    """Return the rows ``cluster_near_duplicate_vectors`` keeps for ``options``, with all columns.

    Rows that share an id, including duplicates, are all retained if any of them is kept. Rows with
    a null id, a null label or an invalid vector are also retained. Empty input returns no rows.
    """
    clusters = cluster_near_duplicate_vectors(df, id_column, **options)
    kept_by_id = clusters.groupBy("vec_id").agg(bool_or("kept").alias("kept"))
    dropped_ids = broadcast_if_small(kept_by_id.filter("NOT kept").select("vec_id"))
    return df.join(dropped_ids, df[id_column] == dropped_ids["vec_id"], "left_anti")


def _add_vector_keys(
    df: DataFrame, id_column: str, vector_column: str, label: str | None
) -> DataFrame:
    """Add the blocking key ``family`` and, for valid vectors, a 128-bit ``digest``."""
    selected = df.select(
        col(id_column).alias("vec_id"),
        col(vector_column).alias("vector"),
        (col(label) if label else lit(0)).alias("label"),
    )
    digest = """IF(
        vec_id IS NOT NULL AND label IS NOT NULL
        AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf')),
        struct(xxhash64(1, label, vector) AS high, xxhash64(2, label, vector) AS low), NULL)"""
    family = xxhash64("label", array_size("vector"))
    return with_columns_once(selected, digest=expr(digest), family=family)


def _find_core_centres(
    nodes: DataFrame,
    search: SimilaritySearch,
    count: int,
    sample_size: int,
    min_nodes: int,
) -> dict[int, np.ndarray]:
    """Return the centres of cores estimated to have at least ``min_nodes`` nodes, keyed by family."""
    if not count or count < min_nodes:
        return {}
    sampled_nodes = nodes.filter(pmod("digest.low", lit(count)) < sample_size)
    sample = sampled_nodes.select("family", "vector").limit(2 * sample_size).toArrow()
    min_members = max(_MIN_SAMPLED_MEMBERS, ceil(min_nodes * len(sample) / count))
    families = sample["family"].to_numpy()
    centres = {}
    for family, n_members in zip(*np.unique(families, return_counts=True)):
        if n_members >= min_members:
            vectors = to_matrix(
                sample["vector"].filter(families == family).combine_chunks()
            )
            centres[family] = search.core_centres(normalize_rows(vectors), min_members)
    return {family: matrix for family, matrix in centres.items() if len(matrix)}


def _encode_nodes(
    nodes: DataFrame,
    search: SimilaritySearch,
    centres: Mapping[int, np.ndarray],
    bucket_rows: float,
) -> DataFrame:
    """Compute each node's binary code, its ``core`` within its family and its LSH ``buckets``."""

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for n_planes in batch["cuts"].unique():
                group = batch.filter(batch["cuts"].to_numpy() == n_planes.as_py())
                for indices, matrix in matrices_by_length(group["vector"]):
                    normalized = normalize_rows(matrix)
                    families = group["family"].take(indices).to_numpy()
                    yield pa.record_batch(
                        {
                            "node": group["node"].take(indices),
                            "family": families,
                            "core": _assign_cores(
                                normalized, families, search, centres
                            ),
                            "buckets": to_list_array(
                                search.buckets(normalized, n_planes.as_py())
                            ),
                            **encode(normalized, search.seed),
                        }
                    )

    n_planes = F.ceil(log2(F.count("*") / bucket_rows)).alias("cuts")
    large_families = broadcast_if_small(
        nodes.groupBy("family").agg(n_planes).filter("cuts > 0")
    )
    joined = skew_join(
        nodes.select("node", "family", "vector"), large_families, ["family"], "left"
    )
    schema = f"node long, family long, core int, buckets array<int>, {CODE_SCHEMA}"
    return map_batches(joined.fillna({"cuts": 0}), encode_batches, schema)


def _assign_cores(
    normalized: np.ndarray,
    families: np.ndarray,
    search: SimilaritySearch,
    centres: Mapping[int, np.ndarray],
) -> np.ndarray:
    cores = np.full(len(normalized), _NO_CORE, np.int32)
    for family in centres.keys() & set(families):
        in_core = search.within_cores(normalized[families == family], centres[family])
        cores[families == family] = np.where(
            in_core.any(axis=1), in_core.argmax(axis=1), _NO_CORE
        )
    return cores


def _build_core_links(coded: DataFrame, nodes: DataFrame) -> DataFrame:
    members = coded.filter(coded.core != _NO_CORE).select("node", "family", "core")
    members = members.join(nodes.select("node", "copies"), "node")
    cores = members.groupBy("family", "core").agg(
        F.min("node").alias("peer"), F.sum("copies").alias("total")
    )
    return skew_join(members, cores, ["family", "core"]).selectExpr(
        "node", "peer", "total - copies AS links"
    )


def _seats(coded: DataFrame, block_rows: int) -> DataFrame:
    """Assign each node to one tile for each block in its bucket that it must be compared with.

    In an oversized bucket, the largest core forms the ``inner`` blocks, which are compared only
    with the ``outer`` blocks.
    """
    bucketed = coded.select(
        "*", posexplode("buckets").alias("dealing", "sides")
    ).withColumn("bucket", xxhash64("family", "dealing", "sides"))
    oversized_buckets = (
        bucketed.groupBy("bucket", "core")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("members"),
            expr(f"max(IF(core != {_NO_CORE}, struct(count, core), NULL)) AS largest"),
        )
        .filter(col("members") > block_rows)
        .selectExpr(
            "bucket",
            "largest.core AS inner_core",
            f"ceil(zeroifnull(largest.count) / {block_rows}) AS inner",
            f"ceil((members - zeroifnull(largest.count)) / {block_rows}) AS outer",
        )
    )
    n_inner = col("inner")
    n_outer = col("outer")
    node_hash = xxhash64("node")
    is_inner = col("core") == col("inner_core")
    other_block = col("other")
    block = when(is_inner, n_outer + pmod(node_hash, n_inner)).otherwise(
        pmod(node_hash, n_outer)
    )
    last_block = when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    return (
        skew_join(bucketed, broadcast_if_small(oversized_buckets), ["bucket"], "left")
        .fillna({"inner": 0, "outer": 1})
        .filter(n_outer > 0)
        .withColumn("other", explode(sequence(lit(0), last_block)))
        .select(
            "node",
            "core",
            *CODE_COLUMNS,
            xxhash64(
                "bucket", least(block, other_block), greatest(block, other_block)
            ).alias("tile"),
            signum(block - other_block).cast("int").alias("side"),
            F.slice("buckets", 1, col("dealing")).alias("earlier"),
        )
    )


def _iter_candidate_pairs(
    search: SimilaritySearch, tile: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the pairs that pass the binary code filter, as row indices, column indices and a mask.

    Skips pairs within the same core and pairs that shared a bucket in an earlier hash table.
    """
    codes = Codes.of(tile)
    cores = tile["core"].to_numpy()
    earlier_buckets = to_matrix(tile["earlier"])
    right_start, left_end = np.searchsorted(tile["side"].to_numpy(), [0, 1])
    for row_start in range(
        0, left_end if right_start < len(tile) else 0, _ROWS_PER_BLOCK
    ):
        row_slice = slice(row_start, min(row_start + _ROWS_PER_BLOCK, left_end))
        column_start = max(row_start, right_start)
        mask = codes[row_slice].may_reach(
            codes[column_start:], search.threshold, search.code_risk
        )
        if column_start == row_start:
            mask[:, : len(mask)] &= ~np.tri(len(mask), dtype=bool)
        rows = np.flatnonzero(mask.any(axis=1))
        columns = np.flatnonzero(mask.any(axis=0))
        mask = mask[np.ix_(rows, columns)]
        rows = rows + row_start
        columns = columns + column_start
        mask &= (cores[rows, None] != cores[columns]) | (cores[columns] == _NO_CORE)
        for buckets in earlier_buckets.T:
            mask &= buckets[rows, None] != buckets[columns]
        if mask.any():
            yield rows, columns, mask


def _filter_candidates(search: SimilaritySearch, batches: Batches) -> Batches:
    """Filter a tile to the nodes with at least one candidate pair that needs exact comparison."""
    tile = collect_batches(batches)
    is_candidate = np.zeros(len(tile), bool)
    for rows, columns, mask in _iter_candidate_pairs(search, tile):
        is_candidate[rows[mask.any(axis=1)]] = is_candidate[
            columns[mask.any(axis=0)]
        ] = True
    yield tile.filter(is_candidate)


def _verify_candidates(search: SimilaritySearch, batches: Batches) -> Batches:
    """Yield each linked node's count of linked rows in this tile, with its component root as ``peer``."""
    tile = collect_batches(batches)
    normalized = normalize_rows(to_matrix(tile["vector"]))
    copies = tile["copies"].to_numpy()
    links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for rows, columns, mask in _iter_candidate_pairs(search, tile):
        is_linked = mask & (
            normalized[rows] @ normalized[columns].T >= search.threshold
        )
        links[rows] += is_linked @ copies[columns]
        links[columns] += copies[rows] @ is_linked
        row, column = np.nonzero(is_linked)
        roots = _union_roots(roots, rows[row], columns[column])
    nodes = tile["node"].to_numpy()
    yield pa.record_batch({"node": nodes, "peer": nodes[roots], "links": links}).filter(
        links > 0
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given pairs with union-find and return each row's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _assign_components(
    keyed: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    members = materialize(
        nodes.join(degrees, "node", "left")
        .filter("copies > 1 OR links > 0")
        .join(connected_components(links.select("node", "peer")), "node", "left")
        .selectExpr(
            "digest",
            "first_id",
            "zeroifnull(links) + copies - 1 AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    representatives = members.groupBy("component").agg(F.min("first_id").alias("head"))
    # Salt null digests with a value that matches no node, so those rows don't skew a single task.
    salted_digest = struct(
        lit(None).cast("long").alias("high"), xxhash64("vec_id").alias("low")
    )
    row_keys = keyed.select("vec_id", coalesce("digest", salted_digest).alias("digest"))
    assignments = skew_join(members, representatives, ["component"])
    return skew_join(row_keys, assignments, ["digest"], "left").selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(head, vec_id) AS component_id",
        "coalesce(head, vec_id) <=> vec_id AS kept",
    )
