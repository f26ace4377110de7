"""Approximate nearest neighbour search by Euclidean distance, over learned partitions.

Two levels of routers, fitted on bounded samples, assign each vector to its most probable partition.
Partition size grows with the cube root of the row count. A query probes every partition whose score
reaches a threshold, and the vectors there are reranked by exact distance. The threshold is
calibrated against brute-force search, as the highest value that reaches the target recall.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from fleetloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    positions_in_list,
    run_lengths,
    run_starts,
)
from fleetloom.llm.router import HierarchicalRouter, Router
from fleetloom.llm.tasks import (
    Batches,
    collect_batches,
    map_batches,
    map_groups,
    get_shuffle_partitions,
)
from fleetloom.operators.dedupe import top_n_per_key
from fleetloom.session import materialize, materialize_with_totals

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, partition int"
_RESULT_SCHEMA = (
    "query_id long, rank int, vec_id long, score double, probes int, recall double"
)
_MIN_SAMPLE_PER_PARTITION = 32
_ROWS_PER_CUBE_ROOT = 4
_QUERIES_PER_CHUNK = 64
_PAIRS_PER_CHUNK = 4096
# Rounding error bound for a matrix product, relative to the squared norms of its vectors.
_ROUNDING_TOLERANCE = 1e-12


class Calibration(NamedTuple):
    """A score threshold (``floor``), its ``recall``, and mean probes and rows scanned per query."""

    floor: float
    recall: float
    probes: float
    rows_scanned: float


@dataclass(frozen=True)
class VectorIndex:
    """Indexed ``rows`` with their partition ids, and the partition ``sizes``.

    Searches run in *cells* of about ``cell_rows`` rows. Small partitions share a cell, so a query
    is shuffled once for all of them, and a large partition is split across several cells.
    """

    router: HierarchicalRouter
    rows: DataFrame
    sizes: np.ndarray
    cell_rows: int

    @classmethod
    def build(
        cls, vectors: DataFrame, count: int, k: int, sample_size: int, cell_rows: int
    ) -> "VectorIndex":
        """Index ``count`` valid vectors (vec_id, vector) for searches of up to ``k`` neighbours."""
        sample = _to_matrix(
            _sample_by_hash(vectors, sample_size).toArrow()["vector"].combine_chunks()
        )
        top_router = Router.fit(sample, _compute_split_depth(count**0.5, len(sample)))
        router = HierarchicalRouter(top_router, [None] * top_router.partitions)
        indexed, sizes = _materialize_partitions(
            _assign_partitions(vectors, router), router
        )
        target_rows = _ROWS_PER_CUBE_ROOT * count ** (1 / 3)
        split_depths = [
            _compute_split_depth(size / target_rows, min(size, sample_size))
            for size in sizes
        ]
        if any(split_depths):
            router = HierarchicalRouter(
                top_router,
                _fit_inner_routers(indexed, sizes, split_depths, sample_size),
            )
            indexed, sizes = _materialize_partitions(
                _assign_partitions(indexed.select(vectors.columns), router), router
            )
        if oversized_partitions := np.flatnonzero(sizes > cell_rows).tolist():
            indexed, sizes = _materialize_partitions(
                _drop_excess_duplicates(indexed, oversized_partitions, k), router
            )
        return cls(router, indexed, sizes, cell_rows)

    def search(self, queries: DataFrame, k: int, floor: float) -> DataFrame:
        """Return each query's ``k`` nearest rows from partitions scoring at least ``floor``."""
        capacity = min(
            self.cell_rows, ceil(self.sizes.sum() / get_shuffle_partitions(queries))
        )
        first_cells = lengths_to_offsets(self.sizes)[:-1] // capacity
        spans = -(-self.sizes // capacity)
        partition = col("partition")
        cell = _array_literal(first_cells)[partition] + pmod(
            xxhash64("row"), _array_literal(spans)[partition]
        )
        indexed = self.rows.select("vec_id", "vector", cell.alias("cell"), "partition")
        route = partial(
            _route_queries, self.router, self.sizes, first_cells, spans, k, floor
        )
        routed_schema = f"{queries.schema.toDDL()}, cell long, wanted array<long>"
        combined = indexed.unionByName(
            map_batches(queries, route, routed_schema), allowMissingColumns=True
        )
        tagged = combined.withColumn("is_query", partition.isNull())
        candidates = map_groups(
            tagged,
            "cell",
            partial(_search_cell, k),
            _CANDIDATE_SCHEMA,
            ["is_query", "vec_id"],
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates.withColumn("rank", rank).filter(col("rank") <= k)

    def calibrate(
        self, queries: DataFrame, size: int, k: int, recall: float
    ) -> Calibration:
        """Find the highest score threshold that reaches ``recall`` on ``size`` sampled queries.

        Metrics are measured on held-out queries, or on all queries if none are held out.
        """
        sample = materialize(_sample_by_hash(queries, 2 * size))
        query_table = sample.toArrow()
        ground_truth = self.search(sample, k, -np.inf).toArrow()
        if not len(ground_truth):
            return Calibration(0.0, 1.0, 1.0, 0.0)
        scores = self.router.scores(_to_matrix(query_table["vector"].combine_chunks()))
        query_idx = pc.index_in(
            ground_truth["query_id"], query_table["vec_id"]
        ).to_numpy()
        truth_scores = scores[query_idx, ground_truth["partition"].to_numpy()]
        floor = float(
            -np.quantile(-truth_scores[query_idx < size], recall, method="inverted_cdf")
        )
        eval_start = size if query_idx.max() >= size else 0
        is_probed = scores[eval_start:] >= floor
        costs = (
            float(is_probed.mean(axis=0) @ cost)
            for cost in (self.sizes > 0, self.sizes)
        )
        return Calibration(
            floor,
            float(np.mean(truth_scores[query_idx >= eval_start] >= floor)),
            *costs,
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = 0.95,
    sample_size: int = 12_000,
    calibration_queries: int = 256,
    cell_rows: int = 16_000,
) -> DataFrame:
    """Find the ``k`` nearest ``vectors`` for each query, excluding those with the query's own id.

    Returns query_id, rank (from 1), vec_id and score, the exact distance; ties go to the smaller
    id. The search is tuned on a sample of ``calibration_queries`` queries; ``recall`` and the mean
    number of ``probes`` are measured on a held-out sample of the same size. Each router is fitted
    on at most ``sample_size`` vectors, but all vectors are indexed.

    Vectors may have any dimension, and each dimension is searched separately. A row is skipped if
    its id is null, or its vector is null, zero or contains a null or non-finite value. Queries are
    deduplicated by id, keeping the lexicographically smallest vector, while every row of
    ``vectors`` is a separate candidate. Other columns are ignored, and the result is empty if
    either input is empty.
    """
    vectors, queries = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    queries, totals = materialize_with_totals(
        queries.groupBy("vec_id").agg(F.min("vector").alias("vector")),
        lengths="collect_set(size(vector))",
    )
    length = F.size("vector").alias("length")

    def search(dimension: int, count: int) -> DataFrame:
        dim_vectors, dim_queries = (
            df.filter(length == dimension) for df in (vectors, queries)
        )
        index = VectorIndex.build(dim_vectors, count, k, sample_size, cell_rows)
        floor, measured_recall, probes, _ = index.calibrate(
            dim_queries, calibration_queries, k, recall
        )
        neighbours = index.search(dim_queries, k, floor).select(
            "query_id", "rank", "vec_id", "score"
        )
        return neighbours.withColumns(
            {"probes": lit(ceil(probes)), "recall": lit(measured_recall)}
        )

    counts = (
        vectors.filter(length.isin(totals["lengths"])).groupBy(length).count().collect()
    )
    if not counts:
        return vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    return reduce(DataFrame.union, [search(*row) for row in counts])


def _compute_split_depth(target_partitions: float, num_samples: int) -> int:
    return int(
        log2(max(min(target_partitions, num_samples / _MIN_SAMPLE_PER_PARTITION), 1))
    )


def _assign_partitions(vectors: DataFrame, router: HierarchicalRouter) -> DataFrame:
    def add_partition_column(batches: Batches) -> Batches:
        for batch in batches:
            partitions = router.file(_to_matrix(batch["vector"]))
            yield batch.append_column("partition", pa.array(partitions, pa.int32()))

    assigned = map_batches(
        vectors, add_partition_column, f"{vectors.schema.toDDL()}, partition int"
    )
    return assigned.withColumn("row", monotonically_increasing_id())


def _materialize_partitions(
    df: DataFrame, router: HierarchicalRouter
) -> tuple[DataFrame, np.ndarray]:
    """Materialize the assigned rows and return them with the row count of each partition."""
    df = materialize(df)
    counts = dict(df.groupBy("partition").count().collect())
    return df, np.array(
        [counts.get(partition_id, 0) for partition_id in range(router.firsts[-1])]
    )


def _fit_inner_routers(
    df: DataFrame, sizes: np.ndarray, split_depths: list[int], sample_size: int
) -> list[Router | None]:
    """Fit a router for each partition that needs splitting, in a task using that one's sample."""

    def fit(batches: Batches) -> Batches:
        sample = collect_batches(batches)[:sample_size]
        partition_id = sample["partition"][0].as_py()
        router = Router.fit(_to_matrix(sample["vector"]), split_depths[partition_id])
        yield pa.record_batch(
            {"partition": [partition_id], "router": [pickle.dumps(router)]}
        )

    partition = col("partition")
    sampled = df.withColumn(
        "lot", pmod(xxhash64("row"), _array_literal(sizes)[partition])
    )
    sampled = sampled.filter(
        (_array_literal(split_depths)[partition] > 0) & (sampled.lot < sample_size)
    )
    fitted = map_groups(
        sampled, "partition", fit, "partition long, router binary", ["lot"]
    )
    routers = {
        partition_id: pickle.loads(router) for partition_id, router in fitted.collect()
    }
    return [routers.get(partition_id) for partition_id in range(len(sizes))]


def _drop_excess_duplicates(
    df: DataFrame, oversized_partitions: list[int], k: int
) -> DataFrame:
    """Drop duplicate vectors in ``oversized_partitions`` that no top-``k`` search can return."""
    is_oversized = col("partition").isin(oversized_partitions)
    capped = top_n_per_key(
        df.filter(is_oversized), ["vector", "vec_id"], ["row"], k, "copy"
    )
    capped = top_n_per_key(capped, ["vector"], ["vec_id"], 2 * k, "copy").drop("copy")
    return df.filter(~is_oversized).union(capped)


def _array_literal(values: np.ndarray | list[int]) -> Column:
    return from_json(lit(str(np.asarray(values).tolist())), "array<long>")


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return df.select(
        col(id_column).cast("long").alias("vec_id"), col(vector_column).alias("vector")
    ).filter(
        """vec_id IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> abs(x) < double('inf'))"""
    )


def _sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    return df.orderBy(xxhash64("vec_id", "vector")).limit(size)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _route_queries(
    router: HierarchicalRouter,
    sizes: np.ndarray,
    first_cells: np.ndarray,
    spans: np.ndarray,
    k: int,
    floor: float,
    batches: Batches,
) -> Batches:
    """Route each query to its probed partitions' cells, adding probes to cover over ``k`` rows."""
    for batch in batches:
        for offset in range(0, len(batch), _QUERIES_PER_CHUNK):
            queries = batch.slice(offset, _QUERIES_PER_CHUNK)
            scores = router.scores(_to_matrix(queries["vector"]))
            is_probed = scores >= floor
            for underfilled_idx in np.flatnonzero(is_probed @ sizes <= k):
                ranking = np.argsort(-scores[underfilled_idx], stable=True)
                is_probed[
                    underfilled_idx,
                    ranking[lengths_to_offsets(sizes[ranking])[:-1] <= k],
                ] = True
            query_idx, partition = np.nonzero(is_probed)
            cell_counts = spans[partition]
            query_idx = np.repeat(query_idx, cell_counts)
            partition = np.repeat(partition, cell_counts)
            cell = first_cells[partition] + positions_in_list(cell_counts)
            starts = run_starts(query_idx, cell)
            probe_lists = pa.ListArray.from_arrays(
                np.append(starts, len(query_idx)), partition
            )
            routed = queries.take(query_idx[starts]).append_column("cell", cell[starts])
            yield routed.append_column("wanted", probe_lists)


def _search_cell(k: int, batches: Batches) -> Batches:
    """Buffer a cell's indexed rows, which arrive first, then stream the queries against them."""
    index_batches, partitions = [], {}
    for batch in batches:
        num_indexed = len(batch) - batch["partition"].null_count
        if num_indexed:
            index_batches.append(batch.slice(0, num_indexed))
        if num_indexed == len(batch) or not index_batches:
            continue
        if not partitions:
            rows = collect_batches(index_batches)
            groups = _group_indices_by_value(rows["partition"].to_numpy())
            partitions = {
                partition_id: _Partition(rows.take(indices), k)
                for partition_id, indices in groups
            }
        yield from _search_partitions(partitions, batch.slice(num_indexed), k)


def _search_partitions(
    partitions: dict[int, "_Partition"], queries: pa.RecordBatch, k: int
) -> Batches:
    """Yield each query's ``k`` nearest rows across the ``partitions`` that it probes."""
    query_idx = parent_indices(queries["wanted"].value_lengths().to_numpy())
    candidates = []
    query_vectors = queries.select(["vec_id", "vector"])
    for partition_id, indices in _group_indices_by_value(
        queries["wanted"].flatten().to_numpy()
    ):
        for offset in (
            range(0, len(indices), _QUERIES_PER_CHUNK)
            if partition_id in partitions
            else ()
        ):
            query_chunk = query_vectors.take(
                query_idx[indices[offset : offset + _QUERIES_PER_CHUNK]]
            )
            candidates.append(partitions[partition_id].nearest(query_chunk))
        if len(candidates) * _QUERIES_PER_CHUNK > max(
            4 * len(queries), _PAIRS_PER_CHUNK
        ):
            candidates = [_top_k_per_query(collect_batches(candidates), k)]
    if candidates:
        yield _top_k_per_query(collect_batches(candidates), k)


def _top_k_per_query(candidates: pa.RecordBatch, k: int) -> pa.RecordBatch:
    ranked = candidates.sort_by(
        [(name, "ascending") for name in ("query_id", "score", "vec_id")]
    )
    return ranked.filter(
        positions_in_list(run_lengths(ranked["query_id"].to_numpy())) < k
    )


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(values, stable=True)
    starts = run_starts(values[order])
    return zip(values[order[starts]].tolist(), np.split(order, starts[1:]))


class _Partition:
    """A partition's ``rows`` that can appear in a top-``k`` result. Input must be sorted by id."""

    def __init__(self, rows: pa.RecordBatch, k: int):
        ids = rows["vec_id"].to_numpy()
        vectors = _to_matrix(rows["vector"])
        _, group_ids = np.unique(
            vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
        )
        # Duplicate vectors tie, so keep the first k, plus k more in case those have the query's id.
        keep_idx = np.argsort(group_ids, stable=True)
        keep_idx = keep_idx[
            positions_in_list(run_lengths(group_ids[keep_idx], ids[keep_idx])) < k
        ]
        keep_idx = np.sort(
            keep_idx[positions_in_list(run_lengths(group_ids[keep_idx])) < 2 * k]
        )
        self._k = min(k, len(keep_idx))
        self._partition = rows["partition"][0].as_py()
        self._ids = ids[keep_idx]
        self._vectors = vectors[keep_idx]
        self._squares = (self._vectors**2).sum(axis=1)

    def nearest(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        """Return each query's nearest rows by exact distance, breaking ties by smaller id."""
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = _to_matrix(queries["vector"])
        query_idx, row_idx = self._shortlist(query_ids, query_vectors)
        scores = np.empty(len(row_idx))
        for offset in range(0, len(row_idx), _PAIRS_PER_CHUNK):
            pairs = slice(offset, offset + _PAIRS_PER_CHUNK)
            differences = (
                self._vectors[row_idx[pairs]] - query_vectors[query_idx[pairs]]
            )
            scores[pairs] = np.sqrt((differences**2).sum(axis=1))
        top_k = np.lexsort((scores, query_idx))[
            positions_in_list(run_lengths(query_idx)) < self._k
        ]
        partition = np.full(len(top_k), self._partition, np.int32)
        return pa.record_batch(
            [
                query_ids[query_idx[top_k]],
                self._ids[row_idx[top_k]],
                scores[top_k],
                partition,
            ],
            ["query_id", "vec_id", "score", "partition"],
        )

    def _shortlist(
        self, query_ids: np.ndarray, query_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune pairs with one matrix product and return the rest as sorted (query, row) indices."""
        products = -2 * query_vectors @ self._vectors.T
        is_self_match = query_ids[:, None] == self._ids
        upper_bounds = products + (1 + _ROUNDING_TOLERANCE) * self._squares
        upper_bounds[is_self_match] = np.inf
        upper_bounds.partition(self._k - 1, axis=1)
        cutoff = upper_bounds[:, self._k - 1] + 2 * _ROUNDING_TOLERANCE * (
            query_vectors**2
        ).sum(axis=1)
        lower_bounds = np.add(
            products, (1 - _ROUNDING_TOLERANCE) * self._squares, out=products
        )
        is_pruned = is_self_match | (lower_bounds > cutoff[:, None])
        return np.divmod(np.flatnonzero(~is_pruned), len(self._ids))
