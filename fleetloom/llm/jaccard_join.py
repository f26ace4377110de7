"""Near-duplicate detection with a chosen-path similarity join (Christiani, Pagh, Sivertsen, 2018).

Documents with identical word shingle sets are collapsed into one *node*. Each run starts with all
nodes in one bucket and recursively splits it on a few sampled MinHash values, grouping nodes that
share a value. Splitting stops when a bucket is small, or too homogeneous to benefit. Each such
*leaf* is divided into *tiles* of bounded size and searched by brute force. The runs needed to reach
the target recall execute in parallel.

MinHash sketches filter out most pairs in a tile, and only the remaining candidates have their text
reread for an exact comparison. Each pair is evaluated in only one of the leaves it shares. A tile
emits a link count and one connected peer per node, so pairs are never materialized. The dense
centre of a large near-duplicate cluster is a *core*: a clique whose link counts follow from its
size, without pairwise comparisons.
"""

from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    signum,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from fleetloom.llm.documents import filter_by_marks, text_key
from fleetloom.llm.shingles import (
    MINHASH_NUM_PERMUTATIONS,
    MINHASH_VALUE_BYTES,
    pairwise_intersection_sizes,
    shingle_lists,
    signatures,
    count_sketch_matches,
)
from fleetloom.llm.tasks import Batches, collect_batches, map_groups, map_texts
from fleetloom.operators.costly import with_columns_once
from fleetloom.operators.dedupe import top_n_per_key
from fleetloom.operators.graphs import connected_components
from fleetloom.operators.joins import broadcast_if_small, skew_join
from fleetloom.session import materialize, materialize_with_totals

_SHINGLES_PER_BLOCK = 500_000
_SAMPLES_PER_CENTROID = 15
_ASSIGNMENT_COLUMNS = ["tile", "side", "earlier"]
_ASSIGNMENT_SCHEMA = "node long, tile long, side int, earlier array<long>"
_LINK_SCHEMA = "node long, peer long, links long"


@dataclass(frozen=True)
class SearchPlan:
    """The number of ``runs``, ``branches`` per split, and sketch matches a candidate pair needs."""

    runs: int
    branches: int
    min_agreement: int

    @classmethod
    def reaching(cls, recall: float, threshold: float) -> "SearchPlan":
        """Plan the fewest runs that reach ``recall`` at ``threshold``, for any tree depth."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must be in (0, 1], and recall in (0, 1)")
        branches = ceil(1.5 / threshold)
        match_counts = np.arange(MINHASH_NUM_PERMUTATIONS + 1)
        pmf = np.array([float(comb(MINHASH_NUM_PERMUTATIONS, n)) for n in match_counts])
        pmf *= threshold**match_counts * (1 - threshold) ** (
            MINHASH_NUM_PERMUTATIONS - match_counts
        )
        if pmf[0] > (1 - recall) / 10:
            raise ValueError(
                f"Sketches are too short for this recall at similarity {threshold}"
            )
        min_agreement = int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 10))
        # Buckets containing a pair form a branching process; compute its extinction probability.
        miss_prob = np.zeros(len(match_counts))
        for _ in range(100):
            miss_prob = (
                1 - match_counts / MINHASH_NUM_PERMUTATIONS * (1 - miss_prob)
            ) ** branches
        miss_prob[:min_agreement] = 1
        for runs in range(1, 101):
            if pmf @ miss_prob**runs <= 1 - recall:
                return cls(runs, branches, min_agreement)
        raise ValueError(
            f"Sketches are too short for this recall at similarity {threshold}"
        )

    def token_places(self) -> list[list[int]]:
        """Return, for each run, the sketch position that each branch of its tree splits on."""
        positions = []
        for run in range(self.runs):
            order = np.roll(np.arange(MINHASH_NUM_PERMUTATIONS), -run * self.branches)
            np.random.default_rng(run).shuffle(order[self.branches :])
            positions.append(order.tolist())
        return positions


def link_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    bucket_size: int = 512,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose ``width``-word shingles reach the Jaccard similarity ``threshold``.

    Returns one row per input row with doc_id, class_id (the smallest id in its connected
    component), n_links (to other rows), class_size, kept (whether it is the class representative)
    and text_key. Every link is verified exactly. A true link is found with probability at least
    ``recall``, and that probability rises quickly with similarity.

    In a large near-duplicate cluster, each member outside the core is compared with all others.
    With ``count_links=False``, n_links is omitted and the same classes are found without comparing
    members that are already known to be connected.

    A text shorter than ``width`` words is a single shingle, and long texts are never truncated.
    Null and empty texts have no links. Duplicate rows link to each other and get the same result.
    A null id becomes the class_id only if the class has no other id.
    Other columns are ignored, and empty input gives an empty result.
    """
    plan = SearchPlan.reaching(recall, threshold)
    spark = docs.sparkSession
    doc_id = col(id_column)
    doc_key = struct(
        isnull(doc_id).alias("no_id"),
        doc_id.alias("doc_id"),
        text_key(text_column).alias("key"),
    )
    texts = docs.select(doc_key.alias("claim"), col(text_column).alias("text"))
    signature = map_texts(
        spark,
        "text",
        partial(signatures, width),
        "digest binary, size long, sketch binary",
    )
    doc_signatures = materialize(
        texts.select("claim", signature.alias("set")).select("claim", "set.*")
    )
    nodes = materialize(
        doc_signatures.filter("size > 0")
        .groupBy("digest", "size", "sketch")
        .agg(F.min("claim").alias("claim"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )

    def find_links(assignments: DataFrame, cores: DataFrame | None = None) -> DataFrame:
        prefilter = partial(_prefilter_candidates, threshold, plan.min_agreement)
        candidates = map_groups(
            _assign_tiles(assignments, nodes, cores),
            "tile",
            prefilter,
            _ASSIGNMENT_SCHEMA,
        )
        shingled = _with_shingles(candidates, nodes, texts, width)
        return materialize(
            map_groups(
                shingled, "tile", partial(_verify_candidates, threshold), _LINK_SCHEMA
            )
        )

    leaves = _build_leaf_buckets(nodes, plan, bucket_size)
    small_leaves = leaves.filter("blocks <= 2")
    large_leaves = leaves.filter("blocks > 2")
    if large_leaves.isEmpty():
        links = find_links(_assign_blocks(small_leaves))
    elif count_links:
        cores = materialize(
            _find_core_cliques(large_leaves, nodes, texts, width, threshold)
        )
        large_assignments = _assign_blocks_around_core(
            large_leaves, cores.selectExpr("node", "core AS component")
        )
        assignments = _assign_blocks(small_leaves).unionByName(
            large_assignments, allowMissingColumns=True
        )
        links = find_links(assignments, cores).union(_build_core_links(cores))
    else:
        links = find_links(_assign_blocks(leaves))
        components = connected_components(links.select("node", "peer"))
        links = find_links(_assign_blocks_around_core(large_leaves, components)).union(
            links
        )
    classes = _assign_classes(doc_signatures, nodes, links)
    return classes if count_links else classes.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Keep one row per class, with all its columns. See ``link_near_duplicates`` for options."""
    classes = link_near_duplicates(
        docs, id_column, text_column, count_links=False, **options
    )
    return filter_by_marks(
        docs, classes.filter("class_size > 1"), id_column, text_column
    )


def _build_leaf_buckets(
    nodes: DataFrame, plan: SearchPlan, bucket_size: int
) -> DataFrame:
    """Return each node's non-singleton leaves, with their ``path``, ``members`` and ``blocks``."""
    positions = lit([position for run in plan.token_places() for position in run])

    def build_branch(index: int) -> Column:
        branch_id = (
            col("turn") * plan.branches + plan.branches + index
        ) % MINHASH_NUM_PERMUTATIONS
        start = (
            positions[col("run") * MINHASH_NUM_PERMUTATIONS + branch_id]
            * MINHASH_VALUE_BYTES
            + 1
        )
        path = xxhash64(
            "path", "run", branch_id, substring("sketch", start, MINHASH_VALUE_BYTES)
        )
        return struct(branch_id.alias("turn"), path.alias("path"))

    # A split scales a bucket's pair count by the branch count times the retained fraction squared.
    is_leaf = expr(
        f"members <= {bucket_size} OR members * sqrt({plan.branches}) >= before"
    )
    load = greatest(col("members") / bucket_size, col("shingles") / _SHINGLES_PER_BLOCK)
    num_blocks = F.ceil(load).alias("blocks")
    buckets = nodes.selectExpr(
        "*", f"explode(sequence(0, {plan.runs - 1})) AS run", "-1 AS turn", "0L AS path"
    ).withColumn("members", lit(float("inf")))
    leaves = []
    while True:
        child_buckets = buckets.select(
            "node",
            "size",
            "run",
            col("members").alias("before"),
            inline(array(*map(build_branch, range(plan.branches)))),
        )
        sizes = child_buckets.groupBy("path").agg(
            count("*").alias("members"), F.sum("size").alias("shingles")
        )
        bucketed, totals = materialize_with_totals(
            skew_join(child_buckets, sizes.filter("members > 1"), ["path"]).withColumn(
                "is_leaf", is_leaf
            ),
            open="count_if(NOT is_leaf)",
        )
        leaves.append(
            bucketed.filter("is_leaf").select("node", "path", "members", num_blocks)
        )
        if not totals["open"]:
            return reduce(DataFrame.union, leaves)
        buckets = bucketed.filter("NOT is_leaf").join(
            nodes.select("node", "sketch"), "node"
        )


def _find_core_cliques(
    large_leaves: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: float,
) -> DataFrame:
    """Return the nodes guaranteed to link to all others in their ``core``, with their ``copies``.

    Nodes connected through ``large_leaves`` form a group, whose *centroid* is the c shingles found
    in a majority of sampled members. Two members missing m and m' of those, with e and e' extra
    shingles, have a similarity of at least (c - m - m') / (c + e + e'). This reaches the threshold
    t whenever both satisfy 2 (m + t e) < (1 - t) c, so the choice of centroid affects only
    performance, not correctness.
    """
    min_nodes = large_leaves.groupBy("path").agg(F.min("node").alias("peer"))
    components = connected_components(
        skew_join(large_leaves, min_nodes, ["path"]).select("node", "peer")
    )
    # Core ids are negative so that they cannot collide with node ids.
    groups = large_leaves.select("node").distinct().join(components, "node", "left")
    groups = groups.selectExpr("node", "~coalesce(component, node) AS core")
    members = materialize(_shingled(groups, nodes, texts, width))
    samples = top_n_per_key(
        members, ["core"], [xxhash64("claim")], _SAMPLES_PER_CENTROID, "voter"
    )
    centroids = broadcast_if_small(
        samples.select("core", explode("shingles").alias("shingle"))
        .groupBy("core", "shingle")
        .count()
        .filter(col("count") > _SAMPLES_PER_CENTROID / 2)
        .groupBy("core")
        .agg(collect_list("shingle").alias("centre"))
    )
    overlap = col("common")
    centroid_size = F.size("centre")
    distance = centroid_size - overlap + threshold * (F.size("shingles") - overlap)
    overlap_expr = F.size(array_intersect("shingles", "centre"))
    with_overlap = with_columns_once(
        skew_join(members, centroids, ["core"]), common=overlap_expr
    )
    return with_overlap.filter(2 * distance < (1 - threshold) * centroid_size).select(
        "node", "core", "copies"
    )


def _build_core_links(cores: DataFrame) -> DataFrame:
    totals = cores.groupBy("core").agg(
        F.min("node").alias("peer"), F.sum("copies").alias("total")
    )
    return skew_join(cores, totals, ["core"]).selectExpr(
        "node", "peer", "total - copies AS links"
    )


def _assign_blocks(leaves: DataFrame) -> DataFrame:
    """Hash each node to its ``own`` block, paired with adjacent blocks ``first`` to ``last``."""
    own_block = pmod(xxhash64("node"), "blocks")
    first = greatest(own_block - 1, lit(0))
    last = least(own_block + 1, col("blocks") - 1)
    return leaves.withColumns({"own": own_block, "first": first, "last": last})


def _assign_blocks_around_core(leaves: DataFrame, components: DataFrame) -> DataFrame:
    """Assign blocks that cover all pairs in a leaf except those within its largest component."""
    labelled = leaves.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    sizes = labelled.groupBy("path", "component").count()
    cores = sizes.groupBy("path").agg(F.max(struct("count", "component")).alias("core"))
    num_blocks = col("blocks")
    node_hash = xxhash64("node")
    num_outer = F.ceil(num_blocks * (1 - col("core.count") / col("members")))
    in_core = col("component") == col("core.component")
    block_columns = {
        "own": when(in_core, num_outer + pmod(node_hash, num_blocks)).otherwise(
            pmod(node_hash, num_outer)
        ),
        "first": lit(0),
        "last": when(in_core, num_outer).otherwise(num_outer + num_blocks) - 1,
    }
    return (
        skew_join(labelled, cores, ["path"])
        .filter(num_outer > 0)
        .withColumns(block_columns)
    )


def _assign_tiles(
    assignments: DataFrame, nodes: DataFrame, cores: DataFrame | None
) -> DataFrame:
    """Assign each node to one tile for every block that its own block is paired with.

    Each assignment lists the node's ``earlier`` leaves, largest first, so that a tile can skip
    pairs already covered there. The node's core, if any, counts as the earliest.
    """
    node_info = nodes.select("node", "size", "sketch")
    core = lit(None).cast("long")
    if cores is not None:
        node_info = node_info.join(cores, "node", "left")
        core = col("core")
    earlier = concat(
        array_compact(array(core)), F.slice("leaves.path", 1, col("place"))
    )
    leaf = struct((-col("members")).alias("rank"), "path", "own", "first", "last")
    own_block = col("leaf.own")
    other_block = col("other")
    return (
        assignments.groupBy("node")
        .agg(sort_array(collect_list(leaf)).alias("leaves"))
        .join(node_info, "node")
        .select("*", posexplode("leaves").alias("place", "leaf"))
        .withColumn("other", explode(sequence("leaf.first", "leaf.last")))
        .select(
            "node",
            "size",
            "sketch",
            xxhash64(
                "leaf.path",
                least(own_block, other_block),
                greatest(own_block, other_block),
            ).alias("tile"),
            signum(own_block - other_block).cast("int").alias("side"),
            earlier.alias("earlier"),
        )
    )


def _get_tile_pairs(tile: pa.RecordBatch) -> np.ndarray:
    """Return a mask of pairs that share no earlier leaf and span both blocks, if there are two."""
    side = tile["side"].to_numpy()
    pair_mask = (side[:, None] + side == 0) & (
        pairwise_intersection_sizes(tile["earlier"]) == 0
    )
    np.fill_diagonal(pair_mask, False)
    return pair_mask


def _prefilter_candidates(
    threshold: float, min_agreement: int, batches: Batches
) -> Batches:
    """Keep the assignments of nodes that may have a link in this tile, based on size and sketch."""
    tile = collect_batches(batches)
    is_candidate = count_sketch_matches(tile["sketch"]) >= min_agreement
    if np.count_nonzero(is_candidate) > len(tile):
        size = tile["size"].to_numpy()
        is_candidate &= (
            np.minimum.outer(size, size) / np.maximum.outer(size, size) >= threshold
        )
        yield tile.select(["node", *_ASSIGNMENT_COLUMNS]).filter(
            (is_candidate & _get_tile_pairs(tile)).any(axis=1)
        )


def _with_shingles(
    seats: DataFrame, nodes: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Add the node's ``copies`` and ``shingles`` to each tile assignment in ``seats``."""
    by_node = seats.groupBy("node").agg(
        collect_list(struct(*_ASSIGNMENT_COLUMNS)).alias("seats")
    )
    shingled = _shingled(by_node, nodes, texts, width)
    return shingled.select("node", "copies", "shingles", inline("seats"))


def _shingled(
    df: DataFrame, nodes: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Given one row per node, add its ``copies`` and its representative text's ``shingles``."""
    requested = materialize(df.join(nodes.select("node", "claim", "copies"), "node"))
    matched_texts = texts.join(
        broadcast_if_small(requested.select("claim")), "claim", "left_semi"
    )
    shingles = map_texts(
        texts.sparkSession, "text", partial(shingle_lists, width), "array<long>"
    )
    return (
        matched_texts.dropDuplicates(["claim"])
        .join(requested, "claim")
        .withColumn("shingles", shingles)
    )


def _verify_candidates(threshold: float, batches: Batches) -> Batches:
    """Yield each linked node's document link count and component label (``peer``) in this tile."""
    tile = collect_batches(batches)
    nodes = tile["node"].to_numpy()
    size = tile["shingles"].value_lengths().to_numpy()
    overlap = pairwise_intersection_sizes(tile["shingles"])
    linked = _get_tile_pairs(tile) & (
        overlap / (np.add.outer(size, size) - overlap) >= threshold
    )
    labels, prev_labels = np.arange(len(tile)), None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels
        min_labels = np.where(linked, labels, labels[:, None]).min(axis=1)
        labels = min_labels[min_labels]
    result = {
        "node": nodes,
        "peer": nodes[labels],
        "links": linked @ tile["copies"].to_numpy(),
    }
    yield pa.record_batch(result).filter(linked.any(axis=1))


def _assign_classes(
    doc_signatures: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    members = materialize(
        nodes.join(degrees, "node", "left")
        .filter("copies > 1 OR links > 0")
        .join(connected_components(links.select("node", "peer")), "node", "left")
        .selectExpr(
            "digest",
            "claim",
            "copies",
            "zeroifnull(links) + copies - 1 AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    representatives = members.groupBy("component").agg(
        F.min("claim").alias("head"), F.sum("copies").alias("class_size")
    )
    classes = skew_join(members.drop("claim"), representatives, ["component"])
    return skew_join(doc_signatures, classes, ["digest"], "left").selectExpr(
        "claim.doc_id",
        "coalesce(head, claim).doc_id AS class_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(head, claim) = claim AS kept",
        "claim.key AS text_key",
    )
