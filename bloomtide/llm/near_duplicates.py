"""Near-duplicate text grouping with a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Several independent trees bucket the shingle sets by MinHash tokens, each token selected by the path so
far, so that similar sets collide in at least one node. Large nodes are split recursively as long as that
separates their members. Members of the remaining nodes are compared exhaustively on their full sets.

Only the connected components are needed, so already connected members can skip comparison. An initial
sweep reads each set once and connects most near-duplicates. For a very large cluster, this leaves a few
outsiders (members outside a node's largest group), which are compared with the whole cluster in tiles of
bounded size.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomtide.llm.documents import ROW_KEY, join_on_row_key, add_row_keys
from bloomtide.llm.packets import apply_per_slot
from bloomtide.llm.words import hash_windows, mix64, make_text_udf, split_words
from bloomtide.operators.components import connected_components, compute_star_forest
from bloomtide.operators.joins import MeasuredFrame, join_lookup, checkpoint_and_measure
from bloomtide.operators.rows import create_literal_df, union_all
from bloomtide.session import materialize

MINHASH_SIZE = 128

# MinHash tokens hashed per branch. Large nodes get enough branches for a similar pair to collide again.
TOKENS_PER_BRANCH = 4

# A node is not split if at most this many members are outside its largest group.
SMALL_NODE = 64

# Target shingles and sets per block. Each set counts as at least BLOCK_SHINGLES // BLOCK_SETS shingles.
BLOCK_SHINGLES = 1 << 17
BLOCK_SETS = 256

_CHUNK_SIZE = 4096


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text shorter than ``width`` words is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    hashes, text_indices, _ = hash_windows(words, width)
    sets = [
        np.sort(pd.unique(part))
        for part in np.split(
            hashes, np.searchsorted(text_indices, np.arange(1, len(texts)))
        )
    ]
    for short_idx in np.flatnonzero((words.counts > 0) & (words.counts < width)):
        shingle = " ".join(
            words.strings[
                words.bounds[short_idx] : words.bounds[short_idx + 1]
            ].to_pylist()
        )
        sets[short_idx] = np.array(
            [xxhash.xxh3_64_intdigest(shingle.encode())], np.uint64
        )
    return sets


def _compute_minhash_sketches(width: int, texts: pa.Array) -> pa.Array:
    """Return each text's shingle count, shingle set digest and MinHash signature."""
    permutations = mix64(np.arange(1, MINHASH_SIZE + 1)).astype(np.uint32)[:, None] | 1
    sets = build_shingle_sets(texts, width)
    signatures = np.full((len(sets), MINHASH_SIZE), 2**32 - 1, np.uint32)
    for signature, shingles in zip(signatures, sets, strict=True):
        for offset in range(0, len(shingles), _CHUNK_SIZE):
            permuted = permutations * shingles[offset : offset + _CHUNK_SIZE].astype(
                np.uint32
            )
            np.minimum(signature, permuted.min(axis=1), out=signature)
    columns = [
        pa.array(map(len, sets), pa.int64()),
        pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * MINHASH_SIZE, signatures.view(np.int32).ravel()
        ),
    ]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "tokens"])


def _find_tile_edges(width: int, percent: int, tile: pa.Table) -> pa.Table:
    """Compare all sets in a tile by matrix multiplication and return a spanning forest of the matching groups."""
    sets = build_shingle_sets(tile["text"].combine_chunks(), width)
    sizes = np.array([len(shingles) for shingles in sets])
    columns, _ = pd.factorize(np.concatenate(sets))
    is_shared = np.bincount(columns) > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    step = max(_CHUNK_SIZE, (1 << 22) // len(sets))
    for offset in range(0, is_shared.sum(), step):
        in_chunk = (columns >= offset) & (columns < offset + step)
        incidence = np.zeros(
            (len(sets), columns[in_chunk].max() - offset + 1), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - offset] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    similar_pairs = np.argwhere(
        np.triu(
            100 * intersections >= percent * (sizes[:, None] + sizes - intersections), 1
        )
    )
    return pa.table(
        list(compute_star_forest(tile["group"].to_numpy()[similar_pairs])),
        ["source", "target"],
    )


def _branches_per_node(percent: int) -> int:
    return math.ceil(1.5 / (percent / 100) ** TOKENS_PER_BRANCH)


def num_trees_for_recall(recall: float, percent: int) -> int:
    """Return the number of trees needed to reach ``recall`` at the similarity threshold, even in large nodes.

    A pair's number of matching MinHash tokens is binomially distributed. The pair must collide both at the
    root and in one child node.
    """
    similarity = percent / 100
    match_counts = np.arange(MINHASH_SIZE + 1)
    binomial_coeffs = np.array(
        [math.comb(MINHASH_SIZE, k) for k in match_counts], float
    )
    pmf = (
        binomial_coeffs
        * similarity**match_counts
        * (1 - similarity) ** match_counts[::-1]
    )
    collision_prob = (match_counts / MINHASH_SIZE) ** TOKENS_PER_BRANCH
    miss_prob = 1 - collision_prob * (
        1 - (1 - collision_prob) ** _branches_per_node(percent)
    )
    return next(
        num_trees
        for num_trees in count(1)
        if (pmf * miss_prob**num_trees).sum() <= 1 - recall
    )


def _assign_child_nodes(
    sets: DataFrame, parent: Column, num_branches: int
) -> DataFrame:
    """Explode each set into one row per child ``node`` of ``parent``. The running path hash selects each token."""
    paths = sets.withColumn(
        "branch", F.explode(F.sequence(F.lit(1), F.lit(num_branches)))
    )
    paths = paths.withColumn("node", F.xxhash64(parent, "branch"))
    next_token = F.col("tokens")[F.pmod("node", F.lit(MINHASH_SIZE)).cast("int")]
    for _ in range(TOKENS_PER_BRANCH):
        paths = paths.withColumn("node", F.xxhash64("node", next_token))
    return paths


def _find_unresolved_nodes(members: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the nodes that span multiple groups, with their cross-group pair count (``open_pairs``), largest
    group (``pool``) and member counts inside and outside that group (``insiders``, ``outsiders``).
    """
    size = F.col("size")
    group_sizes = members.groupBy("node", *extra_keys, "group").agg(
        F.count(F.lit(1)).cast("double").alias("size")
    )
    largest_group = F.max(F.struct(size, (-F.col("group")).alias("negated")))
    nodes = group_sizes.groupBy("node", *extra_keys).agg(
        ((F.sum(size) ** 2 - F.sum(size**2)) / 2).alias("open_pairs"),
        (-largest_group["negated"]).alias("pool"),
        F.max(size).alias("insiders"),
        (F.sum(size) - F.max(size)).alias("outsiders"),
    )
    return nodes.where(F.col("outsiders") > 0)


def _count_blocks(condition: Column) -> Column:
    """Return an aggregate expression for the number of blocks needed by the sets matching ``condition``."""
    padded_size = F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK_SETS))
    num_blocks = F.ceil(
        F.sum(F.when(condition, F.least(padded_size, F.lit(BLOCK_SHINGLES))))
        / BLOCK_SHINGLES
    )
    return num_blocks.cast("int")


def _build_sweep_tiles(members: DataFrame) -> DataFrame:
    """Hash each set into one block of its pool (the sets that collided with the same large group).

    Copies may be more similar to their original than to each other, so the set with the most collisions is
    replicated to every block of its pool. One eighth of each block is also replicated to its parent block in a
    binary tree, to connect the remaining sets.
    """
    largest_group = F.max(F.struct("insiders", (-F.col("pool")).alias("negated")))
    agg_exprs = (-largest_group["negated"]).alias("pool"), F.sum(
        F.col("insiders") + F.col("outsiders")
    ).alias("company")
    pooled = materialize(
        members.groupBy("set_id", "group", "n_shingles").agg(*agg_exprs)
    )
    centre = F.max(F.struct("company", "set_id", "group")).alias("centre")
    with_pool_stats = join_lookup(
        pooled,
        pooled.groupBy("pool").agg(_count_blocks(F.lit(True)).alias("blocks"), centre),
        ["pool"],
    )
    block = F.pmod(F.xxhash64("set_id", "pool"), "blocks")
    replica_block = F.when(F.xxhash64("set_id") % 8 == 0, F.floor(block / 2)).otherwise(
        block
    )
    assignments = with_pool_stats.select(
        "pool",
        F.explode(F.array_distinct(F.array(block, replica_block))).alias("tile"),
        "set_id",
        "group",
    )
    centres = with_pool_stats.where(F.col("blocks") > 1).select(
        "pool", block, "centre.set_id", "centre.group"
    )
    return assignments.union(centres.distinct())


def _merge_nodes_into_pools(members: DataFrame) -> DataFrame:
    """Merge nodes with the same largest group into one ``pool``, unless comparing them separately is cheaper.

    A cluster fills a node in every tree, so merging lets it be read only once. Numerous small nodes that only
    partly overlap the cluster remain separate.
    """
    is_outsider = F.col("group") != F.col("pool")
    num_sets, num_outsiders = (
        F.approx_count_distinct(ids, 0.1)
        for ids in ("set_id", F.when(is_outsider, F.col("set_id")))
    )
    merged_cost = num_sets * F.ceil(num_outsiders / BLOCK_SETS)
    separate_cost = F.sum(F.ceil(F.col("outsiders") / BLOCK_SETS))
    flagged = join_lookup(
        members,
        members.groupBy("pool").agg((separate_cost < merged_cost).alias("apart")),
        ["pool"],
    )
    pool = F.when(F.col("apart"), F.col("node")).otherwise(F.col("pool")).alias("pool")
    return flagged.select(
        pool, "set_id", "group", "n_shingles", is_outsider.alias("is_outsider")
    ).distinct()


def _exhaustive_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each block of outsiders with every other block in the same pool."""
    pooled = materialize(_merge_nodes_into_pools(members))
    is_outsider = F.col("is_outsider")
    outer = F.col("outer")
    inner = F.col("inner")
    block_counts = pooled.groupBy("pool").agg(
        _count_blocks(is_outsider).alias("outer"),
        _count_blocks(~is_outsider).alias("inner"),
    )
    set_hash = F.xxhash64("set_id")
    block = F.when(is_outsider, F.pmod(set_hash, outer)).otherwise(
        outer + F.pmod(set_hash, inner)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_outsider, outer + inner).otherwise(outer) - 1
    )
    paired = join_lookup(pooled, block_counts, ["pool"]).withColumn(
        "partner", F.explode(partner_blocks)
    )
    tile = F.least(block, "partner") * (outer + inner) + F.greatest(block, "partner")
    return paired.where(block != F.col("partner")).select(
        "pool", tile.alias("tile"), "set_id", "group"
    )


class _SimilarityJoin:
    """A single similarity join over ``sets`` (row key, set_id, n_shingles, tokens), with texts from ``rows``."""

    def __init__(
        self, rows: DataFrame, sets: DataFrame, width: int, percent: int, num_trees: int
    ):
        self._sets = sets
        self._link = partial(_find_tile_edges, width, percent)
        self._branches = _branches_per_node(percent)
        assignments = _assign_child_nodes(sets, F.lit(0), num_trees).select(
            "set_id", "n_shingles", "node"
        )
        shared_nodes = materialize(
            assignments.groupBy("node").count().where(F.col("count") > 1).select("node")
        )
        self._members = materialize(join_lookup(assignments, shared_nodes, ["node"]))
        candidates = sets.join(
            self._members.select("set_id").distinct(), "set_id"
        ).select(*ROW_KEY, "set_id")
        self._texts = materialize(
            join_on_row_key(rows, candidates, "inner")
            .select("set_id", "text")
            .dropDuplicates(["set_id"])
        )
        self._groups = checkpoint_and_measure(
            create_literal_df(sets.sparkSession, [], "set_id bigint, group bigint")
        )

    def _grouped(self, members: DataFrame) -> DataFrame:
        labelled = join_lookup(
            members, self._groups, ["set_id"], "left", hot_keys=False
        )
        return labelled.withColumn("group", F.coalesce("group", "set_id"))

    def _compare(self, tiles: DataFrame) -> None:
        """Compare the sets in each tile and merge matching groups. A pool's tiles are spread across tasks."""
        slot = F.pmod(
            F.hash("pool") + F.col("tile").cast("bigint"), F.lit(1 << 30)
        ).cast("int")
        tile_texts = join_lookup(
            self._texts, tiles, ["set_id"], hot_keys=False
        ).withColumn("slot", slot)
        edges = apply_per_slot(
            tile_texts, self._link, "source bigint, target bigint", "pool", "tile"
        ).union(self._groups.rows)
        self._groups = checkpoint_and_measure(
            connected_components(edges).toDF("set_id", "group")
        )

    @staticmethod
    def _measured_nodes(members: DataFrame) -> MeasuredFrame:
        metrics = {"pairs": F.sum("open_pairs"), "outsiders": F.max("outsiders")}
        return checkpoint_and_measure(
            _find_unresolved_nodes(members),
            **{name: F.zeroifnull(value) for name, value in metrics.items()},
        )

    def _sweep(self) -> tuple[DataFrame, MeasuredFrame]:
        """Run sweeps until every node's outsiders fit in one block or a sweep fails to halve the unresolved pairs."""
        members = self._members.withColumn("group", F.col("set_id"))
        nodes = self._measured_nodes(members)
        while nodes.count:
            self._compare(_build_sweep_tiles(join_lookup(members, nodes, ["node"])))
            members = self._grouped(self._members)
            previous_pairs = nodes.figures["pairs"]
            nodes = self._measured_nodes(members)
            if (
                nodes.figures["outsiders"] <= BLOCK_SETS
                or 2 * nodes.figures["pairs"] > previous_pairs
            ):
                break
        return members, nodes

    def _leaves(self, members: DataFrame, nodes: MeasuredFrame) -> list[DataFrame]:
        """Return the leaf members to compare, recursively splitting large nodes when that halves their pairs."""
        node_members = join_lookup(members, nodes, ["node"])
        if nodes.figures["outsiders"] <= SMALL_NODE:
            return [node_members]
        large_node_members = node_members.where(F.col("outsiders") > SMALL_NODE).join(
            self._sets.select("set_id", "tokens"), "set_id"
        )
        branched = _assign_child_nodes(
            large_node_members.withColumnRenamed("node", "parent"),
            F.col("parent"),
            self._branches,
        )
        children = materialize(
            branched.select("parent", "node", "set_id", "group", "n_shingles")
        )

        child_pair_counts = (
            _find_unresolved_nodes(children, "parent")
            .groupBy("parent")
            .agg(F.sum("open_pairs").alias("pairs_below"))
        )
        parents = nodes.rows.where(F.col("outsiders") > SMALL_NODE).withColumnRenamed(
            "node", "parent"
        )
        splittable = parents.join(child_pair_counts, "parent", "left").where(
            2 * F.zeroifnull("pairs_below") <= F.col("open_pairs")
        )
        split_nodes = checkpoint_and_measure(splittable.select("parent"))
        if not split_nodes.count:
            return [node_members]
        leaf_members = join_lookup(
            node_members.withColumn("parent", F.col("node")),
            split_nodes,
            ["parent"],
            "left_anti",
        )
        child_members = join_lookup(children, split_nodes, ["parent"]).drop("parent")
        return [
            leaf_members,
            *self._leaves(child_members, self._measured_nodes(child_members)),
        ]

    def groups(self) -> MeasuredFrame:
        """Map each set to the smallest ``set_id`` in its component, as ``group``. The smallest set has no row."""
        members, nodes = self._sweep()
        if nodes.count:
            self._compare(_exhaustive_tiles(union_all(self._leaves(members, nodes))))
        return self._groups


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    recall: float = 0.9999,
) -> DataFrame:
    """Group texts that are connected, directly or transitively, by at least ``min_percent`` Jaccard similarity.

    Texts are compared as sets of word shingles after ASCII lowercasing. Every match is verified on the full
    sets. A pair at the threshold is found with probability ``recall``, more similar pairs with higher
    probability, and identical sets always. Returns ``n_shingles``, the group's smallest id as
    ``component_id``, and ``kept``, which flags the rows with that id.

    Ids may be null or duplicated, so several rows in a group can be flagged: ``kept_rows`` counts them, and
    ``group_key`` uniquely identifies the group. Null ids sort last. A text that is null or has no words has
    no shingles and is never grouped with another id.
    """
    if not (0 < recall < 1 and 0 < min_percent <= 100):
        raise ValueError(
            "recall must lie between 0 and 1, and min_percent from 1 to 100"
        )
    rows = add_row_keys(documents)
    sketch = make_text_udf(
        partial(_compute_minhash_sketches, shingle_words),
        "n_shingles bigint, digest binary, tokens array<int>",
    )("text")
    raw_sketches = rows.select(*ROW_KEY, "doc_id", sketch.alias("sketch")).select(
        *ROW_KEY, "doc_id", "sketch.*"
    )
    fallback_digest = F.concat_ws(" ", *ROW_KEY, F.lit("without words")).cast("binary")
    digest = F.when(F.col("n_shingles") > 0, F.col("digest")).otherwise(fallback_digest)
    sketches = materialize(raw_sketches.withColumn("digest", digest))

    representative = F.min_by(
        F.struct(*ROW_KEY, "n_shingles", "tokens"), F.struct(*ROW_KEY)
    ).alias("example")
    distinct_sets = (
        sketches.groupBy("digest").agg(representative).select("digest", "example.*")
    )
    sets = materialize(
        distinct_sets.sortWithinPartitions("digest").withColumn(
            "set_id", F.monotonically_increasing_id()
        )
    )
    similarity_join = _SimilarityJoin(
        rows,
        sets.where(F.col("n_shingles") > 0),
        shingle_words,
        min_percent,
        num_trees_for_recall(recall, min_percent),
    )

    set_groups = join_lookup(
        sets.select("digest", "set_id"),
        similarity_join.groups(),
        ["set_id"],
        "left",
        hot_keys=False,
    )
    row_counts = sketches.groupBy(*ROW_KEY, "doc_id", "n_shingles", "digest").agg(
        F.count(F.lit(1)).alias("copies")
    )
    group_keys = set_groups.select(
        "digest", F.coalesce("group", "set_id").alias("group_key")
    )
    grouped = materialize(
        join_lookup(row_counts, group_keys, ["digest"]).drop("digest")
    )

    id_counts = grouped.groupBy("group_key", "doc_id").agg(
        F.sum("copies").alias("kept_rows")
    )
    canonical = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "kept_rows"))
    canonical_ids = id_counts.groupBy("group_key").agg(
        canonical["doc_id"].alias("component_id"),
        canonical["kept_rows"].alias("kept_rows"),
    )
    assignments = join_lookup(grouped, canonical_ids, ["group_key"]).drop(
        "doc_id", "copies"
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    labelled = join_on_row_key(rows, assignments)
    return labelled.select(
        "doc_id",
        "n_shingles",
        "component_id",
        is_canonical,
        "kept_rows",
        "group_key",
        "document",
    )


def deduplicate_groups(groups: DataFrame) -> DataFrame:
    """Return exactly one ``kept`` row per group, breaking ties by the lowest content hash."""
    canonical_rows = groups.where("kept")
    content_hash = F.xxhash64(F.to_json("document"))
    resolved_ties = (
        canonical_rows.where(F.col("kept_rows") > 1)
        .groupBy("group_key")
        .agg(F.min_by(F.struct("*"), content_hash).alias("row"))
    )
    return canonical_rows.where(F.col("kept_rows") == 1).unionByName(
        resolved_ties.select("row.*")
    )
