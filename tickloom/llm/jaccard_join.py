"""Exact Jaccard self-join on word shingles, and clustering of the resulting near duplicates.

1. Prefilter all texts to exclude those that provably have no match (see ``universe``).
2. Index each remaining distinct text by its segment subsets and their one-deletion neighbours.
3. For each text, allocate 0, 1 or 2 differences to each segment so that it probes the shortest
   posting lists. The total is one more than the maximum distance to a match.
4. Group the texts of each probed list into bounded-size tiles and compare their actual shingles.

Candidate pairs are never materialized as rows, and clustering skips texts already connected.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import chunk_texts
from tickloom.llm.corpus import text_key
from tickloom.llm.universe import ShingleSimilarity, band_signature, prefilter_documents
from tickloom.operators.components import find_connected_components
from tickloom.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    with_group_aggregates,
)
from tickloom.runtime.scratch import staged, working_tables, written
from tickloom.settings import MAX_TASK_CELLS

MaterializeFn = Callable[[DataFrame], DataFrame]

# Fixed per-text overhead added to the shingle count when sizing blocks. Bounds the pairs per tile.
_TEXT_WEIGHT = 100

# Indexing uses about 40 times as much memory as the input text.
_INDEX_CHUNK_BYTES = 1 << 19


def find_near_duplicate_groups(
    docs: DataFrame,
    likeness: ShingleSimilarity = ShingleSimilarity(),
    block_shingles: int = 60_000,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, text_key, is_first`` for each row of ``docs``.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle width
    has one shingle; a null or blank text has none and matches nothing, not even its duplicates.
    ``component_id`` is the smallest ``doc_id`` in the connected component, or null if all are null.
    ``is_first`` flags each component's representative document, including its duplicate rows.
    Rows with the same id but different texts are separate documents. Other columns are ignored, and
    empty input gives an empty result. ``block_shingles`` limits the data held per task and does not
    affect the result.
    """
    with working_tables(docs.sparkSession) as materialize:
        prefiltered_docs, nodes, texts = _find_candidates(docs, likeness, materialize)
        roots = _cluster_candidates(
            _build_postings(texts, likeness, materialize),
            texts,
            likeness,
            block_shingles,
            materialize,
        )
        return written(
            _assign_component_ids(prefiltered_docs, _with_root(nodes, roots))
        )


def find_similar_pairs(
    docs: DataFrame,
    likeness: ShingleSimilarity = ShingleSimilarity(),
    block_shingles: int = 60_000,
) -> DataFrame:
    """Return ``text_key, other_key, similarity`` once for each matching pair of distinct texts.

    Documents are keyed by ``corpus.text_key``, so exact duplicates add no pairs. The pair count is
    quadratic in the size of a cluster; :func:`find_near_duplicate_groups` avoids that cost.
    """
    with working_tables(docs.sparkSession) as materialize:
        _, nodes, texts = _find_candidates(docs, likeness, materialize)
        block_postings = _assign_blocks(
            _init_components(_build_postings(texts, likeness, materialize)),
            texts,
            block_shingles,
            materialize,
        )
        edges = _build_tiles(
            materialize(block_postings.withColumn("put_off", F.lit(False))), texts
        ).applyInArrow(
            lambda tile: _Tile(tile, likeness).links(),
            "node long, other long, similarity double",
        )
        keys = nodes.select("node", "text_key")
        keyed_edges = (
            edges.distinct()
            .join(keys, "node")
            .join(keys.toDF("other", "other_key"), "other")
        )
        ordered_keys = F.least("text_key", "other_key"), F.greatest(
            "text_key", "other_key"
        )
        pairs = keyed_edges.select(*ordered_keys, "similarity").toDF(
            "text_key", "other_key", "similarity"
        )
        return written(pairs)


def drop_near_duplicates(
    docs: DataFrame, likeness: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`."""
    join_keys = ["doc_id", "text_key"]
    representatives = (
        find_near_duplicate_groups(docs, likeness)
        .where("is_first")
        .select(*join_keys)
        .distinct()
    )
    keyed_docs = docs.select(
        "doc_id", text_key("text").alias("text_key"), F.struct("*").alias("row")
    )
    return (
        join_null_safe(keyed_docs, representatives, join_keys)
        .dropDuplicates(join_keys)
        .select("row.*")
    )


def _find_candidates(
    docs: DataFrame, likeness: ShingleSimilarity, materialize: MaterializeFn
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the prefilter output, one ``node`` per distinct text, and the candidate texts."""
    prefiltered_docs = prefilter_documents(docs, likeness, materialize)
    nodes = materialize(
        prefiltered_docs.groupBy("text_key", "n_shingles").agg(
            F.min("node").alias("node"),
            F.min("doc_id").alias("first_id"),
            F.bool_or("suspect_at_home").alias("at_home"),
            F.bool_or("suspect_as_guest").alias("as_guest"),
        )
    )
    candidates = nodes.where("at_home OR as_guest").drop("first_id", "at_home")
    texts = materialize(
        docs.select(text_key("text").alias("text_key"), "text")
        .join(broadcast_if_small(candidates), "text_key")
        .drop("text_key")
        .dropDuplicates(["node"])
    )
    return prefiltered_docs, nodes, texts


def _build_postings(
    texts: DataFrame, likeness: ShingleSimilarity, materialize: MaterializeFn
) -> DataFrame:
    """Return ``list, node, probes`` for the posting lists each text probes or is indexed in.

    Lists are keyed by a hash of their members, which deduplicates the many identical lists that
    two near duplicates share.
    """
    schema = (
        "signature long, is_cut boolean, node long, segment int, depth int, spare int"
    )
    is_deletion = F.col("is_cut")
    node_hash = F.xxhash64("node")
    with staged(
        texts.mapInArrow(partial(_generate_index_entries, likeness), schema)
    ) as entries:
        posting_lists = entries.groupBy("signature").agg(
            F.count_if(~is_deletion).alias("n_whole"),
            F.count_if(is_deletion).alias("n_cut"),
            F.bit_xor(F.when(~is_deletion, node_hash)).alias("whole_list"),
            F.bit_xor(F.when(is_deletion, node_hash)).alias("cut_list"),
        )
        matchable_lists = materialize(
            posting_lists.where("n_whole > 0 AND n_whole + n_cut > 1")
        )
        matched_entries = materialize(
            entries.join(matchable_lists, "signature").drop("signature")
        )
    list_id = F.when(is_deletion, F.col("cut_list")).otherwise(F.col("whole_list"))
    index_postings = matched_entries.select(
        list_id.alias("list"), "node", F.lit(False).alias("probes")
    )
    return materialize(
        index_postings.union(
            _allocate_probes(matched_entries).select("list", "node", F.lit(True))
        ).distinct()
    )


def _generate_index_entries(
    likeness: ShingleSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield index entries for each text's full segment subsets and their one-deletion neighbours.

    Nearly every text has an empty segment, so the empty subset is neither indexed nor probed. A
    segment can therefore rule out only ``depth`` differences: its size, capped at two. ``spare`` is
    how many more differences the text can rule out than required. Outside its home band, a text is
    only indexed and has a null ``segment``. If a text's shingles are concentrated in too few
    segments, it falls back to probing a list of its entire band.
    """
    for batch in batches:
        for chunk in chunk_texts(batch["text"], _INDEX_CHUNK_BYTES):
            rows = batch[chunk]
            assignments = likeness.visits(
                rows["text"], rows["as_guest"].to_numpy(zero_copy_only=False)
            )
            nodes = rows["node"].to_numpy()[assignments.row]
            depth = np.minimum(assignments.segment_size, 2)
            required_depth = (
                likeness.max_distance(assignments.size, assignments.size) + 1
            )
            slack = (
                np.bincount(assignments.segment_visit, depth).astype(np.int64)
                - required_depth
            )

            non_empty_segments = np.flatnonzero(depth)
            deletable = depth[assignments.shingle_segment] == 2
            deletion_segments = assignments.shingle_segment[deletable]
            full_signature = assignments.segment_signature[non_empty_segments]
            deletion_signature = (
                assignments.segment_signature[deletion_segments]
                - assignments.shingle[deletable]
            )
            all_indices = np.arange(len(nodes))
            ones = np.ones(len(nodes), np.int32)
            for signature, is_deletion, assignment_idx, segment, segment_depth in (
                (
                    full_signature,
                    False,
                    assignments.segment_visit[non_empty_segments],
                    non_empty_segments,
                    depth[non_empty_segments],
                ),
                (
                    deletion_signature,
                    True,
                    assignments.segment_visit[deletion_segments],
                    deletion_segments,
                    depth[deletion_segments],
                ),
                (band_signature(assignments.band), False, all_indices, -ones, ones),
            ):
                can_probe = assignments.at_home[assignment_idx] & (
                    (segment >= 0) | (slack[assignment_idx] < 0)
                )
                yield pa.record_batch(
                    {
                        "signature": signature.view(np.int64),
                        "is_cut": np.full(len(assignment_idx), is_deletion),
                        "node": nodes[assignment_idx],
                        "segment": pa.array(segment.astype(np.int32), mask=~can_probe),
                        "depth": segment_depth.astype(np.int32),
                        "spare": slack[assignment_idx].astype(np.int32),
                    }
                )


def _allocate_probes(matched_entries: DataFrame) -> DataFrame:
    """Select the posting lists that each ``node`` must probe.

    To rule out one difference in a segment, a text looks up its subset among the full subsets. To
    rule out a second, it also looks up the subset among the one-deletion neighbours, and its own
    neighbours among the full subsets. The cost of a step is the length of these lists. Each text
    skips its ``spare`` most expensive steps. Steps whose lists contain no other text cost nothing
    and are already absent from ``matched_entries``.
    """

    def build_step(step_number: int, list_type: str, n_self: int = 0) -> Column:
        length = (F.col(f"n_{list_type}") - n_self).alias("length")
        return F.struct(
            F.lit(step_number).alias("step"),
            F.col(f"{list_type}_list").alias("list"),
            length,
        )

    full_subset_steps = F.array(build_step(1, "whole", n_self=1), build_step(2, "cut"))
    steps = F.when(F.col("is_cut"), F.array(build_step(2, "whole"))).otherwise(
        full_subset_steps
    )
    cost = F.sum("length").over(Window.partitionBy("node", "segment").orderBy("step"))
    cost_desc_window = Window.partitionBy("node").orderBy(
        F.desc("cost"), "segment", F.desc("step")
    )
    return (
        matched_entries.where(F.col("segment").isNotNull())
        .select("node", "segment", "depth", "spare", F.inline(steps))
        .where("step <= depth")
        .repartition("node")
        .withColumn("cost", cost)
        .withColumn("place", F.dense_rank().over(cost_desc_window))
        .where("place > spare AND length > 0")
    )


def _cluster_candidates(
    postings: DataFrame,
    texts: DataFrame,
    likeness: ShingleSimilarity,
    block_shingles: int,
    materialize: MaterializeFn,
) -> DataFrame:
    """Return ``node, root`` for texts connected to a smaller node, directly or transitively.

    The first pass compares the texts of a large group against its first block only, which connects
    nearly all of them. The second pass checks the deferred pairs, except those within their list's
    largest component, so the cost is linear in the size of a near-duplicate cluster.
    """

    def verify_candidates(block_postings: DataFrame) -> DataFrame:
        return _build_tiles(block_postings, texts).applyInArrow(
            lambda tile: _Tile(tile, likeness).stars(), "node long, root long"
        )

    block_postings = _assign_blocks(
        _init_components(postings), texts, block_shingles, materialize
    )
    block_postings = materialize(
        block_postings.withColumn("put_off", F.col("shard") > 0)
    )
    roots = _find_connected_components(materialize(verify_candidates(block_postings)))

    deferred_postings = block_postings.where("put_off").select("list", "node", "probes")
    if deferred_postings.isEmpty():
        return roots
    members = roots.union(roots.select("root", "root").distinct())
    members_with_size = with_group_aggregates(
        members, ["root"], component_size=F.count("*")
    )
    block_postings = _assign_blocks(
        materialize(_with_root(deferred_postings, members_with_size)),
        texts,
        block_shingles,
        materialize,
    )
    edges = verify_candidates(
        materialize(block_postings.withColumn("put_off", F.col("inside")))
    )
    return _find_connected_components(materialize(edges.union(roots)))


def _init_components(postings: DataFrame) -> DataFrame:
    return postings.withColumns({"root": F.col("node"), "component_size": F.lit(0)})


def _assign_blocks(
    postings: DataFrame,
    texts: DataFrame,
    block_shingles: int,
    materialize: MaterializeFn,
) -> DataFrame:
    """Keep the posting lists that can still merge components, and assign each text a ``block``.

    Texts are grouped by the minimum node hash across their lists, so matching texts tend to share a
    block and are shuffled once, however many lists they share. Oversized groups are sharded.
    ``inside`` flags the postings in a list's largest component.
    """
    active_lists = materialize(
        postings.groupBy("list")
        .agg(
            (F.bool_or("probes") & (F.min("root") != F.max("root"))).alias("is_open"),
            F.min(F.xxhash64("node")).alias("leader"),
            F.max_by("root", F.nullifzero("component_size")).alias("largest"),
        )
        .where("is_open")
    )
    in_largest_component = F.col("root").eqNullSafe(F.col("largest")).alias("inside")
    active_postings = postings.join(active_lists, "list").select(
        "list", "node", "probes", "root", "leader", in_largest_component
    )
    node_window = Window.partitionBy("node")
    group_key = F.xxhash64(
        F.min("leader").over(node_window), F.bool_or("inside").over(node_window)
    )
    grouped_postings = materialize(
        active_postings.withColumn("group", group_key).drop("leader")
    )

    weight = F.sum(F.col("n_shingles") + _TEXT_WEIGHT)
    shard_counts = materialize(
        grouped_postings.select("node", "group")
        .distinct()
        .join(texts.select("node", "n_shingles"), "node")
        .groupBy("group")
        .agg(F.ceil(weight / block_shingles).alias("n_shards"))
        .where("n_shards > 1")
    )
    shard = F.pmod(F.hash("node"), F.coalesce("n_shards", F.lit(1)))
    return (
        grouped_postings.join(shard_counts, "group", "left")
        .withColumns({"shard": shard, "block": F.xxhash64("group", shard)})
        .drop("group", "n_shards")
    )


def _build_tiles(block_postings: DataFrame, texts: DataFrame) -> GroupedData:
    """Group each text into tiles with members of the lists it probes, unless both are deferred."""
    allowed_deferred_flag = F.explode(F.array(F.lit(False), ~F.col("put_off")))
    target_blocks = block_postings.select(
        "list",
        (~F.col("probes")).alias("probes"),
        allowed_deferred_flag.alias("put_off"),
        F.col("block").alias("host"),
    ).distinct()
    probe_block = F.when(F.col("probes"), F.col("block")).otherwise(F.col("host"))
    index_block = F.when(F.col("probes"), F.col("host")).otherwise(F.col("block"))
    return (
        block_postings.join(target_blocks, ["list", "probes", "put_off"])
        .groupBy(
            probe_block.alias("probing"),
            index_block.alias("probed"),
            "node",
            "root",
            "probes",
        )
        .agg(F.collect_list("list").alias("lists"))
        .join(texts.select("node", F.col("text").cast("binary")), "node")
        .groupBy("probing", "probed")
    )


class _UnionFind:
    """Disjoint-set forest in which the root of each set is its smallest member."""

    def __init__(self):
        self._parent: dict[int, int] = {}

    def root(self, node: int) -> int:
        while (parent := self._parent.get(node, node)) != node:
            self._parent[node] = self._parent.get(parent, parent)
            node = parent
        return node

    def join(self, node: int, other: int) -> None:
        smaller, larger = sorted((self.root(node), self.root(other)))
        if smaller != larger:
            self._parent[larger] = smaller

    def stars(self) -> pa.Table:
        nodes = list(self._parent)
        roots = [self.root(node) for node in nodes]
        return pa.table(
            {"node": pa.array(nodes, pa.int64()), "root": pa.array(roots, pa.int64())}
        )


class _Tile:
    """Candidate pairs between two blocks, verified on actual words rather than hashes."""

    def __init__(self, tile: pa.Table, likeness: ShingleSimilarity):
        self._percent = likeness.percent
        self._sets = {}
        self._roots = {}
        self._probes = {}
        self._members = defaultdict(list)
        shingle_ids: dict[tuple[bytes, ...], int] = {}
        for row in tile.to_pylist():
            node = row["node"]
            if node not in self._sets:
                words = row["text"].lower().split()
                shingles = zip(
                    *(
                        words[offset:]
                        for offset in range(min(likeness.width, len(words)))
                    )
                )
                self._sets[node] = {
                    shingle_ids.setdefault(shingle, len(shingle_ids))
                    for shingle in shingles
                }
                self._roots[node] = row["root"]
            if row["probes"]:
                self._probes[node] = row["lists"]
            else:
                for list_id in row["lists"]:
                    self._members[list_id].append(node)

    def stars(self) -> pa.Table:
        """Return ``node, root`` edges for the components merged by this tile's matches."""
        union_find = _UnionFind()
        for node, other in self._candidates():
            roots = union_find.root(self._roots[node]), union_find.root(
                self._roots[other]
            )
            if roots[0] != roots[1] and self._similarity(node, other):
                union_find.join(*roots)
        return union_find.stars()

    def links(self) -> pa.Table:
        pairs = {(min(pair), max(pair)) for pair in self._candidates()}
        scored_pairs = (
            {"node": a, "other": b, "similarity": self._similarity(a, b)}
            for a, b in pairs
        )
        schema = pa.schema(
            {"node": pa.int64(), "other": pa.int64(), "similarity": pa.float64()}
        )
        return pa.Table.from_pylist(
            [edge for edge in scored_pairs if edge["similarity"]], schema
        )

    def _candidates(self) -> Iterator[tuple[int, int]]:
        for node, list_ids in self._probes.items():
            for other in set().union(
                *(self._members[list_id] for list_id in list_ids)
            ) - {node}:
                yield node, other

    def _similarity(self, node: int, other: int) -> float | None:
        """Return the Jaccard similarity, or None if it is below the threshold."""
        intersection_size = len(self._sets[node] & self._sets[other])
        union_size = len(self._sets[node]) + len(self._sets[other]) - intersection_size
        return (
            intersection_size / union_size
            if 100 * intersection_size >= self._percent * union_size
            else None
        )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Find components, first contracting each partition to stars to reduce global iterations."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        union_find = _UnionFind()
        for batch in batches:
            for node, root in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
                union_find.join(node, root)
        yield from union_find.stars().to_batches()

    n_partitions = 4 * edges.count() // MAX_TASK_CELLS.get(edges.sparkSession) + 1
    return find_connected_components(
        edges.coalesce(n_partitions).mapInArrow(contract_partition, edges.schema)
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _assign_component_ids(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    sort_key = F.struct(F.isnull("first_id"), "first_id", "text_key")
    representatives = with_group_aggregates(nodes, ["root"], first=F.min(sort_key))
    is_blank = F.col("n_shingles") == 0
    is_first = F.col("doc_id").eqNullSafe(F.col("first.first_id")) & (
        F.col("text_key") == F.col("first.text_key")
    )
    return docs.join(representatives.select("text_key", "first"), "text_key").select(
        "doc_id",
        "n_shingles",
        F.when(is_blank, F.col("doc_id"))
        .otherwise(F.col("first.first_id"))
        .alias("component_id"),
        "text_key",
        (is_blank | is_first).alias("is_first"),
    )
