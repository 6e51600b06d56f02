"""Near-duplicate detection with SetSketch: LSH banding, joint estimation, then verification on the full sets.

1. Sketch each text once. Texts with identical shingle sets collapse into one node.
2. Bucket nodes that match in a band. Each node picks the best-connected node in its buckets as its leader.
3. Compare each leader and its followers in tiles of bounded size. This resolves a cluster of near
   duplicates in time linear in its size, however large it is.
4. Compare the remaining candidates that share a bucket in further tiles, so bucket size is never capped.
5. Emit only spanning edges from each tile. Their connected components are the duplicate groups.

Node pairs are never materialized as rows, and only the texts of nodes that share a bucket are compared.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlake.llm.arrays import Lists
from txlake.llm.batches import (
    Columns,
    map_batches,
    map_texts,
    slice_batches,
    text_or_empty,
)
from txlake.llm.setsketch import sketch
from txlake.llm.shingles import Similarity, link_tile, shingle_sets
from txlake.operators.graphs import connected_components
from txlake.operators.joins import Lookup, broadcast_if_small, null_safe_join
from txlake.operators.ordering import get_first_per_key
from txlake.sources.scratch import materialize, materialize_and_measure

BLOCK_DOCS = 512
# A text with more shingles than this counts as multiple documents when sizing blocks.
_SHINGLES_PER_DOC = 2048

# The key that identifies rows even with null or duplicate ids, and the sort order that picks the row to keep.
_ROW_KEY = ["doc_id", "text_hash"]
_PRECEDENCE_COLUMNS = ["is_unnamed", *_ROW_KEY]


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Group full texts that are direct or transitive near duplicates, returning one row per input row.

    - ``n_shingles``: the size of the shingle set after ASCII lowercasing. Null texts and texts without
      words have no shingles and never match.
    - ``component_id``: the smallest id in the group, null only if all of its ids are null.
    - ``kept``: whether the row is that document. If different texts share that id, only one is kept.
      Duplicate rows get the same value.

    A task compares at most two blocks of about ``block_docs`` texts at a time.
    """
    return _assign_duplicate_groups(docs, similarity, block_docs).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Return exactly one row per duplicate group, plus every row without words, preserving all columns."""
    assignments = _assign_duplicate_groups(docs, similarity, block_docs).filter(
        "n_shingles > 0"
    )
    affected = broadcast_if_small(
        assignments.groupBy(*_ROW_KEY, "kept").count().filter("count > 1 OR NOT kept")
    )
    join_condition = F.expr(
        "docs.doc_id <=> affected.doc_id AND xxhash64(docs.text) = affected.text_hash"
    )
    docs = docs.alias("docs")
    affected = affected.alias("affected")
    deduplicated = docs.join(
        affected.filter("kept"), join_condition, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return docs.join(affected, join_condition, "left_anti").union(deduplicated)


def _assign_duplicate_groups(
    docs: DataFrame, similarity: Similarity, block_docs: int
) -> DataFrame:
    texts = docs.select("doc_id", text_or_empty()).withColumn(
        "text_hash", F.xxhash64("text")
    )
    schema = "n_shingles long, digest binary, registers binary"
    sketches = materialize(
        map_texts(texts, partial(_sketch_texts, similarity), schema, carry=_ROW_KEY)
    )
    non_empty = sketches.filter("n_shingles > 0").withColumn(
        "is_unnamed", F.isnull("doc_id")
    )
    distinct = get_first_per_key(
        non_empty, ["digest"], _PRECEDENCE_COLUMNS, count_as="copies"
    )
    nodes = materialize(distinct.withColumn("node", F.monotonically_increasing_id()))

    components = connected_components(
        _EdgeFinder(similarity, block_docs).links(nodes, texts)
    )
    grouped = nodes.join(components, "node", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    grouped = materialize(
        grouped.select(
            "digest",
            *_PRECEDENCE_COLUMNS,
            F.coalesce("component", "node").alias("component"),
        )
    )
    canonical = get_first_per_key(
        grouped.drop("digest"), ["component"], _PRECEDENCE_COLUMNS
    )
    canonical = Lookup(
        canonical.selectExpr(
            "component", "doc_id AS first_id", "text_hash AS first_hash"
        ),
        ["component"],
    )
    by_digest = Lookup(
        canonical.attach(grouped.select("digest", "component"), spread_by="digest"),
        ["digest"],
    )
    return by_digest.attach(sketches, "left", spread_by="doc_id").selectExpr(
        *_ROW_KEY,
        "n_shingles",
        "coalesce(first_id, doc_id) AS component_id",
        "component IS NULL OR (doc_id <=> first_id AND text_hash = first_hash) AS kept",
    )


class _EdgeFinder:
    """Finds enough edges (``node``, ``neighbour``) to connect each group of near duplicates."""

    def __init__(self, similarity: Similarity, block_docs: int):
        self._similarity = similarity
        self._block_share = (
            F.greatest(F.lit(1), F.col("n_shingles") / _SHINGLES_PER_DOC) / block_docs
        )

    def links(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        buckets = self._shared_buckets(nodes)
        followers = materialize(
            _choose_leaders(buckets).join(
                nodes.select("node", "n_shingles", *_ROW_KEY), "node"
            )
        )
        node_keys = broadcast_if_small(followers.select("node", *_ROW_KEY))
        texts = materialize(
            null_safe_join(texts, node_keys, _ROW_KEY)
            .select("node", "text")
            .dropDuplicates(["node"])
        )

        block_counts = Lookup(
            followers.groupBy("leader").agg(self._blocks().alias("blocks")), ["leader"]
        )
        followers = block_counts.attach(followers, spread_by="node")
        follower_tiles = followers.filter("node <> leader").selectExpr(
            "node",
            "xxhash64(leader, pmod(xxhash64(node), blocks)) AS tile",
            "node AS side",
        )
        # Replicate the leader to each tile of its cluster, with the lowest side so edges point to it where possible.
        leader_tiles = block_counts.table.selectExpr(
            "leader", "explode(sequence(0L, blocks - 1)) AS block"
        )
        leader_tiles = leader_tiles.selectExpr(
            "leader AS node", "xxhash64(leader, block) AS tile", "-1L AS side"
        )
        initial_edges = materialize(
            self._link_tiles(follower_tiles.union(leader_tiles), texts)
        )

        # Split each cluster into a resolved (even `party`) and an unresolved (odd `party`) subgroup. A resolved
        # subgroup needs no more internal comparisons: its nodes all shared one tile or all connect to the leader.
        is_unresolved = "blocks > 1 AND coalesce(neighbour, node) <> leader"
        subgroups = followers.join(initial_edges, "node", "left")
        subgroups = subgroups.selectExpr(
            "node", "n_shingles", f"2 * leader + int({is_unresolved}) AS party"
        )
        candidates, (count, unresolved_count) = materialize_and_measure(
            _candidate_pairs(buckets, subgroups),
            F.count("*"),
            F.count_if(_is_ungrouped("party")),
        )
        if unresolved_count:
            candidates = materialize(
                candidates.join(self._outsiders(candidates, texts), "node", "left_anti")
            )
        return (
            initial_edges.union(self._link_tiles(self._seat(candidates), texts))
            if count
            else initial_edges
        )

    def _shared_buckets(self, nodes: DataFrame) -> DataFrame:
        """Return ``node``, ``bucket`` and the bucket's ``count`` for LSH buckets with more than one node."""
        rows, bands = self._similarity.banding
        banded = nodes.selectExpr(
            "node", "registers", f"explode(sequence(0, {bands - 1})) AS band"
        )
        banded = banded.selectExpr(
            "node",
            f"xxhash64(band, substring(registers, band * {rows} + 1, {rows})) AS bucket",
        )
        shared_buckets = Lookup(
            banded.groupBy("bucket").count().filter("count > 1"), ["bucket"]
        )
        return materialize(shared_buckets.attach(banded, spread_by="node"))

    def _outsiders(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        """Return unresolved nodes that share too few shingles with other candidates to reach the threshold.

        Such nodes fill the large buckets formed by texts that have only one passage in common.
        """
        relevant = candidates.filter(_is_ungrouped("party") | _is_ungrouped("other"))
        find_owners = partial(_find_shingle_owners, self._similarity)
        shingles = map_batches(
            texts.join(relevant, "node", "left_semi"),
            find_owners,
            "shingle long, node long",
        )
        sole_owners = shingles.groupBy("shingle").agg(
            F.expr("if(count(*) = 1, max(node), NULL) AS node")
        )
        unresolved = (
            candidates.filter(_is_ungrouped("party"))
            .select("node", "n_shingles")
            .distinct()
        )
        too_few_shared = (
            f"100 * (n_shingles - count) < {self._similarity.percent} * n_shingles"
        )
        return unresolved.join(sole_owners.groupBy("node").count(), "node").filter(
            too_few_shared
        )

    def _seat(self, candidates: DataFrame) -> DataFrame:
        """Split each pair of candidate subgroups into blocks and assign a tile to each cross pair of blocks."""
        candidates = candidates.withColumns(
            {"low": F.least("party", "other"), "high": F.greatest("party", "other")}
        )
        count_exprs = (
            self._blocks(F.col("party") == F.col(side)).alias(f"{side}_blocks")
            for side in ("low", "high")
        )
        block_counts = candidates.groupBy("low", "high").agg(*count_exprs).dropna()
        return (
            Lookup(block_counts, ["low", "high"])
            .attach(candidates, spread_by="node")
            .selectExpr(
                "node",
                "other",
                "xxhash64(party, pmod(xxhash64(node), if(party = low, low_blocks, high_blocks))) AS block",
                "explode(sequence(0L, if(party = low, high_blocks, low_blocks) - 1)) AS number",
            )
            .withColumn("opposite", F.xxhash64("other", "number"))
            .selectExpr(
                "node",
                "xxhash64(least(block, opposite), greatest(block, opposite)) AS tile",
                "if(block = opposite, node, block) AS side",
            )
        )

    def _link_tiles(self, tile_assignments: DataFrame, texts: DataFrame) -> DataFrame:
        tiles = (
            tile_assignments.join(texts, "node")
            .repartition("tile")
            .sortWithinPartitions("tile", "side")
        )
        return map_batches(
            tiles,
            partial(_find_tile_edges, self._similarity),
            "node long, neighbour long",
        )

    def _blocks(self, counts: Column | None = None) -> Column:
        """Count the blocks needed for a group's nodes, optionally filtered by ``counts``; null if none match."""
        return F.ceil(
            F.sum(
                self._block_share
                if counts is None
                else F.when(counts, self._block_share)
            )
        )


def _choose_leaders(buckets: DataFrame) -> DataFrame:
    """Pick each node's ``leader``: the node in its buckets with the largest total bucket size."""
    priority = F.struct(
        F.sum("count").over(Window.partitionBy("node")).alias("reach"),
        F.col("node").alias("leader"),
    )
    bucket_leaders = (
        buckets.withColumn("standing", priority)
        .groupBy("bucket")
        .agg(F.max("standing").alias("standing"))
    )
    candidates = Lookup(
        bucket_leaders.select("bucket", "standing.*"), ["bucket"]
    ).attach(buckets, spread_by="node")
    return candidates.groupBy("node").agg(
        F.max(F.struct("reach", "leader"))["leader"].alias("leader")
    )


def _candidate_pairs(buckets: DataFrame, subgroups: DataFrame) -> DataFrame:
    """Pair each node with every subgroup (``other``) in its buckets that it has not been compared with yet."""
    members = buckets.join(subgroups, "node")
    others = members.selectExpr("bucket", "party AS other").distinct()
    needs_comparison = (
        F.count("*").over(Window.partitionBy("bucket")) > 1
    ) | _is_ungrouped("other")
    others = (
        others.withColumn("is_contested", needs_comparison)
        .filter("is_contested")
        .drop("is_contested")
    )
    pairs = Lookup(others, ["bucket"]).attach(members, spread_by="node", origin=buckets)
    return (
        pairs.filter(F.expr("party <> other") | _is_ungrouped("party"))
        .select(*subgroups.columns, "other")
        .distinct()
    )


def _is_ungrouped(subgroup_col: str) -> Column:
    return F.col(subgroup_col) % 2 == 1


def _sketch_texts(similarity: Similarity, texts: pa.Array) -> Columns:
    sets = shingle_sets(texts, similarity.words)
    return {
        "n_shingles": sets.lengths,
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets.split()],
        "registers": [
            registers.tobytes()
            for registers in sketch(sets, similarity.banding.registers)
        ],
    }


def _find_shingle_owners(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each slice's distinct shingles with the node that contains each one, or null if several do."""
    for batch in slice_batches(batches):
        sets = shingle_sets(batch["text"], similarity.words)
        shingles, first_indices, counts = np.unique(
            sets.values, return_index=True, return_counts=True
        )
        owners = batch["node"].to_numpy()[sets.owners[first_indices]]
        yield {
            "shingle": shingles.view(np.int64),
            "node": pa.array(owners, mask=counts > 1),
        }


def _find_tile_edges(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def iter_tile_rows() -> Iterator[tuple]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], similarity.words)
            key_columns = (batch[name].to_pylist() for name in ("tile", "node", "side"))
            yield from zip(
                *key_columns,
                sets.split(),
                sketch(sets, similarity.banding.registers),
                strict=True,
            )

    for _, rows in groupby(iter_tile_rows(), itemgetter(0)):
        _, nodes, sides, sets, registers = zip(*rows, strict=True)
        nodes, sets = np.array(nodes), Lists(
            np.concatenate(sets), np.array([len(shingles) for shingles in sets])
        )
        roots = nodes[link_tile(sets, np.array(registers), np.array(sides), similarity)]
        if (has_edge := roots != nodes).any():
            yield {"node": nodes[has_edge], "neighbour": roots[has_edge]}
