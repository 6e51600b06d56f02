"""SimHash fingerprints (Charikar, 2002) and near-duplicate search (Manku, Jain and Das Sarma, 2007).

Only built-in Spark functions are used; no Python runs on the executors.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlake.functions.columns import ColumnOrName, as_column
from txlake.llm.words import WORD_PATTERN
from txlake.operators.graphs import connected_components
from txlake.operators.joins import Lookup
from txlake.sources.scratch import materialize, materialize_and_measure

BITS = 64

# Each long packs the vote counters for two bits into 32-bit halves, enough for a text of 33 million words.
_LANES = BITS // 2
_LOWEST_OF_EACH_HALF = 1 << 32 | 1
_MAX_WEIGHT = 64


def fingerprint_texts(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), shingle_words: int = 5
) -> DataFrame:
    """Return the ``keys`` and 64-bit SimHash ``fingerprint`` of each document's full text.

    Every occurrence of a lowercased shingle votes for the bits set in its hash and against the
    others. Votes are weighted by length, since long words are rarer and more informative. A text
    shorter than ``shingle_words`` is one shingle, and tied bits are 0, so a null or wordless text has
    fingerprint 0. Rows with equal keys, including null, are aggregated as one document, so
    duplicating a row has no effect.

    Votes are aggregated map-side, so the shuffle carries one row per document.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    word_cols = [f"_word{offset}" for offset in range(shingle_words)]
    num_shingles = f"greatest(size(_words) - {shingle_words - 1}, 1)"
    shifted = ", ".join(
        f"slice(_words, {offset + 1}, {num_shingles})"
        for offset in range(shingle_words)
    )
    length = " + ".join(
        f"coalesce(octet_length({word_col}), 0)" for word_col in word_cols
    )
    shingles = (
        docs.select(*keys, words.alias("_words"))
        .selectExpr(
            *keys, f"inline_outer(arrays_zip({shifted})) AS ({', '.join(word_cols)})"
        )
        .selectExpr(
            *keys,
            f"xxhash64({', '.join(word_cols)}) AS _hash",
            f"least({length}, {_MAX_WEIGHT}) AS _weight",
        )
    )
    lane_sums = (
        f"sum((_hash >>> {lane} & {_LOWEST_OF_EACH_HALF}) * _weight) AS _for{lane}"
        for lane in range(_LANES)
    )
    votes = shingles.groupBy(*keys).agg(
        F.sum("_weight").alias("_all"), *map(F.expr, lane_sums)
    )
    bit_weights = (
        f"(_for{bit % _LANES} >>> {bit // _LANES * 32} & {2**32 - 1})"
        for bit in range(BITS)
    )
    bits = " | ".join(
        f"(bigint(2 * {weight} > _all) << {bit})"
        for bit, weight in enumerate(bit_weights)
    )
    return votes.selectExpr(*keys, f"{bits} AS fingerprint")


def hamming_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(as_column(left).bitwiseXOR(as_column(right))) / BITS


def as_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as 16 hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), BITS // 4, "0")


def find_near_pairs(
    fingerprints: DataFrame, radius: int = 3, bucket_size: int = 128
) -> DataFrame:
    """Find all pairs (``low``, ``high``) of distinct ``fingerprint`` values within Hamming distance ``radius``.

    The bits are split into ``radius + 2`` blocks, so such a pair matches in at least two. There is one
    table per pair of blocks, keyed by a bit mask that is equivalent to permuting them to the front.
    Buckets larger than ``bucket_size`` are recursively split on their remaining bits by the same
    pigeonhole argument before comparison, so the result is exact and no task holds a larger bucket.
    """
    # A bucket above this size has more than ``radius`` unmasked bits, so splitting it makes progress.
    bucket_size = max(bucket_size, 2**radius)
    blocks = [
        sum(1 << bit for bit in range(BITS) if bit * (radius + 2) // BITS == n)
        for n in range(radius + 2)
    ]
    masks = ", ".join(
        f"{(sum(block_pair) + 2**63) % 2**64 - 2**63}L"
        for block_pair in combinations(blocks, 2)
    )
    distinct = materialize(fingerprints.select("fingerprint").dropna().distinct())
    entries = distinct.selectExpr("fingerprint", f"explode(array({masks})) AS mask")
    small_buckets = []
    while True:
        entries = entries.withColumn("key", F.expr("fingerprint & mask"))
        sizes = entries.groupBy("mask", "key").count()
        oversized, (num_oversized,) = materialize_and_measure(
            sizes.filter(F.col("count") > bucket_size), F.count("*")
        )
        if not num_oversized:
            return _pairs_within_radius(
                reduce(DataFrame.unionByName, small_buckets, entries), radius
            )
        mask_lookup = Lookup(
            oversized.select("mask", "key", _refine_masks(radius).alias("finer")),
            ["mask", "key"],
        )
        joined = mask_lookup.attach(entries, "left", spread_by="fingerprint")
        small_buckets.append(joined.filter("finer IS NULL").drop("finer"))
        entries = materialize(
            joined.select("fingerprint", F.explode("finer").alias("mask")).distinct()
        )


def with_class_ids(
    fingerprints: DataFrame, radius: int = 3, bucket_size: int = 128
) -> DataFrame:
    """Add ``class_id``: the smallest ``doc_id`` in each connected component of fingerprints linked within ``radius``.

    An existing ``class_id`` column is replaced. Null fingerprints form their own class. The input is
    scanned several times, so materialize it first.
    """
    edges = find_near_pairs(fingerprints, radius, bucket_size).selectExpr(
        "low AS node", "high AS neighbour"
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    min_ids = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    min_ids = min_ids.join(components, "fingerprint", "left")
    min_ids = materialize(
        min_ids.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    class_lookup = Lookup(
        min_ids.groupBy("component").agg(F.min("first_id").alias("class_id")),
        ["component"],
    )
    class_ids = class_lookup.attach(min_ids, spread_by="fingerprint").select(
        "fingerprint", "class_id"
    )
    return Lookup(class_ids, ["fingerprint"]).attach(
        fingerprints.drop("class_id"), spread_by="doc_id"
    )


def _refine_masks(radius: int) -> Column:
    """Extend the mask with each of ``radius + 1`` groups of unmasked bits. A near pair matches in at least one."""
    unmasked_bits = f"filter(transform(sequence(0, {BITS - 1}), bit -> 1L << bit), bit -> (mask & bit) = 0)"
    bit_group = (
        f"filter({unmasked_bits}, (bit, number) -> number % {radius + 1} = part)"
    )
    return F.expr(
        f"transform(sequence(0, {radius}), part -> aggregate({bit_group}, mask, (bits, bit) -> bits | bit))"
    )


def _pairs_within_radius(entries: DataFrame, radius: int) -> DataFrame:
    buckets = entries.groupBy("mask", "key").agg(
        F.collect_set("fingerprint").alias("members")
    )
    matches_sql = (
        f"filter(members, high -> low < high AND bit_count(low ^ high) <= {radius})"
    )
    members = buckets.filter("size(members) > 1").selectExpr(
        "members", "explode(members) AS low"
    )
    return members.selectExpr("low", f"explode({matches_sql}) AS high").distinct()
