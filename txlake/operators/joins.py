"""Join helpers that broadcast based on measured size and otherwise salt hot keys to handle skew."""

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from txlake.functions.columns import zero_if_null
from txlake.operators import bloom
from txlake.sources.scratch import checkpoint, checkpoint_with_metrics, materialize

# Session config keys and defaults: the broadcast size threshold, and the maximum rows per key in one task.
BROADCAST_BYTES = "spark.txlake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SHARD = "spark.txlake.rowsPerShard"
DEFAULT_ROWS_PER_SHARD = 100_000

_ROW_OVERHEAD_BYTES = 32
_PROBES_PER_SHARD = 100


class SizeEstimate(NamedTuple):
    """A DataFrame's row count and estimated memory footprint in a join's hash table."""

    rows: int
    bytes: int


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's size in a join's hash table, including variable-length columns."""
    size_exprs = [f"{_ROW_OVERHEAD_BYTES + 8 * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size_exprs.append(f"coalesce(4 * octet_length(to_json(`{field.name}`)), 0)")
    return F.expr(" + ".join(size_exprs))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if it fits the threshold. Intended for joins without hot keys.

    Adaptive query execution would also detect this, but only after shuffling the large side.
    """
    checkpointed, (size_bytes,) = checkpoint_with_metrics(
        df, F.sum(estimate_row_bytes(df.schema))
    )
    return (
        F.broadcast(checkpointed)
        if _fits_broadcast(df.sparkSession, size_bytes)
        else checkpointed
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns of the same name using null-safe equality."""
    return _join(left, right, keys, how, "<=>")


class Lookup:
    """A checkpointed lookup table with one or a few rows per key, for joining to large DataFrames.

    A small table is broadcast to avoid shuffling the large side. A large table uses a shuffle
    join in which each hot key is salted across as many tasks as it needs. Joins are null-safe.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        null_count_expr = F.expr(
            f"count_if({' OR '.join(f'`{key}` IS NULL' for key in keys)})"
        )
        self.table, (size_bytes, null_count) = checkpoint_with_metrics(
            table, F.sum(estimate_row_bytes(table.schema)), null_count_expr
        )
        self.keys = list(keys)
        self.is_small = _fits_broadcast(table.sparkSession, size_bytes)
        # Plain equality is faster than null-safe equality, and equivalent when the table has no null keys.
        self._equals = "<=>" if null_count else "="

    def attach(
        self,
        df: DataFrame,
        how: str = "inner",
        spread_by: str = "tx_id",
        origin: DataFrame | None = None,
    ) -> DataFrame:
        """Join the lookup table's columns to ``df``.

        Args:
            df: The large side of the join.
            how: ``inner`` or ``left``.
            spread_by: The column of ``df`` hashed to derive the salt. It should vary within a key.
            origin: The same rows before earlier joins, used to detect hot keys more cheaply.
        """
        if self.is_small:
            return _join(df, F.broadcast(self.table), self.keys, how, self._equals)
        hot_keys = self._hot_keys(df if origin is None else origin)
        num_shards = F.coalesce("_shards", F.lit(1))

        def with_shard(side: DataFrame, shard: Column) -> DataFrame:
            return (
                null_safe_join(side, hot_keys, self.keys, "left")
                .withColumn("_shard", shard)
                .drop("_shards")
            )

        salted = with_shard(df, F.pmod(F.xxhash64(spread_by), num_shards))
        replicated = with_shard(
            self.table, F.explode(F.sequence(F.lit(0), num_shards - 1))
        )
        return _join(
            salted, replicated.hint("merge"), [*self.keys, "_shard"], how, self._equals
        ).drop("_shard")

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        """Sample ``df`` to find keys that exceed the per-shard row limit, and the shard count for each.

        An estimate is sufficient because it affects only partitioning, never the join result.
        """
        max_rows = get_max_rows_per_shard(df.sparkSession)
        samples_per_shard = min(max_rows, _PROBES_PER_SHARD)
        sample_counts = (
            df.select(*self.keys)
            .sample(samples_per_shard / max_rows, seed=0)
            .groupBy(*self.keys)
            .count()
        )
        hot_keys = sample_counts.filter(F.col("count") > samples_per_shard).select(
            *self.keys, F.ceil(F.col("count") / samples_per_shard).alias("_shards")
        )
        # A checkpoint alone would inherit the input's size estimate, which would compound on each iteration of a loop.
        return broadcast_if_small(materialize(hot_keys))


class CountedLookup(Lookup):
    """A lookup with one row per key, whose ``count`` column holds that key's row count on the large side."""

    def __init__(self, table: DataFrame, keys: Sequence[str], count: str):
        super().__init__(table, keys)
        self.count = count

    @cached_property
    def busiest(self) -> Lookup:
        """A lookup of the most frequent keys that fit within the broadcast threshold."""
        # Safe to collect: there are at most sqrt(2 * n) distinct counts for n counted rows.
        sizes_by_count = (
            self.table.groupBy(self.count)
            .agg(F.sum(estimate_row_bytes(self.table.schema)))
            .collect()
        )
        remaining_bytes = _get_broadcast_threshold(self.table.sparkSession)
        for count, size_bytes in sorted(sizes_by_count, reverse=True):
            remaining_bytes -= size_bytes
            if remaining_bytes < 0:
                return Lookup(self.table.filter(F.col(self.count) > count), self.keys)
        return self

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        return self._counted_hot_keys

    @cached_property
    def _counted_hot_keys(self) -> DataFrame:
        """Hot keys derived from the counts, without sampling. Cached so all joins reuse one shuffle of the table."""
        num_shards = F.ceil(
            F.col(self.count) / get_max_rows_per_shard(self.table.sparkSession)
        )
        return broadcast_if_small(
            self.table.select(*self.keys, num_shards.alias("_shards")).filter(
                "_shards > 1"
            )
        )


def join_lookups(transactions: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left-join several lookups to ``transactions``, which may be scanned more than once.

    Large lookups are joined first to keep the small lookups' columns out of the shuffles. If every
    large lookup is a ``CountedLookup``, rows that match a most frequent key in each skip the shuffle.
    """

    def attach_all(df: DataFrame, tables: Sequence[Lookup]) -> DataFrame:
        return reduce(
            lambda joined, lookup: lookup.attach(joined, "left", origin=transactions),
            tables,
            df,
        )

    large_lookups = [lookup for lookup in lookups if not lookup.is_small]
    if large_lookups and all(
        isinstance(lookup, CountedLookup) for lookup in large_lookups
    ):
        broadcast_joined = attach_all(
            transactions, [lookup.busiest for lookup in large_lookups]
        )
        is_matched = reduce(
            and_, (F.isnotnull(lookup.count) for lookup in large_lookups)
        )
        unmatched = broadcast_joined.filter(~is_matched).select(*transactions.columns)
        enriched = broadcast_joined.filter(is_matched).unionByName(
            attach_all(unmatched, large_lookups)
        )
    else:
        enriched = attach_all(transactions, large_lookups)
    return attach_all(enriched, [lookup for lookup in lookups if lookup.is_small])


class KeySet:
    """A set of join keys used to filter a much larger table without shuffling it.

    The keys are broadcast if they fit. Otherwise a Bloom filter is broadcast, which holds about 20x
    as many keys, or up to 80x with a rising false positive rate. Beyond that, the large table
    goes through a regular join.

    Args:
        keys: A DataFrame of only the key columns, duplicates allowed. It is scanned more than once.
        size: The size of ``keys``, if already known.
    """

    def __init__(self, keys: DataFrame, size: SizeEstimate | None = None):
        self._keys = keys
        size = size or SizeEstimate(
            *keys.agg(
                F.count("*"), zero_if_null(F.sum(estimate_row_bytes(keys.schema)))
            ).first()
        )
        self._is_small = _fits_broadcast(keys.sparkSession, size.bytes)
        self._blocks = min(
            bloom.get_num_blocks(size.rows),
            _get_broadcast_threshold(keys.sparkSession) // bloom.BLOCK_BYTES,
        )
        self._has_filter = (
            not self._is_small
            and 0 < size.rows <= self._blocks * bloom.MAX_KEYS_PER_BLOCK
        )

    def screen(self, table: DataFrame) -> DataFrame:
        """Pre-filter ``table`` before a join, keeping all matching rows and possibly false positives."""
        key_cols = self._keys.columns
        if self._is_small:
            return table.join(F.broadcast(self._keys), key_cols, "left_semi")
        if self._has_filter:
            bloom_filter = F.broadcast(bloom.build(self._keys, key_cols, self._blocks))
            return (
                bloom.probe(table, key_cols, bloom_filter, self._blocks)
                .filter("maybe_present")
                .drop("maybe_present")
            )
        return table

    def split(self, table: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``table`` into candidate matches and definite non-matches, which can skip an outer join.

        The second DataFrame is empty if the keys are few enough to broadcast, or too many for a Bloom filter.
        """
        if not self._has_filter:
            return table, table.limit(0)
        key_cols = self._keys.columns
        bloom_filter = F.broadcast(
            checkpoint(bloom.build(self._keys, key_cols, self._blocks))
        )
        probed = bloom.probe(table, key_cols, bloom_filter, self._blocks)
        candidates = probed.filter("maybe_present")
        unmatched = probed.filter("NOT maybe_present")
        return candidates.drop("maybe_present"), unmatched.drop("maybe_present")

    def select(self, table: DataFrame) -> DataFrame:
        """Semi-join ``table`` to the keys, returning matching rows with no false positives."""
        candidates = self.screen(table)
        return (
            candidates
            if self._is_small
            else candidates.join(self._keys.distinct(), self._keys.columns, "left_semi")
        )


def build_tx_id_key_set(df: DataFrame, size: SizeEstimate | None = None) -> KeySet:
    """Build a ``KeySet`` from the ``tx_id`` column of ``df``. Passing ``size`` avoids a scan."""
    return KeySet(df.select("tx_id"), size)


def semi_join_on_tx_id(
    table: DataFrame, transactions: DataFrame, size: SizeEstimate
) -> DataFrame:
    """Semi-join ``table`` to ``transactions`` on ``tx_id``, given the ``size`` of the transaction ids.

    Filtering the table with ids too large to broadcast takes two scans and a shuffle of those ids.
    If the table has fewer cells than there are ids, its own ids pre-filter them instead, in one scan.
    """
    if not _fits_broadcast(table.sparkSession, size.bytes):
        id_bytes = estimate_row_bytes(table.select("tx_id").schema)
        table_id_size = SizeEstimate(
            *table.agg(F.count("*"), zero_if_null(F.sum(id_bytes))).first()
        )
        if table_id_size.rows * len(table.columns) < size.rows:
            return table.join(
                build_tx_id_key_set(table, table_id_size).screen(
                    transactions.select("tx_id")
                ),
                "tx_id",
                "left_semi",
            )
    return build_tx_id_key_set(transactions, size).select(table)


def get_max_rows_per_shard(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that one task should process."""
    return int(spark.conf.get(ROWS_PER_SHARD, str(DEFAULT_ROWS_PER_SHARD)))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES, str(DEFAULT_BROADCAST_BYTES)))


def _fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    return size_bytes <= _get_broadcast_threshold(spark)


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, equality_op: str
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` {equality_op} `{alias}`" for key, alias in aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(aliases), F.expr(join_condition), how
    ).drop(*aliases.values())
