"""Reads and constraint-checked writes for a single warehouse table."""

import json
import logging
from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txlake.functions.dates import is_in_dates
from txlake.operators.joins import KeySet
from txlake.operators.ordering import get_first_per_key
from txlake.sources.files import StoragePath, read_parquet_stream
from txlake.sources.scratch import materialize
from txlake.warehouse.constraints import (
    UNIQUE_KEY,
    ConstraintError,
    WriteStats,
    validate_and_collect_stats,
)
from txlake.warehouse.folders import BucketedParquetDirectory, ParquetDirectory
from txlake.warehouse.key_filter import KeyFilter
from txlake.warehouse.specs import KEY_FILTER, TableSpec
from txlake.warehouse.swaps import PartitionSwapManager

log = logging.getLogger(__name__)


class LoadCounts(NamedTuple):
    """A load's input row count, inserted row count and input partitions."""

    offered: int
    inserted: int
    partitions: list[date]


class Table:
    """A single-writer Parquet table.

    Each write validates the table's constraints first and changes nothing if any are violated. The input
    is evaluated more than once, so pass a plain scan or a materialized DataFrame. Callers that have
    already validated the same rows on the same key can pass those stats as ``offer`` to save a scan.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str):
        self.spark = spark
        self.spec = spec
        self.path = path
        self.key_filter = KeyFilter(
            ParquetDirectory(spark, KEY_FILTER, f"{path}.filter"), spec.key
        )
        self._definition = StoragePath(spark, f"{path}/_table.json")
        definition = (
            json.loads(self._definition.read_text())
            if self._definition.exists()
            else {}
        )
        self._history: str | None = definition.get("history")
        self._buckets: int | None = definition.get("buckets")

    def create(self, history: str | None = None, buckets: int | None = None) -> bool:
        """Create the table if it does not exist, and return whether it was created.

        Args:
            history: Path to the table's initial Parquet data. It is read in place and never
                modified, giving a zero-copy clone regardless of table size.
            buckets: Number of buckets on the key, for tables too large to shuffle on every load.
        """
        if self._definition.exists() or self._folder.has_data():
            return False
        self._define(history, buckets)
        return True

    def read(self) -> DataFrame:
        """Return all current rows, or an empty DataFrame if the table has no data yet."""
        written_df = self.read_written()
        return (
            self.read_history().unionByName(written_df) if self._history else written_df
        )

    def read_history(self) -> DataFrame:
        """Return the historical rows the table was created from, if any."""
        if self._history is None:
            return self.spec.no_rows(self.spark)
        return self.spec.project(
            self.spark.read.schema(self.spec.schema).parquet(self._history)
        )

    def read_written(self) -> DataFrame:
        """Return the rows written to the table, excluding the history it was created from."""
        return self._swaps.read()

    def taken_keys(self) -> DataFrame:
        """Return the keys of all current and retired (deleted) rows."""
        return self.read().select(*self.spec.key).union(self._retired.read())

    def follow_keys(self, *columns: str) -> DataFrame:
        """Stream every current, retired and future key at least once, along with the requested ``columns``.

        The requested columns are null for retired rows.
        """
        self._swaps.complete()
        streams = [self._folder.read_stream(), self._retired.read_stream()]
        if self._history:
            streams.append(
                read_parquet_stream(self.spark, self._history, self.spec.schema)
            )
        stream_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), streams
        )
        return stream_df.select(*self.spec.key, *columns)

    def file_counts(self) -> dict[date, int]:
        """Return the number of data files in each partition."""
        return {
            partition: file_count
            for partition, (file_count, _) in self._folder.file_totals().items()
        }

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is neither in the table nor retired."""
        return self._without(df, self._stored_parts(self.spec.key), list(self.spec.key))

    def append(self, df: DataFrame) -> int:
        """Append all rows and return the count. A duplicate key rejects the entire batch."""
        key = list(self.spec.key)
        stats = validate_and_collect_stats(self.spec, df, key, unique=True)
        if not stats.row_count:
            return 0
        if key and set(key) <= set(df.columns):
            conflict_count = sum(
                df.join(keys_df, key, "left_semi").count()
                for keys_df in self._stored_keys(df, key, stats)
            )
            if conflict_count:
                raise ConstraintError(self.spec.name, {UNIQUE_KEY: conflict_count})
        return self._write(df)

    def insert_absent(
        self,
        df: DataFrame,
        order_by: Sequence[str] = (),
        key: Sequence[str] = (),
        offer: WriteStats | None = None,
    ) -> LoadCounts:
        """Deduplicate on ``key``, keeping the first row by ``order_by``, and insert rows with new keys.

        Existing rows are never updated, so rerunning a completed or interrupted load inserts only the
        missing rows. ``key`` defaults to the table's unique key.
        """
        key = list(key or self.spec.key)
        offer = offer or validate_and_collect_stats(self.spec, df, key, unique=False)
        inserted_count = 0
        if offer.row_count:
            selected_columns = [
                name
                for name in df.columns
                if name in self.spec.schema.names or name in order_by
            ]
            deduplicated_df = get_first_per_key(
                df.select(*selected_columns), key, order_by
            )
            inserted_count = self._write(
                self._without(deduplicated_df, self._stored_keys(df, key, offer), key)
            )
        log.info(
            "%s: inserted %d of %d offered rows",
            self.spec.name,
            inserted_count,
            offer.row_count,
        )
        return LoadCounts(offer.row_count, inserted_count, offer.partitions)

    def insert_new(
        self, df: DataFrame, maybe_stored: bool = False, offer: WriteStats | None = None
    ) -> LoadCounts:
        """Insert rows whose keys are known to be distinct and new, without reading the table.

        Set ``maybe_stored`` to check for existing keys anyway, such as when retrying a write.
        """
        if maybe_stored:
            return self.insert_absent(df, offer=offer)
        offer = offer or validate_and_collect_stats(
            self.spec, df, self.spec.key, unique=False
        )
        return LoadCounts(
            offer.row_count, self._write(df) if offer.row_count else 0, offer.partitions
        )

    def upsert(self, df: DataFrame) -> int:
        """Upsert rows by key, rewriting only affected partitions. Other rows are preserved even after a crash."""
        key = list(self.spec.key)
        if self._history or not self._fixes_partition(key):
            raise ValueError(f"{self.spec.name} is append-only")
        stats = validate_and_collect_stats(self.spec, df, key, unique=True)
        self._swaps.complete()
        if set(stats.partitions) & set(self._folder.partitions()):
            retained_df = self._read_partitions(stats.partitions).join(
                df.select(*key), key, "left_anti"
            )
            self._swap_in(df, retained_df, stats.partitions)
        elif stats.row_count:
            self._write(df, overwrite=True)
        log.info("%s: upserted %d rows", self.spec.name, stats.row_count)
        return stats.row_count

    def replace(self, df: DataFrame, partitions: Iterable[date] = ()) -> int:
        """Overwrite the partitions present in ``df`` and clear any others listed in ``partitions``."""
        stats = validate_and_collect_stats(self.spec, df, self.spec.key, unique=True)
        partitions_to_clear = (
            set(partitions)
            .intersection(self._folder.partitions())
            .difference(stats.partitions)
        )
        self._write(df, overwrite=True)
        for partition in partitions_to_clear:
            self._folder.clear(partition)
        return stats.row_count

    def rewrite(self, df: DataFrame) -> int:
        """Overwrite the entire table with ``df`` and detach it from its history."""
        stats = validate_and_collect_stats(self.spec, df, self.spec.key, unique=True)
        self._swaps.complete()
        if partitions := self._folder.partitions():
            self._swap_in(df, self.spec.no_rows(self.spark), partitions)
        else:
            self._write(df, overwrite=True)
        if self._history:
            self._define(None, self._buckets)
        return stats.row_count

    def retire(
        self,
        df: DataFrame,
        whole_partitions: bool = False,
        offer: WriteStats | None = None,
    ) -> int:
        """Delete rows, keeping their keys as tombstones to prevent reuse, and return the row count.

        Set ``whole_partitions`` when ``df`` covers entire partitions to skip the anti join for retained rows.
        """
        if self._history:
            raise ValueError(
                f"{self.spec.name} shares its history, which cannot be changed"
            )
        self._swaps.complete()
        key = list(self.spec.key)
        offer = offer or validate_and_collect_stats(
            replace(self.spec, checks={}), df, key, unique=False
        )
        if offer.row_count:
            self._retired.save(
                self._retired.distribute(df.select(*key)), overwrite=False
            )
            retained_df = self._read_partitions(offer.partitions).join(
                df.select(*key), key, "left_anti"
            )
            self._swaps.swap(
                self.spec.no_rows(self.spark) if whole_partitions else retained_df,
                offer.partitions,
            )
        return offer.row_count

    def compact(self, cutoff_date: date, target_file_bytes: int) -> list[date]:
        """Compact partitions before ``cutoff_date`` that have too many files for their size, and return their dates.

        Raises:
            OSError: If the rewritten rows do not match the original checksum. No data is lost.
        """
        self._swaps.complete()
        target_file_counts = {
            partition: self._folder.files_needed(size_bytes, target_file_bytes)
            for partition, (file_count, size_bytes) in sorted(
                self._folder.file_totals().items()
            )
            if partition < cutoff_date
            and file_count > self._folder.files_needed(size_bytes, target_file_bytes)
        }
        if target_file_counts:
            df = self._read_partitions(list(target_file_counts))
            expected_checksum = _compute_checksum(df)

            def verify_checksum(compacted_df: DataFrame) -> None:
                if _compute_checksum(compacted_df) != expected_checksum:
                    raise OSError(f"compacting {self.spec.name} would change its rows")

            self._swaps.swap(
                df,
                list(target_file_counts),
                partial(self._folder.into_files, counts=target_file_counts),
                verify_checksum,
            )
        return list(target_file_counts)

    @property
    def _swaps(self) -> PartitionSwapManager:
        return PartitionSwapManager(self._folder)

    @property
    def _retired(self) -> ParquetDirectory:
        """The tombstone directory holding the keys of deleted rows. Retries may write duplicates."""
        tombstone_spec = TableSpec(
            f"retired {self.spec.name}",
            [self.spec.schema[name] for name in self.spec.key],
        )
        return ParquetDirectory(self.spark, tombstone_spec, f"{self.path}.retired")

    @property
    def _folder(self) -> ParquetDirectory:
        if self._buckets:
            return BucketedParquetDirectory(
                self.spark, self.spec, self.path, self._buckets
            )
        return ParquetDirectory(self.spark, self.spec, self.path)

    def _define(self, history: str | None, buckets: int | None) -> None:
        definition = {
            "schema": self.spec.schema.jsonValue(),
            "history": history,
            "buckets": buckets,
        }
        self._definition.write_text(json.dumps(definition))
        self._history, self._buckets = history, buckets

    def _read_partitions(self, partitions: Sequence[date]) -> DataFrame:
        return self.read().filter(is_in_dates(self.spec.partition.name, partitions))

    def _stored_parts(self, key: Sequence[str]) -> list[DataFrame]:
        """Return the history, written rows and retired keys separately, because a union would lose the bucketing."""
        existing_dfs = [self.read_history()] if self._history else []
        if self._swaps.has_rows():
            existing_dfs.append(self.read_written())
        if tuple(key) == self.spec.key and self._retired.has_data():
            existing_dfs.append(self.spec.project(self._retired.read()))
        return existing_dfs

    def _fixes_partition(self, key: Sequence[str]) -> bool:
        return self.spec.partition is not None and self.spec.partition.source in key

    def _stored_keys(
        self, df: DataFrame, key: list[str], offer: WriteStats
    ) -> list[DataFrame]:
        """Return the existing keys that may conflict with those in ``df``."""
        existing_dfs = self._stored_parts(key)
        # Upstream IDs increase over time, so Parquet min/max statistics let range filters skip most files.
        for name, bounds in offer.ranges.items():
            existing_dfs = [
                existing_df.filter(F.col(name).between(*bounds))
                for existing_df in existing_dfs
            ]
        if self._fixes_partition(key):
            existing_dfs = [
                existing_df.filter(
                    is_in_dates(self.spec.partition.name, offer.partitions)
                )
                for existing_df in existing_dfs
            ]
        keys_df = self.spec.project(df).select(*key)
        key_set_size = offer.keys
        if tuple(key) == self.spec.key and self.key_filter.is_built():
            keys_df = materialize(
                self.key_filter.probe(keys_df).filter("maybe_present").select(*key)
            )
            key_set_size = None
        input_keys = KeySet(keys_df, key_set_size)
        candidate_dfs = [
            input_keys.screen(existing_df.select(*key)) for existing_df in existing_dfs
        ]
        # Only the table's declared key is guaranteed unique, so deduplicate any other key.
        return (
            candidate_dfs
            if tuple(key) == self.spec.key
            else [candidate_df.distinct() for candidate_df in candidate_dfs]
        )

    def _without(
        self, df: DataFrame, existing_dfs: list[DataFrame], key: list[str]
    ) -> DataFrame:
        """Return the rows of ``df`` whose key does not appear in any of ``existing_dfs``."""
        if existing_dfs:
            df = self._folder.align(df)
        for existing_df in existing_dfs:
            # Use a left join and filter: Spark would push an anti join below the bucket alignment, defeating it.
            marked_keys_df = existing_df.select(*key, F.lit(True).alias("_stored"))
            df = (
                df.join(marked_keys_df, key, "left")
                .filter("_stored IS NULL")
                .drop("_stored")
            )
        return df

    def _write(self, df: DataFrame, overwrite: bool = False) -> int:
        """Write ``df`` and return the number of rows written.

        IDs are assigned and rows are counted after the last shuffle. Each task in that stage commits
        exactly once, so recomputing lost tasks affects neither.
        """
        self._swaps.complete()
        self.key_filter.extend(df)
        output_df = self._numbered(self._folder.distribute(self.spec.project(df)), df)
        observation = Observation()
        self._folder.save(
            output_df.observe(observation, F.count("*").alias("rows")), overwrite
        )
        return observation.get["rows"]

    def _swap_in(
        self, df: DataFrame, retained_df: DataFrame, partitions: Sequence[date]
    ) -> None:
        self.key_filter.extend(df)
        output_df = self._folder.distribute(
            self.spec.project(df).unionByName(retained_df)
        )
        self._swaps.swap(self._numbered(output_df, df), partitions)

    def _numbered(self, output_df: DataFrame, input_df: DataFrame) -> DataFrame:
        serial_col = self.spec.serial
        if not serial_col or serial_col in input_df.columns:
            return output_df
        max_id = max(
            (
                existing_df.agg(F.max(serial_col)).first()[0] or 0
                for existing_df in self._stored_parts([serial_col])
            ),
            default=0,
        )
        return output_df.withColumn(
            serial_col,
            F.coalesce(serial_col, F.monotonically_increasing_id() + max_id + 1),
        )


def _compute_checksum(df: DataFrame) -> tuple:
    """Return the row count and an order-independent hash sum that distinguishes nulls from empty strings."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return tuple(df.agg(F.count("*"), F.sum(row_hash.cast("decimal(20)"))).first())
