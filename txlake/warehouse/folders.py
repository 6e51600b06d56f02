"""Read and write a table's Parquet files, optionally bucketed by key."""

import hashlib
import secrets
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txlake.functions.dates import map_date_to_number
from txlake.functions.text import quote_sql_string
from txlake.sources.files import StoragePath, read_parquet_stream
from txlake.warehouse.specs import TableSpec

# Hadoop's committer publishes all finished tasks under this attempt id, which Spark leaves at 0.
# Each write uses its own id, otherwise a retry would also publish the files left behind by a killed write.
_COMMIT_ATTEMPT = "mapreduce.job.application.attempt.id"

_MAX_PARTITION_WRITE_TASKS = 64


def repartition_for_write(df: DataFrame, column: str) -> DataFrame:
    """Repartition to write small partitions in parallel. Adaptive execution would coalesce them into one task."""
    return df.repartition(
        min(
            df.sparkSession.sparkContext.defaultParallelism, _MAX_PARTITION_WRITE_TASKS
        ),
        column,
    )


class ParquetDirectory:
    """A Parquet dataset with one subdirectory per partition."""

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str):
        self.spark = spark
        self.spec = spec
        self.path = path

    def has_data(self) -> bool:
        """Return whether any data has been written."""
        return StoragePath(self.spark, self.path).has_data()

    def partitions(self) -> list[date]:
        """List the existing partition dates."""
        name_parts = (
            name.partition("=") for name in StoragePath(self.spark, self.path).names()
        )
        return [
            date.fromisoformat(value)
            for column, _, value in name_parts
            if column in self.spec.folder_columns
        ]

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written."""
        return (
            self._scan().select(*self.spec.schema.names)
            if self.has_data()
            else self.spec.no_rows(self.spark)
        )

    def read_stream(self) -> DataFrame:
        """Stream rows from all existing and future files. Rows are emitted again if their partition is rewritten."""
        StoragePath(self.spark, self.path).make_folder()
        return read_parquet_stream(self.spark, self.path, self._file_schema)

    def align(self, df: DataFrame) -> DataFrame:
        """Prepare rows for a join with the table on its key."""
        return df

    def distribute(self, df: DataFrame) -> DataFrame:
        """Rebalance rows across write tasks to split skewed dates and avoid small files."""
        return df.hint("rebalance", *self.spec.folder_columns)

    def file_totals(self) -> dict[date, tuple[int, int]]:
        """Return each partition's data file count and total bytes, without opening the files."""
        if not self.has_data():
            return {}
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(self.path)
        )
        totals = files.groupBy(F.regexp_extract("path", "=([^=/]+)/[^/]+$", 1)).agg(
            F.count("*"), F.sum("length")
        )
        return {
            date.fromisoformat(partition): (count, size)
            for partition, count, size in totals.collect()
        }

    def files_needed(self, partition_bytes: int, target_file_bytes: int) -> int:
        """Return the target file count for a partition of the given size."""
        return -(-partition_bytes // target_file_bytes)

    def into_files(self, df: DataFrame, counts: Mapping[date, int]) -> DataFrame:
        """Repartition rows so that each date partition gets at most the number of files in ``counts``."""
        column = self.spec.partition.name
        file_index = F.pmod(
            F.xxhash64(*self.spec.schema.names), map_date_to_number(column, counts)
        )
        return df.repartition(sum(counts.values()), column, file_index)

    def save(self, df: DataFrame, overwrite: bool) -> None:
        """Append the rows, or overwrite only the partitions present in ``df``.

        Old partitions are replaced only after every task has finished, so a write can read
        the partitions it overwrites, and a lost task can be retried safely.
        """
        sort_columns = [*self.spec.folder_columns, *self.spec.sort_by]
        writer = (df.sortWithinPartitions(*sort_columns) if sort_columns else df).write
        writer = writer.option("partitionOverwriteMode", "dynamic").option(
            _COMMIT_ATTEMPT, _new_attempt_id()
        )
        writer.parquet(
            self.path,
            "overwrite" if overwrite else "append",
            self.spec.folder_columns or None,
        )

    def clear(self, partition: date) -> None:
        """Truncate one partition by overwriting it with an empty DataFrame."""
        column = self.spec.partition.name
        writer = (
            self.spec.no_rows(self.spark)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        writer.partitionBy(column).parquet(f"{self.path}/{column}={partition}")

    @property
    def _file_schema(self) -> StructType:
        """The schema with the partition column last, matching Spark's column order."""
        return StructType(
            sorted(
                self.spec.schema,
                key=lambda field: field.name in self.spec.folder_columns,
            )
        )

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(self._file_schema).parquet(self.path)


class BucketedParquetDirectory(ParquetDirectory):
    """A Parquet dataset that is also bucketed by the table's key, so joins on that key never shuffle the table.

    Spark reads bucketing metadata only from its catalog, so the directory is registered as an external table.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str, buckets: int):
        super().__init__(spark, spec, path)
        self.buckets = buckets
        self._name = f"txlake_{spec.name}_{hashlib.sha256(f'{path}:{buckets}'.encode()).hexdigest()[:16]}"

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition rows to match the buckets. If they had more partitions, Spark would shuffle the table instead."""
        return df.repartition(self.buckets, *self.spec.key)

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition rows into one write task per bucket."""
        return self.align(df)

    def files_needed(self, partition_bytes: int, target_file_bytes: int) -> int:
        """Return the target file count: one per bucket, regardless of partition size."""
        return self.buckets

    def into_files(self, df: DataFrame, counts: Mapping[date, int]) -> DataFrame:
        """Repartition rows into one write task per bucket."""
        return self.align(df)

    def save(self, df: DataFrame, overwrite: bool) -> None:
        """Append the rows, or overwrite only the partitions present in ``df``."""
        self._register()
        self.spark.sql(
            f"ALTER TABLE {self._name} SET SERDEPROPERTIES ('{_COMMIT_ATTEMPT}' = '{_new_attempt_id()}')"
        )
        df.select(*self._file_schema.names).write.insertInto(self._name, overwrite)

    def _scan(self) -> DataFrame:
        self._register()
        self.spark.catalog.recoverPartitions(self._name)
        return self.spark.table(self._name)

    def _register(self) -> None:
        columns_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}"
            for field in self._file_schema
        )
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self._name} ({columns_ddl})
            USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
            PARTITIONED BY ({self.spec.partition.name})
            CLUSTERED BY ({", ".join(self.spec.key)}) SORTED BY ({", ".join(self.spec.sort_by)})
            INTO {self.buckets} BUCKETS
            LOCATION {quote_sql_string(self.path)}
            """)


def _new_attempt_id() -> int:
    return secrets.randbits(31)
