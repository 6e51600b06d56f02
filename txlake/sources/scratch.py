"""Helpers that persist intermediate results to shared storage so they survive executor loss.

All data is written under the directory configured in ``spark.checkpoint.dir``.
"""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from txlake.functions.columns import alias_columns
from txlake.session import settings
from txlake.sources.files import StoragePath

# Parquet's default row group size, which caps how much a task buffers per open file.
_ROW_GROUP_BYTES = 128 * 2**20

_lock = threading.Lock()
_app_scratch_dirs: dict[str, str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    with _lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if not current_dir or not current_dir.startswith(
                StoragePath(spark, configured_dir).qualified()
            ):
                sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            temp_dir = f"file:{tempfile.gettempdir()}/txlake-{uuid.uuid4().hex}"
            StoragePath(spark, temp_dir).make_temporary_folder()
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted when the application exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    with _lock:
        if checkpoint_dir not in _app_scratch_dirs:
            scratch_dir = f"{checkpoint_dir}/txlake-{uuid.uuid4().hex}"
            StoragePath(spark, scratch_dir).make_temporary_folder()
            _app_scratch_dirs[checkpoint_dir] = scratch_dir
    return f"{_app_scratch_dirs[checkpoint_dir]}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet so that downstream reads get pruning and accurate size statistics."""
    return _write_and_read(frame, new_scratch_path(frame.sparkSession, "rows"))


@contextmanager
def staged(frame: DataFrame, *flags: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame until the context exits, so that long-running streams do not accumulate files.

    The data is partitioned by the boolean columns in ``flags``, so filters on them use partition pruning.
    """
    path = new_scratch_path(frame.sparkSession, "staged")
    with StoragePath(frame.sparkSession, path).short_lived_folder():
        yield (
            _write_partitioned(frame, f"{path}/rows", flags)
            if flags
            else _write_and_read(frame, f"{path}/rows")
        )


@contextmanager
def bucketed(frame: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Store a DataFrame as a bucketed table until the context exits, so that joins on ``keys`` do not shuffle it."""
    spark = frame.sparkSession
    table_name = f"txlake_bucketed_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, "bucketed")
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with StoragePath(spark, path).short_lived_folder():
        writer = frame.repartition(num_buckets, *keys).write.bucketBy(
            num_buckets, *keys
        )
        writer.saveAsTable(table_name, "parquet", path=f"{path}/rows")
        try:
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint an aggregate to truncate its lineage, with less fixed overhead than writing a table."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, *measures: Column
) -> tuple[DataFrame, list[int]]:
    """Checkpoint a DataFrame and collect count or sum metrics in the same pass."""
    return _save_with_metrics(checkpoint, frame, measures)


def materialize_and_measure(
    frame: DataFrame, *measures: Column
) -> tuple[DataFrame, list[int]]:
    """Materialize a DataFrame and collect count or sum metrics in the same pass."""
    return _save_with_metrics(materialize, frame, measures)


def _save_with_metrics(
    save: Callable[[DataFrame], DataFrame],
    frame: DataFrame,
    measures: tuple[Column, ...],
) -> tuple[DataFrame, list[int]]:
    observation = Observation()
    metric_names = [f"measure{index}" for index in range(len(measures))]
    saved_df = save(
        frame.observe(
            observation,
            *alias_columns(**dict(zip(metric_names, measures, strict=True))),
        )
    )
    metrics = observation.get
    return saved_df, [metrics[name] or 0 for name in metric_names]


def _write_and_read(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _write_partitioned(frame: DataFrame, path: str, flags: Sequence[str]) -> DataFrame:
    """Write partitioned Parquet and read it back. Concurrent writers avoid a sort and share one row group's memory."""
    spark = frame.sparkSession
    num_partitions = 2 ** len(flags)
    # Add one because Spark falls back to sorting as soon as it reaches this limit.
    with settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(num_partitions + 1)}
    ):
        frame.write.option(
            "parquet.block.size", _ROW_GROUP_BYTES // num_partitions
        ).partitionBy(*flags).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
