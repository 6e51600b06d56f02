"""Streaming state kept between micro-batches, so that each batch is processed incrementally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlake.functions.columns import alias_columns
from txlake.sources.files import StoragePath
from txlake.warehouse import Warehouse
from txlake.warehouse.folders import ParquetDirectory
from txlake.warehouse.specs import TableSpec


def deduplicate_stream(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Emit each key once, in the micro-batch where it first appears in either stream. Requires update mode.

    ``incoming`` has the key columns and an ``offered`` struct; ``existing`` streams the keys of a table.
    A key already in the table yields its row as ``stored``. Any other key yields its smallest ``offered``.

    The state is seeded from the table once and then updated from the new files that any job writes.
    An incoming row stays in state only until its key is read back from the table.
    """
    stored = existing.select(
        *(key for key in keys if key in existing.columns), F.struct("*").alias("stored")
    )
    # In a streaming query this is the micro-batch timestamp, which is stable across retries.
    combined = incoming.unionByName(stored, allowMissingColumns=True).withColumn(
        "seen_at", F.current_timestamp()
    )
    # Spark prunes a stream with no new data. The array round trip keeps both structs nullable, so the state schema is stable.
    nullable_structs = (
        F.array_min(F.array(name)).alias(name) for name in ("offered", "stored")
    )
    # Nulls sort first, so a stored row takes precedence over any incoming row.
    aggs = alias_columns(
        first=F.min(F.struct(*nullable_structs)),
        is_new=F.min("seen_at") == F.max("seen_at"),
    )
    return combined.groupBy(*keys).agg(*aggs).filter("is_new").select("first.*")


def extract_new_rows(deduplicated: DataFrame) -> DataFrame:
    """Return the new rows from ``deduplicate_stream`` output, flattening the ``offered`` struct."""
    return deduplicated.filter("offered IS NOT NULL").select("offered.*")


def begin_attempt(warehouse: Warehouse, flow_name: str, batch_id: int) -> bool:
    """Record that a sink is about to write a micro-batch, and return whether this may be a retry."""
    marker = StoragePath(
        warehouse.spark, f"{warehouse.checkpoint_path(flow_name)}/attempted-batch"
    )
    is_retry = marker.exists() and marker.read_text() in (str(batch_id), "")
    marker.write_text(str(batch_id))
    return is_retry


def get_running_totals_dir(
    warehouse: Warehouse, flow_name: str, spec: TableSpec, batch_id: int
) -> ParquetDirectory:
    """Return a batch's running totals directory. Two directories alternate, so a retry can still read the previous totals."""
    return ParquetDirectory(
        warehouse.spark,
        spec,
        f"{warehouse.checkpoint_path(flow_name)}/totals-{batch_id % 2}",
    )
