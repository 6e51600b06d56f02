"""Warehouse provisioning from a snapshot of existing tables."""

from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession

from txlake.session import run_in_parallel
from txlake.sources.files import StoragePath
from txlake.sources.scratch import new_scratch_path
from txlake.sources.snapshot import read_table, table_path
from txlake.warehouse import Warehouse, specs
from txlake.warehouse.specs import TableSpec

_APPEND_ONLY = (specs.TRANSACTIONS.name, specs.ANOMALIES.name)


def import_snapshot(
    warehouse: Warehouse, data_dir: str, id_buckets: int | None = None
) -> dict[str, int]:
    """Create the layer tables and insert any missing snapshot rows. Return the inserted row count per table."""
    warehouse.create(id_buckets)
    copy_tasks = [
        partial(_copy_table, warehouse, spec, data_dir) for spec in specs.LAYER_TABLES
    ]
    counts = run_in_parallel(warehouse.spark, *copy_tasks)
    return {
        spec.name: count for spec, count in zip(specs.LAYER_TABLES, counts, strict=True)
    }


def create_sandbox(
    spark: SparkSession, data_dir: str, *table_specs: TableSpec, shared: bool = True
) -> Warehouse:
    """Create a temporary warehouse from the given snapshot tables for running a job in isolation.

    Most jobs only append to the large tables, so by default (``shared``) these reference the snapshot's files.
    """
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    copy_tasks = []
    for spec in table_specs:
        if shared and spec.name in _APPEND_ONLY:
            warehouse.table(spec).create(
                history=StoragePath(spark, table_path(data_dir, spec.name)).qualified()
            )
        else:
            copy_tasks.append(partial(_copy_table, warehouse, spec, data_dir))
    run_in_parallel(spark, *copy_tasks)
    return warehouse


def _copy_table(warehouse: Warehouse, spec: TableSpec, data_dir: str) -> int:
    """Copy missing rows, enforcing key and not-null constraints. Historical rows are exempt from check constraints."""
    table = warehouse.table(replace(spec, checks={}))
    return table.append(table.absent(read_table(warehouse.spark, data_dir, spec.name)))
