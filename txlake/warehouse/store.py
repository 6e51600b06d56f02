"""Access to the warehouse, a root path with one directory per table."""

from pyspark.sql import SparkSession

from txlake.warehouse import specs
from txlake.warehouse.specs import TableSpec
from txlake.warehouse.table import Table


class Warehouse:
    """Stateless access to the tables, reports and streaming checkpoints under one root path."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to a table, which need not exist yet."""
        return Table(self.spark, spec, f"{self.location}/{spec.name}")

    def create(self, id_buckets: int | None = None) -> list[str]:
        """Create any missing layer tables and return their names.

        If ``id_buckets`` is set, transactions are bucketed by ID so that loads avoid shuffling existing IDs.
        """
        return [
            spec.name
            for spec in specs.LAYER_TABLES
            if self.table(spec).create(
                buckets=id_buckets if spec is specs.TRANSACTIONS else None
            )
        ]

    def register_views(
        self, table_specs: tuple[TableSpec, ...] = specs.ALL_TABLES
    ) -> None:
        """Register each table's current contents as a temporary view of the same name for ``spark.sql``."""
        for spec in table_specs:
            self.table(spec).read().createOrReplaceTempView(spec.name)

    @property
    def reports_path(self) -> str:
        """The root path for daily reports, with one directory per date."""
        return f"{self.location}/reports"

    def checkpoint_path(self, stream_name: str) -> str:
        """Return a stream's checkpoint path, located alongside the tables to keep the two in sync."""
        return f"{self.location}/checkpoints/{stream_name}"
