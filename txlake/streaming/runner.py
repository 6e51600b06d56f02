"""Utilities for running streaming jobs and replaying archived data through them."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txlake.session import settings
from txlake.sources.files import StoragePath, read_parquet_stream
from txlake.sources.scratch import new_scratch_path
from txlake.warehouse import Warehouse
from txlake.warehouse.specs import TableSpec

# Session config key and default for the target number of keys per state store, and therefore per task.
KEYS_PER_STORE = "spark.txlake.keysPerStateStore"
DEFAULT_KEYS_PER_STORE = 500_000

# Spark keeps one state store per shuffle partition and commits each in every micro-batch.
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SMALL_STATE_SETTINGS = {_SHUFFLE_PARTITIONS_KEY: "8"}

# State that grows with data volume is kept in RocksDB on executor disks, and only new files are checkpointed.
# A changelog would be replayed key by key at each restart, and would leave every store's write buffer in memory.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_LARGE_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "false",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Flow:
    """A single streaming query within a job.

    Attributes:
        name: Identifies the query's checkpoint in the warehouse.
        stream: The streaming DataFrame to run.
        sink: The ``foreachBatch`` function, called with each micro-batch and its id.
        output_mode: Determines which rows of an aggregation the sink receives.
        has_small_state: Whether the state grows with elapsed time rather than with data volume.
        remembers: The table whose keys are loaded into the state, if any.
    """

    name: str
    stream: DataFrame
    sink: Callable[[DataFrame, int], None]
    output_mode: str = "append"
    has_small_state: bool = False
    remembers: TableSpec | None = None

    def start(
        self, warehouse: Warehouse, expected_rows: int = 0, **trigger: bool | str
    ) -> StreamingQuery:
        """Start the query with its state sized for ``expected_rows`` new rows, or resume it from its checkpoint."""
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.sink)
            .trigger(**trigger)
        )
        # A query copies the session config when it starts.
        state_settings = (
            _SMALL_STATE_SETTINGS
            if self.has_small_state
            else self._large_state(warehouse, expected_rows)
        )
        with _query_start_lock, settings(self.stream.sparkSession, state_settings):
            return writer.start(checkpointLocation=warehouse.checkpoint_path(self.name))

    def _large_state(self, warehouse: Warehouse, expected_rows: int) -> dict[str, str]:
        """Return settings with enough state stores for all keys. Spark fixes the store count when a query first starts."""
        spark = self.stream.sparkSession
        if StoragePath(
            spark, f"{warehouse.checkpoint_path(self.name)}/offsets"
        ).has_data():
            return _LARGE_STATE_SETTINGS
        num_keys = expected_rows + (
            warehouse.table(self.remembers).taken_keys().count()
            if self.remembers
            else 0
        )
        num_stores = -(
            -num_keys
            // int(spark.conf.get(KEYS_PER_STORE, str(DEFAULT_KEYS_PER_STORE)))
        )
        return _LARGE_STATE_SETTINGS | {
            _SHUFFLE_PARTITIONS_KEY: str(
                max(num_stores, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
            )
        }


StreamingJob = Callable[[DataFrame, Warehouse], Sequence[Flow]]


def run_available_now(
    flows: Sequence[Flow], warehouse: Warehouse, expected_rows: int = 0
) -> None:
    """Process all available data, then stop. The first run sizes the state for ``expected_rows`` across all runs."""
    for flow in flows:
        flow.start(warehouse, expected_rows, availableNow=True).awaitTermination()


def start_streams(
    flows: Sequence[Flow],
    warehouse: Warehouse,
    interval: str = "1 minute",
    expected_rows: int = 0,
) -> list[StreamingQuery]:
    """Start the flows with a processing-time trigger. The returned queries run until stopped."""
    return [
        flow.start(warehouse, expected_rows, processingTime=interval) for flow in flows
    ]


def replay(
    archive: DataFrame,
    order_column: str,
    job: StreamingJob,
    warehouse: Warehouse,
    num_batches: int = 3,
) -> None:
    """Replay archived rows through a streaming job, in consecutive ranges of the integer ``order_column``.

    The job stops after each batch and resumes from its checkpoint, as it does when a
    scheduler runs it periodically.
    """
    spark = warehouse.spark
    input_path = new_scratch_path(spark, "inbox")
    StoragePath(spark, input_path).make_folder()
    flows = job(read_parquet_stream(spark, input_path, archive.schema), warehouse)
    min_value, max_value, row_count = archive.agg(
        F.min(order_column), F.max(order_column), F.count("*")
    ).first()
    if min_value is None:
        run_available_now(flows, warehouse)
        return
    range_size = (max_value - min_value) // num_batches + 1
    for start in range(min_value, max_value + 1, range_size):
        batch_df = archive.filter(
            F.col(order_column).between(start, min(start + range_size - 1, max_value))
        )
        batch_df.write.mode("append").parquet(input_path)
        run_available_now(flows, warehouse, row_count)
