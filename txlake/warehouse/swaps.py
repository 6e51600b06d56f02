"""Crash-safe replacement of partitions whose new data is derived from their existing data.

Spark deletes an overwritten partition before moving its replacement into place. To avoid data loss, the
new data is first staged next to the table and recorded in a manifest. While the swap is pending, readers
use the staged data for the affected partitions, and the next write completes the swap from it.
"""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from txlake.functions.dates import is_in_dates
from txlake.session import run_in_parallel
from txlake.sources.files import StoragePath
from txlake.warehouse.folders import ParquetDirectory

log = logging.getLogger(__name__)


class PartitionSwapManager:
    """Stages, commits and recovers partition swaps for one partitioned directory."""

    def __init__(self, directory: ParquetDirectory):
        self._folder = directory
        self._spark = directory.spark
        self._note = StoragePath(directory.spark, f"{directory.path}/_swap.json")

    def has_rows(self) -> bool:
        """Return whether there may be rows to read, in either data files or a pending swap."""
        return self._folder.has_data() or bool(self._pending())

    def read(self) -> DataFrame:
        """Read the directory as if any pending swap had completed."""
        df = self._folder.read()
        if not (manifest := self._pending()):
            return df
        swapped_partitions = map(
            date.fromisoformat, manifest["filled"] + manifest["emptied"]
        )
        return df.filter(
            ~is_in_dates(self._folder.spec.partition.name, swapped_partitions)
        ).unionByName(self._copy(manifest))

    def swap(
        self,
        df: DataFrame,
        partitions: Sequence[date],
        distribute: Callable[[DataFrame], DataFrame] | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the partitions with ``df``. ``verify`` may raise to reject the staged data or the final result."""
        partition_col = self._folder.spec.partition.name
        staging_path = f"{self._folder.path}.swap-{uuid.uuid4().hex}"
        with StoragePath(self._spark, staging_path).folder_kept_on_failure():
            observation = Observation()
            observed_df = df.observe(
                observation,
                F.collect_set(F.col(partition_col).cast("string")).alias("filled"),
            )
            observed_df.write.parquet(staging_path, mode="append")
            staged_partitions = list(observation.get["filled"])
            manifest = {
                "copy": staging_path,
                "filled": staged_partitions,
                "emptied": sorted(set(map(str, partitions)) - set(staged_partitions)),
            }
            if verify:
                verify(self._copy(manifest))
            self._note.write_text(json.dumps(manifest))
            self._install(manifest, distribute or self._folder.distribute)
            if verify:
                verify(
                    self._folder.read().filter(is_in_dates(partition_col, partitions))
                )
            self._note.write_text("")

    def complete(self) -> None:
        """Complete any swap interrupted in an earlier run. Its staged data is left for manual cleanup."""
        if manifest := self._pending():
            self._install(manifest, self._folder.distribute)
            self._note.write_text("")
            log.warning(
                "completed an interrupted write; %s is no longer needed",
                manifest["copy"],
            )

    def _pending(self) -> dict | None:
        return (
            json.loads(self._note.read_text() or "null")
            if self._note.exists()
            else None
        )

    def _copy(self, manifest: dict) -> DataFrame:
        return self._spark.read.schema(self._folder.spec.schema).parquet(
            manifest["copy"]
        )

    def _install(
        self, manifest: dict, distribute: Callable[[DataFrame], DataFrame]
    ) -> None:
        if manifest["filled"]:
            self._folder.save(distribute(self._copy(manifest)), overwrite=True)
        run_in_parallel(
            self._spark,
            *(
                partial(self._folder.clear, date.fromisoformat(partition))
                for partition in manifest["emptied"]
            ),
        )
