"""Test helper for collecting Spark task metrics."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def task_totals(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict populated on exit with input, shuffle and peak memory metrics summed over the block's stages."""
    jvm_context, totals = spark._jsc.sc(), {}

    def list_stages() -> list:
        jvm_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return jvm_context.statusStore().stageList(
            None, False, False, empty_quantiles, None
        )

    baseline_stage_id = list_stages().head().stageId()
    yield totals
    stages_newest_first = list_stages().iterator()
    new_stages = []
    while (stage := stages_newest_first.next()).stageId() > baseline_stage_id:
        new_stages.append(stage)
    for metric in (
        "inputRecords",
        "shuffleWriteRecords",
        "shuffleWriteBytes",
        "peakExecutionMemory",
    ):
        totals[metric] = sum(getattr(stage, metric)() for stage in new_stages)
