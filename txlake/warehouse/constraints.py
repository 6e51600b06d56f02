"""Constraint validation that runs before every write, since Parquet enforces no constraints."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from txlake.functions.columns import alias_columns, zero_if_null
from txlake.operators.joins import SizeEstimate, estimate_row_bytes
from txlake.warehouse.specs import TableSpec

UNIQUE_KEY = "unique_key"


class ConstraintError(ValueError):
    """Raised when a write is rejected. ``violations`` maps each violated constraint to its violation count."""

    def __init__(self, table: str, violations: Mapping[str, int]):
        self.violations = dict(violations)
        details = ", ".join(f"{name} ({count})" for name, count in violations.items())
        super().__init__(f"nothing was written to {table}: the rows break {details}")


@dataclass(frozen=True)
class WriteStats:
    """Statistics for the rows being written: estimated key size, partitions and id ranges."""

    keys: SizeEstimate
    partitions: list[date]
    ranges: dict[str, list[int]]

    @property
    def row_count(self) -> int:
        """The number of rows, including duplicates."""
        return self.keys.rows


def validate_and_collect_stats(
    spec: TableSpec,
    df: DataFrame,
    key: Sequence[str],
    unique: bool,
    observed: Observation | None = None,
) -> WriteStats:
    """Collect write statistics in one pass, raising ``ConstraintError`` if the rows violate a table constraint.

    Key uniqueness is checked only if ``unique`` is set, which requires a shuffle of the keys.
    Otherwise, any metrics ``observed`` while the rows were saved are reused to avoid another scan.
    """
    conditions = _build_violation_conditions(spec, df)
    if observed and not unique:
        stats = {**observed.get, UNIQUE_KEY: 0}
    else:
        metrics = _build_row_metrics(spec, key, conditions)
        metrics_df = spec.project(df).select(*key, *alias_columns(**metrics))
        if unique and key:
            sums = (F.sum(name).alias(name) for name in metrics if name != "_folder")
            metrics_df = metrics_df.groupBy(*key).agg(
                F.max("_folder").alias("_folder"), *sums
            )
        aggs = _build_metric_aggs(
            spec, key, {name: F.col(name) for name in metrics}, where=F.lit(True)
        )
        stats = metrics_df.agg(
            *aggs, F.expr(f"count_if(_rows > 1) AS {UNIQUE_KEY}")
        ).first()
    violation_counts = {
        name: stats[name] for name in (*conditions, UNIQUE_KEY) if stats[name]
    }
    if violation_counts:
        raise ConstraintError(spec.name, violation_counts)
    key_size = SizeEstimate(stats["_rows"], stats["_key_bytes"])
    partitions = sorted(map(date.fromisoformat, stats["_folders"]))
    return WriteStats(
        key_size,
        partitions,
        {name: stats[name] for name in _get_long_key_columns(spec, key)},
    )


def observe(
    spec: TableSpec, df: DataFrame, key: Sequence[str], where: str
) -> tuple[DataFrame, Observation]:
    """Observe the metrics for ``validate_and_collect_stats`` during the next action, over rows matching ``where``.

    ``df`` must contain every column that the table's constraints reference, with the table's data types.
    """
    observation = Observation()
    metrics = _build_row_metrics(spec, key, _build_violation_conditions(spec, df))
    return (
        df.observe(observation, *_build_metric_aggs(spec, key, metrics, F.expr(where))),
        observation,
    )


def _build_violation_conditions(spec: TableSpec, df: DataFrame) -> dict[str, Column]:
    conditions = spec.violations()
    if spec.serial and spec.serial not in df.columns:
        del conditions[f"{spec.serial}_not_null"]
    return conditions


def _build_row_metrics(
    spec: TableSpec, key: Sequence[str], violations: Mapping[str, Column]
) -> dict[str, Column]:
    return {
        "_folder": (
            F.col(spec.partition.name) if spec.partition else F.lit(None).cast("date")
        ),
        "_rows": F.lit(1),
        "_key_bytes": estimate_row_bytes(
            StructType([spec.schema[name] for name in key])
        ),
        **{name: is_violated.cast("int") for name, is_violated in violations.items()},
    }


def _build_metric_aggs(
    spec: TableSpec, key: Sequence[str], metrics: Mapping[str, Column], where: Column
) -> list[Column]:
    filtered_metrics = {name: F.when(where, metric) for name, metric in metrics.items()}
    long_keys = {
        name: F.when(where, F.col(name)) for name in _get_long_key_columns(spec, key)
    }
    return [
        # Cast to strings, because an observation converts dates through the Julian calendar.
        F.collect_set(filtered_metrics["_folder"])
        .cast("array<string>")
        .alias("_folders"),
        *(
            zero_if_null(F.sum(metric)).alias(name)
            for name, metric in filtered_metrics.items()
            if name != "_folder"
        ),
        *(
            F.array(F.min(column), F.max(column)).alias(name)
            for name, column in long_keys.items()
        ),
    ]


def _get_long_key_columns(spec: TableSpec, key: Sequence[str]) -> list[str]:
    return [name for name in key if spec.schema[name].dataType == LongType()]
