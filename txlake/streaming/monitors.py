"""Streaming monitors for data quality and outlier amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from txlake.config import DEFAULT_POLICY, Policy
from txlake.functions.columns import alias_columns, zero_if_null
from txlake.functions.moments import AMOUNT_MOMENTS, Moments
from txlake.functions.money import TOTAL_TYPE, ratio
from txlake.operators import outliers, quality, validation
from txlake.operators.ordering import with_running_totals
from txlake.session import run_in_parallel
from txlake.sources.schemas import DATE, LONG, TEXT, required
from txlake.sources.scratch import checkpoint
from txlake.streaming.memory import get_running_totals_dir
from txlake.streaming.runner import Flow
from txlake.warehouse import Warehouse, specs
from txlake.warehouse.specs import TableSpec

_RUNNING_SUMS = TableSpec(
    "running_sums",
    required(
        run_date=DATE,
        category=TEXT,
        count=LONG,
        total=TOTAL_TYPE,
        squares=DecimalType(38, 4),
    ),
)

# Size of the ``arrival_seq`` range that one task accumulates.
_ARRIVAL_BLOCK_SIZE = 500_000


def watch_quality(
    feed: DataFrame,
    warehouse: Warehouse,
    policy: Policy = DEFAULT_POLICY,
    span: str = "1 hour",
    step: str = "15 minutes",
) -> list[Flow]:
    """Publish the reject rate over sliding windows of gateway time, to warn before the daily quality gate fails."""
    window_metrics = (
        validation.with_clean_flag(feed, policy)
        .groupBy(F.window("received_at", span, step))
        .agg(*quality.quality_count_aggs())
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "gate_reject_rate": ratio("reject_count", "input_count"),
                "over_limit": validation.exceeds_reject_rate(
                    "reject_count", "input_count", policy.max_reject_rate
                ),
            }
        )
    )

    def upsert_metrics(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.table(specs.QUALITY_WINDOWS).upsert(checkpoint(batch_df))

    return [
        Flow(
            "watch_quality",
            window_metrics,
            upsert_metrics,
            "update",
            has_small_state=True,
        )
    ]


def score_against_history(
    feed: DataFrame, warehouse: Warehouse, policy: Policy = DEFAULT_POLICY
) -> list[Flow]:
    """Record incoming amounts that are outliers against their category's stored history as of job start."""
    history = (
        warehouse.table(specs.TRANSACTIONS)
        .read()
        .filter(F.col("category").isin(*policy.categories))
    )
    # One row per category in the policy, so the broadcast size is bounded.
    baseline = F.broadcast(
        outliers.compute_baselines(history, ["category"], policy.z_threshold).table
    )
    flagged = (
        validation.filter_clean_rows(feed, policy)
        .join(baseline, "category")
        .filter(outliers.is_outlier())
        .withColumns(
            {
                "category_avg": F.col("cat_avg"),
                "z_score": AMOUNT_MOMENTS.z_score("amount"),
            }
        )
        .select(*specs.SCORED_OUTLIERS.schema.names)
    )

    def write_outliers(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.table(specs.SCORED_OUTLIERS).insert_absent(checkpoint(batch_df))

    return [Flow("score_against_history", flagged, write_outliers)]


def score_against_batch(
    feed: DataFrame, warehouse: Warehouse, policy: Policy = DEFAULT_POLICY
) -> list[Flow]:
    """Record incoming amounts that are outliers against the running statistics for their run date and category.

    Rows are deduplicated by ``arrival_seq``, then scored in micro-batch order and by ``arrival_seq``
    within each batch. If the feed arrives in ``arrival_seq`` order, the results do not depend on
    micro-batch boundaries.

    A per-key stateful function would send a whole category through one task, so each micro-batch
    computes running sums in parallel instead, and only its final sums are carried over.
    """
    flow_name = "score_against_batch"
    keys = ["run_date", "category"]
    moments = Moments.prefixed("running")
    sum_exprs = {
        "count": F.lit(1),
        "total": F.col("amount"),
        "squares": F.expr("amount * amount"),
    }
    clean_rows = validation.filter_clean_rows(feed, policy).select(
        "arrival_seq", *keys, "tx_id", "amount"
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_dir, current_dir = (
            get_running_totals_dir(warehouse, flow_name, _RUNNING_SUMS, i)
            for i in (batch_id - 1, batch_id)
        )
        new_rows = checkpoint(batch_df).withColumns(sum_exprs)
        previous_sums = previous_dir.read()
        # One row per run date and category in the policy, so the broadcast size is bounded.
        initial_sums = F.broadcast(
            previous_sums.withColumnsRenamed(
                {name: f"carried_{name}" for name in sum_exprs}
            )
        )
        flagged = (
            with_running_totals(
                new_rows,
                keys,
                "arrival_seq",
                list(sum_exprs),
                block=_ARRIVAL_BLOCK_SIZE,
            )
            .join(initial_sums, keys, "left")
            .withColumns(
                {
                    f"running_{name}": F.col(f"running_{name}")
                    + zero_if_null(f"carried_{name}")
                    for name in sum_exprs
                }
            )
            .filter(moments.exceeds("amount", policy.z_threshold))
            .select(
                *clean_rows.columns,
                *alias_columns(
                    seen_count=moments.count,
                    running_avg=moments.mean(),
                    z_score=moments.z_score("amount"),
                ),
            )
        )
        final_sums = (
            new_rows.select(*keys, *sum_exprs).unionByName(previous_sums).groupBy(*keys)
        )
        final_sums = final_sums.agg(*(F.sum(name).alias(name) for name in sum_exprs))
        run_in_parallel(
            warehouse.spark,
            lambda: warehouse.table(specs.RUNNING_OUTLIERS).insert_absent(
                checkpoint(flagged)
            ),
            lambda: current_dir.save(_RUNNING_SUMS.project(final_sums), overwrite=True),
        )

    return [Flow(flow_name, clean_rows.dropDuplicates(["arrival_seq"]), score_batch)]
