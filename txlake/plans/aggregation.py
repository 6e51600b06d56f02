"""Standalone aggregation job for one date. It accepts transactions from any source and modifies no tables."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlake.config import TOP_RANKS, Z_THRESHOLD
from txlake.functions.columns import alias_columns, zero_if_null
from txlake.operators import outliers, summaries, users
from txlake.operators.joins import Lookup, null_safe_join
from txlake.session import run_in_parallel
from txlake.warehouse.exports import summary_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DayAggregates:
    """One date's input ``rows`` and row count, plus the three outputs read back from their export directories."""

    rows: DataFrame
    row_count: int
    summary: DataFrame
    outliers: DataFrame
    top_spenders: DataFrame

    def overview(self) -> DataFrame:
        """Return the summary numbered by descending total, with outlier and top-spender transaction counts per category."""
        top_spender_lookup = Lookup(self.top_spenders.select("user_id"), ["user_id"])
        tagged_rows = (
            top_spender_lookup.attach(self.rows)
            .selectExpr("category", "false AS is_outlier")
            .union(self.outliers.selectExpr("category", "true"))
        )
        counts = tagged_rows.groupBy("category").agg(
            *alias_columns(
                anomaly_count=F.count_if("is_outlier"),
                top_spender_tx_count=F.count_if(~F.col("is_outlier")),
            )
        )
        return null_safe_join(self.summary, counts, ["category"], "left").select(
            "category",
            summaries.row_number_by_total().alias("row_no"),
            *self.summary.drop("category").columns,
            *(
                zero_if_null(name).alias(name)
                for name in ("anomaly_count", "top_spender_tx_count")
            ),
        )


def aggregate_day(
    transactions: DataFrame,
    day: date,
    output_root: str,
    threshold: float = Z_THRESHOLD,
    ranks: int = TOP_RANKS,
) -> DayAggregates:
    """Compute and overwrite ``summary_<day>``, ``outliers_<day>`` and ``top_spenders_<day>`` under ``output_root``."""
    day_transactions = transactions.filter(F.col("tx_date") == day)

    def export_outliers() -> DataFrame:
        outlier_rows = outliers.find_outliers(
            day_transactions,
            outliers.compute_baselines(day_transactions, ["category"], threshold),
        )
        return _export(
            outliers.format_outliers(outlier_rows), f"{output_root}/outliers_{day}"
        )

    ordered_summary = summaries.build_export_summary(day_transactions).orderBy(
        *summaries.summary_sort_order()
    )
    summary_df, outliers_df, top_spenders_df = run_in_parallel(
        transactions.sparkSession,
        partial(_export, ordered_summary, summary_folder(output_root, day)),
        export_outliers,
        partial(
            _export,
            users.top_spenders(day_transactions, ranks=ranks),
            f"{output_root}/top_spenders_{day}",
        ),
    )
    row_count = summary_df.agg(F.sum("tx_count")).first()[0] or 0
    log.info("aggregated %d rows dated %s into %s", row_count, day, output_root)
    return DayAggregates(
        day_transactions, row_count, summary_df, outliers_df, top_spenders_df
    )


def _export(frame: DataFrame, path: str) -> DataFrame:
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
