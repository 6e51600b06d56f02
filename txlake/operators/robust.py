"""Outlier-resistant baselines: median absolute deviation (MAD) and sigma clipping.

Both methods use a histogram of amounts, whose size scales with the price range rather than the
transaction count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlake.config import Z_THRESHOLD
from txlake.functions.columns import alias_columns
from txlake.functions.moments import Moments
from txlake.operators.joins import Lookup
from txlake.operators.ordering import compute_exact_median, with_running_totals
from txlake.operators.outliers import DATE_CATEGORY_KEYS
from txlake.operators.summaries import filter_categorised
from txlake.sources.scratch import checkpoint, materialize

# Scale factor and recommended threshold for the modified z-score of Iglewicz and Hoaglin.
MAD_SCALE = 0.6745
ROBUST_THRESHOLD = 3.5

# Number of distinct amounts per category processed in one clipping pass.
CLIPPING_CHUNK_SIZE = 100_000

# Folds over a chunk of amounts in descending order. The first amount at or below the ceiling is the current maximum.
# If it exceeds the outlier limit of the remaining data, that limit becomes the ceiling; otherwise clipping has converged.
_CLIP_CHUNK_EXPR = """
    aggregate(coalesce(steps, array()), struct(ceiling, round_count, settled), (state, step) -> CASE
        WHEN state.settled OR step.amount > state.ceiling THEN state
        WHEN step.amount > step.amount_limit THEN struct(
            CAST(step.amount_limit AS DECIMAL(12, 2)) AS ceiling,
            state.round_count + 1 AS round_count,
            false AS settled)
        ELSE struct(step.amount AS ceiling, state.round_count AS round_count, true AS settled)
    END)
"""


def find_robust_outliers(
    transactions: DataFrame, threshold: float = ROBUST_THRESHOLD
) -> DataFrame:
    """Return high outliers by modified z-score, using the exact median and MAD per date and category."""
    keys = DATE_CATEGORY_KEYS
    histogram = materialize(
        filter_categorised(transactions).groupBy(*keys, "amount").count()
    )
    medians = Lookup(
        compute_exact_median(histogram, keys, "amount").select(
            *keys, F.col("median").alias("centre")
        ),
        keys,
    )
    deviations = medians.attach(histogram, spread_by="amount").withColumn(
        "distance", F.expr("abs(amount - centre)")
    )
    mad_by_group = compute_exact_median(
        deviations, [*keys, "centre"], "distance"
    ).filter("median > 0")
    return (
        Lookup(
            mad_by_group.select(*keys, "centre", F.col("median").alias("scale")), keys
        )
        .attach(transactions)
        .filter(f"{MAD_SCALE}BD * (amount - centre) > {threshold}BD * scale")
        .selectExpr(
            "tx_id",
            *keys,
            "amount",
            "double(centre) AS median_amount",
            "double(scale) AS mad",
            f"{MAD_SCALE}D * double(amount - centre) / double(scale) AS robust_z",
        )
    )


def compute_sigma_clipped_baselines(
    transactions: DataFrame,
    threshold: float = Z_THRESHOLD,
    stretch_size: int = CLIPPING_CHUNK_SIZE,
) -> DataFrame:
    """Compute per-category statistics after iteratively removing outliers until none remain.

    Each iteration retains all amounts up to some ceiling. The outlier limit for every possible
    ceiling is therefore precomputed from running totals, which lets one Spark job run many
    iterations. The transactions are scanned only once.
    """
    running_moments = Moments.prefixed("running")
    histogram = (
        filter_categorised(transactions)
        .groupBy("category", "amount")
        .count()
        .selectExpr(
            "*",
            "CAST(count * amount AS DECIMAL(22, 2)) AS total",
            "count * (amount * amount) AS squares",
        )
        .withColumn("amounts", F.lit(1))
    )
    running_totals = with_running_totals(
        histogram, ["category"], "amount", ["count", "total", "squares", "amounts"]
    )
    chunk_id = F.expr(f"(overall_amounts - running_amounts) div {stretch_size}")
    limits = checkpoint(
        running_totals.withColumns(
            {"amount_limit": running_moments.limit(threshold), "stretch_no": chunk_id}
        )
    )

    initial_state = alias_columns(
        ceiling=F.max("amount"), round_count=F.lit(0), settled=F.lit(False)
    )
    state = Lookup(limits.groupBy("category").agg(*initial_state), ["category"])
    while (next_chunk_id := _find_next_chunk(state, limits)) is not None:
        state = Lookup(
            _clip_chunk(
                state.table, limits.filter(F.col("stretch_no") == next_chunk_id)
            ),
            ["category"],
        )

    return (
        state.attach(limits, spread_by="amount")
        .filter("amount = ceiling")
        .select(
            "category",
            "round_count",
            *alias_columns(
                kept_count="running_count",
                removed_count=F.expr("overall_count - running_count"),
                kept_avg=running_moments.mean(),
                kept_std=running_moments.deviation(),
                kept_max="amount",
            ),
        )
    )


def _find_next_chunk(state: Lookup, limits: DataFrame) -> int | None:
    """Return the ID of the first chunk, largest amounts first, with amounts left in an unconverged category."""
    remaining = state.attach(limits, spread_by="amount").filter(
        "NOT settled AND amount <= ceiling"
    )
    return remaining.agg(F.min("stretch_no")).first()[0]


def _clip_chunk(state: DataFrame, chunk: DataFrame) -> DataFrame:
    """Apply sigma clipping to one chunk of amounts and return the updated state per category."""
    sorted_limits = F.sort_array(
        F.collect_list(F.struct("amount", "amount_limit")), asc=False
    )
    return (
        state.join(
            chunk.groupBy("category").agg(sorted_limits.alias("steps")),
            "category",
            "left",
        )
        .select("category", F.expr(_CLIP_CHUNK_EXPR).alias("state"))
        .select("category", "state.*")
    )
