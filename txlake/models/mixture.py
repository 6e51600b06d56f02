"""Model each category's amounts as a mixture of regular payments and rare large payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlake.operators.joins import Lookup
from txlake.operators.summaries import filter_categorised
from txlake.sources.scratch import checkpoint

MIN_ROWS = 100
MIN_DEVIATION = 0.05

# Initial weight of the large component, and its initial offset above the mean in standard deviations.
INITIAL_LARGE_WEIGHT = 0.02
INITIAL_LARGE_OFFSET = 3

_COMPONENTS = ("regular", "large")


def fit_amount_mixture(transactions: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit a two-component Gaussian mixture to each category's log amounts by expectation-maximisation (EM).

    Equal amounts have equal responsibilities, so running EM on a histogram of amounts gives the same
    result as on the raw rows. The transactions are read once and each iteration updates all categories.
    """
    histogram = checkpoint(
        filter_categorised(transactions)
        .filter("amount > 0")
        .groupBy("category", "amount")
        .count()
        .selectExpr("category", "ln(amount) AS x", "count AS n")
    )
    model = Lookup(_initialize_model(histogram), ["category"])
    for _ in range(iterations):
        model = Lookup(
            _run_em_iteration(model.attach(histogram, spread_by="x")), ["category"]
        )
    return model.table.drop("amounts")


def _initialize_model(histogram: DataFrame) -> DataFrame:
    category_stats = histogram.groupBy("category").agg(
        F.expr("sum(n) AS tx_count"),
        F.expr("count(*) AS amounts"),
        F.expr("sum(n * x) / sum(n) AS mean"),
    )
    return (
        Lookup(
            category_stats.filter(f"tx_count >= {MIN_ROWS} AND amounts > 1"),
            ["category"],
        )
        .attach(histogram, spread_by="x")
        .groupBy(*category_stats.columns)
        .agg(F.expr("sqrt(sum(n * pow(x - mean, 2)) / (tx_count - 1)) AS std"))
        .selectExpr(
            "category",
            "tx_count",
            "amounts",
            f"{INITIAL_LARGE_WEIGHT}D AS large_weight",
            "mean AS regular_mean",
            "std AS regular_std",
            f"mean + {INITIAL_LARGE_OFFSET} * std AS large_mean",
            "std AS large_std",
        )
    )


def _run_em_iteration(histogram_with_params: DataFrame) -> DataFrame:
    """Run one EM iteration on histogram rows joined with their category's current parameters."""
    # Compute responsibilities from the log-odds, since densities would underflow far from both components.
    log_odds = (
        "ln(greatest(large_weight, 1E-300) * regular_std / (greatest(1 - large_weight, 1E-300) * large_std))"
        " + (pow((x - regular_mean) / regular_std, 2) - pow((x - large_mean) / large_std, 2)) / 2"
    )
    param_exprs = ["sum(large) / sum(n) AS large_weight"]
    for component in _COMPONENTS:
        # Take moments about the previous mean to avoid catastrophic cancellation in the variance.
        mean_delta = f"coalesce(try_divide(sum({component} * (x - {component}_mean)), sum({component})), 0)"
        variance = f"try_divide(sum({component} * pow(x - {component}_mean, 2)), sum({component})) - pow({mean_delta}, 2)"
        param_exprs.append(f"max({component}_mean) + {mean_delta} AS {component}_mean")
        param_exprs.append(
            f"greatest(sqrt(greatest({variance}, 0)), {MIN_DEVIATION}D) AS {component}_std"
        )
    return (
        histogram_with_params.withColumn("log_odds", F.expr(log_odds))
        .selectExpr(
            "*",
            "n / (1 + exp(-log_odds)) AS large",
            "n / (1 + exp(log_odds)) AS regular",
        )
        .groupBy("category", "tx_count", "amounts")
        .agg(*map(F.expr, param_exprs))
    )
