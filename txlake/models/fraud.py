"""Transaction fraud scoring, either supervised with analyst labels or unsupervised."""

from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlake.config import HOME_CURRENCY
from txlake.functions.columns import alias_columns
from txlake.operators.joins import (
    CountedLookup,
    Lookup,
    join_lookups,
    broadcast_if_small,
    build_tx_id_key_set,
)
from txlake.session import run_in_parallel
from txlake.sources.scratch import checkpoint, materialize

# Pseudo-count for smoothing per-user and per-merchant statistics towards their priors.
SMOOTHING_ROWS = 5

# Floor on the standard deviation of log amounts, so scores stay finite for a category with one fixed price.
MIN_LOG_DEVIATION = 0.25


class Baselines(NamedTuple):
    """The total row count and baseline statistics by category, user, merchant and currency."""

    row_count: int
    lookups: list[Lookup]


def score_with_labels(
    transactions: DataFrame,
    labels: DataFrame,
    cutoff: date,
    home_currency: str = HOME_CURRENCY,
) -> DataFrame:
    """Train on labelled transactions before ``cutoff`` and compute a ``fraud_score`` for those on or after it.

    The model is a logistic regression on the amount's size and roundness, the currency, and the
    merchant's volume and historical fraud rate. Labels of the scored transactions are only passed through.
    """
    df = _with_basic_features(transactions)
    labels = broadcast_if_small(labels)
    history = df.filter(F.col("tx_date") < cutoff)
    scoring_df = df.filter(F.col("tx_date") >= cutoff)
    labelled = build_tx_id_key_set(labels).screen(history).join(labels, "tx_id")
    examples = materialize(labelled.withColumn("label", F.col("is_fraud").cast("int")))
    base_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    if base_rate in (0, 1):
        scored = scoring_df.withColumn("fraud_score", F.lit(base_rate))
    else:
        scored = _fit_and_score(history, examples, scoring_df, base_rate, home_currency)
    scores = scored.select("tx_id", "tx_date", "fraud_score").join(
        labels, "tx_id", "left"
    )
    return scores.select("tx_id", "tx_date", "is_fraud", "fraud_score")


def fit_baselines(transactions: DataFrame) -> Baselines:
    """Compute the baseline statistics used by ``score_without_labels``."""
    df = _with_basic_features(transactions)
    user_aggs = alias_columns(user_rows=F.count("*"), user_sum=F.sum("log_amount"))
    row_count, *lookups = run_in_parallel(
        transactions.sparkSession,
        transactions.count,
        lambda: _category_amount_stats(df),
        lambda: CountedLookup(
            df.groupBy("user_id").agg(*user_aggs), ["user_id"], "user_rows"
        ),
        lambda: _row_counts(df, ["merchant"], "merchant_rows"),
        lambda: _row_counts(df, ["currency", "is_round"], "kind_rows"),
    )
    return Baselines(row_count, lookups)


def score_without_labels(
    transactions: DataFrame, baselines: Baselines | None = None
) -> DataFrame:
    """Compute an ``anomaly_score`` for each transaction as the sum of four components.

    The components are the amount relative to the category mean, the amount relative to the user's mean,
    the rarity of the currency and round-amount combination, and the rarity of the merchant.
    To score a subset of a table, pass ``baselines`` fitted on the full table.
    """
    df, (row_count, lookups) = _with_basic_features(
        transactions
    ), baselines or fit_baselines(transactions)
    user_mean = f"(user_sum - log_amount + {SMOOTHING_ROWS} * log_mean) / (user_rows - 1 + {SMOOTHING_ROWS})"
    score = (
        _upper_tail_score("log_mean")
        + 0.5 * _upper_tail_score(user_mean)
        + F.expr(f"ln({row_count} / kind_rows)")
        + F.expr(f"ln({row_count} / merchant_rows) / ln({row_count} + 2)")
    )
    return join_lookups(df, *lookups).select("tx_id", score.alias("anomaly_score"))


def _fit_and_score(
    history: DataFrame,
    examples: DataFrame,
    scoring_df: DataFrame,
    base_rate: float,
    home_currency: str,
) -> DataFrame:
    merchant_labels = history.select("merchant").unionByName(
        examples.select("merchant", "label"), allowMissingColumns=True
    )
    merchant_stats = merchant_labels.groupBy("merchant").agg(
        *alias_columns(
            merchant_rows=F.count_if(F.isnull("label")),
            verdicts=F.count("label"),
            frauds=F.sum("label"),
        )
    )
    category_lookup, merchant_lookup = run_in_parallel(
        history.sparkSession,
        lambda: _category_amount_stats(history),
        lambda: Lookup(merchant_stats, ["merchant"]),
    )
    # Leave-one-out encoding: exclude each example's own label from its merchant's fraud rate to avoid target leakage.
    smoothed_fraud_count = (
        f"coalesce(frauds, 0) - coalesce(label, 0) + {SMOOTHING_ROWS * base_rate}D"
    )
    smoothed_label_count = (
        f"coalesce(verdicts, 0) - int(label IS NOT NULL) + {SMOOTHING_ROWS}"
    )
    features = {
        "size": F.expr("coalesce((log_amount - log_mean) / log_deviation, 0)"),
        "oversize": F.coalesce(_upper_tail_score("log_mean + log_deviation"), F.lit(0)),
        "roundness": F.col("is_round").cast("double"),
        "foreign": (F.col("currency") != home_currency).cast("double"),
        "merchant_size": F.expr("ln(coalesce(merchant_rows, 0) + 1)"),
        "merchant_record": F.expr(
            f"({smoothed_fraud_count}) / ({smoothed_label_count})"
        ),
    }

    def with_features(df: DataFrame) -> DataFrame:
        return join_lookups(df, category_lookup, merchant_lookup).withColumns(features)

    training_df = checkpoint(with_features(examples).select("label", *features))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(
        assembler.transform(training_df)
    )
    # Apply the model as a column expression, so it is compiled into the scan without building a vector per row.
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients.toArray(), strict=True)
    )
    unlabelled = with_features(scoring_df.withColumn("label", F.lit(None).cast("int")))
    return unlabelled.withColumn(
        "fraud_score", 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    )


def _with_basic_features(transactions: DataFrame) -> DataFrame:
    return transactions.selectExpr(
        "tx_id",
        "tx_date",
        "user_id",
        "merchant",
        "category",
        "currency",
        "ln(greatest(double(amount), 0.01D)) AS log_amount",
        "double(amount) % 10 = 0 AS is_round",
    )


def _category_amount_stats(df: DataFrame) -> Lookup:
    """Compute the mean and standard deviation of log amounts per category."""
    stddev = F.greatest(F.stddev("log_amount"), F.lit(MIN_LOG_DEVIATION))
    aggs = alias_columns(log_mean=F.avg("log_amount"), log_deviation=stddev)
    return Lookup(df.groupBy("category").agg(*aggs), ["category"])


def _row_counts(df: DataFrame, keys: list[str], count_col: str) -> Lookup:
    return CountedLookup(
        df.groupBy(*keys).agg(F.count("*").alias(count_col)), keys, count_col
    )


def _upper_tail_score(baseline_expr: str) -> Column:
    """Score how far the log amount exceeds ``baseline_expr``, log-scaled so that no single component dominates."""
    return F.expr(
        f"ln(1 + pow(greatest((log_amount - ({baseline_expr})) / log_deviation, 0), 2))"
    )
