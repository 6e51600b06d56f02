"""Machine learning queries that return model output alongside holdout ground truth for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.config import CATEGORIES
from txlake.models import forecast, fraud, imputation, mixture, segments
from txlake.operators.cases import build_fraud_labels
from txlake.operators.joins import broadcast_if_small, build_tx_id_key_set
from txlake.sources.snapshot import read_table, read_transactions

# Default holdout start dates. Rows on or after these dates are excluded from training.
FRAUD_CUTOFF = date(2024, 2, 12)
HOLDOUT_WEEK = date(2024, 2, 19)


def fraud_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = FRAUD_CUTOFF
) -> DataFrame:
    """Train a fraud classifier on analyst labels and score transactions from the cutoff date onwards."""
    labels = build_fraud_labels(read_table(spark, data_dir, "tx_reviews"))
    return fraud.score_with_labels(read_transactions(spark, data_dir), labels, cutoff)


def multivariate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each transaction from its amount, user, merchant and currency."""
    transactions = read_transactions(spark, data_dir)
    labels = broadcast_if_small(
        build_fraud_labels(read_table(spark, data_dir, "tx_reviews"))
    )
    baselines = fraud.fit_baselines(transactions)
    to_label, unlabelled = (
        fraud.score_without_labels(df, baselines)
        for df in build_tx_id_key_set(labels).split(transactions)
    )
    scores = to_label.join(labels, "tx_id", "left").unionByName(
        unlabelled, allowMissingColumns=True
    )
    return scores.select("tx_id", "is_fraud", "anomaly_score")


def category_imputation(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_WEEK
) -> DataFrame:
    """Impute missing or invalid categories, and predict categories for the holdout rows for evaluation."""
    is_valid = F.col("category").isin(*CATEGORIES).eqNullSafe(True)
    is_training_row = is_valid & (F.col("tx_date") < holdout_from)
    predictions = imputation.predict_categories(
        read_transactions(spark, data_dir), is_training_row
    )
    return predictions.select(
        "tx_id",
        "category",
        is_valid.alias("is_holdout"),
        "predicted_category",
        "confidence",
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their payment category mix."""
    return segments.segment_users(read_transactions(spark, data_dir))


def category_forecast(
    spark: SparkSession, data_dir: str, first_day: date = HOLDOUT_WEEK
) -> DataFrame:
    """Forecast a week's daily volume and revenue per category, and compare with actuals."""
    return forecast.forecast_categories(read_transactions(spark, data_dir), first_day)


def amount_mixture_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component mixture model to each category's amounts: regular payments and rare large ones."""
    return mixture.fit_amount_mixture(read_transactions(spark, data_dir))
