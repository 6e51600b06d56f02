"""Schema and reader for the incoming Parquet feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from txlake.config import HOME_CURRENCY
from txlake.functions.text import quote_sql_string
from txlake.sources import schemas


def build_feed_schema(default_currency: str = HOME_CURRENCY) -> StructType:
    """Build the feed schema for batch and streaming reads, with a default for a missing currency column.

    Spark applies the existence default per file. Nulls are preserved in files that do have the column.
    """
    currency_field = StructField(
        "currency",
        schemas.TEXT,
        metadata={"EXISTS_DEFAULT": quote_sql_string(default_currency)},
    )
    return StructType(
        [
            currency_field if field.name == currency_field.name else field
            for field in schemas.FEED
        ]
    )


def read_deliveries(
    spark: SparkSession, path: str, default_currency: str = HOME_CURRENCY
) -> DataFrame:
    """Read the feed, using ``default_currency`` for files without a currency column."""
    return spark.read.schema(build_feed_schema(default_currency)).parquet(path)
