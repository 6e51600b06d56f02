"""General-purpose column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a Column given either a Column or its name, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column with its keyword argument name, for use in ``select`` and ``agg``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def zero_if_null(column: ColumnOrName) -> Column:
    """Replace nulls with zero."""
    return F.coalesce(column, F.lit(0))
