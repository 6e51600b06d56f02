"""Helpers for applying vectorized Python functions to text in size-bounded Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

import txlake
from txlake.sources.files import StoragePath
from txlake.sources.scratch import new_scratch_path

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Intermediate arrays use about 20 times the size of a slice's text, plus a fixed overhead per row.
SLICE_BYTES = 2**20
_ROW_BYTES = 512

_lock = threading.Lock()
_apps_with_library: set[str] = set()


def text_or_empty(col_name: str = "text") -> Column:
    """Cast the column to string and replace nulls with the empty string, preserving its name."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).alias(col_name)


def slice_batches(
    batches: Iterable[pa.RecordBatch], col_name: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``limit`` bytes or list items in ``col_name``."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[col_name].type)
            else pc.binary_length
        )
        sizes = (
            length_func(batch[col_name]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
        )
        for start, end in pairwise([*starts, len(sizes)]):
            yield batch.slice(start, end - start)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting them in chunks because rows may be large."""
    for batch in batches:
        chunk_size = max(1, SLICE_BYTES * len(batch) // max(batch.nbytes, 1))
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields mappings of column names to values."""
    _ship_library_to_executors(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(dict(columns), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``carry`` columns, followed by the columns that ``func`` computes from its text."""
    texts_df = docs.select(*carry, text_or_empty())

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            yield {**{name: batch[name] for name in carry}, **func(batch["text"])}

    return map_batches(
        texts_df, map_partition, build_output_schema(texts_df, carry, schema)
    )


def build_output_schema(
    df: DataFrame, carry: Sequence[str], added_ddl: str
) -> StructType:
    """Build a schema from the ``carry`` columns of ``df``, followed by the fields in ``added_ddl``."""
    return StructType(
        [
            *(StructField(name, df.schema[name].dataType) for name in carry),
            *StructType.fromDDL(added_ddl),
        ]
    )


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``. Preserves all columns and does not shuffle."""
    _ship_library_to_executors(docs.sparkSession)

    @F.arrow_udf("boolean")
    def is_accepted(texts: pa.Array) -> pa.Array:
        masks = [
            predicate(batch["text"])
            for batch in slice_batches([pa.record_batch({"text": texts})])
        ]
        return pa.array(np.concatenate([np.empty(0, bool), *masks]))

    return docs.filter(is_accepted(text_or_empty()))


def _ship_library_to_executors(spark: SparkSession) -> None:
    """Ship the library to the executors once per application.

    Skipped if the library was imported from an archive, since the executors already have it in that case.
    """
    package_dir = Path(txlake.__file__).parent
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _apps_with_library or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{new_scratch_path(spark, 'library')}.zip"
        StoragePath(spark, path).write_bytes(buffer.getvalue())
        sc.addPyFile(path)
        _apps_with_library.add(sc.applicationId)
