"""Hadoop file system operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default, a stream ignores files modified over a week before the newest one, which could skip delayed files.
_MAX_FILE_AGE = "3650000d"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files of any age from ``path``, oldest first, with at most ``max_files`` per micro-batch."""
    if StoragePath(spark, path).is_file():
        # The file stream source only accepts a single file as a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(path)


class StoragePath:
    """A file or directory path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._path)

    def has_data(self) -> bool:
        """Return whether the path is a directory with entries that Spark would not skip as hidden."""
        return bool(self._files.globStatus(self._path.suffix("/[^_.]*")))

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._files.listStatus(self._path)]
            if self.exists()
            else []
        )

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        self._make_new_folder()
        self._files.deleteOnExit(self._path)

    @contextmanager
    def short_lived_folder(self) -> Iterator[None]:
        """Create a new directory that is deleted when the context exits."""
        self._make_new_folder()
        try:
            yield
        finally:
            self._files.delete(self._path, True)

    @contextmanager
    def folder_kept_on_failure(self) -> Iterator[None]:
        """Create a new directory that is deleted only if the context exits without an error."""
        self._make_new_folder()
        yield
        self._files.delete(self._path, True)

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file."""
        self.write_bytes(text.encode())

    def read_bytes(self, offset: int = 0, length: int | None = None) -> bytes:
        """Read a small file, or a small byte range from a large file."""
        with closing(self._files.open(self._path)) as stream:
            stream.seek(offset)
            return bytes(
                stream.readAllBytes() if length is None else stream.readNBytes(length)
            )

    def write_bytes(self, content: bytes) -> None:
        """Write a small file."""
        with closing(self._files.create(self._path)) as stream:
            stream.write(content)

    def _make_new_folder(self) -> None:
        """Create the directory, failing if the path exists so that cleanup never deletes pre-existing data."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.make_folder()
