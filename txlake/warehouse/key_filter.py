"""A persisted Bloom filter of a table's keys, which lets loads skip lookups for keys that are definitely new."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlake.operators import bloom
from txlake.sources.files import StoragePath
from txlake.warehouse.folders import ParquetDirectory


class KeyFilter:
    """A Bloom filter that, once built, must be extended before each write. Its false positive rate rises as it fills."""

    def __init__(self, folder: ParquetDirectory, key: Sequence[str]):
        self._folder, self._key = folder, key
        # The block count is written last, so a partially built filter is treated as missing.
        self._size_note = StoragePath(folder.spark, f"{folder.path}/_blocks")

    def build(self, keys_df: DataFrame) -> None:
        """Rebuild the filter from the given keys, sizing it by the key count."""
        num_blocks = bloom.get_num_blocks(keys_df.count())
        self._size_note.write_text("")
        self._folder.save(bloom.build(keys_df, self._key, num_blocks), overwrite=True)
        self._size_note.write_text(str(num_blocks))

    def is_built(self) -> bool:
        """Return whether a fully built filter exists."""
        return self._blocks() > 0

    def extend(self, df: DataFrame) -> None:
        """Add the keys in ``df`` by appending the affected blocks. Do nothing if the filter is not built."""
        if num_blocks := self._blocks():
            self._folder.save(bloom.build(df, self._key, num_blocks), overwrite=False)

    def probe(self, df: DataFrame) -> DataFrame:
        """Add a ``maybe_present`` column that is never false for an existing key, and always true if the filter is not built."""
        if not (num_blocks := self._blocks()):
            return df.withColumn("maybe_present", F.lit(True))
        return bloom.probe(
            df, self._key, bloom.merge_filters(self._folder.read()), num_blocks
        )

    def _blocks(self) -> int:
        return int(self._size_note.read_text() or 0) if self._size_note.exists() else 0
