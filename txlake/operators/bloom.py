"""A split-block Bloom filter (Putze, Sanders and Singler, 2007) as a DataFrame with one row per block.

The filter is built, stored and probed in parallel, so it does not have to fit on a single machine.
Each key sets one bit in each of the eight 64-bit words of its block.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At this load factor the filter uses just over two bytes per key, with a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32

# At this load factor the filter still rejects two thirds of absent keys.
MAX_KEYS_PER_BLOCK = 128

# Memory footprint of one block as a row in a join's hash table.
BLOCK_BYTES = 136

_WORD_BITS = [
    f"shiftleft(1L, int(shiftright(_bits, {6 * word_idx}) & 63))"
    for word_idx in range(8)
]


def get_num_blocks(key_count: int) -> int:
    """Return the number of blocks needed for ``key_count`` keys."""
    return key_count // KEYS_PER_BLOCK + 1


def build(df: DataFrame, keys: Sequence[str], num_blocks: int) -> DataFrame:
    """Build a Bloom filter on ``keys``, with columns ``block`` and ``words``. Empty blocks are omitted."""
    words = F.expr(
        f"array({', '.join(f'bit_or({bit})' for bit in _WORD_BITS)}) AS words"
    )
    return _with_hash_columns(df, keys, num_blocks).groupBy("block").agg(words)


def probe(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame, num_blocks: int
) -> DataFrame:
    """Add ``maybe_present``, which has no false negatives if the key types match those used to build the filter."""
    all_bits_set = " AND ".join(
        f"words[{word_idx}] & {bit} <> 0" for word_idx, bit in enumerate(_WORD_BITS)
    )
    probed = _with_hash_columns(df, keys, num_blocks).join(
        bloom_filter, "block", "left"
    )
    return probed.select(
        *df.columns,
        F.expr(f"words IS NOT NULL AND {all_bits_set}").alias("maybe_present"),
    )


def merge_filters(filters: DataFrame) -> DataFrame:
    """Merge the rows of several Bloom filters into one filter. All must have the same number of blocks."""
    words = ", ".join(
        f"bit_or(words[{word_idx}])" for word_idx in range(len(_WORD_BITS))
    )
    return filters.groupBy("block").agg(F.expr(f"array({words}) AS words"))


def _with_hash_columns(
    df: DataFrame, keys: Sequence[str], num_blocks: int
) -> DataFrame:
    return df.withColumns(
        {
            "block": F.pmod(F.xxhash64(*keys), F.lit(num_blocks)),
            "_bits": F.xxhash64(F.lit(1), *keys),
        }
    )
