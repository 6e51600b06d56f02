"""Small test corpora. All texts, including the low-quality samples, are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.llm.words import WORD_PATTERN

_SYLLABLES = "ka lo mi nu pre sti vo wer zé ba do fi".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "count score kept strength level node bucket tile digest text_hash component_id n_tokens n_shingles ids part "
    "shard start fingerprint mask key host number size parent position depth _shard _words"
).split()


def prose(chance: random.Random, words: int) -> str:
    """Generate sentences and paragraphs of synthetic words mixed with a few common stop words."""
    pieces = []
    for _ in range(words):
        synthetic_word = "".join(chance.choices(_SYLLABLES, k=chance.randint(2, 4)))
        word = (
            chance.choice(["of", "the", "a", "in"])
            if chance.random() < 0.25
            else synthetic_word
        )
        starts_sentence = not pieces or "." in pieces[-1]
        pieces.append(
            (word.title() if starts_sentence else word)
            + chance.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        )
    return "".join(pieces).strip()


def junk(chance: random.Random, words: int) -> str:
    """Generate low-quality text using one of three corruptions that still pass the base checks."""
    text = prose(chance, words)
    return chance.choice(
        [
            text.replace(" ", "$$$ "),
            text.replace(" ", " | "),
            text.upper().replace(" ", "!! "),
        ]
    )


def replace_random_words(chance: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in chance.sample(range(len(words)), num_edits):
        words[index] = f"edit{chance.randrange(30)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One",
    "two words joined by wide spaces",
    "İstanbul ΟΔΟΣ Straße é 🙂🙂 漢字かな \x00 ▁marker <|endoftext|> it's 1,234.5",
    "same line\nsame line\r\nsame line\n \n \n#*$%&|<>",
    "la " * 3000,
    "x" * 20_000,
    prose(random.Random(0), 250_000),
]


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    return spark.createDataFrame(make_documents_table(texts, ids)).repartition(3)


def make_documents_table(
    texts: Iterable[str | None], ids: Iterable[int | None] | None = None
) -> pa.Table:
    texts = pa.array(list(texts), pa.string())
    return pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": texts,
        }
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def split_lowercase_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, (text or "").translate(_LOWER))


def run_sql(query: str, table: pa.Table) -> pa.Table:
    """Run a DuckDB query with ``table`` registered as ``documents``."""
    with duckdb.connect() as connection:
        connection.register("documents", table)
        return connection.sql(query).to_arrow_table()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
