"""The operators with their production settings, exposed as ``query(spark, data_dir)`` over full snapshot tables.

Where part of a result can be expressed in DuckDB, the reference SQL follows the query, and the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.llm import (
    language_model,
    merge_dropout,
    packing,
    quality_ranker,
    quality_rules,
)
from txlake.llm.near_duplicates import find_near_duplicates
from txlake.llm.shingles import Similarity
from txlake.llm.site_templates import extract_main_text
from txlake.llm.tables import read_table
from txlake.llm.token_store import TokenStore
from txlake.llm.tokenization import tokenizer_file
from txlake.llm.trees import Forest
from txlake.sources.scratch import new_scratch_path

WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
PIECE_MODEL = "piece_bpe_32k.model"

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_FOLDED_WORDS_SQL = _WORDS_SQL.replace(
    "text",
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
)


def assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold deterministically by hashing its id."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def train_quality_rules(spark: SparkSession, data_dir: str) -> Forest:
    """Fit the boosted-tree quality model to the snapshot's training labels."""
    return quality_rules.fit_rules(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def build_quality_ranking(spark: SparkSession, data_dir: str) -> quality_ranker.Ranking:
    """Rank all documents in the snapshot, with the ranker and cutoff fitted to its training labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = _read_training_labels(spark, data_dir)
    ranker = quality_ranker.fit_ranker(docs, quality_ranker.pairs_from_labels(labels))
    return quality_ranker.rank_documents(docs, ranker, labels)


def plan_batches(docs: DataFrame) -> DataFrame:
    """Split documents into sequences of up to 4,096 tokens, assigned to 16 buckets and 65,536-token batches."""
    return packing.assign_batches(
        packing.split_into_sequences(docs, tokenizer_file(WORD_TOKENIZER), END_ID)
    )


def quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality ``score`` and ``predicted`` label. ``held_out`` labels are never used."""
    scores = build_quality_ranking(spark, data_dir).scores
    return scores.select(
        "doc_id",
        _label_is_held_out().alias("held_out"),
        "score",
        "predicted",
        "strength",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on all documents that are not ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(10).eqNullSafe(0)
    model = language_model.train_model(docs.filter(~held_out))
    train_tokens = F.lit(model.corpus.tokens).cast("long").alias("train_tokens")
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


# DuckDB has no CRC-32 function, so compute it bit by bit over the id's digits.
_ID_CRC32_SQL = f"""xor({0xFFFFFFFF}, list_reduce(
    flatten(list_transform(string_split(doc_id::VARCHAR, ''), lambda digit: list_resize([ascii(digit)::BIGINT], 8, 0))),
    lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * {0xEDB88320}), {0xFFFFFFFF}))"""

UNIGRAM_SCORES_SQL = f"""
WITH folds AS MATERIALIZED (SELECT doc_id, text, {_ID_CRC32_SQL} % 10 = 0 AS held_out FROM documents),
tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_FOLDED_WORDS_SQL}, ' ')) AS token FROM folds
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch and slot assigned to each sequence of each document."""
    return plan_batches(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base checks and the boosted-tree model."""
    return quality_rules.apply_rules(
        read_table(spark, data_dir, "documents"), train_quality_rules(spark, data_dir)
    )


BASE_STATISTICS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT doc_id, place, list(word) OVER onwards AS five FROM placed
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY len(five) = 5
),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose three-word shingles have a Jaccard similarity of at least 85%."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(words=3, percent=85)
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article text, removing the site template and other boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def dropout_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to piece ``ids`` with 10% BPE-dropout and flag whether the round trip ``is_lossless``."""
    model = tokenizer_file(PIECE_MODEL)
    fingerprint = F.xxhash64(F.coalesce("text", F.lit("")))
    docs = read_table(spark, data_dir, "documents").withColumn(
        "fingerprint", fingerprint
    )
    encoded = merge_dropout.encode(
        docs, model, dropout=0.1, carry=["doc_id", "fingerprint"]
    )
    decoded = merge_dropout.decode(encoded, model, carry=encoded.columns)
    return decoded.select(
        "doc_id",
        "n_tokens",
        "ids",
        (fingerprint == F.col("fingerprint")).alias("is_lossless"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to a compressed store, read it back, and return each document's offset and checksum."""
    docs = read_table(spark, data_dir, "documents")
    store = TokenStore.write(
        docs, new_scratch_path(spark, "tokens"), tokenizer_file(WORD_TOKENIZER), END_ID
    )
    return store.read(packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _label_is_held_out() -> Column:
    return assign_fold(4).eqNullSafe(2)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_label_is_held_out())
