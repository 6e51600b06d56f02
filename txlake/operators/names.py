"""Merchant name normalization and entity resolution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlake.functions.columns import ColumnOrName, alias_columns
from txlake.functions.money import TOTAL_TYPE
from txlake.functions.text import fold_case_and_accents, is_non_blank
from txlake.operators.joins import Lookup
from txlake.sources.scratch import checkpoint

# Text added by payment terminals: a processor prefix such as "POS*", and trailing notes starting at e.g. "till/3".
_PROCESSOR_TAG = r"\A\s*\p{Alnum}{2,8} ?\*"
_TERMINAL_NOTES = r"(?s)\s\p{L}+/[0-9].*"
_SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"

# In shorter words, a single insertion, deletion or substitution usually indicates a different name.
MIN_TYPO_WORD_LENGTH = 5

# A name is treated as a typo if a similar name is at least this many times as frequent.
MIN_DOMINANCE_RATIO = 3

# Blocking keys for fuzzy matching: hashes of the original name, of each single-letter deletion in a long word, and
# of each sorted pair of adjacent letters (after the first letter) in a short word. Names one typo apart share a key.
# Words with digits, such as branch numbers, must match exactly. A name's hash is the XOR of its word hashes, so each
# variant rehashes only one word.
_ORDERED_PAIR = (
    "least(substr(word, letter + 1, 2), reverse(substr(word, letter + 1, 2)))"
)
_VARIANTS = f"""
    array_distinct(array_append(flatten(transform(words, (word, place) -> if(
        word RLIKE '[0-9]',
        array(),
        transform(sequence(1, length(word)), letter -> name_hash ^ xxhash64(place, word) ^ if(
            length(word) < {MIN_TYPO_WORD_LENGTH},
            xxhash64(place, letter, overlay(word, {_ORDERED_PAIR}, letter + 1)),
            xxhash64(place, overlay(word, '', letter, 1))))
    ))), name_hash))
"""
_NAME_HASH = "aggregate(transform(words, (word, place) -> xxhash64(place, word)), 0L, (hash, next) -> hash ^ next)"

# Canonical spelling precedence: not a typo, then most frequent, then shortest, then not all uppercase.
_CANONICAL_SORT_ORDER = (
    "is_typo, -tx_count, length(merchant), merchant = upper(merchant)"
)


def normalize_merchant_name(merchant: ColumnOrName) -> Column:
    """Fold case and strip accents, punctuation and terminal notes. Fall back to the input if the result is empty."""
    stripped = F.regexp_replace(fold_case_and_accents(merchant), _TERMINAL_NOTES, "")
    return F.coalesce(
        F.nullif(F.trim(F.regexp_replace(stripped, _SEPARATORS, " ")), F.lit("")),
        merchant,
    )


def resolve_merchants(transactions: DataFrame) -> DataFrame:
    """Map each spelling to its ``canonical_merchant``, with totals per spelling and per merchant.

    Matching runs on distinct spellings, grouped by normalized name. A misspelled name is merged
    into the most frequent name one typo away, whose most frequent spelling becomes the canonical
    one. ``match_kind`` is ``canonical``, ``normalised`` or ``typo``.

    A suspected processor tag is stripped only if the remainder matches, exactly or with a typo, a
    name that also occurs untagged. Matching uses relative payment frequencies, never absolute counts.
    """
    folded = fold_case_and_accents("merchant")
    spellings = checkpoint(
        transactions.filter(is_non_blank("merchant"))
        .groupBy("merchant")
        .agg(*alias_columns(tx_count=F.count("*"), total_amount=F.sum("amount")))
        .withColumn("is_tagged", folded.rlike(_PROCESSOR_TAG))
        .withColumn(
            "name",
            normalize_merchant_name(F.regexp_replace(folded, _PROCESSOR_TAG, "")),
        )
    )
    name_aggs = alias_columns(
        payments=F.sum("tx_count"), stands_alone=F.bool_or(~F.col("is_tagged"))
    )
    names = checkpoint(spellings.groupBy("name").agg(*name_aggs))
    overrides = names.join(_find_typo_corrections(names), "name", "left").filter(
        "correction IS NOT NULL OR NOT stands_alone"
    )
    entity = F.coalesce(
        "correction",
        F.when(~F.col("stands_alone"), normalize_merchant_name("merchant")),
        "name",
    )
    resolved = (
        Lookup(overrides, ["name"])
        .attach(spellings, "left", spread_by="merchant")
        .withColumns({"is_typo": F.col("correction").isNotNull(), "entity": entity})
    )
    entities = resolved.groupBy("entity").agg(
        *alias_columns(
            canonical_merchant=F.expr(
                f"min(struct({_CANONICAL_SORT_ORDER}, merchant)).merchant"
            ),
            spelling_count=F.count("*"),
            merchant_tx_count=F.sum("tx_count"),
            merchant_total=F.sum("total_amount").cast(TOTAL_TYPE),
        )
    )
    return (
        Lookup(entities, ["entity"])
        .attach(resolved, spread_by="merchant")
        .selectExpr(
            "merchant",
            "canonical_merchant",
            "CASE WHEN merchant = canonical_merchant THEN 'canonical' WHEN is_typo THEN 'typo' ELSE 'normalised' END"
            " AS match_kind",
            "tx_count",
            "total_amount",
            "spelling_count",
            "merchant_tx_count",
            "merchant_total",
        )
    )


def with_canonical_merchants(transactions: DataFrame) -> DataFrame:
    """Replace ``merchant`` with its canonical spelling, for use in merchant reports."""
    name_mapping = resolve_merchants(transactions).filter(
        "merchant <> canonical_merchant"
    )
    joined = Lookup(
        name_mapping.select("merchant", "canonical_merchant"), ["merchant"]
    ).attach(transactions, "left")
    return joined.withColumn(
        "merchant", F.coalesce("canonical_merchant", "merchant")
    ).drop("canonical_merchant")


def _find_typo_corrections(names: DataFrame) -> DataFrame:
    """Return the ``correction`` for each misspelled name.

    Selecting one best candidate per variant hash avoids an all-pairs comparison. Corrections are
    not applied transitively, because chains of typos would link unrelated merchants.
    """
    variants = checkpoint(
        names.withColumn("words", F.split("name", " "))
        .withColumn("name_hash", F.expr(_NAME_HASH))
        .select(*names.columns, F.explode(F.expr(_VARIANTS)).alias("variant"))
    )
    # Break frequency ties by preferring the longer name, since deletions are the most common typo.
    best_candidate = F.expr(
        "max(struct(payments, length(name) AS letters, name)) FILTER (WHERE stands_alone) AS best"
    )
    shared_variants = (
        variants.groupBy("variant")
        .agg(best_candidate, F.count("*").alias("names"))
        .filter("names > 1")
    )
    return (
        Lookup(shared_variants, ["variant"])
        .attach(variants, spread_by="name")
        .filter(
            f"best.name <> name AND best.payments >= {MIN_DOMINANCE_RATIO} * payments"
        )
        .filter(_is_one_typo_apart("name", "best.name"))
        .groupBy("name")
        .agg(F.expr("max(best).name AS correction"))
    )


def _is_one_typo_apart(left: str, right: str) -> Column:
    """Check whether two names that share a variant differ by one deleted, inserted, substituted or moved letter."""
    is_anagram = F.sort_array(F.split(left, "")) == F.sort_array(F.split(right, ""))
    return (F.levenshtein(left, right, 1) == 1) | is_anagram
