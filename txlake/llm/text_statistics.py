"""Count and ratio features that separate prose from low-quality text in any language with space-delimited words."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlake.llm.arrays import Lists, combine_hashes, run_starts, mix64
from txlake.llm.batches import Columns, map_texts
from txlake.llm.words import split_words, window_hashes

REPEAT_WINDOW = 5
_SHORT_WORD_CHARS = 3

# The characters included in each count.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_exclamations": "!",
    "n_stops": ".,;:?",
}
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in chars for chars in _CHARACTER_CLASSES.values()]
        for byte in range(256)
    ]
)

# The (numerator, denominator) counts for every feature except ``log_words``.
_RATIO_FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamation_share": ("n_exclamations", "word_chars"),
    "stop_share": ("n_stops", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "lettered_share": ("n_lettered_words", "n_words"),
}
FEATURES = ("log_words", *_RATIO_FEATURES)


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute word, line and character counts over each full text."""
    vocabulary, codes = split_words(texts)
    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    text_word_keys = codes.owners * len(vocabulary) + codes.values
    # Sorting keeps each word within its own text's range, so the text offsets remain valid.
    group_starts = run_starts(np.sort(text_word_keys))
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_word_counts,
        codes.owners[group_starts],
        np.diff(group_starts, append=len(text_word_keys)),
    )
    return {
        "n_words": codes.lengths,
        "word_chars": codes.sums(word_lengths[codes.values]),
        "n_lettered_words": codes.sums(has_letter[codes.values]),
        "n_short_words": codes.sums(
            (has_letter & (word_lengths <= _SHORT_WORD_CHARS))[codes.values]
        ),
        "n_stutters": codes.sums(np.diff(text_word_keys, prepend=-1) == 0),
        "n_distinct_words": np.bincount(
            codes.owners[group_starts], minlength=len(texts)
        ),
        "n_top_word": top_word_counts,
        "n_repeat_words": _words_in_repeated_windows(codes),
        **_line_counts(texts),
        **_character_counts(texts),
    }


def feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build one row of ``FEATURES`` per text. Ratios with a zero denominator are zero."""
    ratios = (
        counts[num] / np.maximum(counts[denom], 1)
        for num, denom in _RATIO_FEATURES.values()
    )
    return np.column_stack([np.log1p(counts["n_words"]), *ratios])


def collect_features(
    docs: DataFrame, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the features for a bounded training sample of ids, with a mask of the ids that matched a document.

    If several rows share an id, the one with the most words is used.
    """

    def compute_features(texts: pa.Array) -> Columns:
        return {"features": list(feature_matrix(count_statistics(texts)))}

    sample_ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(np.unique(doc_ids), pa.int64())})
    )
    sample = docs.select("doc_id", "text").join(
        F.broadcast(sample_ids), "doc_id", "left_semi"
    )
    features = map_texts(sample, compute_features, "features array<double>")
    collected = (
        features.groupBy("doc_id").agg(F.max("features").alias("features")).toArrow()
    )
    indices = (
        pc.index_in(pa.array(doc_ids, pa.int64()), collected["doc_id"].cast(pa.int64()))
        .fill_null(-1)
        .to_numpy()
    )
    matrix = (
        pc.list_flatten(collected["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return np.vstack([matrix, np.zeros(len(FEATURES))])[indices], indices >= 0


def _words_in_repeated_windows(codes: Lists) -> np.ndarray:
    windows, is_full = window_hashes(
        Lists(mix64(codes.values.astype(np.uint64) + 1), codes.lengths), REPEAT_WINDOW
    )
    starts = np.flatnonzero(is_full)
    keys = combine_hashes(windows[starts], codes.owners[starts].astype(np.uint64))
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    is_repeated = np.zeros(len(windows), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return codes.sums(is_repeated)


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten().dictionary_encode()
    codes = lines.indices.to_numpy()
    num_codes = len(lines.dictionary)
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy()[codes]
        > 0
    )
    text_ids = np.repeat(
        np.arange(len(texts)), pc.list_value_length(lines_by_text).to_numpy()
    )[has_word]
    total = np.bincount(text_ids, minlength=len(texts))
    distinct = np.bincount(
        np.unique(text_ids * num_codes + codes[has_word]) // num_codes,
        minlength=len(texts),
    )
    return {"n_lines": total, "n_dup_lines": total - distinct}


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded]
    )
    return dict(zip(_CHARACTER_CLASSES, (histograms @ _BYTE_CLASSES).T, strict=True))
