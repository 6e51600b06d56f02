"""Tests for SimHash fingerprints and Hamming distance search, checked against a brute-force reference."""

import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    split_lowercase_words,
    prose,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.rows import get_query_plan, values
from txlake.llm.simhash import fingerprint_texts, find_near_pairs, with_class_ids


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def distance(first: int, second: int) -> int:
    return ((first ^ second) % 2**64).bit_count()


def voted_fingerprint(text: str | None) -> int:
    words, votes = [
        word.encode() for word in split_lowercase_words((text or "").lower())
    ], [0] * 64
    for start in range(max(len(words) - 4, 1)):
        shingle_hash, shingle = 42, words[start : start + 5]
        for word in shingle:
            shingle_hash = xxhash.xxh64_intdigest(word, shingle_hash)
        weight = min(sum(map(len, shingle)), 64)
        votes = [
            vote + (weight if shingle_hash >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def make_clustered_fingerprints() -> list[int]:
    """Generate a dense cluster around one value, a sparse cluster sharing its low 50 bits, and outliers."""
    rng = random.Random(6)
    centre = rng.getrandbits(64) | 1 << 63
    dense = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(250)
    ]
    sparse = [centre ^ rng.getrandbits(14) << 50 for _ in range(150)]
    return [
        to_signed_int64(bits)
        for bits in [
            *dense,
            *sparse,
            0,
            7,
            15,
            *(rng.getrandbits(64) for _ in range(30)),
        ]
    ]


def test_fingerprints_match_reference_weighted_simhash(spark):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(prose(rng, num_words) for num_words in (2, 5, 6, 300, 9000)),
    ]
    fingerprints = fingerprint_texts(
        with_conflicting_columns(make_documents_df(spark, texts))
    )
    assert values(fingerprints) == list(enumerate(map(voted_fingerprint, texts)))
    assert not any(
        keyword in get_query_plan(fingerprints)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_similar_texts_have_small_hamming_distance(spark):
    rng = random.Random(8)
    texts = [
        EDGE_CASE_TEXTS[-1],
        replace_random_words(rng, EDGE_CASE_TEXTS[-1], 100),
        prose(rng, 500),
    ]
    original, similar, unrelated = (
        bits for _, bits in values(fingerprint_texts(make_documents_df(spark, texts)))
    )
    assert distance(original, similar) <= 3 < 18 <= distance(original, unrelated)


def test_rows_with_same_id_aggregate_into_one_fingerprint(spark):
    docs = make_documents_df(spark, ["a b", "a b", "c"], [1, 1, None])
    assert values(fingerprint_texts(docs)) == [
        (1, voted_fingerprint("a b")),
        (None, voted_fingerprint("c")),
    ]
    assert with_class_ids(fingerprint_texts(docs.limit(0))).isEmpty()


@pytest.mark.parametrize(
    ("radius", "bucket_size"), [(0, 128), (1, 16), (3, 40), (3, 1000)]
)
def test_hamming_radius_search_matches_brute_force(spark, radius, bucket_size):
    fingerprints = make_clustered_fingerprints()
    actual = find_near_pairs(
        spark.createDataFrame([(bits,) for bits in fingerprints], "fingerprint long"),
        radius,
        bucket_size,
    )
    assert values(actual) == [
        pair
        for pair in combinations(sorted(set(fingerprints)), 2)
        if distance(*pair) <= radius
    ]


def test_class_ids_match_connected_components(spark):
    fingerprints = make_clustered_fingerprints()
    edges = (
        pair
        for pair in combinations(range(len(fingerprints)), 2)
        if distance(fingerprints[pair[0]], fingerprints[pair[1]]) <= 3
    )
    expected = [
        *reference_connected_components(range(len(fingerprints)), edges).items(),
        (1000, 1000),
    ]
    df = spark.createDataFrame(
        [*enumerate(fingerprints), (1000, None)], "doc_id long, fingerprint long"
    )
    assert values(with_class_ids(df), "doc_id", "class_id") == expected
