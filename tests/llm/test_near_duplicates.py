"""Tests for SetSketch and near-duplicate grouping, checked against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    split_lowercase_words,
    prose,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.rows import values
from txlake.llm import queries
from txlake.llm.arrays import Lists
from txlake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from txlake.llm.setsketch import Banding, JointEstimate, merge, sketch
from txlake.llm.shingles import Similarity


def brute_force_near_duplicates(
    texts: list[str | None], similarity: Similarity
) -> list[tuple]:
    def hash_shingles(words: list[str]) -> set:
        starts = range(max(len(words) - similarity.words + 1, min(len(words), 1)))
        return {
            hash(tuple(words[start : start + similarity.words])) for start in starts
        }

    def is_near_duplicate(first: set, second: set) -> bool:
        if 100 * min(len(first), len(second)) < max(
            similarity.percent * max(len(first), len(second)), 1
        ):
            return False
        intersection_size = len(first & second)
        return 100 * intersection_size >= similarity.percent * (
            len(first) + len(second) - intersection_size
        )

    sets = [hash_shingles(split_lowercase_words(text)) for text in texts]
    edges = (
        pair
        for pair in combinations(range(len(sets)), 2)
        if is_near_duplicate(sets[pair[0]], sets[pair[1]])
    )
    return [
        (doc_id, len(sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in reference_connected_components(
            range(len(sets)), edges
        ).items()
    ]


def build_sketches(*sets: np.ndarray, registers: int = 512) -> np.ndarray:
    return sketch(
        Lists(np.concatenate(sets), np.array([len(members) for members in sets])),
        registers,
    )


def make_edge_case_corpus() -> list[str | None]:
    """Build a large cluster spanning the threshold, an edit chain, duplicates, a shared passage and edge cases."""
    rng = random.Random(3)
    base = prose(rng, 150)
    passage = prose(rng, 120)
    chain = [prose(rng, 120)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 1))
    variants = [replace_random_words(rng, base, rng.randint(1, 7)) for _ in range(120)]
    edited_variants = [replace_random_words(rng, text, 1) for text in variants[:40]]
    shared_prefix_texts = [
        f"{passage} {prose(rng, rng.randint(8, 45))}" for _ in range(50)
    ]
    texts = [
        *variants,
        *edited_variants,
        *chain,
        *shared_prefix_texts,
        *[passage.title()] * 60,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:-1],
    ]
    rng.shuffle(texts)
    return texts


def test_sketches_are_mergeable_and_batch_independent():
    elements = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
    sets = (elements[:3000], elements[2000:], elements, elements[:1], elements[:0])
    first, second, union, singleton, empty = build_sketches(*sets)
    assert (merge(first, second) == union).all()
    assert (build_sketches(elements[:1])[0] == singleton).all()
    assert (merge(singleton, empty) == singleton).all()


@pytest.mark.parametrize(
    ("common", "only_first", "only_second"),
    [(17, 1, 2), (850, 150, 0), (500, 200, 300), (0, 9, 9)],
)
def test_joint_estimate_approximates_jaccard_without_false_negatives(
    common, only_first, only_second
):
    true_jaccard = common / (common + only_first + only_second)
    estimates = []
    for seed in range(30):
        elements = np.random.default_rng(seed).integers(
            0, 2**64, common + only_first + only_second, np.uint64
        )
        first = elements[: only_first + common]
        second = elements[only_first:]
        registers = build_sketches(first, second)
        estimate = JointEstimate(
            registers[0], len(first), registers[1:], np.array([len(second)])
        )
        estimates.append(estimate.similarity()[0])
        assert estimate.may_reach(0.85, 1e-6)[0] == (true_jaccard >= 0.85)
    assert np.mean(estimates) == pytest.approx(true_jaccard, abs=0.015)
    assert np.std(estimates) < 0.03


@pytest.mark.parametrize("threshold", [0.1, 0.8, 0.85, 1.0])
def test_banding_meets_target_false_negative_rate(threshold):
    rows, bands = Banding.for_threshold(threshold, 1e-6)
    assert (1 - threshold**rows) ** bands <= 1e-6


def test_near_duplicate_groups_query_matches_brute_force(spark, small_snapshot):
    texts = (
        pq.read_table(f"{small_snapshot}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert values(
        queries.near_duplicate_groups(spark, small_snapshot)
    ) == brute_force_near_duplicates(texts, Similarity(3, 85))


def test_edge_case_corpus_matches_brute_force(spark):
    texts = make_edge_case_corpus()
    actual = find_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, texts))
    )
    assert values(actual) == brute_force_near_duplicates(texts, Similarity())


def test_clusters_larger_than_block_size_match_brute_force(
    spark, nothing_fits_in_memory
):
    texts = make_edge_case_corpus()
    similarity = Similarity(3, 85)
    actual = find_near_duplicates(
        make_documents_df(spark, texts), similarity, block_docs=6
    )
    assert values(actual) == brute_force_near_duplicates(texts, similarity)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words), " ".join(words[:85]), " ".join(words[16:])]
    assert values(
        find_near_duplicates(make_documents_df(spark, texts), Similarity(1, 85)),
        "component_id",
    ) == [0, 0, 2]


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (None, "a b"),
        (None, "c"),
        (None, "c"),
        (1, "d"),
        (3, None),
        (3, ""),
    ]
    ids, texts = zip(*rows, strict=True)
    docs = with_conflicting_columns(make_documents_df(spark, texts, ids))
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert values(deduplicated_docs, "doc_id", "text") == [
        (1, "a b"),
        (1, "d"),
        (3, ""),
        (3, None),
        (None, "c"),
    ]
    assert drop_near_duplicates(docs.limit(0)).isEmpty()
