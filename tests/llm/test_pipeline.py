"""Integration tests for the corpus pipeline."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_documents_table,
    make_documents_df,
    replace_random_words,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.rows import values

_rng = random.Random(11)
CLEAN = [prose(_rng, _rng.randint(150, 400)) for _ in range(120)]
JUNK = [junk(_rng, 200) for _ in range(60)]
DUPLICATES = [
    *CLEAN[:10],
    *(replace_random_words(_rng, text, 1) for text in CLEAN[5:25]),
]


@pytest.fixture(scope="module")
def snapshot(tmp_path_factory) -> str:
    """Write a snapshot with labels for every second clean and low-quality document."""
    snapshot_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        make_documents_table([*CLEAN, *JUNK, *DUPLICATES, None, "", "too short"]),
        snapshot_dir / "documents.parquet",
    )
    labelled_ids = range(0, len(CLEAN) + len(JUNK), 2)
    quality = pa.array(
        [int(doc_id < len(CLEAN)) for doc_id in labelled_ids], pa.int32()
    )
    pq.write_table(
        pa.table({"doc_id": list(labelled_ids), "quality": quality}),
        snapshot_dir / "labels.parquet",
    )
    return str(snapshot_dir)


def test_packs_only_clean_deduplicated_documents(spark, snapshot):
    assert values(corpus_pipeline.run(spark, snapshot), "doc_id") == list(
        range(len(CLEAN))
    )


@pytest.mark.parametrize(
    ("stage", "survivors"),
    [
        (corpus_pipeline.apply_quality_rules, [1, 1, 2, None]),
        (corpus_pipeline.apply_quality_classifier, [1, 1, 2, None]),
        (corpus_pipeline.remove_near_duplicates, [1, 3, None]),
    ],
)
def test_stage_filters_its_input_and_preserves_schema(
    spark, snapshot, stage, survivors
):
    texts = [CLEAN[0], CLEAN[0], CLEAN[0], JUNK[1], CLEAN[1], None]
    ids = [1, 1, 2, 3, None, 9]
    docs = with_conflicting_columns(make_documents_df(spark, texts, ids))
    filtered_docs = stage(spark, docs, snapshot)
    assert filtered_docs.dtypes == docs.dtypes
    assert values(filtered_docs.filter("text IS NOT NULL"), "doc_id") == survivors


def test_empty_corpus_produces_empty_plan(spark, tmp_path):
    pq.write_table(make_documents_table([]), tmp_path / "documents.parquet")
    pq.write_table(
        make_documents_table([]).select(["doc_id"]), tmp_path / "labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
