"""Build a training batch plan from raw documents: quality rules, classifier, near-deduplication, packing.

Every stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``. The snapshot in ``sf_dir``
supplies only the labelled corpus used to train the two quality models. All stages except the last
filter ``docs`` without modifying rows or dropping extra columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from txlake.llm import near_duplicates, quality_rules, queries
from txlake.llm.tables import read_table
from txlake.session import build_session
from txlake.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base checks or the boosted trees, including null and empty texts."""
    return quality_rules.filter_by_rules(
        docs, queries.train_quality_rules(spark, sf_dir)
    )


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that score below the threshold. Identical texts are kept or dropped together.

    The threshold is a quantile of the unfiltered corpus: dropping the same fraction of documents
    that have already passed the rules would remove clean ones.
    """
    return queries.build_quality_ranking(spark, sf_dir).keep(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Group documents with at least 80% five-word shingle similarity and keep one lowest-id row per group."""
    return near_duplicates.drop_near_duplicates(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's sequences to batches and slots. A null or empty text becomes a single end token."""
    return queries.plan_batches(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the snapshot's documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a snapshot and write the plan of batches."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--snapshot",
        required=True,
        help="a folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the plan, as Parquet"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.snapshot).write.parquet(args.output)


if __name__ == "__main__":
    main()
