"""Tests for skew-resistant operators against Python references, and for query plan properties that matter at scale."""

import itertools
import random
import re
import statistics
from collections import defaultdict
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.metrics import task_totals
from tests.rows import (
    DAY,
    make_amount_rows,
    day,
    get_query_plan,
    make_transactions_df,
    values,
)
from txlake import queries
from txlake.functions.dates import is_in_dates
from txlake.operators import graphs
from txlake.operators.graphs import connected_components
from txlake.operators.joins import BROADCAST_BYTES, KeySet, Lookup
from txlake.operators.ordering import (
    get_first_per_key,
    compute_exact_median,
    with_running_totals,
)
from txlake.session import run_in_parallel, settings
from txlake.sources import scratch
from txlake.sources.files import StoragePath
from txlake.warehouse import specs
from txlake.warehouse.folders import BucketedParquetDirectory


@pytest.mark.usefixtures("nothing_fits_in_memory")
@pytest.mark.parametrize(
    ("left_out", "counts"), [("7", [None, 1000]), ("NULL", [4, None])]
)
def test_large_lookup_salts_matched_and_unmatched_hot_keys(spark, left_out, counts):
    df = spark.range(3000).selectExpr(
        "id AS tx_id", "CASE WHEN id % 3 > 0 THEN id % 500 END AS key"
    )
    lookup = Lookup(
        df.groupBy("key").count().filter(f"key IS DISTINCT FROM {left_out}"), ["key"]
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup.attach(df, "left")
        partition_sizes = values(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 3000
    assert max(partition_sizes) < 700
    counts_by_key = dict(values(joined_df, "key", "count"))
    assert [counts_by_key[7], counts_by_key[None]] == counts


@pytest.mark.parametrize(
    ("limit", "most_passed"), [(1_000_000, 2000), (20_000, 2100), (0, 20_000)]
)
def test_key_set_has_no_false_negatives_at_any_broadcast_threshold(
    spark, limit, most_passed
):
    df = spark.range(20_000).selectExpr("concat('id', id) AS tx_id", "id AS other")
    with settings(spark, {BROADCAST_BYTES: str(limit)}):
        keys = KeySet(
            spark.range(4000).selectExpr("concat('id', id div 2 * 10) AS tx_id")
        )
        candidates, selected = (
            values(filter_fn(df), "other") for filter_fn in (keys.screen, keys.select)
        )
    assert selected == list(range(0, 20_000, 10))
    assert set(selected) <= set(candidates)
    assert len(candidates) <= most_passed


def test_lookup_is_broadcast_only_when_measured_size_is_below_threshold(spark):
    df = spark.range(10).selectExpr("id AS tx_id", "id AS key")
    with settings(spark, {BROADCAST_BYTES: "5000"}):
        small, large = (
            Lookup(df.selectExpr("key", f"repeat('x', {width}) AS note"), ["key"])
            for width in (1, 1000)
        )
        assert "SortMergeJoin" not in get_query_plan(small.attach(df))
        assert "SortMergeJoin" in get_query_plan(large.attach(df))


def test_first_per_key_is_independent_of_partitioning(spark):
    df = spark.range(200).selectExpr(
        "id % 3 AS key", "id % 2 AS position", "200 - id AS other"
    )
    for num_partitions in (1, 7):
        first_rows_df = get_first_per_key(
            df.repartition(num_partitions), ["key"], ["position"]
        )
        assert values(first_rows_df) == [(0, 0, 2), (1, 0, 4), (2, 0, 6)]


def test_running_totals_cross_block_boundaries(spark):
    rng = random.Random(2)
    rows = [
        (key, order, rng.randrange(9))
        for key in (1, 2)
        for order in sorted(rng.sample(range(-90, 90), 50))
    ]
    weights_df = spark.createDataFrame(rows, "key int, place int, weight int")
    totals_df = with_running_totals(weights_df, ["key"], "place", ["weight"], block=7)
    expected = []
    for _, group in itertools.groupby(rows, key=lambda row: row[0]):
        group = list(group)
        sums = list(itertools.accumulate(weight for _, _, weight in group))
        expected += [
            (*row, running_total, sums[-1])
            for row, running_total in zip(group, sums, strict=True)
        ]
    assert (
        values(totals_df, "key", "place", "weight", "running_weight", "overall_weight")
        == expected
    )


def test_medians_are_exact(spark):
    rng = random.Random(4)
    by_user = {
        user: [rng.choice([1, 2, 499, 500, 7000]) for _ in range(user)]
        for user in range(1, 12)
    }
    df = make_transactions_df(
        spark,
        [
            row
            for user, amounts in by_user.items()
            for row in make_amount_rows(*amounts, user_id=user)
        ],
    )
    medians_df = compute_exact_median(
        df.groupBy("user_id", "amount").count(), ["user_id"], "amount"
    )
    assert values(medians_df, "user_id", "lower", "median") == [
        (user, statistics.median_low(amounts), statistics.median(amounts))
        for user, amounts in by_user.items()
    ]


def test_connected_components_handles_chains_stars_duplicate_edges_and_self_loops(
    spark,
):
    chain = list(range(400))
    star = list(range(1000, 1100))
    edges = [
        *itertools.pairwise(chain),
        *((leaf, star[50]) for leaf in star),
        (-1, -2),
        (-2, -1),
        (5000, 5000),
    ]
    members = defaultdict(list)
    for node, component in values(
        connected_components(spark.createDataFrame(edges, "node long, neighbour long"))
    ):
        members[component].append(node)
    assert sorted(members.values()) == [[-2, -1], chain, star]


def test_star_graphs_of_any_size_contract_in_three_steps(spark, monkeypatch):
    materialize_spy = Mock(wraps=scratch.materialize_and_measure)
    monkeypatch.setattr(graphs, "materialize_and_measure", materialize_spy)
    edges_df = spark.range(1, 2**15).selectExpr(
        "id AS node", "bigint(-length(bin(id))) AS neighbour"
    )
    sizes_df = connected_components(edges_df).groupBy("component").count()
    assert values(sizes_df, "count") == [2**power + 1 for power in range(15)]
    assert materialize_spy.call_count == 1 + 3


@pytest.mark.parametrize(
    "name",
    [
        "anomalies_stats_join",
        "anomalies_window",
        "anomaly_restatement",
        "robust_anomalies",
    ],
)
def test_outlier_queries_do_not_shuffle_transactions(spark, small_snapshot, name):
    plan = get_query_plan(queries.get_query_catalogue()[name](spark, small_snapshot))
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"Exchange (hash|range|Single)|Window|Python", plan)


@pytest.mark.parametrize("name", ["top_spenders", "merchant_leaderboard"])
def test_rankings_apply_window_group_limit_before_shuffle(spark, small_snapshot, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_query_plan(queries.get_query_catalogue()[name](spark, small_snapshot)),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_snapshot):
    assert "EqualTo(tx_date,2024-01-15)" in get_query_plan(
        queries.loading.run_date_scan(spark, small_snapshot)
    )
    assert "struct<user_id:bigint,amount:decimal(12,2)>" in get_query_plan(
        queries.customers.user_spend(spark, small_snapshot)
    )


def test_date_filter_prunes_partitions(spark, warehouse):
    table = warehouse.table(specs.TRANSACTIONS)
    table.append(make_transactions_df(spark, [{}, {"tx_date": day(1)}]))
    assert re.search(
        r"PartitionFilters: \[.*= 2024-01-15",
        get_query_plan(table.read().filter(is_in_dates("tx_date", [DAY]))),
    )


@pytest.mark.usefixtures("nothing_fits_in_memory")
@pytest.mark.parametrize("buckets", [4, 16])
def test_load_does_not_shuffle_bucketed_table(spark, warehouse, monkeypatch, buckets):
    warehouse.create(id_buckets=buckets)
    table = warehouse.table(specs.TRANSACTIONS)
    table.append(make_transactions_df(spark, [{}, {}, {}]))
    plans = []
    original_save = BucketedParquetDirectory.save

    def explain_and_save(directory, df, overwrite):
        plans.append(get_query_plan(df))
        original_save(directory, df, overwrite)

    monkeypatch.setattr(BucketedParquetDirectory, "save", explain_and_save)
    table.insert_absent(make_transactions_df(spark, [{}] * 5))

    batch_plan, table_plan = plans[0].split("LocalTableScan")
    assert "Bucketed: true" in table_plan
    assert "Exchange" not in table_plan
    assert batch_plan.count("Exchange") <= 2


def test_scratch_paths_are_under_checkpoint_dir(spark):
    checkpoint_dir = scratch.get_checkpoint_dir(spark)
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert configured_dir is None or configured_dir in checkpoint_dir
    assert scratch.new_scratch_path(spark, "trial").startswith(checkpoint_dir + "/")


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(mock_spark)


def test_cleanup_removes_staged_files_but_preserves_existing_directory(spark, tmp_path):
    with scratch.staged(spark.range(3)) as staged_df:
        staged_file = StoragePath(spark, staged_df.inputFiles()[0])
        assert staged_df.count() == 3 and staged_file.exists()
    assert not staged_file.exists()

    with pytest.raises(FileExistsError), StoragePath(
        spark, str(tmp_path)
    ).short_lived_folder():
        pass
    assert tmp_path.exists()


def test_staging_by_flags_enables_data_skipping_without_sorting(spark):
    df = spark.range(600).selectExpr(
        "id", "id % 2 = 0 AS is_even", "id % 3 = 0 AS is_triple"
    )
    expected = values(df.filter("is_even AND NOT is_triple"))
    with task_totals(spark) as metrics, scratch.staged(
        df, "is_even", "is_triple"
    ) as staged_df:
        assert values(staged_df.filter("is_even AND NOT is_triple")) == expected
    assert metrics["inputRecords"] == 600 + 200
    assert metrics["peakExecutionMemory"] == 0


def test_run_in_parallel_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
