"""Test operations that rewrite existing rows (upserts, compaction and archiving), including crash recovery."""

from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.metrics import task_totals
from tests.rows import DAY, day, feed, make_df, make_transactions_df, values
from txlake.operators.joins import BROADCAST_BYTES
from txlake.plans.maintenance import refresh_id_filter, screen_ids_with_bloom_filter
from txlake.plans.retention import archive_transactions, compact_transactions
from txlake.session import settings
from txlake.warehouse import Warehouse, specs
from txlake.warehouse.swaps import PartitionSwapManager


@contextmanager
def crash_in_swap(monkeypatch, spec):
    """Simulate a crash in the table's partition swap, after an old partition is deleted but before it is replaced."""
    original_install = PartitionSwapManager._install

    def install_or_crash(manager, pending, distribute):
        if manager._folder.spec is spec:
            manager._folder.clear(min(pending["filled"] + pending["emptied"]))
            raise ConnectionError("storage went away")
        original_install(manager, pending, distribute)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PartitionSwapManager, "_install", install_or_crash)
        yield


@pytest.fixture
def fragmented(spark, warehouse):
    """Return a transactions table with three loads in each of two date partitions and one in the preceding date."""
    table = warehouse.table(specs.TRANSACTIONS)
    for batch_id, merchant in enumerate([None, "", " é "]):
        rows = [
            {
                "tx_id": f"{batch_id}-{n}",
                "tx_date": day(n % 2),
                "user_id": -n,
                "merchant": merchant,
            }
            for n in range(40)
        ]
        table.insert_new(
            make_transactions_df(
                spark, rows if batch_id else [*rows, {"tx_date": day(-1)}]
            )
        )
    return table


def test_upsert_crash_preserves_other_dates_in_month_partition(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(specs.DAILY_SUMMARY)
    table.upsert(make_df(spark, "daily_summary", [{}, {"summary_date": day(1)}]))
    updates_df = make_df(spark, "daily_summary", [{"total_amount": 99}])
    expected = [(DAY, 99), (day(1), 10)]
    with crash_in_swap(monkeypatch, specs.DAILY_SUMMARY):
        table.upsert(updates_df)
    assert values(table.read(), "summary_date", "total_amount") == expected
    table.upsert(updates_df)
    assert (
        values(spark.read.parquet(table.path), "summary_date", "total_amount")
        == expected
    )


def test_compaction_rewrites_only_closed_partitions_with_too_many_files(
    warehouse, fragmented
):
    def list_files(tx_date) -> set[Path]:
        return set(Path(fragmented.path, f"tx_date={tx_date}").glob("*.parquet"))

    rows = values(fragmented.read())
    untouched_files = list_files(day(-1)) | list_files(day(1))
    half_partition_bytes = sum(file.stat().st_size for file in list_files(DAY)) // 2 + 1
    assert compact_transactions(warehouse, day(1), file_bytes=half_partition_bytes) == [
        DAY
    ]
    assert len(list_files(DAY)) <= 2
    compact_transactions(warehouse, day(1))
    assert compact_transactions(warehouse, day(1)) == []

    assert fragmented.file_counts() == {day(-1): 1, DAY: 1, day(1): 3}
    assert (values(fragmented.read()), list_files(day(-1)) | list_files(day(1))) == (
        rows,
        untouched_files,
    )
    user_ids = pq.read_table(list_files(DAY).pop())["user_id"].to_pylist()
    assert user_ids == sorted(user_ids)


def test_load_after_compaction_crash_causes_no_data_loss_or_duplicates(
    spark, warehouse, fragmented, monkeypatch
):
    ids = values(fragmented.read(), "tx_id")
    with crash_in_swap(monkeypatch, specs.TRANSACTIONS):
        compact_transactions(warehouse, day(2))
    fragmented.insert_absent(
        make_transactions_df(spark, [{"tx_id": "0-0"}, {"tx_id": "z"}])
    )
    compact_transactions(warehouse, day(2))
    assert values(spark.read.parquet(fragmented.path), "tx_id") == [*ids, "z"]
    assert set(fragmented.file_counts().values()) == {1}


def test_compaction_keeps_original_files_when_verification_fails(
    warehouse, fragmented, monkeypatch
):
    original_copy = PartitionSwapManager._copy
    monkeypatch.setattr(
        PartitionSwapManager,
        "_copy",
        lambda manager, pending: original_copy(manager, pending).fillna("", "merchant"),
    )
    with pytest.raises(OSError, match="would change its rows"):
        compact_transactions(warehouse, day(1))
    assert fragmented.file_counts()[DAY] == 3


@pytest.mark.parametrize(
    "failing", [specs.ANOMALIES, specs.TRANSACTIONS], ids=lambda spec: spec.name
)
def test_archiving_resumes_without_creating_orphans_or_reusing_ids(
    spark, warehouse, tmp_path, monkeypatch, failing
):
    archive, tx_table, anomaly_table = Warehouse(
        spark, str(tmp_path / "archive")
    ), *map(warehouse.table, specs.LAYER_TABLES[:2])
    tx_table.append(
        make_transactions_df(spark, [{"tx_date": day(-2)}, {"tx_date": day(-1)}, {}])
    )
    anomaly_table.append(
        make_df(
            spark,
            "anomalies",
            [{"tx_id": tx_id} for tx_id in ("t3", "orphan", "t1", "t1")],
        )
    )
    with crash_in_swap(monkeypatch, failing):
        archive_transactions(warehouse, archive, DAY)
    archive_transactions(warehouse, archive, DAY)

    assert (
        tx_table.insert_absent(
            make_transactions_df(spark, [{"tx_id": "t1"}, {"tx_id": "t4"}])
        ).inserted
        == 1
    )
    anomaly_table.insert_absent(
        make_df(spark, "anomalies", [{"tx_id": "t4"}]).drop("id"), key=["tx_id"]
    )
    assert values(tx_table.read(), "tx_id") == ["t3", "t4"]
    assert values(anomaly_table.read(), "id", "tx_id") == [
        (1, "t3"),
        (2, "orphan"),
        (5, "t4"),
    ]
    assert values(archive.table(specs.TRANSACTIONS).read(), "tx_id") == ["t1", "t2"]
    assert values(archive.table(specs.ANOMALIES).read(), "id", "tx_id") == [
        (3, "t1"),
        (4, "t1"),
    ]


@pytest.mark.parametrize(
    "limit", [1_000_000, 50_000], ids=["all ids fit", "logged ids fit"]
)
def test_archiving_scans_expired_rows_at_most_four_times(
    spark, warehouse, tmp_path, limit
):
    warehouse.table(specs.TRANSACTIONS).append(make_transactions_df(spark, [{}] * 5000))
    warehouse.table(specs.ANOMALIES).append(make_df(spark, "anomalies", [{}] * 3))
    with settings(spark, {BROADCAST_BYTES: str(limit)}), task_totals(spark) as metrics:
        assert (
            archive_transactions(
                warehouse, Warehouse(spark, str(tmp_path / "archive")), day(1)
            )
            == 5000
        )
    assert 0 < metrics["inputRecords"] < 4 * 5000 + 100


@pytest.mark.parametrize(
    ("old_count", "limit"),
    [(300, 1_000_000), (300, 2000), (300, 150), (300, 0), (5, 150)],
)
def test_archiving_preserves_nulls_duplicates_and_orphans_across_join_strategies(
    spark, warehouse, tmp_path, old_count, limit
):
    archive, tx_table, anomaly_table = Warehouse(
        spark, str(tmp_path / "archive")
    ), *map(warehouse.table, specs.LAYER_TABLES[:2])
    edge_cases = [
        {"tx_id": "", "merchant": None, "category": None, "amount": 0},
        {"tx_id": "new", "tx_date": day(1)},
    ]
    warehouse.table(replace(specs.TRANSACTIONS, checks={})).append(
        make_transactions_df(spark, [*[{}] * old_count, *edge_cases])
    )
    anomaly_table.append(
        make_df(
            spark,
            "anomalies",
            [{"tx_id": tx_id} for tx_id in ("t1", "t1", "", "T1", "new", "orphan")],
        )
    )
    expired_rows = values(tx_table.read().filter("tx_id <> 'new'"))
    with settings(spark, {BROADCAST_BYTES: str(limit)}):
        assert [archive_transactions(warehouse, archive, day(1)) for _ in range(2)] == [
            old_count + 1,
            0,
        ]

    assert values(archive.table(specs.TRANSACTIONS).read()) == expired_rows
    assert values(archive.table(specs.ANOMALIES).read(), "id", "tx_id") == [
        (1, "t1"),
        (2, "t1"),
        (3, ""),
    ]
    assert values(tx_table.read(), "tx_id") == ["new"]
    assert values(anomaly_table.read(), "tx_id") == ["T1", "new", "orphan"]


def test_archiving_to_source_warehouse_raises(warehouse):
    with pytest.raises(ValueError, match="outside"):
        archive_transactions(warehouse, warehouse, DAY)


@pytest.mark.parametrize("history", [0, 200])
def test_id_filter_stays_current_after_load(spark, warehouse, history):
    table = warehouse.table(specs.TRANSACTIONS)
    table.append(make_transactions_df(spark, [{}] * history))
    refresh_id_filter(warehouse)
    batch_df = make_transactions_df(spark, [{"tx_id": "t1"}, {"tx_id": "later"}])
    assert [table.insert_absent(batch_df).inserted for _ in range(2)] == [
        1 if history else 2,
        0,
    ]
    probe_df = feed(spark, [{"tx_id": tx_id} for tx_id in ("t1", "later", "never")])
    screened_df = screen_ids_with_bloom_filter(warehouse, probe_df)
    assert values(screened_df, "tx_id", "maybe_stored") == [
        ("later", True),
        ("never", False),
        ("t1", True),
    ]
