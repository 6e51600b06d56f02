"""Tests for the write semantics and constraints of warehouse tables."""

from pathlib import Path

import pytest

from tests.rows import (
    DAY,
    day,
    feed,
    make_df,
    utc_timestamp,
    make_transactions_df,
    values,
    write_snapshot,
)
from txlake.operators import validation
from txlake.plans.provisioning import import_snapshot, create_sandbox
from txlake.warehouse import ConstraintError, Warehouse, specs


@pytest.fixture(params=["plain", "bucketed", "shuffled"])
def stored(request, warehouse):
    """Return the transactions table, parametrized by the strategy used to look up existing ids."""
    if request.param != "plain":
        request.getfixturevalue("nothing_fits_in_memory")
    warehouse.create(id_buckets=3 if request.param == "bucketed" else None)
    return warehouse.table(specs.TRANSACTIONS)


def test_unpopulated_table_reads_as_empty(warehouse):
    for spec in specs.ALL_TABLES:
        df = warehouse.table(spec).read()
        assert df.schema.simpleString() == spec.schema.simpleString()
        assert df.isEmpty()


def test_tables_are_created_only_if_absent(spark, warehouse):
    assert warehouse.create() == [spec.name for spec in specs.LAYER_TABLES]
    warehouse.table(specs.TRANSACTIONS).append(make_transactions_df(spark, [{}]))
    assert warehouse.create(id_buckets=4) == []
    assert warehouse.table(specs.TRANSACTIONS).read().count() == 1


def test_insert_absent_keeps_first_write_and_is_idempotent(spark, stored):
    stored.append(
        make_transactions_df(spark, [{"tx_id": "a", "amount": 10, "tx_date": day(-1)}])
    )
    incoming = [("a", 99.0), ("b", 30.0), ("b", 20.0), ("c", 40.0), ("A", 1.0)]
    batch_df = validation.filter_storable_rows(
        feed(spark, [{"tx_id": tx_id, "amount": amount} for tx_id, amount in incoming])
    )

    assert stored.insert_absent(batch_df, ["arrival_seq"])[:2] == (5, 3)
    assert stored.insert_absent(batch_df, ["arrival_seq"])[:2] == (5, 0)
    assert values(stored.read(), "tx_id", "amount") == [
        ("A", 1),
        ("a", 10),
        ("b", 30),
        ("c", 40),
    ]


def test_retry_does_not_commit_temporary_files_from_killed_load(spark, stored):
    df = make_transactions_df(spark, [{"tx_id": "a"}, {"tx_id": "b"}])
    # Hadoop's committer stages a finished task's files here until the whole job is committed.
    df.write.partitionBy("tx_date").parquet(
        f"{stored.path}/_temporary/0/task_202401150600_0001_m_000000"
    )
    stored.insert_absent(df)
    assert values(stored.read(), "tx_id") == ["a", "b"]


def test_rewrite_replaces_all_rows(spark, stored):
    stored.append(
        make_transactions_df(spark, [{"tx_id": "a"}, {"tx_id": "b", "tx_date": day(1)}])
    )
    stored.rewrite(make_transactions_df(spark, [{"tx_id": "c"}]))
    assert values(stored.read(), "tx_id") == ["c"]


@pytest.mark.parametrize(
    ("rows", "violations"),
    [
        ([{}, {"user_id": None}], {"user_id_not_null": 1}),
        (
            [{"currency": None, "amount": 0}],
            {"currency_not_null": 1, "amount_positive": 1},
        ),
        ([{"tx_id": "x"}, {"tx_id": "x", "tx_date": day(1)}], {"unique_key": 1}),
        ([{}, {"tx_id": "old", "tx_date": day(1)}], {"unique_key": 1}),
    ],
)
def test_constraint_violation_rejects_entire_write(spark, warehouse, rows, violations):
    table = warehouse.table(specs.TRANSACTIONS)
    table.append(make_transactions_df(spark, [{"tx_id": "old"}]))
    with pytest.raises(ConstraintError) as exc_info:
        table.append(make_transactions_df(spark, rows))
    assert exc_info.value.violations == violations
    assert values(table.read(), "tx_id") == ["old"]


def test_upsert_replaces_matching_keys_and_preserves_other_rows(spark, warehouse):
    def make_summary_df(*rows, hour):
        columns = ("summary_date", "category", "total_amount")
        records = [
            {
                **dict(zip(columns, row, strict=True)),
                "processed_at": utc_timestamp(hour=hour),
            }
            for row in rows
        ]
        return make_df(spark, "daily_summary", records)

    table = warehouse.table(specs.DAILY_SUMMARY)
    existing_rows = [
        (DAY, "food", 10),
        (DAY, "transport", 20),
        (day(1), "food", 30),
        (day(40), "food", 40),
    ]
    table.upsert(make_summary_df(*existing_rows, hour=1))
    untouched_files = set(Path(table.path, "summary_month=2024-02-01").iterdir())
    for _ in range(2):
        assert (
            table.upsert(
                make_summary_df((DAY, "food", 11), (DAY, "shopping", 5), hour=2)
            )
            == 2
        )

    assert values(
        table.read(), "summary_date", "category", "total_amount", "processed_at"
    ) == [
        (DAY, "food", 11, utc_timestamp(hour=2)),
        (DAY, "shopping", 5, utc_timestamp(hour=2)),
        (DAY, "transport", 20, utc_timestamp(hour=1)),
        (day(1), "food", 30, utc_timestamp(hour=1)),
        (day(40), "food", 40, utc_timestamp(hour=1)),
    ]
    assert (
        set(Path(table.path, "summary_month=2024-02-01").iterdir()) == untouched_files
    )
    with pytest.raises(ConstraintError):
        table.upsert(make_summary_df((DAY, "food", 1), (DAY, "food", 2), hour=3))


def test_upsert_raises_when_key_spans_partitions(spark, warehouse):
    with pytest.raises(ValueError, match="append-only"):
        warehouse.table(specs.TRANSACTIONS).upsert(make_transactions_df(spark, [{}]))


def test_new_log_entries_get_unused_ids(spark, warehouse):
    table = warehouse.table(specs.ANOMALIES)
    table.append(make_df(spark, "anomalies", [{"id": 41, "tx_id": "old"}]))
    for batch in (["a", "b", "old"], ["c"]):
        table.insert_absent(
            make_df(spark, "anomalies", [{"tx_id": tx_id} for tx_id in batch]).drop(
                "id"
            ),
            key=["tx_id"],
        )
    ids = dict(values(table.read(), "tx_id", "id"))
    assert (
        ids["old"] == 41 < min(ids["a"], ids["b"]) < max(ids["a"], ids["b"]) < ids["c"]
    )


def test_snapshot_import_is_idempotent(spark, warehouse, tmp_path):
    snapshot = write_snapshot(
        tmp_path / "snapshot",
        raw_transactions=[{}, {"tx_date": day(1)}],
        anomalies=[
            {"tx_id": "t1"},
            {"tx_id": "t1", "detected_at": utc_timestamp(day(2))},
        ],
        daily_summary=[{}],
        dq_run_log=[{}],
    )
    imported_counts = import_snapshot(warehouse, snapshot)
    assert imported_counts == {
        "raw_transactions": 2,
        "anomalies": 2,
        "daily_summary": 1,
        "dq_run_log": 1,
    }
    assert set(import_snapshot(warehouse, snapshot).values()) == {0}

    warehouse.register_views()
    assert (
        spark.sql("SELECT * FROM anomalies JOIN raw_transactions USING (tx_id)").count()
        == 2
    )
    assert Path(warehouse.location, "raw_transactions", f"tx_date={day(1)}").is_dir()
    assert Path(warehouse.location, "anomalies", f"detected_date={day(2)}").is_dir()


def test_sandbox_reads_snapshot_without_modifying_it(spark, tmp_path):
    snapshot = write_snapshot(tmp_path, raw_transactions=[{"tx_id": "old"}])
    original_files = {path: path.read_bytes() for path in tmp_path.iterdir()}
    sandbox = create_sandbox(spark, snapshot, specs.TRANSACTIONS)
    sandbox.table(specs.TRANSACTIONS).insert_absent(
        make_transactions_df(spark, [{"tx_id": "old"}, {"tx_id": "new"}])
    )

    reopened_table = Warehouse(spark, sandbox.location).table(specs.TRANSACTIONS)
    assert values(reopened_table.read(), "tx_id") == ["new", "old"]
    reopened_table.rewrite(make_transactions_df(spark, [{"tx_id": "only"}]))
    assert values(sandbox.table(specs.TRANSACTIONS).read(), "tx_id") == ["only"]
    assert {path: path.read_bytes() for path in tmp_path.iterdir()} == original_files
