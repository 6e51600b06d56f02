"""Tests for the CLI commands, invoked as a scheduler would invoke them."""

import json

import pytest

from tests.rows import (
    DAY,
    make_amount_rows,
    day,
    make_transactions_df,
    values,
    write_snapshot,
)
from txlake.cli import main
from txlake.sources.snapshot import table_path
from txlake.warehouse import specs


@pytest.fixture
def snapshot(tmp_path) -> str:
    record = {
        "tx_id": "json",
        "user_id": 1,
        "amount": 3,
        "category": "food",
        "tx_date": str(DAY),
    }
    return write_snapshot(
        tmp_path / "snapshot",
        raw_transactions=[{}] * 8,
        tx_feed=[
            *make_amount_rows(100.0),
            {"run_date": day(1), "category": "FOOD", "tx_date": str(DAY)},
        ],
        batch_payloads=[
            {"body": json.dumps({"date": str(DAY), "transactions": [record]})}
        ],
    )


@pytest.fixture
def run(warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.location])


def test_refreshes_derived_tables_from_transactions(spark, warehouse, run):
    rows = [*make_amount_rows(*[10] * 8, 100), {"tx_date": day(1)}]
    warehouse.table(specs.TRANSACTIONS).append(make_transactions_df(spark, rows))
    derived_specs = {
        "summary": specs.DAILY_SUMMARY,
        "anomalies": specs.ANOMALIES,
        "user-sketches": specs.USER_SKETCHES,
    }
    for name, spec in derived_specs.items():
        assert run("refresh", name, "--dates", DAY) == 0
        assert warehouse.table(spec).read().count() == 1
    assert run("refresh", "id-filter") == 0
    assert warehouse.table(specs.TRANSACTIONS).key_filter.is_built()


def test_json_and_streaming_loads_write_to_same_table(
    spark, warehouse, snapshot, run, tmp_path
):
    spark.read.parquet(table_path(snapshot, "tx_feed")).write.parquet(
        str(tmp_path / "inbox")
    )
    assert run("land-json", "--payloads", table_path(snapshot, "batch_payloads")) == 0
    assert run("stream", "load", "--inbox", tmp_path / "inbox", "--max-files", 1) == 0
    assert values(warehouse.table(specs.TRANSACTIONS).read(), "tx_id") == ["f1", "json"]


def test_run_json_compact_statement_and_archive_end_to_end(
    spark, warehouse, snapshot, run, tmp_path, capsys
):
    warehouse.table(specs.TRANSACTIONS).append(make_transactions_df(spark, [{}]))
    assert (
        run(
            "run-json",
            "--payloads",
            table_path(snapshot, "batch_payloads"),
            "--last",
            DAY,
        )
        == 0
    )
    assert run("compact", "--first-open-date", day(1)) == 0
    assert (
        run(
            "statement",
            "--first",
            DAY,
            "--last",
            DAY,
            "--user",
            1,
            "--output",
            tmp_path / "lines",
        )
        == 0
    )
    assert values(
        spark.read.parquet(str(tmp_path / "lines")), "tx_id", "running_total"
    ) == [("json", 3), ("t1", 13)]
    assert run("archive", "--archive", tmp_path / "archive", "--before", day(1)) == 0
    assert {"compacted 1 dates", "archived 2 transactions"} <= set(
        capsys.readouterr().out.splitlines()
    )
    assert warehouse.table(specs.TRANSACTIONS).read().isEmpty()


def test_named_query_writes_full_result(spark, snapshot, tmp_path):
    assert (
        main(
            [
                "query",
                "user_spend",
                "--snapshot",
                snapshot,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "result"))) == [(1, 80, 8)]


@pytest.mark.parametrize(
    "words",
    [
        [],
        ["run", "--date", "15.01.2024"],
        ["query", "no_such_query", "--snapshot", "x"],
    ],
)
def test_rejects_invalid_arguments(words):
    with pytest.raises(SystemExit) as exc_info:
        main(words)
    assert exc_info.value.code == 2
