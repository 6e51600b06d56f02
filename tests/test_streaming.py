"""Streaming jobs end in the same tables however the stream is cut, and when a micro-batch is repeated."""

import json
import os
import random
import time
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.metrics import task_totals
from tests.rows import (
    DAY,
    make_amount_rows,
    day,
    feed,
    make_df,
    utc_timestamp,
    make_transactions_df,
    values,
)
from txlake.session import run_in_parallel, settings
from txlake.sources.feed import build_feed_schema
from txlake.sources.files import read_parquet_stream
from txlake.streaming import bursts, leaderboard, loading, monitors, runner
from txlake.warehouse import Warehouse, specs

JOBS = {
    loading.land_messages: (specs.BRONZE, specs.DEAD_LETTERS, specs.PAYLOAD_RECEIPTS),
    loading.maintain_summary: (
        specs.TRANSACTIONS,
        specs.QUARANTINE,
        specs.DAILY_SUMMARY,
    ),
    leaderboard.maintain_leaderboard: (specs.LEADERBOARD,),
    monitors.watch_quality: (specs.QUALITY_WINDOWS,),
    monitors.score_against_history: (specs.SCORED_OUTLIERS,),
    monitors.score_against_batch: (specs.RUNNING_OUTLIERS,),
    bursts.watch_bursts: (),
}


class Inbox:
    """Delivers rows to a job, which is defined anew for every delivery, as after a restart."""

    def __init__(self, spark, folder: Path, job, schema=None, max_files=None):
        self.warehouse = Warehouse(spark, str(folder / "warehouse"))
        self.path, self.job = str(folder / "inbox"), job
        self.schema = schema or build_feed_schema()
        self.max_files = max_files

    def deliver(self, *files) -> None:
        for rows in files:
            rows.coalesce(1).write.mode("append").parquet(self.path)
        runner.run_available_now(self.flows(), self.warehouse)

    def flows(self):
        return self.job(
            read_parquet_stream(
                self.warehouse.spark, self.path, self.schema, self.max_files
            ),
            self.warehouse,
        )

    def forget_last_commits(self) -> None:
        """Leave the checkpoints as a crash between the writes and their acknowledgement would."""
        for commits in Path(self.warehouse.location).glob("checkpoints/*/commits"):
            last = max(int(path.name) for path in commits.glob("[0-9]*"))
            (commits / str(last)).unlink()
            (commits / f".{last}.crc").unlink(missing_ok=True)


def sample_feed(spark):
    chance = random.Random(5)
    rows = [
        {
            "tx_id": f"id{chance.randrange(60)}",
            "user_id": chance.randrange(3),
            "amount": (
                900.0 + number
                if number % 30 == 29
                else chance.choice([10.0, 11.0, 12.5, 0.0])
            ),
            "tx_date": str(day(-chance.randrange(2))),
            "received_at": utc_timestamp(minutes=chance.randrange(90)),
        }
        for number in range(90)
    ]
    return feed(spark, rows)


def sample_payloads(spark):
    body = json.dumps({"date": str(DAY), "transactions": [{"tx_id": "a"}, {}]})
    return make_df(
        spark,
        "batch_payloads",
        [{"body": body if number % 4 else "{"} for number in range(90)],
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_cuts_copies_and_repeated_micro_batches_change_nothing(spark, tmp_path, job):
    rows = (
        sample_payloads(spark) if job is loading.land_messages else sample_feed(spark)
    )
    position = rows[0]
    whole, pieces = (
        Inbox(spark, tmp_path / name, job, rows.schema) for name in ("whole", "pieces")
    )
    for inbox in (whole, pieces):
        inbox.warehouse.table(specs.TRANSACTIONS).append(
            make_transactions_df(spark, [{"tx_id": "id1"}, {"amount": 12}])
        )

    first = rows.filter(position <= 45)
    overlapping = rows.filter(position >= 25)
    run_in_parallel(
        spark,
        lambda: whole.deliver(first.union(overlapping)),
        lambda: pieces.deliver(first),
    )
    pieces.forget_last_commits()
    pieces.deliver(overlapping)

    def published(inbox: Inbox) -> list:
        tables = [inbox.warehouse.table(spec).read() for spec in JOBS[job]] or [
            bursts.read_bursts(inbox.warehouse)
        ]
        return [values(table) for table in tables]

    expected = published(whole)
    assert all(expected)
    assert published(pieces) == expected


def test_a_stream_loads_old_files_and_gives_the_default_currency_only_to_files_without_one(
    spark, tmp_path
):
    inbox = Inbox(spark, tmp_path, loading.load_transactions)
    inbox.deliver(feed(spark, [{"currency": "EUR"}, {"currency": None}]))
    known = set(Path(inbox.path).iterdir())
    feed(spark, [{"arrival_seq": 3, "tx_id": "delayed"}]).drop("currency").write.mode(
        "append"
    ).parquet(inbox.path)
    for path in set(Path(inbox.path).iterdir()) - known:
        os.utime(path, (time.time() - 31 * 86_400,) * 2)
    inbox.deliver()
    stored = inbox.warehouse.table(specs.TRANSACTIONS).read()
    assert values(stored, "tx_id", "currency") == [("delayed", "PLN"), ("f1", "EUR")]
    assert values(inbox.warehouse.table(specs.QUARANTINE).read(), "issues") == [
        ["missing currency"]
    ]


def test_a_micro_batch_reads_no_history_yet_knows_what_other_jobs_did(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, loading.maintain_summary, max_files=1)
    table = inbox.warehouse.table(specs.TRANSACTIONS)
    table.append(make_transactions_df(spark, [{"tx_date": day(-1)}] * 5000))
    inbox.deliver(
        feed(
            spark,
            [
                {"arrival_seq": 2, "tx_id": "a", "amount": 7.0},
                {"arrival_seq": 1, "tx_id": "a"},
            ],
        )
    )
    table.append(
        make_transactions_df(spark, [{"tx_id": "by another job", "amount": 100}])
    )
    assert table.compact(day(1), 2**20) == [DAY]

    resent = [
        {"arrival_seq": 3 + n, "tx_id": tx_id}
        for n, tx_id in enumerate(["t9", "a", "by another job", "b"])
    ]
    with task_totals(spark) as totals:
        inbox.deliver(
            feed(spark, resent),
            feed(spark, [{"arrival_seq": 9, "tx_id": "b", "amount": 5.0}]),
        )
    assert 0 < totals["inputRecords"] < 500
    summary = inbox.warehouse.table(specs.DAILY_SUMMARY).read()
    assert values(summary, "summary_date", "tx_count", "total_amount") == [
        (day(-1), 5000, 50_000),
        (DAY, 3, 120),
    ]
    assert table.read().count() == 5003


def test_only_the_summary_reads_the_history_back_from_the_first_micro_batch(
    spark, tmp_path
):
    inbox = Inbox(spark, tmp_path, loading.maintain_summary)
    inbox.warehouse.table(specs.TRANSACTIONS).append(
        make_transactions_df(spark, [{}] * 5000)
    )
    with task_totals(spark) as totals:
        inbox.deliver(feed(spark, make_amount_rows(7.0, 0.0)))
    # The history is counted, taken into the state and summed.
    assert 0 < totals["inputRecords"] < 3 * 5000 + 100
    assert values(
        inbox.warehouse.table(specs.DAILY_SUMMARY).read(), "tx_count", "total_amount"
    ) == [(5001, 50_007)]


def test_the_summary_passes_over_nulls_repeats_retired_ids_and_empty_deliveries(
    spark, tmp_path
):
    inbox = Inbox(spark, tmp_path, loading.maintain_summary)
    table = inbox.warehouse.table(specs.TRANSACTIONS)
    table.append(
        make_transactions_df(
            spark, [{}, {"category": None}, {"category": ""}, {"tx_id": "retired"}]
        )
    )
    table.retire(make_transactions_df(spark, [{"tx_id": "retired"}]))
    inbox.deliver(feed(spark, []))
    sent = enumerate([None, "", "a", "a", "t2", "retired"], start=1)
    rows = feed(
        spark,
        [
            {"tx_id": tx_id, "amount": float(amount), "merchant": None}
            for amount, tx_id in sent
        ],
    )
    inbox.deliver(rows, rows)
    inbox.deliver(feed(spark, []))

    summary = inbox.warehouse.table(specs.DAILY_SUMMARY).read()
    assert values(summary, "category", "tx_count", "total_amount") == [
        ("", 1, 10),
        ("food", 2, 13),
    ]
    assert values(
        inbox.warehouse.table(specs.QUARANTINE).read(), "arrival_seq", "tx_id"
    ) == [(1, None), (2, "")]


def test_a_load_reads_each_row_once_from_the_feed_and_once_to_write_it(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, loading.load_transactions)
    feed(spark, make_amount_rows(*[5.0] * 900, *[0.0] * 100)).write.parquet(inbox.path)
    with task_totals(spark) as totals:
        inbox.deliver()
    assert totals["inputRecords"] == 2 * 1000
    assert [
        inbox.warehouse.table(spec).read().count()
        for spec in (specs.TRANSACTIONS, specs.QUARANTINE)
    ] == [900, 100]


def test_a_repeated_load_of_nulls_copies_and_placeholder_dates_writes_each_row_once(
    spark, tmp_path
):
    inbox = Inbox(spark, tmp_path, loading.load_transactions)
    inbox.deliver(feed(spark, []))
    odd = [
        {"tx_id": None},
        {"amount": None, "run_date": date.min, "received_at": utc_timestamp()},
        {"tx_date": "0001-01-01"},
    ]
    rows = feed(spark, [*odd, {"tx_id": "f3"}, {"merchant": None}])
    inbox.deliver(rows, rows)
    inbox.forget_last_commits()
    inbox.deliver()
    stored, rejected = (
        inbox.warehouse.table(spec).read()
        for spec in (specs.TRANSACTIONS, specs.QUARANTINE)
    )
    assert values(stored, "tx_id", "tx_date") == [("f3", date.min), ("f5", DAY)]
    assert values(rejected, "run_date", "issues") == [
        (date.min, ["missing amount"]),
        (DAY, ["missing tx_id"]),
    ]


@pytest.mark.parametrize(
    ("amount", "spec", "broken"),
    [
        (5.0, specs.TRANSACTIONS, "ingested_at_not_null"),
        (0.0, specs.QUARANTINE, "run_date_not_null"),
    ],
)
def test_a_stream_writes_nothing_to_a_table_whose_constraint_it_breaks(
    spark, tmp_path, amount, spec, broken
):
    inbox = Inbox(spark, tmp_path, loading.load_transactions)
    rows = feed(spark, make_amount_rows(5.0, 0.0, amount)).withColumn(
        "run_date", F.expr("if(arrival_seq = 3, NULL, run_date)")
    )
    with pytest.raises(
        StreamingQueryException,
        match=rf"written to {spec.name}: the rows break {broken} \(1\)",
    ):
        inbox.deliver(rows)
    assert inbox.warehouse.table(spec).read().isEmpty()


@pytest.mark.parametrize(
    "job",
    [loading.load_transactions, loading.maintain_summary],
    ids=lambda job: job.__name__,
)
def test_state_is_spread_by_its_number_of_keys_and_resumes_without_a_replay(
    spark, warehouse, job
):
    table = warehouse.table(specs.TRANSACTIONS)
    table.append(make_transactions_df(spark, [{}] * 700))
    with settings(spark, {"spark.txlake.keysPerStateStore": "100"}):
        runner.replay(
            feed(spark, [*[{}] * 298, {"tx_id": "t1"}, {"tx_id": "f1"}]),
            "arrival_seq",
            job,
            warehouse,
            2,
        )
    state = Path(warehouse.location, "checkpoints", job.__name__, "state", "0")
    assert len(list(state.glob("[0-9]*"))) == 10
    assert not list(state.rglob("*.changelog"))
    assert table.read().count() == 998


def test_a_payment_of_one_user_shuffles_no_other_users_payments(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, bursts.watch_bursts)
    inbox.deliver(feed(spark, [{"user_id": number // 4} for number in range(4000)]))
    with task_totals(spark) as totals:
        inbox.deliver(feed(spark, [{"arrival_seq": 5000, "user_id": 7}]))
    assert 0 < totals["shuffleWriteRecords"] < 50
    assert values(bursts.read_bursts(inbox.warehouse), "user_id", "tx_count") == [
        (7, 5)
    ]


def test_a_late_payment_joins_two_sessions_across_midnight(spark, tmp_path):
    def payments(*minutes):
        return feed(
            spark,
            [
                {"arrival_seq": at, "received_at": utc_timestamp(hour=0, minutes=at)}
                for at in minutes
            ],
        )

    inbox = Inbox(spark, tmp_path, bursts.watch_bursts)
    inbox.deliver(payments(-12, -7, 3, 8, 14))
    assert bursts.read_bursts(inbox.warehouse).isEmpty()
    inbox.deliver(payments(-2))
    started_at = utc_timestamp(hour=0, minutes=-12)
    ended_at = utc_timestamp(hour=0, minutes=8)
    assert values(bursts.read_bursts(inbox.warehouse)) == [
        (1, started_at, ended_at, 5, 50)
    ]


@pytest.mark.parametrize("spare_ranks", [0, 1])
def test_a_user_enters_the_leaderboard_when_two_leaders_draw_level(
    spark, tmp_path, spare_ranks
):
    inbox = Inbox(
        spark,
        tmp_path,
        partial(leaderboard.maintain_leaderboard, ranks=2, spare_ranks=spare_ranks),
    )
    inbox.deliver(
        feed(
            spark,
            [
                {"user_id": user, "amount": spent}
                for user, spent in ((1, 30.0), (2, 20.0), (3, 5.0))
            ],
        )
    )
    assert values(
        inbox.warehouse.table(specs.LEADERBOARD).read(), "user_id", "rank"
    ) == [(1, 1), (2, 2)]
    inbox.deliver(feed(spark, [{"arrival_seq": 9, "tx_id": "more", "user_id": 2}]))
    assert values(
        inbox.warehouse.table(specs.LEADERBOARD).read(), "user_id", "rank"
    ) == [(1, 1), (2, 1), (3, 2)]


def test_the_running_score_counts_rows_that_arrive_out_of_order_but_not_copies(
    spark, tmp_path
):
    inbox = Inbox(spark, tmp_path, monitors.score_against_batch)
    inbox.deliver(feed(spark, [{"arrival_seq": number} for number in range(10, 17)]))
    inbox.deliver(
        feed(
            spark,
            [
                {"arrival_seq": 1},
                {"arrival_seq": 2, "amount": 100.0},
                {"arrival_seq": 12},
            ],
        )
    )
    inbox.deliver(feed(spark, [{"arrival_seq": 3, "amount": 1000.0}]))
    flags = inbox.warehouse.table(specs.RUNNING_OUTLIERS).read()
    assert values(flags, "arrival_seq", "seen_count", "running_avg") == [
        (2, 9, 20.0),
        (3, 10, 118.0),
    ]


def test_a_followed_stream_publishes_as_rows_arrive(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, monitors.watch_quality)
    Path(inbox.path).mkdir()
    (query,) = runner.start_streams(inbox.flows(), inbox.warehouse, "100 milliseconds")
    try:
        for delivered, amount, over_limit in ((1, 5.0, False), (2, 0.0, True)):
            feed(spark, make_amount_rows(amount)).write.mode("append").parquet(
                inbox.path
            )
            query.processAllAvailable()
            published = inbox.warehouse.table(specs.QUALITY_WINDOWS).read()
            assert (
                values(published, "input_count", "over_limit")
                == [(delivered, over_limit)] * 4
            )
    finally:
        query.stop()
