"""Compaction and archival jobs for the transaction table. Both are safe to interrupt at any point and rerun."""

from dataclasses import replace
from datetime import date

from txlake.operators.joins import semi_join_on_tx_id
from txlake.session import run_in_parallel
from txlake.sources.files import StoragePath
from txlake.sources.scratch import materialize
from txlake.warehouse import Warehouse, specs
from txlake.warehouse.constraints import validate_and_collect_stats

TARGET_FILE_BYTES = 128 * 2**20


def compact_transactions(
    warehouse: Warehouse, first_open_date: date, file_bytes: int = TARGET_FILE_BYTES
) -> list[date]:
    """Compact small files left by late rows and micro-batches in closed date partitions. Return the compacted dates.

    Rows are unchanged and files stay sorted by category and user. Partitions already at or below
    the target file count for their size are skipped.
    """
    return warehouse.table(specs.TRANSACTIONS).compact(first_open_date, file_bytes)


def archive_transactions(live: Warehouse, archive: Warehouse, cutoff_date: date) -> int:
    """Archive transactions dated before ``cutoff_date`` and their anomalies. Return the number of transactions moved.

    Rows are deleted only after they are archived, and anomalies are deleted first so none is ever orphaned.
    The live table retains the ids, so later loads can skip resent transactions without reading the archive.
    """
    if (
        len(
            {
                StoragePath(live.spark, warehouse.location).qualified()
                for warehouse in (live, archive)
            }
        )
        == 1
    ):
        raise ValueError("the archive must lie outside the live warehouse")
    transactions_table = live.table(specs.TRANSACTIONS)
    anomalies_table = live.table(specs.ANOMALIES)
    expired_transactions = transactions_table.read().filter(
        f"tx_date < DATE '{cutoff_date.isoformat()}'"
    )
    # Validate each DataFrame once and reuse its stats for the inserts and deletes below.
    unchecked_spec = replace(specs.TRANSACTIONS, checks={})
    transaction_stats = validate_and_collect_stats(
        unchecked_spec, expired_transactions, unchecked_spec.key, unique=False
    )
    expired_anomalies = materialize(
        semi_join_on_tx_id(
            anomalies_table.read(), expired_transactions, transaction_stats.keys
        )
    )
    anomaly_stats = validate_and_collect_stats(
        specs.ANOMALIES, expired_anomalies, specs.ANOMALIES.key, unique=False
    )
    run_in_parallel(
        live.spark,
        lambda: archive.table(unchecked_spec).insert_absent(
            expired_transactions, offer=transaction_stats
        ),
        lambda: archive.table(specs.ANOMALIES).insert_absent(
            expired_anomalies, offer=anomaly_stats
        ),
    )
    anomalies_table.retire(expired_anomalies, offer=anomaly_stats)
    return transactions_table.retire(
        expired_transactions, whole_partitions=True, offer=transaction_stats
    )
