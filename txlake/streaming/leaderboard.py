"""Streaming job that maintains the leaderboard of top spenders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlake.config import DEFAULT_POLICY, TOP_RANKS, Policy
from txlake.functions.columns import alias_columns
from txlake.operators import validation
from txlake.operators.ordering import filter_top_ranks
from txlake.operators.users import user_spend
from txlake.session import run_in_parallel
from txlake.sources.scratch import checkpoint_with_metrics, staged
from txlake.streaming.memory import begin_attempt, deduplicate_stream, extract_new_rows
from txlake.streaming.runner import Flow
from txlake.warehouse import Warehouse, specs

RANK_BUFFER_SIZE = 100


def maintain_leaderboard(
    feed: DataFrame,
    warehouse: Warehouse,
    policy: Policy = DEFAULT_POLICY,
    ranks: int = TOP_RANKS,
    spare_ranks: int = RANK_BUFFER_SIZE,
) -> list[Flow]:
    """Maintain a table of the feed's all-time top spenders, counting each transaction id once.

    Only users whose total changed are ranked, together with the stored candidates: all users at or above
    a spend threshold ``spare_ranks`` below the leaderboard. Totals only increase, so no other user can
    qualify unless ties among the candidates leave too few ranks. In that case all totals are recomputed.
    """
    payments_table = warehouse.table(specs.COUNTED_PAYMENTS)
    candidates_table = warehouse.table(specs.LEADERBOARD_CANDIDATES)
    payment_struct = F.struct(
        "arrival_seq", *(field.name for field in payments_table.spec.fields)
    )
    incoming = validation.filter_storable_rows(feed, policy).select(
        "tx_id", payment_struct.alias("offered")
    )
    new_payments = extract_new_rows(
        deduplicate_stream(incoming, payments_table.follow_keys(), ["tx_id"])
    )
    rank_limit = ranks + spare_ranks

    def insert_payments(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as staged_df:
            payments_table.insert_new(
                staged_df,
                maybe_stored=begin_attempt(warehouse, "count_payments", batch_id),
            )

    def rank_top_spenders(totals: DataFrame) -> tuple[DataFrame, list]:
        return checkpoint_with_metrics(
            filter_top_ranks(totals, [], "total_spent", rank_limit),
            F.max("rank"),
            F.min("total_spent"),
        )

    def refresh_leaderboard(updated_totals: DataFrame, batch_id: int) -> None:
        stored_candidates = candidates_table.read()
        (threshold,) = stored_candidates.agg(F.max("floor")).first()
        candidates_missing, threshold = (
            threshold is None and batch_id > 0,
            threshold or 0,
        )
        candidates = updated_totals.filter(
            F.col("total_spent") >= threshold
        ).unionByName(stored_candidates.drop("floor"))
        totals = candidates.groupBy("user_id").agg(
            *alias_columns(total_spent=F.max("total_spent"), tx_count=F.max("tx_count"))
        )
        ranked, (max_rank, min_spent) = rank_top_spenders(totals)
        if candidates_missing or (threshold and max_rank < ranks):
            (ranked, (max_rank, min_spent)), threshold = (
                rank_top_spenders(user_spend(payments_table.read())),
                0,
            )
        run_in_parallel(
            warehouse.spark,
            lambda: candidates_table.rewrite(
                ranked.withColumn(
                    "floor", F.lit(min_spent if max_rank == rank_limit else threshold)
                )
            ),
            lambda: warehouse.table(specs.LEADERBOARD).rewrite(
                ranked.filter(F.col("rank") <= ranks)
            ),
        )

    return [
        Flow(
            "count_payments",
            new_payments,
            insert_payments,
            "update",
            remembers=payments_table.spec,
        ),
        Flow(
            "maintain_leaderboard",
            user_spend(payments_table.follow_keys("user_id", "amount")),
            refresh_leaderboard,
            "update",
        ),
    ]
