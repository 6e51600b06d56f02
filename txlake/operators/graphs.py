"""Graph algorithms on the user-merchant payment network."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlake.functions.columns import alias_columns
from txlake.functions.money import TOTAL_TYPE
from txlake.functions.text import is_non_blank
from txlake.operators.cases import with_anomaly_flag
from txlake.operators.joins import Lookup, build_tx_id_key_set, get_max_rows_per_shard
from txlake.sources.scratch import (
    bucketed,
    checkpoint,
    materialize,
    materialize_and_measure,
)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, given undirected ``node``-``neighbour`` edges.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each step every node takes
    the label of the neighbour with the lowest hash, and nodes with the same label are merged.
    The graph shrinks by a constant factor per step, so even long chains converge quickly.
    In every second step a leaf node takes its neighbour's label regardless of hash, so a star graph
    of any size, such as duplicates linked to one original, converges in at most three steps.
    """
    labels_by_step: list[DataFrame] = []
    edges, edge_count = _deduplicate_edges(input_edges)
    while edge_count:
        step = len(labels_by_step)
        min_hash = f"least(xxhash64({step}, node), min(xxhash64({step}, neighbour)))"
        # Apply the leaf rule only on odd steps, or an isolated pair would swap labels forever.
        keeps_label = f"xxhash64({step}, node) = {min_hash}" + (
            " AND count(*) > 1" if step % 2 else ""
        )
        label = (
            f"if({keeps_label}, node, min_by(neighbour, xxhash64({step}, neighbour)))"
        )
        symmetric_edges = edges.selectExpr(
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
        )
        labels = Lookup(
            symmetric_edges.groupBy("node").agg(F.expr(label).alias("label")), ["node"]
        )
        labels_by_step.append(labels.table)
        # Relabel one endpoint, reverse the edge, then relabel the other.
        edges = edges.withColumn("edge", F.xxhash64("node", "neighbour"))
        for _ in range(2):
            edges = labels.attach(edges, spread_by="edge").selectExpr(
                "neighbour AS node", "label AS neighbour", "edge"
            )
        edges, edge_count = _deduplicate_edges(edges)

    if not labels_by_step:
        return edges.selectExpr("node", "node AS component")
    components = labels_by_step.pop().withColumnRenamed("label", "component")
    for labels in reversed(labels_by_step):
        merged = Lookup(
            components.withColumnRenamed("node", "label"), ["label"]
        ).attach(labels, "left", "node")
        components = merged.select(
            "node", F.coalesce("component", "label").alias("component")
        )
    return components


def find_anomaly_rings(anomalies: DataFrame, transactions: DataFrame) -> DataFrame:
    """Group flagged users into rings, linked by flagged payments at the same merchant on the same day."""
    link_keys = ["merchant", "tx_date"]
    flagged = checkpoint(
        build_tx_id_key_set(anomalies)
        .select(transactions)
        .select("tx_id", "user_id", "amount", *link_keys)
    )
    # Linking each user to the group's minimum user_id gives the same components as linking all pairs.
    by_merchant_day = flagged.filter(is_non_blank("merchant")).groupBy(*link_keys)
    hub_users = Lookup(
        by_merchant_day.agg(F.min("user_id").alias("neighbour")), link_keys
    )
    components = connected_components(
        hub_users.attach(flagged).selectExpr("user_id AS node", "neighbour")
    )
    members = checkpoint(
        flagged.groupBy("user_id")
        .agg(*alias_columns(flagged_count=F.count("*"), flagged_amount=F.sum("amount")))
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .withColumn("component", F.coalesce("component", "user_id"))
    )
    rings = members.groupBy("component").agg(
        *alias_columns(
            ring_id=F.min("user_id"),
            ring_size=F.count("*"),
            ring_amount=F.sum("flagged_amount").cast(TOTAL_TYPE),
        )
    )
    return (
        Lookup(rings, ["component"])
        .attach(members, spread_by="user_id")
        .select("user_id", "ring_id", "ring_size", "flagged_count", "ring_amount")
    )


def propagate_merchant_risk(
    anomalies: DataFrame,
    transactions: DataFrame,
    iterations: int = 10,
    restart_weight: float = 0.15,
) -> DataFrame:
    """Score merchants by iteratively propagating risk from flagged users over the user-merchant graph.

    A user's initial risk is their share of flagged payments, which is blended back in with weight
    ``restart_weight`` in every iteration. Transactions are aggregated once into weighted user-merchant
    edges. The edges are salted and bucketed by each endpoint, so iterations shuffle only risk scores.
    """
    merchant_txs = transactions.filter(is_non_blank("merchant"))
    # Merchant names can be long, so iterate on surrogate keys. The lookup's checkpoint keeps them stable.
    merchant_ids = (
        merchant_txs.select("merchant")
        .distinct()
        .withColumn("merchant_no", F.monotonically_increasing_id())
    )
    merchant_lookup = Lookup(merchant_ids, ["merchant"])
    edges = materialize(
        merchant_lookup.attach(
            with_anomaly_flag(merchant_txs, anomalies), origin=merchant_txs
        )
        .groupBy("user_id", "merchant_no")
        .agg(*alias_columns(payments=F.count("*"), flags=F.count_if("is_flagged")))
    )
    base_risk = F.expr("sum(flags) / sum(payments)")
    propagated_risk = F.expr("sum(payments * risk) / sum(payments)")
    blended_risk = restart_weight * base_risk + (1 - restart_weight) * propagated_risk

    def aggregate_risk(df: DataFrame, node_col: str, risk: Column) -> DataFrame:
        return df.groupBy(node_col, f"{node_col}_shards").agg(risk.alias("risk"))

    salted = _with_shards(edges, "user_id", "merchant_no")
    with (
        bucketed(salted, ["user_id", "user_id_shard"]) as by_user,
        bucketed(salted, ["merchant_no", "merchant_no_shard"]) as by_merchant,
    ):
        user_messages = _spread(
            aggregate_risk(by_user, "user_id", base_risk), by_user, "user_id"
        )
        for _ in range(iterations - 1):
            merchant_messages = _spread(
                aggregate_risk(user_messages, "merchant_no", propagated_risk),
                by_merchant,
                "merchant_no",
            )
            user_messages = _spread(
                checkpoint(aggregate_risk(merchant_messages, "user_id", blended_risk)),
                by_user,
                "user_id",
            )
        measures = alias_columns(
            tx_count=F.sum("payments"),
            user_count=F.count("*"),
            risk=F.least(propagated_risk, F.lit(1.0)),
        )
        scores = checkpoint(user_messages.groupBy("merchant_no").agg(*measures))
    return merchant_lookup.table.join(scores, "merchant_no").drop("merchant_no")


def _with_shards(edges: DataFrame, *node_cols: str) -> DataFrame:
    """Salt the edges: for each endpoint, add the node's shard count (``_shards``) and the edge's shard (``_shard``)."""
    salted = edges
    for node_col, other_col in zip(node_cols, reversed(node_cols), strict=True):
        shard_counts = edges.groupBy(node_col).agg(
            F.ceil(F.count("*") / get_max_rows_per_shard(edges.sparkSession)).alias(
                "shards"
            )
        )
        salted = Lookup(shard_counts.filter("shards > 1"), [node_col]).attach(
            salted, "left", other_col, origin=edges
        )
        num_shards = F.coalesce("shards", F.lit(1))
        shard_cols = {
            f"{node_col}_shards": num_shards,
            f"{node_col}_shard": F.pmod(F.xxhash64(other_col), num_shards),
        }
        salted = salted.withColumns(shard_cols).drop("shards")
    return salted


def _spread(risk_scores: DataFrame, edges: DataFrame, node_col: str) -> DataFrame:
    """Join one endpoint's ``risk`` to the edges, replicating each score across its node's shards."""
    replicated = risk_scores.selectExpr(
        node_col,
        "risk",
        f"explode(sequence(0L, {node_col}_shards - 1)) AS {node_col}_shard",
    )
    return edges.join(replicated.hint("shuffle_hash"), [node_col, f"{node_col}_shard"])


def _deduplicate_edges(input_edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct undirected edges, excluding self-loops, and their count."""
    ordered_endpoints = (
        "least(node, neighbour) AS node",
        "greatest(node, neighbour) AS neighbour",
    )
    distinct_edges = (
        input_edges.filter("node <> neighbour")
        .selectExpr(*ordered_endpoints)
        .distinct()
    )
    edges, (edge_count,) = materialize_and_measure(distinct_edges, F.count("*"))
    return edges, edge_count
