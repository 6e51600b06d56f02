"""Impute a transaction's category from its merchant and user."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlake.config import CATEGORIES
from txlake.functions.text import is_non_blank
from txlake.operators.joins import Lookup, join_lookups
from txlake.operators.names import normalize_merchant_name
from txlake.session import run_in_parallel
from txlake.sources.scratch import checkpoint

# Categories are chosen by weighted vote. A labelled payment at the same merchant has weight 1. The weaker
# signals are fallbacks: a word whose merchants all agree, the user's history, and a uniform prior.
WORD_VOTE_WEIGHT = 0.2
USER_VOTE_WEIGHT = 0.02
PRIOR_VOTE_WEIGHT = 0.001


def predict_categories(
    transactions: DataFrame, is_labelled: Column, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Train on the rows where ``is_labelled`` is true, and predict a category for the remaining rows.

    Merchants are matched by normalised name. Unseen merchants fall back to the votes of other merchants
    whose names share words with theirs. ``confidence`` is the predicted category's share of the votes.
    """
    df = transactions.withColumn(
        "known_category", F.when(is_labelled, F.col("category"))
    )
    indices = range(len(categories))
    counts = [
        F.count_if(F.col("known_category") == categories[i]).alias(f"n{i}")
        for i in indices
    ]
    counts += [
        F.count("known_category").alias("known"),
        F.count_if(F.isnull("known_category")).alias("asked"),
    ]

    user_votes = df.groupBy("user_id").agg(*counts).filter("asked > 0")
    user_votes = user_votes.selectExpr(
        "user_id",
        *(f"{USER_VOTE_WEIGHT}D * n{i} / (known + 1) AS payer{i}" for i in indices),
    )
    merchant_counts = (
        df.filter(is_non_blank("merchant")).groupBy("merchant").agg(*counts)
    )
    user_lookup, merchant_lookup = run_in_parallel(
        transactions.sparkSession,
        lambda: Lookup(user_votes, ["user_id"]),
        lambda: _build_merchant_vote_lookup(
            checkpoint(
                merchant_counts.withColumn("name", normalize_merchant_name("merchant"))
            ),
            indices,
        ),
    )

    votes = ", ".join(
        f"coalesce(merchant{i}, 0) + payer{i} + {PRIOR_VOTE_WEIGHT}D" for i in indices
    )
    prediction = F.element_at(
        F.lit(list(categories)), F.expr("int(array_position(votes, array_max(votes)))")
    )
    return (
        join_lookups(
            df.filter(F.isnull("known_category")), user_lookup, merchant_lookup
        )
        .withColumn("votes", F.expr(f"array({votes})"))
        .select(
            "tx_id",
            "category",
            prediction.alias("predicted_category"),
            F.expr(
                f"array_max(votes) / ({' + '.join(f'votes[{i}]' for i in indices)})"
            ).alias("confidence"),
        )
    )


def _build_merchant_vote_lookup(
    merchant_counts: DataFrame, category_indices: range
) -> Lookup:
    """Build a lookup of category votes per raw merchant name, from its normalised name and each word in it."""
    terms = merchant_counts.selectExpr(
        "*",
        "posexplode(concat(array(name), array_distinct(split(name, ' ')))) AS (position, clue)",
    ).withColumn("is_word", F.col("position") > 0)
    # Weight each raw merchant name equally within a word, so that one large chain does not dominate its votes.
    weight = "if(is_word, try_divide(1, known), 1)"
    term_counts = terms.groupBy("is_word", "clue").agg(
        F.expr(f"sum(known * {weight}) AS seen"),
        *(F.expr(f"sum(n{i} * {weight}) AS tally{i}") for i in category_indices),
    )
    # Squaring a word's category shares downweights generic words that appear across many categories.
    votes = [
        F.expr(
            f"sum(if(is_word, {WORD_VOTE_WEIGHT}D * pow(tally{i} / (seen + 1), 2), tally{i})) AS merchant{i}"
        )
        for i in category_indices
    ]
    terms_with_counts = Lookup(term_counts, ["is_word", "clue"]).attach(
        terms.filter("asked > 0"), spread_by="merchant"
    )
    return Lookup(terms_with_counts.groupBy("merchant").agg(*votes), ["merchant"])
