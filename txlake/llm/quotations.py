"""Reconstruct conversation threads from the quotations in email and forum messages.

Lines that start with ``>`` are quotations, with one nesting level per marker. Their passages are
normalised, hashed and joined to the message where they first appeared, which makes the quoting
message a reply to it. The quotations are then removed, and each reply is ordered after its parent.

Only built-in Spark functions are used. Messages are parsed map-side, so quoted text is never shuffled
and a message's own text is shuffled only once. No step collects a conversation into a single task, so
heavily skewed conversations are supported, whether long chains or one message with many replies.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlake.functions.columns import alias_columns, zero_if_null
from txlake.operators.joins import Lookup
from txlake.operators.ordering import with_running_totals
from txlake.sources.scratch import materialize, materialize_and_measure

_QUOTED_LINE = r"(?md)^[ \t]*>.*\n?"
# The attribution line that email clients put before a quotation, in English, French, Spanish or German.
# The lookahead for its colon skips the verb search on nearly all other lines.
_ATTRIBUTION = r"(?md)^(?=[^:\n]{0,300}+:).{0,200}(?:wrote|writes|a écrit|escribió|schrieb .{1,80})\h?:[ \t\r]*\n(?=\s*>)"
# Any character except letters, digits, whitespace, quote markers and sentence terminators.
# A ">" that follows one is not a quote marker, as in "-> next".
_PUNCTUATION = r"[^\p{L}\p{N}\n\t >](?<![.!?](?=\s))[\t >]*"

_MESSAGE_KEY = ["conversation", "number"]
_BLOCK_MESSAGES = 4096


def thread_by_quotations(messages: DataFrame) -> DataFrame:
    """Return one row per distinct message (``conv_id``, ``turn``, ``role``, ``text``), with its thread details:

    - ``text``: stripped of quotations, attribution lines and surrounding whitespace; empty if null.
    - ``reply_to``: the turn of the earlier message quoted at the shallowest level. Ties go to the
      most quoted message, then the latest. Null if no earlier message is quoted.
    - ``depth``: 0 for a message with no parent, otherwise the parent's depth plus one.
    - ``position``: the zero-based index in a pre-order traversal of the conversation's reply tree,
      with siblings ordered by turn. A conversation without quotations keeps its order.
    - ``quote_depth``: the maximum quotation nesting level.
    - ``n_quoted`` and ``n_linked``: the number of quoted passages, and how many were matched to a source.

    Duplicate rows are dropped. Different messages with the same turn are ordered by content hash,
    null turns sort last, and messages with a null ``conv_id`` form one conversation.
    """
    parsed = materialize(_parse_messages(messages))
    numbered, (max_conversation_size,) = materialize_and_measure(
        _numbered(parsed), F.max("size")
    )

    def select_deduplicated(column: str) -> DataFrame:
        return parsed.select("identity", column).dropDuplicates(["identity"])

    passages = numbered.join(select_deduplicated("passages"), "identity").select(
        *_MESSAGE_KEY, "identity.turn", F.inline("passages")
    )
    linked = numbered.join(
        _resolve_quote_sources(materialize(passages)), _MESSAGE_KEY, "left"
    )
    linked = materialize(
        linked.fillna(0, ["parent", "quote_depth", "n_quoted", "n_linked"])
    )
    return (
        linked.join(_compute_reply_order(linked, max_conversation_size), _MESSAGE_KEY)
        .join(select_deduplicated("text"), "identity")
        .select(
            *("identity.conv_id", "position", "identity.turn", "identity.role", "text"),
            *("reply_to", "depth", "quote_depth", "n_quoted", "n_linked"),
        )
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each row into an ``identity``, its unquoted ``text`` and its ``passages`` (``level``, hash, ``length``).

    Passages are lines and sentences. Sentences are extracted from whole paragraphs at one quote level,
    so they still match after a quotation is re-wrapped.
    """
    full_text = F.coalesce("text", F.lit(""))
    # Wrapping the key in a struct makes grouping and joining null-safe.
    identity = F.struct(
        "conv_id", "turn", "role", F.unhex(F.md5(full_text)).alias("digest")
    )
    unquoted_text = F.btrim(
        F.regexp_replace("text", _QUOTED_LINE, ""), F.lit(" \t\r\n")
    )
    levels_sql = "transform(lines, line -> octet_length(line) - octet_length(trim(LEADING '>' FROM line)))"
    bodies_sql = "transform(lines, line -> replace(line, '>'))"
    is_boundary_sql = (
        "n = 0 OR n = size(levels) OR levels[n] <> levels[n - 1] OR bodies[n] = ''"
    )
    paragraph_sql = "struct(levels[cuts[n - 1]] AS level, slice(bodies, cuts[n - 1] + 1, cuts[n] - cuts[n - 1]) AS lines)"
    paragraphs = F.expr(f"transform(sequence(1, size(cuts) - 1), n -> {paragraph_sql})")
    return (
        messages.select(
            *alias_columns(
                identity=identity, text=F.regexp_replace(full_text, _ATTRIBUTION, "")
            )
        )
        .select(
            "identity",
            *alias_columns(
                text=unquoted_text, lines=F.split(_normalize_text(F.col("text")), "\n")
            ),
        )
        .withColumns({"levels": F.expr(levels_sql), "bodies": F.expr(bodies_sql)})
        .withColumn(
            "cuts", F.expr(f"filter(sequence(0, size(levels)), n -> {is_boundary_sql})")
        )
        .select(
            "identity",
            "text",
            F.flatten(F.transform(paragraphs, _hash_passages)).alias("passages"),
        )
    )


def _normalize_text(text: Column) -> Column:
    """Lowercase the text and keep only letters, digits, newlines, quote markers and a period after each sentence."""
    normalized = F.regexp_replace(F.lower(text), _PUNCTUATION, "")
    # Literal replacements are much cheaper than a regex that matches after every word.
    for old, new in {" ": "", "\t": "", "!": ".", "?": "."}.items():
        normalized = F.replace(normalized, F.lit(old), F.lit(new))
    return normalized


def _hash_passages(paragraph: Column) -> Column:
    """Hash the distinct lines and sentences of a normalised paragraph."""
    lines = F.transform(paragraph["lines"], lambda line: F.replace(line, F.lit(".")))
    sentences = F.split(F.array_join(paragraph["lines"], ""), r"\.")
    return F.transform(
        F.array_remove(F.array_union(lines, sentences), ""),
        lambda text: F.struct(
            *alias_columns(
                level=paragraph["level"],
                passage=F.xxhash64(text),
                length=F.length(text),
            )
        ),
    )


def _numbered(parsed: DataFrame) -> DataFrame:
    """Give each distinct ``identity`` a one-based ``number`` and the ``size`` of its ``conversation``."""
    identities = parsed.select("identity").distinct()
    identities = identities.withColumns(
        {"conversation": F.struct("identity.conv_id"), "row": F.lit(1)}
    )
    tiebreaker = f"CAST(pmod(xxhash64(identity), {10**17}) AS DECIMAL(17)) * 1E-17BD"
    sort_key = F.expr(
        f"CAST(coalesce(identity.turn, {2**63}) AS DECIMAL(19)) + CAST({tiebreaker} AS DECIMAL(17, 17))"
    )
    ranked = with_running_totals(
        identities, ["conversation"], sort_key, ["row"], _BLOCK_MESSAGES
    )
    return ranked.select(
        "identity",
        "conversation",
        *alias_columns(number="running_row", size="overall_row"),
    )


def _resolve_quote_sources(passages: DataFrame) -> DataFrame:
    """Return each quoting message's quote counts and the number and turn of its ``parent``."""
    join_keys = ["conversation", "passage"]
    unquoted = passages.filter("level = 0").groupBy(*join_keys)
    source_lookup = Lookup(
        unquoted.agg(*alias_columns(source=F.min("number"), source_turn=F.min("turn"))),
        join_keys,
    )
    quoted = source_lookup.attach(
        passages.filter("level > 0"), "left", spread_by="number"
    )
    candidates = quoted.groupBy(*_MESSAGE_KEY, "level", "source", "source_turn")
    candidates = candidates.agg(
        *alias_columns(passages=F.count("*"), length=F.sum("length"))
    )
    best_match = F.expr(
        "max(if(source < number, struct(-level, length, source, source_turn), NULL))"
    )
    return candidates.groupBy(*_MESSAGE_KEY).agg(
        *alias_columns(
            parent=best_match["source"],
            reply_to=best_match["source_turn"],
            quote_depth=F.max("level"),
            n_quoted=F.sum("passages"),
            n_linked=F.expr("sum(if(source < number, passages, 0))"),
        )
    )


def _compute_reply_order(linked: DataFrame, max_conversation_size: int) -> DataFrame:
    """Compute each message's ``position`` and ``depth`` by pointer jumping over an Euler tour of the reply tree.

    A tour node (``stop``) is a message and the number of its replies already visited; message 0 is the
    virtual root above all messages with no parent. Each node stores the number of messages entered and
    the change in depth since an earlier node, and each iteration doubles that distance. A conversation
    is excluded from further iterations once its prefix sums are complete.
    """
    replies = linked.select(*_MESSAGE_KEY, "parent", "size", F.lit(1).alias("row"))
    ranked = with_running_totals(
        replies, ["conversation", "parent"], "number", ["row"], _BLOCK_MESSAGES
    )
    reply_counts = replies.groupBy(
        "conversation", F.col("parent").alias("number")
    ).count()

    def make_node(message_col: str, visited: Column) -> Column:
        return F.struct(
            *alias_columns(message=message_col, visited=visited.cast("long"))
        )

    def make_edge(
        node: Column, previous: Column, entered: int, depth_delta: int
    ) -> Column:
        return F.struct(
            *alias_columns(
                stop=node,
                since=previous,
                entered=F.lit(entered).cast("long"),
                descent=F.lit(depth_delta),
            )
        )

    rank = F.col("running_row")
    enter_edge = make_edge(
        make_node("number", F.lit(0)),
        make_node("parent", rank - 1),
        entered=1,
        depth_delta=1,
    )
    exit_edge = make_edge(
        make_node("parent", rank),
        make_node("number", zero_if_null("count")),
        entered=0,
        depth_delta=-1,
    )
    tour = ranked.join(reply_counts, _MESSAGE_KEY, "left")
    tour = tour.select("conversation", "size", F.inline(F.array(enter_edge, exit_edge)))
    completed = []
    distance = 1
    while distance < 2 * max_conversation_size - 1:
        tour = materialize(tour)
        is_complete = 2 * F.col("size") - 1 <= distance
        is_at_start = F.expr("since.message = 0 AND since.visited = 0")
        completed.append(tour.filter(is_complete))
        tour = tour.filter(~is_complete)
        predecessors = tour.selectExpr(
            "conversation",
            "stop AS since",
            "struct(since, entered, descent) AS earlier",
        )
        jumped = tour.filter(~is_at_start).join(predecessors, ["conversation", "since"])
        jump_exprs = (
            "earlier.since",
            "entered + earlier.entered AS entered",
            "descent + earlier.descent AS descent",
        )
        tour = jumped.selectExpr(
            "conversation", "size", "stop", *jump_exprs
        ).unionByName(tour.filter(is_at_start))
        distance *= 2
    first_visits = reduce(DataFrame.unionByName, completed, tour).filter(
        "stop.visited = 0"
    )
    return first_visits.selectExpr(
        "conversation",
        "stop.message AS number",
        "entered - 1 AS position",
        "descent - 1 AS depth",
    )
