"""Build chat transcripts from messages that quote each other, such as emails and forum posts, without UDFs.

A message has a ``message_id``, a ``thread`` that scopes quote matching (a mailing list, a subject, or a constant), a
``sent`` value of any orderable type, a ``role`` and a ``text``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlake.llm.corpus import text_or_empty
from docketlake.operators.relations import (
    KeyCounts,
    filter_without_pushdown,
    join_salted,
    union_all,
)
from docketlake.workspace import scratch_table_with_metrics, scratch_table

_QUOTE_MARKS = r"^[ \t]*+>[> \t]*+"
# Matches the end of the attribution line that email clients insert before a quote.
_ATTRIBUTION = r"(?i:wrote|writes|schrieb|a écrit|escribió)[^:\n]{0,80}:[ \t]*+"
_QUOTED_LINE = r"[ \t]*+>.*+\n?"
_QUOTE_BLOCK = rf"(?md)^(?:(?=.*+\n\n?[ \t]*+>)(?![ \t]*+>).*{_ATTRIBUTION}\n\n?)?(?:{_QUOTED_LINE})++"
_SENTENCE_END = r"[.!?]\s|[。！？]"
_NON_ALPHANUMERIC = r"[^a-z\p{L}\p{N}]+"


def link_quotations(messages: DataFrame) -> DataFrame:
    """Link messages into conversations by matching quoted text to its source.

    Returns ``conversation_id``, ``turn``, ``message_id``, ``replies_to``, ``thread``, ``role``, ``text`` and
    ``context``.

    A quoted sentence is attributed to the first message in the thread that contains it unquoted, ignoring case,
    punctuation and line breaks. A message's parent is the earlier message it quotes at the shallowest level, with ties
    broken by the amount quoted and then by recency. The first reply to a message continues its conversation. A later
    reply, or a message with no matched quotes, starts a new one at turn 0; such a reply carries its parent as
    ``context``. Each turn therefore replies to the previous one, and each message has one row.

    A quote block and its attribution line are removed from ``text`` if the block quotes an earlier message. Unmatched
    blocks are kept, since they may be prompts, notes or external quotes.

    Texts are never truncated, and a null text is treated as empty. A null id, thread or role is an ordinary value.
    Messages are ordered by ``sent``, nulls last, then by id. Rows are deduplicated on all five input columns, other
    columns are not read, and empty input returns an empty result.
    """
    parsed = scratch_table(_parse_messages(messages))
    replies = scratch_table(_resolve_parents(_extract_passages(parsed)))
    links = scratch_table(
        replies.join(_assign_conversation_turns(replies), "message", "left")
    )

    def keep_if_unlinked(block: Column, index: Column) -> Column:
        return F.when(
            ~F.coalesce(F.array_contains("linked", index), F.lit(False)), block
        )

    segments = F.zip_with(
        "gaps",
        F.transform("blocks", keep_if_unlinked),
        lambda gap, block: F.concat_ws("", gap, block),
    )
    text = F.btrim(
        F.regexp_replace(F.array_join(segments, ""), r"\n{3,}", "\n\n"), F.lit("\n")
    )
    turns = (
        parsed.join(links, "message", "left")
        .withColumn("text", text)
        .drop("gaps", "blocks", "linked")
    )
    return _with_context(scratch_table(turns)).select(
        F.md5(F.to_json(F.coalesce("head", "message"))).alias("conversation_id"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        "message.message_id",
        F.col("parent.message_id").alias("replies_to"),
        "message.thread",
        "role",
        "text",
        "context",
    )


def render_chats(turns: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Render linked turns as ChatML, returning ``conversation_id``, ``part``, ``thread``, ``messages`` and ``chat``.

    A branch starts with its context as turn -1. Conversations longer than ``turns_per_part`` are split across rows
    to bound row size. A null role is rendered as "unknown", and ``<|`` is escaped as ``< |`` so that message content
    cannot inject a turn.
    """

    def to_chatml(turn: Column) -> Column:
        content = F.concat(
            F.coalesce(turn["role"], F.lit("unknown")), F.lit("\n"), turn["text"]
        )
        return F.concat(
            F.lit("<|im_start|>"),
            F.replace(content, F.lit("<|"), F.lit("< |")),
            F.lit("<|im_end|>\n"),
        )

    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    current_turn = F.struct("turn", "message_id", "replies_to", "role", "text")
    exploded_turns = turns.select(
        "conversation_id",
        part,
        "thread",
        F.explode(F.array("context", current_turn)).alias("shown"),
    )
    sorted_turns = F.sort_array(F.collect_list("shown"))
    parts = exploded_turns.groupBy("conversation_id", "part", "thread").agg(
        sorted_turns.alias("messages")
    )
    return parts.withColumn(
        "chat", F.array_join(F.transform("messages", to_chatml), "")
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and return a sortable ``message`` key, ``role``, quoted ``blocks`` and unquoted ``gaps``."""
    role = F.col("role").cast("string").alias("role")
    digest = F.xxhash64(role.isNull(), role, text_or_empty()).alias("digest")
    message_key = F.struct(
        F.col("sent").isNull().alias("undated"), "sent", "message_id", "thread", digest
    )
    text = F.replace("text", F.lit("\r\n"), F.lit("\n"))
    segment_cols = {
        "gaps": F.split(text, _QUOTE_BLOCK),
        "blocks": F.regexp_extract_all(text, F.lit(_QUOTE_BLOCK), 0),
    }
    return (
        messages.select(message_key.alias("message"), role, text_or_empty())
        .distinct()
        .withColumns(segment_cols)
        .drop("text")
    )


def _extract_passages(parsed: DataFrame) -> DataFrame:
    """Return each sentence's ``message``, ``block``, quote ``level``, per-thread ``passage`` key and ``letters`` count."""

    def parse_line(text: Column) -> Column:
        level = F.length(
            F.translate(F.regexp_extract(text, _QUOTE_MARKS, 0), " \t", "")
        )
        return F.struct(
            level.alias("level"), F.regexp_replace(text, _QUOTE_MARKS, "").alias("body")
        )

    def is_content(line: Column, index: Column) -> Column:
        next_line = F.get("lines", index + 1)
        line_after_next = F.get("lines", index + 2)
        next_level = F.greatest(
            next_line["level"],
            F.when(next_line["body"] == "", line_after_next["level"]),
        )
        return ~F.coalesce(
            (next_level > line["level"]) & line["body"].rlike(f"{_ATTRIBUTION}$"),
            F.lit(False),
        )

    # Quotes may be rewrapped, so first join each paragraph into a single line prefixed with its quote level.
    def unwrap_line(line: Column, index: Column) -> Column:
        is_continuation = (F.trim(line["body"]) != "") & (
            F.get("lines", index - 1)["level"] == line["level"]
        )
        return F.concat(
            F.when(is_continuation, " ").otherwise(
                F.format_string("\n%d ", line["level"])
            ),
            line["body"],
        )

    texts = F.posexplode(F.array_append("blocks", F.array_join("gaps", "\n\n"))).alias(
        "block", "text"
    )
    lines = parsed.select("message", texts).withColumn(
        "lines", F.transform(F.split("text", "\n"), parse_line)
    )
    paragraph = F.explode(
        F.split(F.array_join(F.transform("lines", unwrap_line), ""), "\n")
    ).alias("paragraph")
    paragraphs = lines.withColumn("lines", F.filter("lines", is_content)).select(
        "message", "block", paragraph
    )
    level = F.substring_index("paragraph", " ", 1)
    with_level = paragraphs.where(F.col("paragraph") != "").withColumn(
        "level", level.cast("int")
    )

    sentence = F.explode(
        F.split(F.substr("paragraph", F.length(level) + 1), _SENTENCE_END)
    ).alias("text")
    sentences = with_level.select("message", "block", "level", sentence)
    normalized = sentences.withColumn(
        "text",
        F.lower(F.regexp_replace(F.replace("text", F.lit(" ")), _NON_ALPHANUMERIC, "")),
    )
    passage_key = F.struct(
        "message.thread", F.unhex(F.md5("text")).alias("digest")
    ).alias("passage")
    non_empty = filter_without_pushdown(normalized, F.col("text") != "")
    return scratch_table(
        non_empty.select(
            "message", "block", "level", passage_key, F.length("text").alias("letters")
        )
    )


def _resolve_parents(passages: DataFrame) -> DataFrame:
    """Return the ``parent`` of each ``message`` that quotes an earlier one, and its blocks ``linked`` to any earlier one."""
    is_quoted = F.col("level") > 0
    agg_exprs = F.min(F.when(~is_quoted, F.col("message"))).alias("parent"), F.count_if(
        is_quoted
    ).alias("count")
    sources = KeyCounts.of(
        passages.groupBy("passage").agg(*agg_exprs).where(F.col("count") > 0)
    )
    quotes = join_salted(
        passages.where(is_quoted), sources.counts, ["passage"], sizes=sources
    )
    matched_quotes = quotes.where(F.col("parent") < F.col("message")).repartition(
        "message"
    )
    candidates = matched_quotes.groupBy("message", "level", "parent").agg(
        F.sum("letters").alias("letters"), F.collect_set("block").alias("blocks")
    )
    best_candidate = F.max(F.struct(-F.col("level"), "letters", "parent"))
    linked_blocks = F.array_distinct(F.flatten(F.collect_list("blocks")))
    return candidates.groupBy("message").agg(
        best_candidate["parent"].alias("parent"), linked_blocks.alias("linked")
    )


def _with_context(turns: DataFrame) -> DataFrame:
    """Add the parent turn as ``context`` to each reply that starts a branch. A parent may have any number of them."""
    starts_branch = F.isnotnull("parent") & F.isnull("head")
    branches = turns.where(starts_branch)
    replies_to = F.col("parent.message_id").alias("replies_to")
    context = F.struct(
        F.lit(-1).cast("long").alias("turn"),
        "message.message_id",
        replies_to,
        "role",
        "text",
    )
    key_counts = KeyCounts.of(branches.groupBy("parent").count())
    contexts = turns.select(F.col("message").alias("parent"), context.alias("context"))
    branches_with_context = join_salted(
        branches,
        contexts.join(key_counts.counts, "parent", "left_semi"),
        ["parent"],
        sizes=key_counts,
    )
    return branches_with_context.unionByName(
        turns.where(~starts_branch), allowMissingColumns=True
    )


def _assign_conversation_turns(replies: DataFrame) -> DataFrame:
    """Return each message's first reply, with the ``head`` of its chain of first replies and its ``turn`` number.

    Uses pointer jumping, which doubles the distance covered in each iteration. The chains do not branch, so no two
    messages point to the same ancestor and no join has a hot key, however many replies a message has.
    """
    first_replies = replies.groupBy(F.col("parent").alias("head")).agg(
        F.min("message").alias("message")
    )
    pending = scratch_table(
        first_replies.withColumns(
            {"turn": F.lit(1).cast("long"), "is_placed": F.lit(False)}
        )
    )
    resolved = []
    while True:
        ancestors = union_all([*resolved, pending]).select(
            F.col("message").alias("head"), F.struct("*").alias("ahead")
        )
        updated = pending.join(ancestors, "head", "left").select(
            "message",
            F.coalesce("ahead.head", "head").alias("head"),
            (F.col("turn") + F.coalesce("ahead.turn", F.lit(0))).alias("turn"),
            F.coalesce("ahead.is_placed", F.lit(True)).alias("is_placed"),
        )
        state, metrics = scratch_table_with_metrics(
            updated, waiting=F.count_if(~F.col("is_placed"))
        )
        resolved.append(state.where("is_placed"))
        if not metrics["waiting"]:
            return union_all(resolved).drop("is_placed")
        pending = state.where(~F.col("is_placed"))
