"""Reconstruct conversation threads from quotes in email or forum messages, using only DataFrame functions.

Each message is parsed into quote levels. The passages of every level are normalized and hashed: its lines, its
paragraphs, its full text, and its full text combined with the next deeper level. Matching ignores case and whitespace,
so rewrapped quotes still match. A quoted passage is joined to the latest earlier message that contains it as unquoted
text. A message's parent is the source of its shallowest matched quote, with ties broken by the longest passage.
"""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.functions.columns import column
from sensorloom.llm.documents import with_row_ids, text_or_empty
from sensorloom.operators.ordering import INDEX, running_totals, with_index
from sensorloom.operators.partitioning import balanced_join
from sensorloom.storage import snapshot

MIN_PASSAGE_CHARS = 16
TURNS_PER_PART = 64

_QUOTE_PREFIX_PATTERN = r"^[ \t>]*>"
_CODE_FENCE_PATTERN = r"^\s*```"
# Matches the attribution line that email clients insert above a quote, in English, German, French and Spanish.
_ATTRIBUTION_PATTERN = r"(?iu)(?:wrote|writes|schrieb.{0,200}|a écrit|escribió)\s?:\s*$"


def link_quotations(messages: DataFrame, scope: str | None = None) -> DataFrame:
    """Group messages (``message_id``, ``sent_at``, ``role``, ``text``) into threads by matching quoted text.

    Returns one row per message with ``conversation_id`` (the root message's id), ``thread`` (a number unique to each
    thread even when ids are not), ``turn`` (zero-based send order, with replies always after their parent),
    ``depth``, ``message_id``, ``reply_to``, ``role`` and ``text`` (with quotes and attribution lines removed).
    If ``scope`` names a column, such as a mailing list, quotes only match messages with the same value.

    Quotes are lines that start with ``>`` outside code fences. A message starts a new thread if none of its quotes
    match an earlier message. Null text is treated as empty, null timestamps sort last, and ties are broken by id and
    then by text. Every input row is a message, including duplicate rows and null ids. Other columns are ignored.
    """
    salt = F.lit(0) if scope is None else F.xxhash64(column(scope))
    content = _let(
        _parse_quote_lines(text_or_empty()),
        lambda lines: F.struct(_unquoted_text(lines), _extract_passages(lines, salt)),
    )
    parsed = with_row_ids(
        messages.select("message_id", "sent_at", "role", content.alias("content")),
        "parsed-messages",
    )
    sort_keys = [
        F.asc_nulls_last("sent_at"),
        "message_id",
        F.xxhash64("passages"),
        "row",
    ]
    ordered = with_index(
        parsed.select("row", "message_id", "sent_at", "content.passages"), sort_keys
    )
    ordered = ordered.withColumnRenamed(INDEX, "place")
    replies = ordered.select("place", "row", "message_id").join(
        _find_parent_messages(ordered), "place", "left"
    )
    threads = running_totals(
        _with_thread_roots(replies).withColumn("turns", F.lit(1)),
        ["thread"],
        ["place"],
        ["turns"],
    )
    turns = threads.join(parsed, "row").withColumn("turn", F.col("turns_so_far") - 1)
    return turns.select(
        "conversation_id",
        "thread",
        "turn",
        "depth",
        "message_id",
        "reply_to",
        "role",
        "content.text",
    )


def build_chat_transcripts(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Aggregate the output of ``link_quotations`` into ``conversation_id``, ``part`` and an ordered ``messages`` array.

    Long conversations are split into multiple parts to keep row size bounded.
    """
    message = F.struct("turn", "message_id", "reply_to", "role", "text")
    parts = turns.groupBy(
        "conversation_id", "thread", F.expr(f"turn DIV {turns_per_part} AS part")
    )
    return parts.agg(F.sort_array(F.collect_list(message)).alias("messages")).drop(
        "thread"
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), body)[0]


def _parse_quote_lines(text: Column) -> Column:
    """Parse each line into its quote ``depth`` and its ``body`` without quote markers, dropping attribution lines."""

    def parse_lines(lines: Column) -> Column:
        def parse_line(line: Column, index: Column, fences: Column) -> Column:
            is_code = F.size(F.filter(fences, lambda fence: fence < index)) % 2 == 1
            markers = F.when(is_code, "").otherwise(
                F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0)
            )
            depth = F.length(F.translate(markers, " \t", ""))
            return F.struct(
                depth.alias("depth"),
                F.substr(line, F.length(markers) + 1).alias("body"),
            )

        fence_indices = F.array_compact(
            F.transform(
                lines,
                lambda line, index: F.when(line.rlike(_CODE_FENCE_PATTERN), index),
            )
        )
        return _let(
            fence_indices,
            lambda fences: F.transform(
                lines, lambda line, index: parse_line(line, index, fences)
            ),
        )

    def drop_attributions(lines: Column) -> Column:
        def should_keep(line: Column, index: Column) -> Column:
            next_line = F.get(lines, index + 1)
            next_line = F.when(
                F.trim(next_line.body) == "", F.get(lines, index + 2)
            ).otherwise(next_line)
            return F.when(
                next_line.depth > line.depth, ~line.body.rlike(_ATTRIBUTION_PATTERN)
            ).otherwise(True)

        return F.filter(lines, should_keep)

    return _let(_let(F.split(text, r"\r?\n"), parse_lines), drop_attributions)


def _unquoted_text(lines: Column) -> Column:
    unquoted_lines = F.filter(lines, lambda line: line.depth == 0)
    return F.btrim(F.array_join(unquoted_lines.body, "\n"), F.lit("\n")).alias("text")


def _extract_passages(lines: Column, salt: Column) -> Column:
    """Return the ``hash``, quote ``depth`` and ``size`` of every passage in a message."""

    def normalize_line(line: Column) -> Column:
        return line.withField(
            "body", F.lower(F.regexp_replace(line.body, r"(?U)\s+", ""))
        )

    def group_by_depth(normalized_lines: Column) -> Column:
        def build_level(depth: Column) -> Column:
            # Blank out lines at other depths so they act as paragraph breaks.
            level_lines = F.transform(
                normalized_lines,
                lambda line: F.when(line.depth == depth, line.body).otherwise(""),
            )
            return F.struct(depth.alias("depth"), level_lines.alias("lines"))

        return F.transform(
            F.array_sort(F.array_distinct(normalized_lines.depth)), build_level
        )

    def hash_passages(level: Column, next_level: Column) -> Column:
        raw_paragraphs = F.split(F.array_join(level.lines, " "), "  ")
        paragraphs = F.transform(
            raw_paragraphs, lambda text: F.replace(text, F.lit(" "))
        )
        passages = F.filter(
            F.concat(level.lines, paragraphs),
            lambda text: F.length(text) >= MIN_PASSAGE_CHARS,
        )
        full_text = F.nullif(F.array_join(level.lines, ""), F.lit(""))
        text_with_context = F.concat(
            full_text, F.lit(" "), F.array_join(next_level.lines, "")
        )
        return F.transform(
            F.array_compact(
                F.array_union(passages, F.array(full_text, text_with_context))
            ),
            lambda text: F.struct(
                F.xxhash64(salt, text).alias("hash"),
                level.depth.alias("depth"),
                F.length(text).alias("size"),
            ),
        )

    def hash_all_levels(levels: Column) -> Column:
        return F.flatten(
            F.transform(
                levels,
                lambda level, index: hash_passages(level, F.get(levels, index + 1)),
            )
        )

    return _let(
        _let(F.transform(lines, normalize_line), group_by_depth), hash_all_levels
    ).alias("passages")


def _find_parent_messages(ordered: DataFrame) -> DataFrame:
    """Return each reply's ``place`` (sort position) and its parent's position and id as the struct ``original``.

    Messages are bucketed by position. A passage's latest earlier source is looked up within the same bucket first,
    then among the latest sources of earlier buckets. This bounds both window partitions by the square root of the
    message count, so common passages do not cause skew.
    """
    bucket = F.expr(f"place DIV {math.isqrt(ordered.count()) + 1} AS period")
    occurrences = ordered.select("place", "message_id", bucket, F.inline("passages"))
    occurrences = occurrences.withColumn(
        "owner", F.when(F.col("depth") == 0, F.struct("place", "message_id"))
    ).drop("message_id")
    occurrences = occurrences.repartition("hash", "size", "period")

    def latest_preceding_source(order_column: str, *partition_columns: str) -> Column:
        window = Window.partitionBy("hash", "size", *partition_columns).orderBy(
            order_column
        )
        return F.max("owner").over(window.rangeBetween(Window.unboundedPreceding, -1))

    buckets = occurrences.groupBy("hash", "size", "period").agg(
        F.max("owner").alias("owner"), F.max("depth").alias("deepest")
    )
    prior_sources = buckets.withColumn(
        "carried", latest_preceding_source("period")
    ).filter("deepest > 0 AND carried IS NOT NULL")
    quotes = occurrences.withColumn(
        "recent", latest_preceding_source("place", "period")
    ).filter("depth > 0")
    quotes = quotes.join(
        prior_sources.drop("owner"), ["hash", "size", "period"], "left"
    )
    matched_quotes = quotes.withColumn(
        "original", F.coalesce("recent", "carried")
    ).filter("original IS NOT NULL")
    best_match = F.max_by(
        "original", F.struct(-F.col("depth"), "size", "original.place")
    )
    return matched_quotes.groupBy("place").agg(best_match.alias("original"))


def _with_thread_roots(replies: DataFrame) -> DataFrame:
    """Resolve each message's thread root by pointer jumping, doubling the distance covered in each iteration.

    Resolved messages leave the working set, so a few deep threads do not force all others to be reprocessed.
    """
    pending = replies.selectExpr(
        "place",
        "row",
        "original.message_id AS reply_to",
        "coalesce(original.place, place) AS thread",
        "message_id AS conversation_id",
        "bigint(original IS NOT NULL) AS depth",
        "original IS NULL AS is_rooted",
    )
    resolved = []
    while True:
        current = snapshot(pending, "threads")
        ancestors = reduce(DataFrame.union, resolved, current)
        ancestors = ancestors.selectExpr(
            "place AS thread",
            "struct(thread, conversation_id, depth, is_rooted) AS above",
        )
        resolved.append(current.filter("is_rooted"))
        if (pending := current.filter("NOT is_rooted")).isEmpty():
            return reduce(DataFrame.union, resolved)
        jump_exprs = [
            "above.thread",
            "above.conversation_id",
            "depth + above.depth AS depth",
            "above.is_rooted",
        ]
        pending = balanced_join(pending, ancestors, ["thread"], "inner").selectExpr(
            "place", "row", "reply_to", *jump_exprs
        )
