"""Reconstruct conversation threads from email or forum messages that quote each other with ``>``.

Messages have a ``message_id``, a ``role``, a ``text``, and a ``sent_at`` of any sortable type. Join
keys are hashes of passages, both alone and combined with their nested quotes. Source messages are
aggregated before each join, so common passages cause no fan-out. Reply chains are then resolved by
pointer jumping, which halves the longest chain on each iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.frames import repartition_small_input, materialize
from cardrisk.llm.text import WHITE_SPACE, bind_once, null_to_empty
from cardrisk.operators.joins import lookup_join
from cardrisk.operators.ordering import add_row_numbers

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
_QUOTE_PREFIX = r"^[ \t>]*"
_QUOTED_LINE = r"(?md)^[ \t]*>.*\n?"
# Matches attribution lines such as "On Monday, Kim wrote:" directly above a quote.
_ATTRIBUTION_SUFFIX = r"(wrote|writes|said|schrieb.{0,80}|a écrit|escribió) ?:"
_ATTRIBUTION = rf"(?md)^.*{_ATTRIBUTION_SUFFIX}[ \t\r]*\n(?=\s*>)"
_KEY_WIDTH = 6
# Match strength between a quote and a message, weakest first: an ambiguous passage, a passage traced
# to that message, the full text plus the text it replies to, or the full text plus all its quotes.
_GUESSED, _TRACED, _SAME_EXCHANGE, _SAME_HISTORY = range(4)


def link_replies(
    messages: DataFrame, within: Sequence[str] = (), min_chars: int = 8
) -> DataFrame:
    """Derive each message's ``conversation_id``, ``turn``, ``parent_id``, ``depth`` and ``content``.

    A passage is a line or paragraph of any length at a single quote level. Case and whitespace are
    normalized, so rewrapped quotes still match. A passage's original is an earlier message that
    contains it unquoted and has the same values in the ``within`` columns. If there are several
    candidates, the earliest whose own quote matches the passage's nested quote is used. The parent
    is the original quoted at the shallowest level, with ties broken by being quoted in full, then
    by amount quoted, then by recency. Only when the candidates are ambiguous at every level does a
    passage fall back to the earliest one, and it must then have at least ``min_chars`` characters.

    A message without a parent starts a conversation, and its ID becomes the ``conversation_id``.
    Turns are numbered from 1 by depth, time and ID, so a reply always follows its parent.
    ``content`` is the text with quotes and attribution lines removed.

    Duplicate rows count once. Rows that share an ID but otherwise differ are separate messages, and
    ``root`` distinguishes their conversations. Null times and IDs sort first. Null or empty text
    yields a message with empty content. Texts are never truncated, empty input produces empty
    output, and other columns are ignored.
    """
    scope_hash = F.xxhash64(F.lit(0), *within)
    key = F.struct(
        "sent_at", "message_id", F.xxhash64(scope_hash, "role", "text").alias("hash")
    )
    parsed = repartition_small_input(messages).select(
        key.alias("key"),
        "role",
        strip_quoted_text(F.col("text")).alias("content"),
        _extract_passages(F.col("text"), scope_hash).alias("passages"),
    )
    parsed = materialize(parsed.dropDuplicates(["key"]), "messages")
    threaded = parsed.drop("passages").join(
        _with_roots(_find_parents(parsed, min_chars)), "key", "left"
    )
    threaded = threaded.withColumns(
        {"root": F.coalesce("root", "key"), "depth": F.coalesce("depth", F.lit(0))}
    )
    return add_row_numbers(threaded, ["root"], ["depth", "key"]).select(
        F.col("root.message_id").alias("conversation_id"),
        F.col("row_no").alias("turn"),
        "key.message_id",
        F.col("parent.message_id").alias("parent_id"),
        "depth",
        "key.sent_at",
        "role",
        "content",
        "root",
    )


def format_conversations(
    turns: DataFrame, template: str = CHAT_TEMPLATE, turns_per_part: int = 64
) -> DataFrame:
    """Group ``link_replies`` output into ``conversation_id``, ``part``, ``messages`` and ``text``.

    ``template`` is formatted with the role ("unknown" if null) and the content. To bound row size,
    conversations longer than ``turns_per_part`` turns are split into multiple parts, numbered
    from 0.
    """
    part = F.floor((F.col("turn") - 1) / turns_per_part).alias("part")
    message = F.struct("turn", "message_id", "parent_id", "role", "content")
    parts = turns.groupBy("root", "conversation_id", part).agg(
        F.sort_array(F.collect_list(message)).alias("messages")
    )
    rendered = F.transform(
        "messages",
        lambda msg: F.format_string(
            template, F.coalesce(msg.role, F.lit("unknown")), msg.content
        ),
    )
    return parts.drop("root").withColumn("text", F.array_join(rendered, ""))


def strip_quoted_text(text: Column) -> Column:
    """Remove quotes and attribution lines, then trim. Null becomes an empty string."""
    without_attributions = F.regexp_replace(null_to_empty(text), _ATTRIBUTION, "")
    return F.btrim(
        F.regexp_replace(without_attributions, _QUOTED_LINE, ""), F.lit(WHITE_SPACE)
    )


def _extract_passages(text: Column, scope_hash: Column) -> Column:
    """Return quote ``level``, ``digest`` and ``n_chars`` per line, paragraph and ``whole`` level."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(F.regexp_extract(line, _QUOTE_PREFIX, 0), F.lit(">"))
        body = F.trim(
            F.regexp_replace(F.lower(line), rf"{_QUOTE_PREFIX}\s*|\s{{2,}}|[^\S ]", " ")
        )
        return F.struct(level.alias("level"), body.alias("body"))

    def collapse_blank_lines(lines: Column) -> Column:
        return F.filter(
            lines, lambda line, i: (line.body != "") | (F.get(lines, i - 1).body != "")
        )

    def drop_attributions(lines: Column) -> Column:
        def should_keep(line: Column, i: Column) -> Column:
            next_line = F.get(
                lines, i + F.when(F.get(lines, i + 1).body == "", 2).otherwise(1)
            )
            precedes_quote = F.coalesce(next_line.level > line.level, F.lit(False))
            return ~(precedes_quote & line.body.rlike(f"{_ATTRIBUTION_SUFFIX}$"))

        return F.filter(lines, should_keep)

    def append_paragraphs(lines: Column) -> Column:
        def serialize_line(line: Column, i: Column) -> Column:
            prev_line = F.get(lines, i - 1)
            is_continuation = (
                (prev_line.level == line.level)
                & (prev_line.body != "")
                & (line.body != "")
            )
            paragraph_prefix = F.concat(
                F.lit("\n"), line.level.cast("string"), F.lit("\t")
            )
            return F.concat(
                F.when(is_continuation, " ").otherwise(paragraph_prefix), line.body
            )

        def parse_paragraph(paragraph: Column) -> Column:
            level, body = (F.substring_index(paragraph, "\t", side) for side in (1, -1))
            return F.struct(level.try_cast("int").alias("level"), body.alias("body"))

        paragraphs = F.split(F.array_join(F.transform(lines, serialize_line), ""), "\n")
        return F.concat(lines, F.transform(paragraphs, parse_paragraph))

    def group_by_level(lines: Column) -> Column:
        def concat_level(level: Column) -> Column:
            level_lines = F.filter(
                lines, lambda line: (line.level == level) & (line.body != "")
            )
            return F.struct(
                level.alias("level"),
                F.array_join(level_lines["body"], " ").alias("body"),
            )

        return F.transform(F.sort_array(F.array_distinct(lines["level"])), concat_level)

    def hash_passages(passages: Column, is_whole_level: bool) -> Column:
        return F.transform(
            F.filter(passages, lambda passage: passage.body != ""),
            lambda passage: F.struct(
                passage.level.alias("level"),
                _digest(scope_hash, passage.body).alias("digest"),
                F.length(passage.body).alias("n_chars"),
                F.lit(is_whole_level).alias("whole"),
            ),
        )

    def build_passages(lines: Column) -> Column:
        return F.concat(
            hash_passages(append_paragraphs(lines), False),
            hash_passages(group_by_level(lines), True),
        )

    def deduplicate_sorted(passages: Column) -> Column:
        # array_distinct compares structs pairwise, which is too slow for texts with many lines.
        return F.filter(
            passages, lambda passage, i: ~passage.eqNullSafe(F.get(passages, i - 1))
        )

    result = F.transform(F.split(null_to_empty(text), "\n"), parse_line)
    for step in (collapse_blank_lines, drop_attributions, build_passages):
        result = bind_once(result, step)
    return bind_once(F.sort_array(result), deduplicate_sorted)


def _digest(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(" ", *parts)))


def _build_match_keys(passages: Column) -> Column:
    """Build the keys that join quotes to originals, each with its match strength (``fit``)."""

    def build_key(passage: Column, digest: Column, fit: int) -> Column:
        return (
            passage.withField("digest", digest)
            .withField("fit", F.lit(fit))
            .dropFields("whole")
        )

    def build_context_keys(levels: Column) -> Column:
        def build_composite_key(passage: Column, nested: Column, fit: int) -> Column:
            digests = F.transform(
                F.array_prepend(nested, passage), lambda x: F.hex(x.digest)
            )
            return build_key(passage, _digest(F.lit(fit), digests), fit)

        def build_exchange_key(passage: Column) -> Column:
            next_level = F.filter(
                levels, lambda other: other.level == passage.level + 1
            )
            return build_composite_key(passage, next_level, _SAME_EXCHANGE)

        def build_history_key(passage: Column) -> Column:
            deeper_levels = F.filter(levels, lambda other: other.level > passage.level)
            return build_composite_key(passage, deeper_levels, _SAME_HISTORY)

        return F.concat(
            F.transform(levels, build_exchange_key),
            F.transform(levels, build_history_key),
        )

    fragments = F.filter(passages, lambda passage: ~passage.whole)
    fragment_keys = F.transform(
        fragments, lambda fragment: build_key(fragment, fragment.digest, _GUESSED)
    )
    return F.concat(
        fragment_keys,
        bind_once(
            F.filter(passages, lambda passage: passage.whole), build_context_keys
        ),
    )


def _find_parents(parsed: DataFrame, min_chars: int) -> DataFrame:
    """Return ``key`` and ``parent`` for each message that quotes an earlier one."""
    is_quote = (F.col("level") > 0) & (F.col("original") < F.col("key"))
    is_ambiguous = F.col("fit") == _GUESSED
    matched = _join_originals(
        parsed.select("key", F.inline(_build_match_keys(F.col("passages")))), ["digest"]
    )
    fit = F.when(is_ambiguous & (F.col("n_writers") == 1), _TRACED).otherwise(
        F.col("fit")
    )
    matched = materialize(
        matched.withColumn("fit", fit).filter(is_quote | is_ambiguous), "passages"
    )

    # Trimmed quotes hash differently, but the nested quote still identifies the message replied to.
    reply_targets = _select_best_originals(
        matched.filter(is_quote), "key", "level"
    ).select(
        "key", (F.col("level") - 1).alias("level"), F.col("original").alias("answered")
    )
    ambiguous = (
        matched.filter(is_ambiguous)
        .drop("original", "n_writers")
        .join(reply_targets, ["key", "level"])
    )
    resolved = _join_originals(
        materialize(ambiguous, "shared-passages"), ["digest", "answered"]
    )
    matched = matched.unionByName(
        resolved.drop("answered").withColumn("fit", F.lit(_TRACED))
    )
    candidates = matched.filter(
        is_quote & (~is_ambiguous | (F.col("n_chars") >= min_chars))
    )
    return _select_best_originals(candidates, "key").withColumnRenamed(
        "original", "parent"
    )


def _join_originals(passages: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join passages to unquoted ones, adding ``n_writers`` and the earliest ``original``."""
    unquoted = passages.filter(F.col("level") == 0).groupBy(*on)
    originals = unquoted.agg(
        F.min("key").alias("original"), F.count("*").alias("n_writers")
    )
    salted = passages.withColumn("salt", F.xxhash64("key"))
    row_width = len(on) * _KEY_WIDTH + 2
    matched = lookup_join(
        salted, materialize(originals, "originals"), on, "inner", "salt", row_width
    )
    return matched.drop("salt")


def _select_best_originals(quotes: DataFrame, *group_cols: str) -> DataFrame:
    """Select the best-matching ``original`` for each group of matched quotes."""
    # Down-weight common passages such as signatures and greetings: they say little about the parent.
    scores = quotes.groupBy("key", "original", "level").agg(
        F.max("fit").alias("fit"),
        F.sum(F.ceil(F.col("n_chars") / F.col("n_writers"))).alias("weight"),
    )
    best_match = F.max(
        F.struct(F.col("fit") > _GUESSED, -F.col("level"), "fit", "weight", "original")
    )
    return scores.groupBy(*group_cols).agg(best_match["original"].alias("original"))


def _with_roots(replies: DataFrame) -> DataFrame:
    """Add each reply's thread ``root`` and ``depth`` using pointer jumping."""
    initial_columns = {
        "root": F.col("parent"),
        "depth": F.lit(1).cast("bigint"),
        "moved": F.lit(True),
    }
    state = materialize(
        replies.withColumns({"salt": F.xxhash64("key"), **initial_columns}),
        "reply-chains",
    )
    while not state.filter("moved").isEmpty():
        ancestors = state.select("key", "root", "depth").toDF(
            "root", "beyond", "further"
        )
        updated = lookup_join(
            state.filter("moved"), ancestors, ["root"], "left", "salt", 2 * _KEY_WIDTH
        )
        updated = updated.withColumns(
            {
                "root": F.coalesce("beyond", "root"),
                "depth": F.col("depth") + F.coalesce("further", F.lit(0)),
                "moved": F.col("beyond").isNotNull(),
            }
        )
        next_state = state.filter(~F.col("moved")).union(updated.select(state.columns))
        state = materialize(next_state.hint("rebalance"), "reply-chains")
    return state.drop("salt", "moved")
