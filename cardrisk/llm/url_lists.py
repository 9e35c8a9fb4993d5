"""Filter captured URLs using the blocklists and allowlists in effect at fetch time.

Each list is a changelog of timestamped entries. An entry is valid until it expires or the list's
next entry for the same pattern takes effect. A pattern is a domain, which also matches subdomains,
with an optional path, which also matches subpaths. Each capture is expanded into its candidate
patterns and equi-joined on pattern and time bucket, which avoids scanning a long list or a long
history for every capture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.frames import enrich_from_lookup, materialize
from cardrisk.llm.text import bind_once
from cardrisk.operators.joins import lookup_join

# In ascending order of precedence for entries with the same timestamp.
ACTIONS = ("remove", "allow", "block")
# Captures the host and path, excluding the scheme, user, port, query and fragment.
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
)
_TIMELINE_KEYS = ["list_name", "pattern"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries into validity intervals.

    ``entries`` has ``list_name``, ``pattern``, ``action`` (one of ``ACTIONS``), ``effective_at``
    and a nullable ``expires_at``. The result has ``list_name``, ``pattern``, ``action``,
    ``valid_from`` (inclusive) and ``valid_to`` (exclusive, null if open-ended).

    Timestamp ties are broken by action (block, then allow, then remove) and then by latest expiry,
    so duplicate entries have no effect. Entries without a host, a known action or an effective date
    are ignored. Null is a valid list name.
    """
    labels, segments = _parse_url(F.col("pattern"))
    expiry = F.col("expires_at").cast("timestamp")
    priority = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    entry = F.struct(priority, expiry.isNull(), expiry.alias("expiry"), "action")
    changes = (
        entries.filter(
            (F.size(labels) > 0) & (priority > 0) & F.col("effective_at").isNotNull()
        )
        .groupBy(
            "list_name",
            _build_pattern(labels, segments).alias("pattern"),
            F.col("effective_at").cast("timestamp").alias("valid_from"),
        )
        .agg(F.max(entry).alias("entry"))
    )
    valid_to = F.least("next_change", "entry.expiry").alias("valid_to")
    timelines = _with_next_change(changes)
    intervals = timelines.select(
        *_TIMELINE_KEYS, "entry.action", "valid_from", valid_to
    )
    is_nonempty = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    return intervals.filter((F.col("action") != "remove") & is_nonempty)


def filter_urls(
    captures: DataFrame, entries: DataFrame, n_periods: int = 32
) -> DataFrame:
    """Add ``blocked``, ``n_active`` and ``decided_by`` based on ``url`` and ``fetched_at``.

    ``n_active`` is the number of intervals that match the capture. ``decided_by`` is the one with
    the highest precedence: longest path, then longest domain, then block over allow, then latest
    start, then greatest list name. The captures' time range is split into ``n_periods`` buckets
    for the join.

    Hosts are case-insensitive and paths are case-sensitive. A capture without a host or timestamp
    matches no entry and is not blocked. Duplicate rows are looked up once, but all are returned.
    URLs are never truncated. Empty input produces empty output. Other columns are preserved unless
    their names collide with an output column.
    """
    intervals = materialize(build_validity_intervals(entries), "list-intervals")
    key = F.struct("url", F.col("fetched_at").cast("timestamp").alias("at"))
    capture_keys = materialize(captures.select(key.alias("key")).distinct(), "captures")
    fetched_at = F.col("key.at")
    min_micros, max_micros = (
        bound or 0
        for bound in capture_keys.agg(*_min_max(F.unix_micros(fetched_at))).first()
    )

    def to_period(micros: Column) -> Column:
        return F.floor(
            (micros - min_micros) / ((max_micros - min_micros + 1) / n_periods)
        )

    start = F.greatest(F.unix_micros("valid_from"), F.lit(min_micros))
    end = F.least(F.unix_micros("valid_to"), F.lit(max_micros))
    intervals_by_period = intervals.filter(start <= end).withColumn(
        "period", F.explode(F.sequence(to_period(start), to_period(end)))
    )
    candidates = capture_keys.filter(fetched_at.isNotNull()).select(
        "key",
        F.xxhash64("key").alias("salt"),
        to_period(F.unix_micros(fetched_at)).alias("period"),
        F.explode(_candidate_patterns(F.col("key.url"), intervals)).alias("pattern"),
    )
    row_width = 8 + F.octet_length(F.concat_ws("", *_TIMELINE_KEYS)) / 16
    joined = lookup_join(
        candidates,
        intervals_by_period,
        ["pattern", "period"],
        "inner",
        "salt",
        row_width,
    )
    active_rules = joined.filter(
        (F.col("valid_from") <= fetched_at)
        & (F.col("valid_to").isNull() | (fetched_at < F.col("valid_to")))
    )
    decisions = materialize(
        _resolve_active_rules(active_rules, intervals.columns), "url-verdicts"
    )
    return enrich_from_lookup(
        captures,
        key,
        decisions,
        lambda decision: {
            "blocked": decision["decided_by"]["action"].eqNullSafe("block"),
            "n_active": F.coalesce(decision["n_active"], F.lit(0)),
            "decided_by": decision["decided_by"],
        },
        width=12 + F.octet_length("key.url") / 5,
    )


def _min_max(values: Column) -> tuple[Column, Column]:
    return F.min(values), F.max(values)


def _parse_url(url: Column) -> tuple[Column, Column]:
    host, path = (F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    return (
        F.array_remove(F.split(F.lower(host), r"\."), ""),
        F.array_remove(F.split(F.rtrim(path), "/"), ""),
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _candidate_patterns(url: Column, intervals: DataFrame) -> Column:
    """Combine each host suffix with each path prefix, up to the maximum listed pattern depth."""
    depths = [F.max(F.size(parts)) for parts in _parse_url(F.col("pattern"))]
    max_labels, max_segments = (depth or 0 for depth in intervals.agg(*depths).first())

    def expand_patterns(parts: Column) -> Column:
        labels, segments = parts[0], parts[1]
        n_labels = F.sequence(F.lit(0), F.least(F.size(labels), F.lit(max_labels)))
        n_segments = F.sequence(
            F.lit(0), F.least(F.size(segments), F.lit(max_segments))
        )

        def build_domain_patterns(n: Column) -> Column:
            domain = F.slice(labels, -n, n)
            return F.transform(
                n_segments, lambda m: _build_pattern(domain, F.slice(segments, 1, m))
            )

        return F.flatten(
            F.transform(F.array_remove(n_labels, 0), build_domain_patterns)
        )

    return F.when(
        url.isNotNull(), bind_once(F.array(*_parse_url(url)), expand_patterns)
    )


def _with_next_change(changes: DataFrame) -> DataFrame:
    """Add ``next_change``, partitioning each timeline by day to spread hot keys across tasks."""
    with_day = changes.withColumn(
        "day", F.struct(*_TIMELINE_KEYS, F.to_date("valid_from").alias("date"))
    )
    days = with_day.groupBy("day").agg(F.min("valid_from").alias("first"))
    timeline_window = Window.partitionBy("day.list_name", "day.pattern").orderBy(
        "first"
    )
    next_days = days.select(
        "day", F.lead("first").over(timeline_window).alias("next_day")
    )
    next_in_day = F.lead("valid_from").over(
        Window.partitionBy("day").orderBy("valid_from")
    )
    return with_day.join(next_days, "day").withColumn(
        "next_change", F.coalesce(next_in_day, "next_day")
    )


def _resolve_active_rules(
    active_rules: DataFrame, interval_columns: list[str]
) -> DataFrame:
    labels, segments = _parse_url(F.col("pattern"))
    precedence = F.struct(
        F.size(segments), F.size(labels), "action", "valid_from", "list_name"
    )
    return active_rules.groupBy("key").agg(
        F.count("*").alias("n_active"),
        F.max_by(F.struct(*interval_columns), precedence).alias("decided_by"),
    )
