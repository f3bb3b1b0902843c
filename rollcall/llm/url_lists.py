"""Filter captured pages against blocklists and allowlists as of each page's fetch time.

Each list is a log of timestamped entries that add or remove a *pattern*: a host, which also matches
its subdomains, optionally followed by a path prefix.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    call_function,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    last,
    lead,
    least,
    length,
    lit,
    lower,
    max_by,
    min_by,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    substring_index,
    to_date,
    transform,
)

from rollcall.files.scratch import stage
from rollcall.operators.joins import join_skewed

# Columns that identify a listing, each of which has its own history of entries.
_LISTING_KEYS = ["pattern", "list_name", "effect"]
_VERDICT_COLUMNS = ["list_name", "pattern", "valid_from", "valid_to"]

# An optional scheme and user, the host, an optional port, and the path up to a query or fragment.
_URL_REGEX = (
    r"(?s)^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)(?::[^/?#]*)?([^?#\s]*)"
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert ``list_name, effect, pattern, action, entered_at`` entries to validity intervals.

    ``effect`` is ``block`` or ``allow``, and ``action`` is ``add`` or ``remove``. Intervals are
    half-open, ``[valid_from, valid_to)``, and ``valid_to`` is null while the listing is active.
    Adds and removes are idempotent, so duplicate entries are safe; on a timestamp tie, the removal
    takes precedence. Entries with no host or timestamp, or with an unknown effect or action, are
    ignored. A null list name becomes the empty string.
    """
    host, segments = _parse_url(col("pattern"))
    events = entries.filter(host != "").select(
        concat_ws("/", host, segments).alias("pattern"),
        coalesce("list_name", lit("")).alias("list_name"),
        "effect",
        expr("case action when 'add' then true when 'remove' then false end as listed"),
        col("entered_at").alias("at"),
    )
    events = events.filter("effect in ('block', 'allow')").dropna()
    states = events.groupBy(*_LISTING_KEYS, "at").agg(F.min("listed").alias("listed"))
    changes = _with_adjacent_value(states, "listed", -1).filter(
        "listed <> coalesce(neighbour, false)"
    )
    intervals = _with_adjacent_value(stage(changes.drop("neighbour")), "at", 1).filter(
        "listed"
    )
    return intervals.selectExpr(
        *_LISTING_KEYS, "at as valid_from", "neighbour as valid_to"
    )


def flag_blocked_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag for each ``url`` as of its ``fetched_at`` time.

    ``intervals`` comes from ``build_validity_intervals``. Active listings are ranked by longest
    host, then longest path, then block over allow, then greatest list name. The top listing's
    ``list_name``, ``pattern``, ``valid_from`` and ``valid_to`` are also added, or nulls if none
    matches. Hosts match case-insensitively, and paths match on whole segments. Both tables must use
    the same timestamp type.

    A capture with no URL or timestamp is not blocked. All rows are preserved, including duplicates,
    and existing columns are kept unless an output column has the same name.
    """
    intervals = stage(intervals)
    capture_keys = captures.select("url", "fetched_at").dropna().distinct()
    host, segments = _parse_url(col("url"))
    candidate_pattern = explode(_candidate_patterns(intervals)).alias("pattern")
    parsed = capture_keys.withColumns({"host": host, "segments": segments})
    candidates = parsed.select(
        "url", "fetched_at", _to_day("fetched_at"), candidate_pattern
    )
    candidates = stage(
        join_skewed(
            candidates, intervals.select(*_LISTING_KEYS).distinct(), ["pattern"]
        )
    )
    days = candidates.select(*_LISTING_KEYS, "day").distinct()
    active_matches = join_skewed(
        candidates, _bucket_intervals_by_day(intervals, days), [*_LISTING_KEYS, "day"]
    ).filter("valid_from <= fetched_at and coalesce(fetched_at < valid_to, true)")
    precedence = struct(
        length(substring_index("pattern", "/", 1)),
        length("pattern"),
        (col("effect") == "block").alias("blocked"),
        *_VERDICT_COLUMNS,
    )
    verdicts = active_matches.groupBy("url", "fetched_at").agg(
        F.max(precedence).alias("verdict")
    )
    rows = captures.drop("blocked", *_VERDICT_COLUMNS).selectExpr(
        "url", "fetched_at", "struct(*) as row"
    )
    return join_skewed(rows, verdicts, ["url", "fetched_at"], "left").selectExpr(
        "row.*",
        "coalesce(verdict.blocked, false) as blocked",
        *(f"verdict.{name}" for name in _VERDICT_COLUMNS),
    )


def _to_day(timestamp_column: str) -> Column:
    return to_date(timestamp_column).alias("day")


def _parse_url(url: Column) -> tuple[Column, Column]:
    host = btrim(lower(regexp_extract(url, _URL_REGEX, 1)), lit(".*"))
    return host, array_remove(split(regexp_extract(url, _URL_REGEX, 2), "/"), "")


def _candidate_patterns(intervals: DataFrame) -> Column:
    """Combine each ``host`` suffix with each ``segments`` prefix, up to the longest listed."""
    max_depths = intervals.selectExpr(
        "coalesce(max(regexp_count(substring_index(pattern, '/', 1), '[.]')) + 1, 1)",
        "coalesce(max(regexp_count(pattern, '/')), 0)",
    )
    max_labels, max_segments = max_depths.first()
    host, segments = col("host"), col("segments")
    label_counts = sequence(lit(1), least(size(split(host, "[.]")), lit(max_labels)))
    depths = sequence(lit(0), least(size(segments), lit(max_segments)))

    def build_domain_patterns(n_labels: Column) -> Column:
        domain = call_function("substring_index", host, lit("."), -n_labels)
        return transform(
            depths, lambda n: concat_ws("/", domain, F.slice(segments, 1, n))
        )

    return flatten(transform(label_counts, build_domain_patterns))


def _with_adjacent_value(events: DataFrame, column: str, offset: int) -> DataFrame:
    """Add the column's value from the listing's next (1) or previous (-1) event as ``neighbour``.

    Uses one window within each day and another across days, so neither holds a full event history.
    """
    keys = [*_LISTING_KEYS, "day"]
    events = events.select("*", _to_day("at"))
    boundary_agg = min_by if offset > 0 else max_by
    days = events.groupBy(*keys).agg(boundary_agg(column, "at").alias("value"))
    adjacent_day_value = lead("value", offset).over(
        Window.partitionBy(*_LISTING_KEYS).orderBy("day")
    )
    same_day_value = lead(column, offset).over(Window.partitionBy(*keys).orderBy("at"))
    joined = events.join(
        days.select(*keys, adjacent_day_value.alias("neighbour")), keys
    )
    return joined.withColumn("neighbour", coalesce(same_day_value, "neighbour")).drop(
        "day"
    )


def _bucket_intervals_by_day(intervals: DataFrame, days: DataFrame) -> DataFrame:
    """For each listing and day, return the intervals starting that day and the latest earlier one.

    This limits the as-of join to a few intervals per capture instead of the listing's full history.
    """
    interval = struct("valid_from", "valid_to").alias("period")
    by_start_day = intervals.select(*_LISTING_KEYS, _to_day("valid_from"), interval)
    daily_groups = by_start_day.unionByName(days, allowMissingColumns=True).groupBy(
        *_LISTING_KEYS, "day"
    )
    prior_days_window = (
        Window.partitionBy(*_LISTING_KEYS)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = daily_groups.agg(F.max("period").alias("period")).withColumn(
        "period", last("period", ignorenulls=True).over(prior_days_window)
    )
    return by_start_day.unionByName(forward_filled.dropna()).select(
        *_LISTING_KEYS, "day", "period.*"
    )
