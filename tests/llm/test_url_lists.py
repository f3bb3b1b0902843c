"""Test point-in-time URL list lookups against a replay of the entries. All hosts are fictitious."""

import random
from collections import Counter
from datetime import datetime, timedelta

from rollcall.llm.url_lists import flag_blocked_captures, build_validity_intervals
from tests.llm.support import to_multiset

ENTRIES_SCHEMA = "list_name string, effect string, pattern string, action string, entered_at timestamp_ntz"
CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"


def at(hours: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(hours=hours)


def reference_verdict(
    entries: list[tuple], host: str, path: str, fetched_at: datetime
) -> tuple:
    is_active = {}
    for name, effect, pattern, action, entered_at in sorted(
        entries, key=lambda e: (e[4], e[3])
    ):
        domain, _, prefix = pattern.partition("/")
        path_matches = not prefix or f"{path}/".startswith(f"/{prefix}/")
        if (
            f".{host}".endswith(f".{domain}")
            and path_matches
            and entered_at <= fetched_at
        ):
            is_active[len(domain), len(pattern), effect == "block", name, pattern] = (
                action == "add"
            )
    return max(
        (key for key in is_active if is_active[key]), default=(0, 0, False, None, None)
    )[2:]


def test_builds_validity_intervals_from_entries(spark):
    actions = [
        ("remove", 0),
        ("add", 1),
        ("add", 1),
        ("add", 30),
        ("remove", 90),
        ("remove", 91),
    ]
    actions += [("add", 95), ("remove", 95), ("add", 200), ("revoke", 300), (None, 301)]
    rows = [
        ("spam", "block", "*.A.example/x/", action, at(hour))
        for action, hour in actions
    ]
    rows += [
        ("spam", "block", None, "add", at(0)),
        ("spam", "block", "b.example", "add", None),
    ]
    rows += [
        (None, "allow", "b.example", "add", at(2)),
        ("spam", None, "b.example", "add", at(2)),
    ]
    assert sorted(
        build_validity_intervals(spark.createDataFrame(rows, ENTRIES_SCHEMA)).collect()
    ) == [
        ("a.example/x", "spam", "block", at(1), at(90)),
        ("a.example/x", "spam", "block", at(200), None),
        ("b.example", "", "allow", at(2), None),
    ]


def test_blocked_flags_match_reference_replay(spark, spread_out):
    rng = random.Random(1)
    hosts = ["a.example", "www.a.example", "x.www.a.example", "aa.example", "b.example"]
    paths = ["", "/en", "/en/1", "/end"]
    lists = [("spam", "block"), ("ads", "block"), ("reviewed", "allow")]
    entries = [
        (
            *rng.choice(lists),
            rng.choice(hosts[:4]) + rng.choice(paths[:3]),
            action,
            at(hour),
        )
        for action in rng.choices(["add", "remove", "remove"], k=500)
        for hour in [3 * rng.randrange(80)]
    ]
    fetches = [
        (rng.choice(hosts), rng.choice(paths), at(n % 300 - 9)) for n in range(900)
    ]
    captures = [
        (f"https://{host}{path}", fetched_at) for host, path, fetched_at in fetches
    ]
    flagged_df = flag_blocked_captures(
        spark.createDataFrame(captures, CAPTURES_SCHEMA),
        build_validity_intervals(spark.createDataFrame(entries, ENTRIES_SCHEMA)),
    )
    assert to_multiset(flagged_df.drop("valid_from", "valid_to")) == Counter(
        (*capture, *reference_verdict(entries, *fetch))
        for capture, fetch in zip(captures, fetches)
    )


def test_handles_edge_case_captures_and_column_collisions(spark):
    entries = spark.createDataFrame(
        [("spam", "block", "a.example/x", "add", at(0))], ENTRIES_SCHEMA
    )
    blocked = ["HTTP://me@WWW.A.Example.:80//x/y?q#f", "a.example/x"]
    blocked.append("//a.example/x" + "/y" * 50_000)
    unblocked = [
        None,
        "",
        "::",
        "http://[::1]/x",
        "http://b.example/?to=a.example/x",
        "a.example/X",
    ]
    rows = [(url, at(1)) for url in [*blocked, *blocked, *unblocked]] + [
        ("a.example/x", None)
    ]
    captures = spark.createDataFrame(rows, CAPTURES_SCHEMA).selectExpr(
        "*", "1 day", "2 row", "3 blocked"
    )
    flagged_df = flag_blocked_captures(captures, build_validity_intervals(entries))
    assert to_multiset(
        flagged_df.select("url", "fetched_at", "day", "row", "blocked")
    ) == Counter(
        (url, fetched_at, 1, 2, url in blocked and fetched_at is not None)
        for url, fetched_at in rows
    )
    assert (
        flag_blocked_captures(
            captures.limit(0), build_validity_intervals(entries)
        ).collect()
        == []
    )
    unmatched_df = flag_blocked_captures(
        captures, build_validity_intervals(entries.limit(0))
    )
    assert to_multiset(unmatched_df.select("blocked")) == {(False,): len(rows)}
