"""Tests for the point-in-time URL filter. All sites and blocklists are synthetic."""

import random

import pytest

from quarterbook.llm import url_filters
from tests.building import make_df, day_timestamp
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_clashing_columns

CAPTURES_SCHEMA = "number int, url string, fetched_at timestamp"


def day(number):
    return None if number is None else day_timestamp(number)


def make_change_log_df(spark, changes):
    base_schema = "list_name string, pattern string, action string"
    rows = [(*change[:3], *map(day, change[3:])) for change in changes]
    return make_df(
        spark, f"{base_schema}, effective_at timestamp, expires_at timestamp", rows
    )


def make_captures_df(spark, captures):
    return make_df(
        spark,
        CAPTURES_SCHEMA,
        [(n, url, day(fetched_at)) for n, (url, fetched_at, *_) in enumerate(captures)],
    )


def test_applies_most_specific_rule_active_at_fetch_time(spark):
    changes = [
        ("spam", "Bad.example", "block", 10),
        ("spam", "bad.example", "remove", 20),
        ("spam", "https://bad.example/", "BLOCK", 300, 310),
        ("review", "bad.example/good", "allow", 0),
        ("tie", "*.tie.example", "remove", 5),
        ("tie", "tie.example", "block", 5),
        ("other", "tie.example", "allow", 6),
        (None, "10.0.0.1", "block", 0),
        *(
            ("odd", *rest)
            for rest in [(None, "block", 0), ("", "block", 0), ("example", None, 0)]
        ),
        ("odd", "example", "block", None),
    ]
    captures = [
        ("http://bad.example/", 9.99, False),
        ("http://bad.example/", 10, True),
        ("HTTPS://me@WWW.BAD.example.:8080/x?y#z", 19.99, True),
        ("http://bad.example/", 20, False),
        ("bad.example/goods", 305, True),
        ("http://bad.example/good/page", 305, False),
        ("http://bad.example/", 310, False),
        ("http://notbad.example/bad.example?at=@bad.example", 15, False),
        ("http://tie.example" + "/deep" * 20_000, 4000, True),
        ("http://10.0.0.1/", 1, True),
        *[(None, 15, False), ("", 15, False), ("http://bad.example/", None, False)],
    ]
    captures_df = with_clashing_columns(make_captures_df(spark, captures))
    change_log_df = with_clashing_columns(make_change_log_df(spark, changes * 2))
    flagged_df = url_filters.flag_blocked_captures(
        captures_df.union(captures_df), change_log_df
    ).select("number", "blocked")
    assert_same_rows(
        flagged_df,
        [(number, capture[2]) for number, capture in enumerate(captures)] * 2,
    )
    allowed_rows = [row for row in captures_df.collect() if not captures[row.number][2]]
    assert_same_rows(url_filters.drop_blocked(captures_df, change_log_df), allowed_rows)


def test_blocked_flags_match_change_log_replay(spark, without_broadcast):
    rng = random.Random(1)
    patterns = ["a.example", "a.example/x", "m.a.example", "m.a.example/x"]
    changes = [
        (
            rng.choice("pq"),
            rng.choice(patterns),
            rng.choice(url_filters.ACTIONS),
            effective_at,
            expires_at,
        )
        for effective_at in rng.sample(range(400), 90)
        for expires_at in [rng.choice([None, effective_at + 15])]
    ]
    hosts = ["a.example", "m.a.example", "b.example"]
    captures = [
        (f"{rng.choice(hosts)}/{rng.choice('xy')}", fetched_at)
        for fetched_at in range(-5, 420)
    ]

    expected = []
    for number, (url, fetched_at) in enumerate(captures):
        latest_changes = {
            c[:2]: c
            for c in sorted(changes, key=lambda change: change[3])
            if c[3] <= fetched_at
        }
        active_rules = [
            (patterns.index(pattern), action == "block")
            for _, pattern, action, _, expires_at in latest_changes.values()
            if action != "remove"
            and pattern in url
            and (expires_at is None or fetched_at < expires_at)
        ]
        expected.append((number, max(active_rules, default=(0, False))[1]))
    input_dfs = make_captures_df(spark, captures), make_change_log_df(spark, changes)
    flagged_df = url_filters.flag_blocked_captures(*input_dfs, period_days=7)
    assert_same_rows(flagged_df.select("number", "blocked"), expected)


@pytest.mark.parametrize("captures", [[], [("http://a.example/", 1)]])
def test_empty_change_log_blocks_nothing(spark, captures):
    captures_df = make_captures_df(spark, captures)
    assert_same_rows(
        url_filters.drop_blocked(captures_df, make_change_log_df(spark, [])),
        captures_df,
    )
