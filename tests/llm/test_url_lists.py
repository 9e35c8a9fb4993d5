import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from cardrisk.llm.url_lists import ACTIONS, filter_urls, build_validity_intervals
from cardrisk.sources.tables import create_literal_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import with_conflicting_columns


def day(number):
    return None if number is None else date(2024, 1, 1) + timedelta(number)


def make_url_list_df(spark, rows):
    """Build a DataFrame of URL list entries. All sites and lists in these tests are fictional."""
    schema = "list_name string, pattern string, action string, effective_at date, expires_at date"
    return create_literal_df(
        spark, [(*row[:3], *map(day, row[3:])) for row in rows], schema
    )


def make_captures_df(spark, rows):
    return create_literal_df(
        spark,
        [(url, day(offset)) for url, offset in rows],
        "url string, fetched_at date",
    )


def test_builds_validity_intervals_from_list_entries(spark):
    rows = [
        ("spam", "Ads.Example.", "block", 1, None),
        ("spam", "http://ads.example/", "block", 1, 2),
        ("spam", "ads.example", "remove", 1, None),
        ("spam", "ads.example", "remove", 5, None),
        ("spam", "ads.example", "allow", 8, 10),
        (None, "ads.example", "block", 3, None),
        ("spam", "expired.example", "block", 3, 3),
        ("spam", None, "block", 1, None),
        ("spam", "", "block", 1, None),
        ("spam", "a.example", None, 1, None),
        ("spam", "a.example", "ponder", 1, None),
        ("spam", "a.example", "block", None, None),
    ]
    date_columns = {name: F.to_date(name) for name in ("valid_from", "valid_to")}
    assert_rows_equal(
        build_validity_intervals(make_url_list_df(spark, rows)).withColumns(
            date_columns
        ),
        [
            ("spam", "ads.example", "block", day(1), day(5)),
            ("spam", "ads.example", "allow", day(8), day(10)),
            (None, "ads.example", "block", day(3), None),
        ],
    )


def test_filter_urls_handles_edge_cases(spark):
    list_entries = [
        ("spam", "ads.example", "block", 10, 20),
        ("reviewed", "ads.example/About", "allow", 0, None),
    ]
    cases = [
        ("https://ads.example", 9, False),
        ("https://ads.example", 10, True),
        ("https://ads.example", 10, True),
        ("https://ads.example", 20, False),
        ("https://ads.example", None, False),
        (" HTTP://user:x@WWW.Ads.Example.:8080?a=/About", 15, True),
        ("ads.example//About/us#top", 15, False),
        ("//ads.example/about", 15, True),
        ("https://ads.example/Aboutness", 15, True),
        ("https://notads.example/", 15, False),
        ("https://ads.example.org/ads.example", 15, False),
        ("https://ads.example@other.example/", 15, False),
        (f"https://{'a.' * 20_000}ads.example{'/b' * 20_000}", 15, True),
        ("", 15, False),
        (None, 15, False),
    ]
    captures_df = with_conflicting_columns(
        make_captures_df(spark, [case[:2] for case in cases])
    )
    assert_rows_equal(
        filter_urls(captures_df, make_url_list_df(spark, list_entries)).select(
            "url", "fetched_at", "blocked", "pattern"
        ),
        [(url, day(offset), blocked, "theirs") for url, offset, blocked in cases],
    )


def test_filter_urls_matches_changelog_replay_on_random_data(spark, either_join):
    rng = random.Random(3)
    hosts = ["a.example", "b.a.example", "c.example"]
    paths = ["", "/x", "/x/y"]
    changelog = [
        (
            rng.choice("pq"),
            (rng.choice(hosts), rng.choice(paths)),
            rng.choice(ACTIONS),
            effective_day,
            rng.choice([None, effective_day + rng.randrange(30)]),
        )
        for effective_day in rng.choices(range(100), k=120)
    ]
    visits = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(110)) for _ in range(500)
    ]

    def replay_changelog(host, path, fetch_day):
        past_entries = [entry for entry in changelog if entry[3] <= fetch_day]
        past_entries.sort(
            key=lambda entry: (
                entry[3],
                ACTIONS.index(entry[2]),
                entry[4] is None,
                entry[4],
            )
        )
        active_rules = [
            (len(prefix), len(domain), action)
            for _, (domain, prefix), action, _, expiry in {
                e[:2]: e for e in past_entries
            }.values()
            if host.endswith(domain) and path.startswith(prefix)
            if action != "remove" and (expiry is None or fetch_day < expiry)
        ]
        blocked = bool(active_rules) and max(active_rules)[2] == "block"
        return f"http://{host}{path}", day(fetch_day), blocked, len(active_rules)

    result = filter_urls(
        make_captures_df(
            spark,
            [(f"http://{host}{path}", fetch_day) for host, path, fetch_day in visits],
        ),
        make_url_list_df(
            spark,
            [(name, "".join(pattern), *rest) for name, pattern, *rest in changelog],
        ),
    )
    assert_rows_equal(
        result.drop("decided_by"), [replay_changelog(*visit) for visit in visits]
    )


@pytest.mark.parametrize("visits", [[], [("http://a.example", 1)]])
def test_empty_lists_block_nothing(spark, visits):
    result = filter_urls(make_captures_df(spark, visits), make_url_list_df(spark, []))
    assert_rows_equal(result.select("blocked", "n_active"), [(False, 0)] * len(visits))
