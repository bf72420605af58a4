import random
from datetime import UTC, datetime, timedelta

from lendwatch.llm.url_filter import classify_captures, build_validity_intervals
from lendwatch.sources.scratch import create_local_dataframe
from tests.llm.corpus import sorted_rows, with_clashing_columns

ENTRIES_SCHEMA = "list_name string, pattern string, action string, listed_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp"
ACTIONS = ["remove", "allow", "block"]


def day(offset: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def run_url_filter(spark, captures, entries):
    captures_df = with_clashing_columns(
        create_local_dataframe(spark, captures, CAPTURES_SCHEMA)
    )
    return classify_captures(
        captures_df, create_local_dataframe(spark, entries, ENTRIES_SCHEMA)
    )


def reference_decision(
    host: str, path: str, fetched_at: datetime, entries: list
) -> str:
    """Compute the expected decision by replaying the list entries in order up to the fetch time."""
    state = {}
    for list_name, pattern, action, listed_at, expires_at in sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4])
    ):
        if listed_at <= fetched_at:
            state[list_name, pattern] = action if fetched_at < expires_at else "remove"
    matching_rules = []
    for (_, pattern), action in state.items():
        domain, _, prefix = pattern.partition("/")
        is_match = f".{host}".endswith(f".{domain}") and (
            not prefix or f"{path}/".startswith(f"/{prefix}/")
        )
        if is_match and action != "remove":
            matching_rules.append((-len(domain), -len(prefix), action))
    return min(matching_rules)[2] if matching_rules else "unlisted"


def test_decisions_match_reference_implementation(spark, no_broadcasts):
    rng = random.Random(10)
    hosts = [
        "a.test",
        "a.test",
        "a.test",
        "www.a.test",
        "x.www.a.test",
        "ba.test",
        "c.test",
    ]
    paths = ["", "/p", "/p/q", "/pq", "/p/q/r"]

    def generate_entry():
        listed_day = rng.randrange(0, 300, 10)
        pattern = rng.choice(hosts[:5]) + rng.choice(paths[:3])
        return (
            rng.choice("LM"),
            pattern,
            rng.choice(ACTIONS),
            day(listed_day),
            day(listed_day + rng.choice([5, 40, 900])),
        )

    entries = [generate_entry() for _ in range(80)]
    fetches = [
        (rng.choice(hosts), rng.choice(paths), day(rng.randrange(-10, 400, 5)))
        for _ in range(1500)
    ]
    captures = [
        (n, f"https://{host}{path}?x=/p#top", fetched_at)
        for n, (host, path, fetched_at) in enumerate(fetches)
    ]
    decisions = [
        row.decision
        for row in run_url_filter(spark, captures, entries).orderBy("page_id").collect()
    ]
    assert decisions == [reference_decision(*fetch, entries) for fetch in fetches]
    assert set(decisions) == {"allow", "block", "unlisted"}


def test_builds_validity_intervals_from_entries(spark):
    history = [(0, "block", None), (0, "remove", None), (100, "remove", None)]
    history += [(200, "block", day(210)), (300, "allow", None)]
    entries = create_local_dataframe(
        spark,
        [
            ("L", "*.A.test/P/", action, day(n), expires_at)
            for n, action, expires_at in history
        ]
        * 2,
        ENTRIES_SCHEMA,
    )
    intervals = (
        build_validity_intervals(entries).orderBy("valid_from").toArrow().to_pylist()
    )
    assert [tuple(interval.values()) for interval in intervals] == [
        ("L", "a.test/p", "block", day(0), day(100)),
        ("L", "a.test/p", "block", day(200), day(210)),
        ("L", "a.test/p", "allow", day(300), None),
    ]


def test_handles_edge_case_rows(spark):
    entries = [
        (None, "bad.test", "BLOCK", None, None),
        ("L", "old.test", "block", day(0), day(9)),
    ]
    entries += [
        ("L", "ok.test/a b", "block", day(0), None),
        ("L", None, "block", day(0), None),
    ]
    entries += [("L", "ok.test", None, day(0), None), ("L", "", "block", day(0), None)]
    cases = [
        ((1, None, day(1)), "invalid"),
        ((2, "", day(1)), "invalid"),
        ((3, "not a url", day(1)), "invalid"),
        ((4, "http://", day(1)), "invalid"),
        ((None, "HTTP://user:pw@WWW.Bad.Test.:8080/x", day(-9000)), "block"),
        ((5, "http://bad.test@ok.test/%zz", day(1)), "unlisted"),
        ((6, "ok.test//A%20b/c", day(1)), "block"),
        ((6, "ok.test//A%20b/c", day(1)), "block"),
        ((7, "http://bad.test", None), "block"),
        ((8, "http://old.test", None), "unlisted"),
        ((9, "http://" + "x." * 20_000 + "bad.test" + "/y" * 20_000, day(1)), "block"),
    ]
    report = run_url_filter(spark, [capture for capture, _ in cases], entries).select(
        "page_id", "decision", "kept"
    )
    assert sorted_rows(report.collect()) == sorted_rows(
        (row[0], decision, decision == "unlisted") for row, decision in cases
    )


def test_empty_inputs_block_no_urls(spark):
    assert (
        run_url_filter(spark, [], [("L", "a.test", "block", None, None)]).count() == 0
    )
    assert (
        run_url_filter(spark, [(1, "http://a.test", day(0))], []).first().decision
        == "unlisted"
    )
