"""URL filter tests. All URLs are synthetic."""

import random

from tests.llm.texts import with_conflicting_columns
from tests.support import make_df, rows
from vidlake.llm.url_filter import RULE_SCHEMA, classify_urls, filter_allowed_urls

PAGES_SCHEMA = "page_id bigint, url string"


def test_nested_rules_match_brute_force_reference(spark):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("a/😀", k=rng.randint(0, 5)))

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(300)
    }
    url_parts = [generate_host_and_path() for _ in range(800)] + [
        ("a.a", f"/a{n}") for n in range(400)
    ]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(suffix + prefix), len(suffix), suffix + prefix, verdict)
            for (suffix, prefix), verdict in rules.items()
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        expected.append(
            (
                page_id,
                host,
                path,
                *max(matching_rules, default=(0, 0, None, "block"))[2:],
            )
        )
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(n, f"http://{host}{path}") for n, host, path, *_ in expected],
    )
    rules_df = make_df(
        spark, RULE_SCHEMA, [(*rule, verdict) for rule, verdict in rules.items()]
    )
    assert rows(classify_urls(pages_df, rules_df, default="block")) == expected


def test_edge_case_urls_and_rules(spark):
    rules = [
        ("Test", "/", "allow"),
        ("test", "/", "block"),
        ("x.example", None, "block"),
    ]
    rules += [(None, "/", "block"), ("", "", "block"), ("example", "/", None)]
    long_path = "/" + "p" * 100_000
    cases = [
        (None, None, "", "", None, "allow"),
        (0, "a.test/x", "", "", None, "allow"),
        (1, "HTTP://É.A.TEST/Up?q=/#f", "É.a.test", "/Up", "test/", "block"),
        (1, "HTTP://É.A.TEST/Up?q=/#f", "É.a.test", "/Up", "test/", "block"),
        (2, "http://a.test?next=http://b.test/", "a.test", "", None, "allow"),
        (3, "http://contest/", "contest", "/", None, "allow"),
        (4, "://x.example#/", "x.example", "", "x.example", "block"),
        (5, "http://test.example/a\nb", "test.example", "/a\nb", None, "allow"),
        (6, f"http://test{long_path}", "test", long_path, "test/", "block"),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [case[:2] for case in cases]), "host", "verdict"
    )
    classified_df = classify_urls(
        pages_df,
        with_conflicting_columns(make_df(spark, RULE_SCHEMA, rules), "key", "rule"),
    )
    assert rows(classified_df) == [(case[0], *case[2:]) for case in cases]


def test_filter_preserves_allowed_rows_and_columns_with_null_or_duplicate_ids(spark):
    allowed = [(None, None), (1, "http://a.test/open"), (1, "http://a.test/open")]
    blocked = [(None, "http://a.test/"), (1, "http://b.a.test/closed")]
    rules_df = make_df(
        spark, RULE_SCHEMA, [("test", "/", "block"), ("a.test", "/open", "allow")]
    )
    allowed_df = filter_allowed_urls(
        with_conflicting_columns(
            make_df(spark, PAGES_SCHEMA, allowed + blocked), "verdict"
        ),
        rules_df,
    )
    assert rows(allowed_df) == rows(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, allowed), "verdict")
    )


def test_port_userinfo_and_trailing_dot_do_not_bypass_rules(spark):
    blocked = [
        "http://bad.test:8080/x",
        "ftp://me:word@bad.test/",
        "http://www.BAD.test./",
    ]
    blocked += [
        "http://bad.test",
        "http://bad.test?q=/",
        "http://good.test@bad.test.:/",
    ]
    blocked += [" http://bad.test\n"]
    allowed = [
        "http://bad.test@good.test/",
        "http://good.test/@bad.test/",
        "http://[::1]:80/",
    ]
    allowed += ["http://bad.test:443/open", "bad.test/"]
    rules_df = make_df(
        spark, RULE_SCHEMA, [("bad.test", "/", "block"), ("bad.test", "/open", "allow")]
    )
    allowed_df = filter_allowed_urls(
        make_df(spark, PAGES_SCHEMA, list(enumerate(allowed + blocked))), rules_df
    )
    assert rows(allowed_df) == list(enumerate(allowed))


def test_empty_tables(spark):
    pages_df = make_df(spark, PAGES_SCHEMA, [(1, "http://a.test/")])
    empty_rules_df = make_df(spark, RULE_SCHEMA, [])
    assert rows(classify_urls(pages_df, empty_rules_df)) == [
        (1, "a.test", "/", None, "allow")
    ]
    assert rows(classify_urls(pages_df.limit(0), empty_rules_df)) == []
