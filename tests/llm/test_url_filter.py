from collections import Counter

from ambit.llm import queries
from ambit.llm.url_filter import RULE_SCHEMA, apply_url_rules, build_rule_index
from ambit.sources.tables import create_small_df
from tests.llm.support import row_multiset, run_reference_sql, with_clashing_columns


def judged(spark, pages, rules, **options):
    pages = with_clashing_columns(
        create_small_df(spark, pages, "page_id bigint, url string")
    )
    return apply_url_rules(pages, create_small_df(spark, rules, RULE_SCHEMA), **options)


def test_verdicts_match_brute_force_reference(spark, corpus_dir):
    columns, expected = run_reference_sql(queries.url_verdicts, corpus_dir)
    assert row_multiset(queries.url_verdicts(spark, corpus_dir), *columns) == expected


def test_handles_wildcards_ties_nulls_and_duplicates(spark, limits):
    rules = [
        ("ads*.Shop.test", None, "block"),
        (None, "/*/track", "block"),
        ("a.test", "/(x)+", "block"),
        ("b.test", "/1*", "allow"),
        ("b.test", "/*2", "block"),
        ("b.test", "/*2", "block"),
        ("b.test", "/12345", None),
    ]
    expected_rule_by_url = {
        "http://x.ads7.shop.test": "ads*.shop.test",
        "http://myads.shop.test/": None,
        "http://ads.shop.test.org/": None,
        "http://c.test/a/b/tracking": "/*/track",
        "http://c.test/track": None,
        "http://a.test/(x)+y": "a.test/(x)+",
        "http://a.test/xx": None,
        "http://b.test/12345": "b.test/*2",
    }
    pages = [*enumerate(expected_rule_by_url), (None, None), (None, None)]
    with limits(broadcastBytes=0):
        actual = row_multiset(
            judged(spark, pages, rules, default="review"), "page_id", "rule", "verdict"
        )
    expected = [
        (n, rule, "block" if rule else "review")
        for n, rule in enumerate(expected_rule_by_url.values())
    ]
    assert actual == Counter(expected + [(None, None, "review")] * 2)


def test_rule_is_indexed_by_least_frequent_complete_token(spark):
    rules = create_small_df(
        spark, [("shop.test", "/cart/it", "block"), ("*", "/a*", "block")], RULE_SCHEMA
    )
    tokens = create_small_df(
        spark,
        zip([""] * 5 + ["test"] * 5 + ["shop"] * 3 + ["cart"] * 2),
        "token string",
    )
    assert dict(
        row_multiset(build_rule_index(rules, tokens), "rule", "token").keys()
    ) == {"shop.test/cart/it": "cart", "*/a*": ""}


def test_handles_empty_pages_or_rules(spark):
    assert not judged(spark, [], [("net", "/", "block")]).collect()
    assert list(row_multiset(judged(spark, [(1, "http://A.net/b")], []))) == [
        (1, "a.net", "/b", None, "allow")
    ]
