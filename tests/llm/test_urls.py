"""Tests for URL filtering rules. All URLs and embedded credentials are synthetic."""

import random

import pytest

from ledgerloom.llm.queries import URL_RULES, url_verdicts
from ledgerloom.llm.specifications import URL_VERDICTS
from ledgerloom.llm.urls import ALLOW, BLOCK, UrlRule, apply_url_rules
from tests.llm.corpora import get_physical_plan, with_conflicting_columns
from tests.support import assert_rows, create_duckdb_connection, make_df


def make_pages(spark, urls):
    return make_df(spark, [(None, url) for url in urls], "page_id long, url string")


def test_parses_and_classifies_example_urls(spark):
    cases = [
        (
            "https://a.example.com/en/x?q=1",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        (
            "HTTP://WWW.Example.COM/en/#top",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://example.com/en", "example.com", "/en", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://example.com?to=http://a.net/es/", "example.com", "", None, ALLOW),
        (
            "http://É.net/fr/" + "a/" * 50_000,
            "É.net",
            "/fr/" + "a/" * 50_000,
            "net/fr/",
            BLOCK,
        ),
        (
            "http://me:pw@example.com.:80/en/",
            "example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("example.net/es/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        *[(None, "", "", None, ALLOW)] * 2,
    ]
    pages = with_conflicting_columns(make_pages(spark, [case[0] for case in cases]))
    result = apply_url_rules(pages.selectExpr("*", "1 AS Verdict"), URL_RULES)
    assert result.columns == [*pages.columns, "host", "path", "rule", "verdict"]
    assert_rows(result.select("url", "host", "path", "rule", "verdict"), cases)


@pytest.mark.parametrize("trie_chars", [10**6, 150])
def test_longest_matching_rule_takes_precedence(spark, trie_chars):
    rng = random.Random(7)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "".join(
            f"/{rng.choice(['', 'a', 'ab'])}" for _ in range(rng.randrange(4))
        )

    rules = [
        UrlRule(rng.choice([ALLOW, BLOCK]), *random_host_and_path()) for _ in range(60)
    ]
    expected = []
    for host, path in (random_host_and_path() for _ in range(500)):
        matches = [
            (
                len(r.host + r.path),
                len(r.host),
                r.verdict == BLOCK,
                r.host + r.path,
                r.verdict,
            )
            for r in rules
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        expected.append(
            (f"x://{host}{path}", *(max(matches)[3:] if matches else (None, BLOCK)))
        )
    pages = make_pages(spark, [url for url, *_ in expected])
    result = apply_url_rules(pages, rules, default=BLOCK, trie_chars=trie_chars)
    assert_rows(result.select("url", "rule", "verdict"), expected)


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    assert apply_url_rules(make_pages(spark, []), URL_RULES).collect() == []
    assert (
        apply_url_rules(make_pages(spark, ["http://a.com/"]), []).first().verdict
        == ALLOW
    )
    with pytest.raises(ValueError):
        apply_url_rules(make_pages(spark, []), [UrlRule(BLOCK, "a.com/x")])


def test_url_verdicts_query_matches_reference_sql_without_shuffle(spark, tables):
    expected = create_duckdb_connection(tables).sql(URL_VERDICTS)
    result = url_verdicts(spark, tables)
    assert "Exchange" not in get_physical_plan(
        result
    ) and "html" not in get_physical_plan(result)
    assert result.columns == expected.columns
    assert_rows(result, expected.fetchall())
