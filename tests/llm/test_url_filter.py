"""Tests for URL filter rules and their propagation to aliases. All sites are fictional."""

import pyarrow as pa
import pytest

from docktide.llm import queries
from docktide.llm.statements import RULE_VERDICTS_SQL
from docktide.llm.url_filter import RULE_SCHEMA, extract_aliases, evaluate_urls
from docktide.session import create_literal_df
from tests.llm.corpus import make_df, run_reference_sql
from tests.support import assert_same_rows, to_sorted_tuples

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def run_url_filter(spark, pages, *columns, more_rules=(), redirects=None):
    rules_df = create_literal_df(spark, [*queries.URL_RULES, *more_rules], RULE_SCHEMA)
    result_df = evaluate_urls(
        make_df(spark, [(n, *page) for n, page in enumerate(pages)], PAGE_SCHEMA),
        rules_df,
        redirects,
    )
    return [
        row[1:] for row in to_sorted_tuples(result_df.select("page.page_id", *columns))
    ]


def canonical(url):
    return f'<link href="{url}" REL="Canonical">'


def refresh(url):
    return f"<meta http-equiv=refresh content=\"0; URL='{url}'\">"


def test_urls_match_expected_rules(spark):
    cases = [
        (
            "HTTP://WWW.Example.com/en/A?x=/y#z",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("x://net/es/y://z.com/", "net", "/es/y://z.com/", "net/es/", "block"),
        ("http://É.net/fr", "É.net", "/fr", None, "allow"),
        ("http://tie.org/a", "tie.org", "/a", "tie.org", "allow"),
        (
            f"http://{'a.' * 20_000}net/fr/",
            "a." * 20_000 + "net",
            "/fr/",
            "net/fr/",
            "block",
        ),
        *[(url, "", "", None, "allow") for url in ("example.net/es/", "", None, None)],
    ]
    edge_case_rules = [
        ("block", "TIE.org", None),
        ("allow", "tie.org", ""),
        (None, "net", "/"),
        ("block", None, ""),
    ]
    actual = run_url_filter(
        spark,
        [case[:1] for case in cases],
        "host",
        "path",
        "rule",
        "verdict",
        more_rules=edge_case_rules,
    )
    assert actual == [case[1:] for case in cases]


def test_blocks_propagate_to_aliases_unless_one_is_allowed(spark):
    redirect_chain = [
        (f"http://hop.org/{n}", refresh(f"/{n + 1}"), "block", "alias")
        for n in range(12)
    ]
    cases = [
        *redirect_chain,
        (
            "http://hop.org/12",
            "<p>" * 100_000 + canonical("https://never-crawled.net/es/1"),
            "block",
            "alias",
        ),
        ("http://a.net/fr/2", canonical("//original.org/2"), "block", "rule"),
        ("https://user@original.org:443/2?utm_source=x#top", None, "block", "alias"),
        ("https://original.org/2?page=2", "", "allow", "default"),
        ("http://short.org/3", None, "block", "alias"),
        # Three URLs for the same page: one blocked, one allowed and one that matches no rule.
        ("http://a.net/es/4", canonical("http://b.com/4"), "block", "rule"),
        ("http://b.com/4", None, "allow", "rule"),
        ("http://c.org/4", refresh("http://a.net/es/4"), "allow", "alias"),
        (None, canonical("http://a.net/es/5"), "allow", "default"),
    ]
    redirects_df = create_literal_df(
        spark,
        [("http://short.org/3", "http://a.net/es/3"), (None, None)],
        "a string, b string",
    )
    actual = run_url_filter(
        spark,
        [case[:2] for case in cases],
        "verdict",
        "decided_by",
        redirects=redirects_df,
    )
    assert actual == [case[2:] for case in cases]


@pytest.mark.parametrize(
    "html",
    [
        f"<!-- {canonical('/x')} -->",
        f"<script>'{canonical('/x')}'</script>",
        "<meta http-equiv=refresh content=30>",
        '<link rel="stylesheet" href="canonical.css">',
        canonical("http://[broken"),
    ],
)
def test_extract_aliases_ignores_false_positives(html):
    assert extract_aliases("http://a.org/", html) == []


def test_handles_empty_input(spark):
    assert run_url_filter(spark, [], "verdict") == []


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(RULE_VERDICTS_SQL, sample_dir, "pages")
    assert_same_rows(
        queries.url_verdicts(spark, sample_dir).select(*expected.column_names), expected
    )
