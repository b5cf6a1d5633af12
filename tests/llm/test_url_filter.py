"""Tests for rule-based URL filtering."""

from itertools import product
from random import Random

import duckdb
import pytest

from clubledger.llm import jobs, url_filter
from clubledger.llm.statements import URL_VERDICTS_SQL
from clubledger.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from tests.llm.corpus import collect_by_id, make_df, read_rows, write_corpus
from tests.support import assert_same_rows

CASES = {
    "https://example.org/en/1": ("example.org", "/en/1", "example.org/en/1", BLOCK),
    "HTTP://Blog.EXAMPLE.org/en/148.html?x=/es/": (
        "blog.example.org",
        "/en/148.html",
        "example.org/en/1",
        BLOCK,
    ),
    "https://example.org/en/21": ("example.org", "/en/21", "org/", ALLOW),
    "https://example.org/es": ("example.org", "/es", "org/", ALLOW),
    "https://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
    "https://example.org?/es/": ("example.org", "", None, ALLOW),
    "https://example.org:80/es/": ("example.org:80", "/es/", None, ALLOW),
    "://É.com/de/a\nb#c": ("É.com", "/de/a\nb", "com/de/", BLOCK),
    "x://a.net/?to=http://com/de/": ("a.net", "/", None, ALLOW),
    "example.org/es/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def test_job_matches_known_cases_and_reference_sql(spark, medium_dir, tmp_path):
    case_rows = [(-i, url) for i, url in enumerate(CASES, 1)]
    data_dir = write_corpus(tmp_path, pages=case_rows + read_rows(medium_dir, "pages"))
    verdicts = collect_by_id(jobs.url_verdicts(spark, data_dir))
    assert {url: verdicts[page_id] for page_id, url in case_rows} == CASES
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        expected = connection.execute(URL_VERDICTS_SQL).fetchall()
    assert_same_rows(
        [(page_id, *verdict) for page_id, verdict in verdicts.items()], expected
    )


@pytest.mark.parametrize("trie_rules", [1000, 9])
def test_single_and_multiple_tries_match_brute_force(spark, monkeypatch, trie_rules):
    monkeypatch.setattr(url_filter, "MAX_TRIE_RULES", trie_rules)
    rng = Random(0)
    host_paths = list(
        product(
            ["a", "b", "a.a", "b.a", "ba", "a.b.a"],
            ["", "/", "//", "/x", "/xy", "/x/", "/x/y", "/y/x"],
        )
    )
    rules = [
        UrlRule(rng.choice([ALLOW, BLOCK]), *rng.choice(host_paths)) for _ in range(25)
    ]
    pages_df = make_df(
        spark,
        enumerate(f"s://{host}{path}" for host, path in host_paths),
        "page_id bigint, url string",
    )
    verdicts = collect_by_id(
        filter_urls(pages_df, rules, default=BLOCK).select("page_id", "rule", "verdict")
    )
    for page_id, (host, path) in enumerate(host_paths):
        matching_rules = [
            (
                len(rule.host + rule.path),
                len(rule.host),
                rule.host + rule.path,
                rule.verdict,
            )
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        assert verdicts[page_id] == max(matching_rules, default=(None, BLOCK))[-2:]


@pytest.mark.parametrize(
    "rule",
    [
        ("deny", "org", "/"),
        (ALLOW, "", "/"),
        (ALLOW, "org", "en"),
        (ALLOW, "org/en", ""),
    ],
)
def test_rejects_malformed_rules(spark, rule):
    with pytest.raises(ValueError, match="Not a valid rule"):
        filter_urls(make_df(spark, [], "url string"), [rule])
