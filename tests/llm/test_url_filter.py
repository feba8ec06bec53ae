"""Tests for URL rules and path templates against hand-computed results."""

from importlib.resources import files

import pytest
from pyspark.sql import functions as F

from baytally import llm
from baytally.llm import queries
from baytally.llm.url_filter import TreeSettings, classify_urls
from tests.llm.corpus import collect_by_id, run_duckdb_sql, with_conflicting_columns
from tests.support import collect_multiset


def pages(spark, rows):
    pages_df = spark.createDataFrame(
        list(rows), "page_id long, url string, spam boolean"
    )
    return with_conflicting_columns(
        pages_df, "host path label shape template verdict _salt"
    )


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark):
    expected = {
        "https://WWW.Example.ORG/en/17?x=/es/#top": (
            "www.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        "http://É.org?to=http://a.com/de/": ("É.org", "", None, "allow"),
        "a.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://a.net" + "/ab" * 50_000: ("a.net", "/ab" * 50_000, None, "allow"),
    }
    duplicated_df = pages(spark, [(None, url, None) for url in expected] * 2)
    classified_df = classify_urls(
        duplicated_df, F.col("spam"), queries.URL_RULES, TreeSettings(depth=1)
    )
    actual = collect_multiset(classified_df, "host", "path", "rule", "verdict")
    assert sorted(actual.elements(), key=str) == sorted(
        [*expected.values()] * 2, key=str
    )


def test_merges_similar_branches_and_blocks_only_high_purity_templates(spark):
    def make_section_rows(name, num_urls, num_spam):
        return [
            (f"http://site.test/{name}/{index}.html", index < num_spam)
            for index in range(num_urls)
        ]

    rows = [
        *make_section_rows("news", 40, 2),
        *make_section_rows("sport", 30, 1),
        *make_section_rows("offers", 30, 30),
    ]
    rows += [("http://site.test/offers/777.html", None), ("http://lone.test/", True)]
    rows += [
        (f"http://wiki.test/{name}/0f8fad5b-d9cb-469f-a165-70867728950e", None)
        for name in ("ann", "bob", "cy")
    ]
    actual = collect_by_id(
        classify_urls(
            pages(spark, [(n, *row) for n, row in enumerate(rows)]), F.col("spam")
        ),
        "page_id",
    )
    assert {
        n: (actual[n].template, actual[n].verdict) for n in (0, 40, 70, 100, 101, 102)
    } == {
        0: ("site.test/*/{n}.html", "allow"),
        40: ("site.test/*/{n}.html", "allow"),
        70: ("site.test/offers/{n}.html", "block"),
        100: ("site.test/offers/{n}.html", "block"),
        101: ("lone.test", "allow"),
        102: ("wiki.test/{rare}/{id}", "allow"),
    }
    host_purity = (33 + 2 * 0.1) / 102
    offers_purity = (30 + 2 * host_purity) / 32
    assert [actual[n].purity for n in (100, 101, 102)] == pytest.approx(
        [(30 + 2 * offers_purity) / 32, 0.4, 0.1]
    )


@pytest.mark.parametrize("shared", [6, 500])
def test_distinguishes_branches_regardless_of_common_prefix_length(spark, shared):
    # These URLs are synthetic test data.
    prefix = "site.test" + "/ab" * shared
    long_path = "/cd" * 5_000
    rows = [
        (f"http://{prefix}/{name}/{index}", name == "offers")
        for name in ("news", "offers")
        for index in range(30)
    ]
    rows += [(f"http://{prefix}", None), (f"http://lone.test{long_path}", None)]
    actual = collect_by_id(
        classify_urls(
            pages(spark, [(n, *row) for n, row in enumerate(rows)]), F.col("spam")
        ),
        "page_id",
    )
    assert [actual[n].verdict for n in range(62)] == ["allow"] * 30 + ["block"] * 30 + [
        "allow"
    ] * 2
    templates = [
        prefix + "/news/{n}",
        prefix + "/*/{n}",
        prefix,
        "lone.test" + "/{rare}" * 5_000,
    ]
    assert [actual[n].template for n in (0, 30, 60, 61)] == templates
    assert [actual[n].purity for n in (0, 30, 60, 61)] == pytest.approx(
        [0.5 / 16**2, 1 - 0.5 / 16**2, 0.5, 0.1]
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(pages(spark, []), F.col("spam")).collect() == []


def test_query_rules_match_reference_sql_and_few_unmatched_urls_are_blocked(
    spark, sample_dir
):
    actual = collect_by_id(queries.url_verdicts(spark, sample_dir), "page_id")
    expected = run_duckdb_sql(files(llm) / "url_rule_verdicts.sql", sample_dir, "pages")
    assert sorted(
        (*row[:4], row.rule and row.verdict) for row in actual.values()
    ) == sorted(expected)
    learned_verdicts = [row.verdict for row in actual.values() if row.rule is None]
    assert 0 < learned_verdicts.count("block") < len(learned_verdicts) / 5
