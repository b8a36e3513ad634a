import random
import re

import pytest

from reelwright.llm.queries import URL_RULES, url_verdicts
from reelwright.llm.urls import classify_urls
from reelwright.operators.frames import create_summary_df
from reelwright.statements import load_statement
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan, collect_rows, run_sql

# All URLs are synthetic test data.


def run_judge_urls(spark, pages, rules, **options):
    pages = with_conflicting_columns(
        create_summary_df(spark, pages, "page_id long, url string")
    )
    rules = create_summary_df(spark, rules, "host string, path string, verdict string")
    return collect_rows(classify_urls(pages, rules, **options).orderBy("page_id"))


@pytest.mark.parametrize("options", [{}, {"prefix_digits": 1}, {"broadcast_bytes": 0}])
def test_verdicts_match_brute_force_despite_hash_prefix_collisions(spark, options):
    rng = random.Random(0)

    def random_host_and_path(max_labels, max_path_chars):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))
        return host, "/" + "".join(rng.choices("x/", k=rng.randint(0, max_path_chars)))

    rules = [
        (*random_host_and_path(3, 3), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    urls = [random_host_and_path(5, 6) for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((page_id, host, path, rule, verdict))
    pages = [
        (page_id, f"http://{host}{path}?q=/x")
        for page_id, (host, path) in enumerate(urls)
    ]
    assert run_judge_urls(spark, pages, rules, default="block", **options) == expected


def test_handles_edge_case_urls(spark):
    long_host = "a." * 50_000 + "net"
    long_path = "/es/" + "x/" * 50_000
    urls = [
        None,
        "",
        "example.com/en/",
        "HTTP://WWW.Example.COM/en/X#a://b",
        "http://example.com?/en/",
        "http://example.com:80/en/",
        "http://notexample.com/en/",
        "http://É.example.com/EN/",
        f"http://{long_host}{long_path}",
    ]
    pages = [*enumerate(urls), *[(None, "://example.com/en/\n")] * 2]
    assert run_judge_urls(
        spark, pages, [*URL_RULES * 2, (None, "/", "block"), ("com", "/e", None)]
    ) == [
        (None, "example.com", "/en/\n", "example.com/en/", "block"),
        *((page_id, "", "", None, "allow") for page_id in range(3)),
        (3, "www.example.com", "/en/X", "www.example.com/en/", "allow"),
        (4, "example.com", "", None, "allow"),
        (5, "example.com:80", "/en/", None, "allow"),
        (6, "notexample.com", "/en/", "com/", "allow"),
        (7, "É.example.com", "/EN/", "com/", "allow"),
        (8, long_host, long_path, "net/es/", "block"),
    ]


def test_handles_empty_tables_and_edge_case_rules(spark):
    pages = [(1, "http://a.org")]
    assert run_judge_urls(spark, [], URL_RULES) == []
    assert run_judge_urls(spark, pages, []) == [(1, "a.org", "", None, "allow")]
    assert run_judge_urls(spark, pages, [("ORG", None, "block")]) == [
        (1, "a.org", "", "org", "block")
    ]
    with pytest.raises(ValueError, match="maybe"):
        run_judge_urls(spark, pages, [("org", "/", "maybe")])


def test_query_matches_reference_sql_and_prunes_html_column(spark, sample_folder):
    expected = run_sql(sample_folder, load_statement("llm/url_verdicts"))
    assert_same_rows(url_verdicts(spark, sample_folder), expected)
    assert not re.search(
        "html|Python|Arrow|NestedLoop",
        get_executed_plan(url_verdicts(spark, sample_folder)),
    )
