"""URL filter tests. All hosts and pages are synthetic."""

import pytest
from pyspark.sql.functions import col

from starsift.common.settings import create_local_table
from starsift.llm.queries import URL_RULES, url_verdicts
from starsift.llm.url_filter import filter_urls, looks_like_spam
from tests.llm.support import collect_and_check_passthrough, with_conflicting_columns
from tests.support import evaluate_expression, rows


def collect_url_filter_results(spark, labelled_urls, rules=()):
    records = [(page_id, *page) for page_id, page in enumerate(labelled_urls)]
    pages_df = with_conflicting_columns(
        create_local_table(spark, records, "page_id int, url string, bad boolean")
    )
    rules_df = create_local_table(
        spark, rules, "verdict string, host string, path string"
    )
    return collect_and_check_passthrough(
        filter_urls(pages_df, col("bad"), rules_df), "page_id"
    )


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 9999 + "org"
    long_path = "/b" * 9999
    expected = {
        "x://M.Example.ORG/en/12?x#y": (
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "x://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "x://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://example.org?/es/": ("example.org", "", None, "allow"),
        "x://É.com/de/://a.org/": ("É.com", "/de/://a.org/", "com/de/", "block"),
        "x://com/DE/\n": ("com", "/DE/\n", None, "allow"),
        "x://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "x://tie.net/": ("tie.net", "/", "net", "block"),
        f"x://{long_host}{long_path}": (long_host, long_path, "org/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        *URL_RULES,
        ("allow", "net", ""),
        ("block", "net", None),
        ("block", None, "/"),
    ]
    results = collect_url_filter_results(
        spark, [(url, None) for url in expected], rules
    )
    assert [(r.host, r.path, r.rule, r.verdict) for r in results] == list(
        expected.values()
    )


def test_merges_similar_path_branches_and_blocks_spam_branch(spark, nothing_is_small):
    def make_section(name, num_pages, bad_per_ten, host="shop.example"):
        return [
            (f"http://{host}/{name}/{n}", n % 10 < bad_per_ten)
            for n in range(num_pages)
        ]

    unlabelled_urls = [
        "http://shop.example/tag/777",
        "http://shop.example/news/777",
        "http://shop.example/brand-new/1",
        "http://other.example/tag/777",
        "http://once.example/0123456789abcdef01",
    ]
    labelled_urls = (
        make_section("news", 40, 1)
        + make_section("blog", 40, 2)
        + make_section("help", 40, 1)
    )
    labelled_urls += make_section("tag", 20, 9) + make_section(
        "tag", 40, 0, "other.example"
    )
    labelled_urls.append((unlabelled_urls[-1], True))
    results = collect_url_filter_results(
        spark, [(url, None) for url in unlabelled_urls] + labelled_urls
    )[: len(unlabelled_urls)]
    assert [(row.template, row.verdict) for row in results] == [
        ("shop.example/tag/{n}", "block"),
        ("shop.example/*/{n}", "allow"),
        ("shop.example/*/{n}", "allow"),
        ("other.example/tag/{n}", "allow"),
        ("once.example/{id}", "allow"),
    ]
    host_bad_rate = (34 + 5 * 35 / 181) / (140 + 5)
    assert results[0].bad_share == pytest.approx((18 + 5 * host_bad_rate) / (20 + 5))


def test_empty_input_returns_no_rows(spark):
    assert collect_url_filter_results(spark, [], URL_RULES) == []


def test_spam_detection_uses_only_visible_text(spark):
    expected = {
        "<p>Visit our CASINO</p>": True,
        "<p>a | b | c</p>": True,
        '<script>casino("</p>")</script><p class="ads">She reads alphabets.</p>': False,
        "<p>&nbsp;</p>": None,
        None: None,
    }
    assert evaluate_expression(
        spark, looks_like_spam(col("value")), list(expected)
    ) == [*expected.values()]


def test_url_verdicts_applies_rules_and_blocks_few_unmatched_pages(
    spark, corpus_folder
):
    results = rows(
        url_verdicts(spark, corpus_folder), "host", "path", "rule", "verdict"
    )
    for host, path, rule, verdict in results:
        matching_rules = [
            (domain + path_prefix, action)
            for action, domain, path_prefix in URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        assert (rule, verdict) == max(
            matching_rules, key=lambda match: len(match[0]), default=(None, verdict)
        )
    learned_verdicts = [verdict for _, _, rule, verdict in results if rule is None]
    assert 0 < learned_verdicts.count("block") < len(learned_verdicts) / 5
