import json
from datetime import datetime

import pytest

from starsift import cli, serving
from starsift.operators.index import build_review_index, build_title_index
from starsift.plans.post_load import EXACT_STATISTICS
from tests.shop import RULES, write_dumps
from tests.support import create_input_table, make_review, rows


@pytest.fixture(params=["scanned", "indexed"])
def searchable(request, shop, analyzer):
    if request.param == "indexed":
        shop.replace("title_index", build_title_index(shop.read("products"), analyzer))
        shop.replace("review_index", build_review_index(shop.read("reviews"), analyzer))
    return shop


def test_product_search(searchable, analyzer):
    def get_results(query):
        return rows(
            serving.find_products(searchable, query, analyzer),
            "place",
            "asin",
            "price_label",
        )

    assert get_results("shoes") == [(1, "A1", "20.00"), (2, "A2", "N/A")]
    assert get_results("the RUN shoe") == [(1, "A1", "20.00")]
    assert get_results("the") == get_results("") == []


def test_review_search(searchable, analyzer):
    def find_reviewer_ids(query, asin=None):
        matches = serving.find_reviews(searchable, query, analyzer, asin)
        return [reviewer_id for (reviewer_id,) in rows(matches, "reviewer_id")]

    assert find_reviewer_ids("battery", "A1") == ["U2"]
    assert find_reviewer_ids("prices") == ["U1", "U2", "U5"]
    assert find_reviewer_ids("", "A1") == ["U1", "U2", "U3", "U4"]


def test_query_and_topic_filters_apply_only_to_review_lists(shop, analyzer):
    (full_report,) = serving.product_report(shop, analyzer, "A1 ").collect()
    assert (full_report.best, full_report.worst) == (["U1", "U3"], ["U2", "U4"])
    assert full_report.topics == ["appearance", "delivery", "function", "price"]
    assert [month.t for month in full_report.month_counts] == [
        "2009-9",
        "2009-9",
        "2009-10",
        "2010-2",
    ]

    (filtered_report,) = serving.product_report(
        shop, analyzer, "A1", "prices", "function"
    ).collect()
    assert filtered_report.asDict() == full_report.asDict() | {
        "best": [],
        "worst": ["U2"],
    }


def test_page_reviews_returns_review_cards(shop, analyzer):
    cards = serving.page_reviews(shop, analyzer, "A1", topic="function")
    assert rows(cards, "sentiment", "place", "filled_stars", "head") == [
        (0, 1, 3, "Price is high, the batteries died"),
        (1, 1, 4, "A priceless battery"),
    ]


def test_cli_load_retag_and_report_end_to_end(spark, tmp_path, capsys):
    warehouse_path, report_path, rules_path = (
        str(tmp_path / name) for name in ("shop", "report", "rules.json")
    )
    reviews_path, products_path = write_dumps(tmp_path)

    (tmp_path / "rules.json").write_text(json.dumps(RULES, indent=2))
    cli.main(
        [
            "load",
            warehouse_path,
            "--reviews",
            reviews_path,
            "--products",
            products_path,
            "--rules",
            rules_path,
        ]
    )
    cli.main(["find-products", warehouse_path, "racks"])
    assert "Shoe rack" in capsys.readouterr().out

    (tmp_path / "rules.json").write_text('{"power": ["batter"]}')
    cli.main(["retag", warehouse_path, rules_path])
    cli.main(["report", warehouse_path, "--output", report_path])
    assert rows(spark.read.parquet(report_path), "asin", "topics") == [
        ("A1", ["power"]),
        ("A2", []),
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("tags", "feed_topics"),
        ("totals", "feed_totals"),
        ("topics", "feed_topic_sentiment"),
    ],
)
def test_cli_streams_use_stored_rules_and_catalogue(spark, shop, tmp_path, job, table):
    message = make_review(
        "A3", "U9", review_text="cheap", feed_id=1, received_at=datetime(2024, 1, 1)
    )
    create_input_table(spark, "review_feed", [message]).write.parquet(
        str(tmp_path / "landing")
    )
    cli.main(["stream", shop.location, job, str(tmp_path / "landing")])
    assert rows(shop.read(table), "asin") == [("A3",)]


def test_cli_profile_stores_exact_statistics_in_warehouse(shop, capsys):
    cli.main(["profile", shop.location, "reviews", "products"])
    assert ("reviews", "summary", 6, 1, 5) in rows(shop.read(EXACT_STATISTICS))
    profile_output = capsys.readouterr().out
    cli.main(["show", shop.location, EXACT_STATISTICS])
    assert capsys.readouterr().out == profile_output


def test_cli_exits_with_error_message_on_invalid_input(shop, tmp_path):
    (tmp_path / "rules.json").write_text('{"price": "cheap"}')
    with pytest.raises(SystemExit, match="one JSON object of string lists"):
        cli.main(["retag", shop.location, str(tmp_path / "rules.json")])
    with pytest.raises(SystemExit, match="no table 'products'"):
        cli.main(["report", str(tmp_path / "nowhere")])
