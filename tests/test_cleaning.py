from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col, struct

from starsift.functions import cleaning, display
from tests.support import evaluate_expression


def check(spark, expression, cases, data_type="string"):
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, expression, list(cases), data_type),
                strict=True,
            )
        )
        == cases
    )


def test_parses_only_valid_month_day_year_dates(spark):
    valid = {
        "09 13, 2009": date(2009, 9, 13),
        "6 1,2013": date(2013, 6, 1),
        "  2 29,   2020 ": date(2020, 2, 29),
        "10 5, 1582": date(1582, 10, 5),
    }
    invalid = [
        None,
        "",
        "unknown",
        "2013-06-01",
        "02 30, 2014",
        "2 29, 2023",
        "0 1, 2013",
        "6  1, 2013",
        "6 1 2013",
        "6 1, 13",
        "6 1, 20134",
        "006 1, 2013",
        "6 1, 2013\n",
        "\t6 1, 2013",
        "6 1, 0000",
        "x\n6 1, 2013",
        "٦ ١, ٢٠١٣",
    ]
    check(spark, cleaning.parse_review_date("value"), valid | dict.fromkeys(invalid))


def test_only_ratings_above_three_are_positive(spark):
    cases = {5.0: 1, 3.25: 1, 10.0: 1, 3.0: 0, -1.0: 0, None: 0}
    check(spark, cleaning.label_sentiment(col("value")), cases, "double")


def test_strip_nul_removes_only_nul_characters(spark):
    # Synthetic corrupted text.
    cases = {"che\0ap\0": "cheap", "\0": "", " a\n\t": " a\n\t", None: None}
    check(spark, cleaning.strip_nul("value"), cases)


def test_trim_key_removes_only_trailing_spaces(spark):
    check(spark, cleaning.trim_key("value"), {"A1   ": "A1", " a\t": " a\t", "  ": ""})


def test_price_is_out_of_range_when_rounded_to_thirteen_digits(spark):
    cases = {
        9999999999.994: False,
        9999999999.995: True,
        -1e10: True,
        1e300: True,
        None: False,
    }
    check(spark, cleaning.price_out_of_range(col("value")), cases, "double")


def test_root_categories_skip_empty_paths_and_null_roots(spark):
    paths = [None, [], [[], None, [None, "x"]], [["B", "x"], ["A"], ["B", "y"], [""]]]
    roots = evaluate_expression(
        spark, cleaning.root_categories("value"), paths, "array<array<string>>"
    )
    assert roots == [[], [], [], ["B", "A", ""]]


def test_format_price_uses_decimal_half_up_rounding(spark):
    priced_cases = {
        19.995: "20.00",
        1.005: "1.01",
        -0.005: "-0.01",
        1e11: "100000000000.00",
    }
    unpriced_cases = dict.fromkeys([None, 0.0, 0.004, -0.004], "N/A")
    check(
        spark,
        display.price_label(col("value")),
        priced_cases | unpriced_cases,
        "double",
    )
    decimal_cases = {Decimal("9999999999.99"): "9999999999.99", Decimal("0.00"): "N/A"}
    check(spark, display.price_label(col("value")), decimal_cases, "decimal(12,2)")


def test_format_month_does_not_zero_pad(spark):
    cases = {date(2009, 9, 13): "2009-9", date(2009, 10, 1): "2009-10", None: None}
    check(spark, display.format_month("value"), cases, "date")


def test_star_counts_round_down_and_clamp_at_zero(spark):
    cases = {3.5: (3, 1), 5.0: (5, 0), 10.0: (10, 0), -1.0: (0, 6), None: (None, None)}
    check(spark, struct(*display.star_counts(col("value"))), cases, "double")


def test_previews_count_characters_not_utf16_units(spark):
    cases = {
        "👍" * 249: ("👍" * 249, "", False),
        "👍" * 250: ("👍" * 250, "", True),
        "👍" * 251: ("👍" * 250, "👍", True),
        None: (None, None, None),
    }
    check(spark, struct(*display.text_preview("value")), cases)
