"""Generate small input tables that cover the edge cases each format allows.

All data is synthetic, including the malformed JSON and the strings containing U+0000. The tables
are deliberately skewed towards one product, one reviewer, one review key and one page request.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.queries.inputs import INPUT_SCHEMAS

ASINS = ["HOT"] * 8 + [f"P{i}" for i in range(12)]
ASINS += [None, "", "p1", "P1 ", "X" * 16, "😀" * 15, "ｚ"]
AUTHORS = (
    ["BOT"] * 12 + [f"U{i}" for i in range(20)] + [None, "", "u1", "U2  ", "Y" * 51]
)
RATINGS = [1.0, 2.0, 3.0, 3.0, 4.0, 5.0, 5.0, None, 3.25, 0.1, 0.0, -1.0, 10.0]
WORDS = (
    "the of it Batteries battery died stopped working works waste money price Price priceless "
    "ship\0ping shipping slow arrived refund refused over_heat A++ 5* 50% off $ décor DÉCOR "
    'décor größer удобно 👍 it\'s heavy-duty ½ color faded "quoted" back\\slash'
).split()
EDGE_CASE_DATES = [
    None,
    "",
    "unknown",
    "02 30, 2014",
    "2 29,2023",
    "2 29,2020",
    " 6 1,  2022 ",
    "13 1, 2022",
    "6  1, 2022",
    "6 1, 22",
    "6 1, 2022\n",
    "2022-06-15",
    "10 4, 1582",
]
PRICES = [
    None,
    0.0,
    -1.0,
    0.004,
    0.005,
    -0.005,
    1.005,
    19.995,
    5.0,
    9999999999.994,
    9999999999.995,
]
CATEGORY_PATHS = [
    None,
    [],
    [None, "Misc"],
    ["Yard"],
    ["Yard", "Hoses"],
    ["Yard", None, "Hoses"],
    [""],
    ["Bébé", "Hoses", "Long"],
    ["yard"],
]
SEARCHES = [
    None,
    "",
    "  ",
    "the",
    "battery",
    "DIED batteries",
    "slow, shipping!",
    "décor",
    "zz",
]

RULES = {
    "price": ["price", "$", "50% off", "refund"],
    "delivery": ["shipping", "arrived"],
    'say "hi"\\': ["A++", "5*", "refund", "refund"],
    "Ünder_score": ["over_heat", "👍", None],
    "empty": [],
    "missing": None,
}
EDITS = [
    '{"price": "price"}',
    '{"price": ["price", "money"], "price": ["Price"], "none": []}',
    '{\n"all": [""],\n"delivery": ["ship"]\n}',
    '{"price": ["price", 5]}',
    "{}",
    json.dumps({f"t{i}": [word, word[1:]] for i, word in enumerate(WORDS * 2)}),
    '{"delivery": ["arrived", "shipping"], "cost": ["price", "d\\u00e9cor"], "none": []}',
    '{"price": ["price"], "odor": null}',
    '["price"]',
]
MALFORMED_LINES = [
    "",
    " ",
    "null",
    "7",
    '[{"asin": "P1"}]',
    '{"asin": "P1"} trailing',
    '{"asin": "P1"}{}',
    '{"asin": "P1", "reviewerID": "U1", "note": "caf\\xe9"}',
    '{"asin": "P1", "reviewerID":',
    "{}",
]

# The feed spans the start of daylight saving time in New York.
FEED_START = datetime(2024, 3, 9, 20)


def write_edge_case_tables(folder: Path, seed: int = 1, size: int = 100) -> None:
    """Write all input tables as Parquet. Tables that scale with ``size`` are empty when it is 0."""
    for name, records in _generate_tables(Random(seed), size).items():
        schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )


def _generate_tables(rng: Random, size: int) -> dict[str, list[dict]]:
    reviews = [_random_review(rng) for _ in range(6 * size)]
    feed = [
        {
            **_random_review(rng),
            "feed_id": feed_id,
            "received_at": FEED_START
            + timedelta(
                days=rng.choice([0, 0, 0, 5, 9]), minutes=15 * rng.randrange(40)
            ),
        }
        for feed_id in range(3 * size)
    ]
    conditions = {
        "q": SEARCHES,
        "any_of": [None, None, "refund faded", "the"],
        "none_of": [None, None, "price money"],
        "prefix": [None, None, "b", "Pric wo", "батар"],
        "phrase": [None, None, None, "the stopped working", "waste of money"],
    }
    searches = [
        {field: value} for field, values in conditions.items() for value in values
    ]
    searches += [{k: rng.choice(v) for k, v in conditions.items()} for _ in range(30)]
    return {
        "raw_reviews": reviews + reviews[:5] * 10,
        "review_feed": feed + feed[:20],
        "raw_products": [_random_product(rng) for _ in range(size // 3)],
        "review_lines": _generate_dump_lines(
            rng, [_random_review_fields(rng) for _ in range(2 * size)]
        ),
        "product_lines": _generate_dump_lines(
            rng, [_random_product_fields(rng) for _ in range(size)]
        ),
        "page_requests": [
            {
                "request_id": request_id,
                "asin": (rng.choice(ASINS) or "NONE") + rng.choice(["", "", "  "]),
                "q": rng.choice(SEARCHES),
                "topic": rng.choice([None, "", "price", "delivery", "Price"]),
            }
            for request_id in range(size)
        ],
        "topic_rules": [
            {"topic": topic, "keywords": keywords} for topic, keywords in RULES.items()
        ],
        "rule_edits": [
            {
                "edit_id": i,
                "saved_at": FEED_START + timedelta(hours=i - i // 3),
                "rules_json": text,
            }
            for i, text in enumerate(EDITS)
        ],
        "title_searches": [{"search_id": i, "q": q} for i, q in enumerate(SEARCHES)],
        "review_searches": [
            {"search_id": i, **search} for i, search in enumerate(searches)
        ],
        "stop_words": [{"word": word} for word in ("the", "of", "it", "s", "off")],
    }


def _random_text(rng: Random) -> str | None:
    if rng.random() < 0.1:
        return None
    phrases = WORDS + ["stopped working", "waste the money", "50% off"]
    words = rng.choices(phrases, k=rng.choice([0, 1, 2, 4, 8, 45]))
    return rng.choice([" ", " ", "  ", "\n", ". "]).join(words)


def _random_review(rng: Random) -> dict:
    review_date = (
        f"{rng.randint(1, 12):02d} {rng.randint(1, 3)}, {rng.choice([2022, 2023])}"
    )
    return {
        "asin": rng.choice([*ASINS, "UNLISTED"]),
        "reviewer_id": rng.choice(AUTHORS),
        "overall": rng.choice(RATINGS),
        "review_text": _random_text(rng),
        "summary": _random_text(rng),
        "reviewer_name": rng.choice([None, "", "A\0nn"]),
        "review_time": (
            rng.choice(EDGE_CASE_DATES) if rng.random() < 0.2 else review_date
        ),
    }


def _random_product(rng: Random) -> dict:
    def sample_related_asins() -> list | None:
        return rng.choice([None, [], rng.choices([*ASINS[7:], "UNLISTED"], k=2)])

    return {
        "asin": rng.choice([*ASINS, "NEW1", "NEW2"]),
        "brand": rng.choice([None, "", "Acme", "Ac\0me", "Acme ", "acme"]),
        "categories": rng.choice([None, [], *[rng.choices(CATEGORY_PATHS, k=3)] * 4]),
        "description": _random_text(rng),
        "img_url": rng.choice([None, "a\0.jpg"]),
        "price": rng.choice(PRICES),
        "title": _random_text(rng),
        "related": rng.choice(
            [
                None,
                *[
                    {
                        "also_bought": sample_related_asins(),
                        "bought_together": sample_related_asins(),
                    }
                ]
                * 3,
            ]
        ),
    }


def _random_review_fields(rng: Random) -> dict:
    review = _random_review(rng)
    return {
        "asin": review["asin"],
        "reviewerID": review["reviewer_id"],
        "overall": rng.choice(
            [*RATINGS, *RATINGS, 4, "4", "NaN", True, [4.0], {"stars": 2}]
        ),
        "reviewText": review["review_text"],
        "summary": review["summary"],
        "reviewerName": review["reviewer_name"],
        "reviewTime": review["review_time"],
        "helpful": rng.choice([[1, 2], "many", None]),
    }


def _random_product_fields(rng: Random) -> dict:
    product = _random_product(rng)
    invalid_paths = ["Yard", ["Yard"], [[1]], [["Yard"], "Hoses"], [[["Yard"]]], {}]
    return {
        **{
            name: product[name]
            for name in ("asin", "brand", "description", "title", "related")
        },
        "imgUrl": product["img_url"],
        "price": rng.choice([*PRICES, 12, "12", [4.5], 1e11]),
        "categories": (
            rng.choice(invalid_paths) if rng.random() < 0.2 else product["categories"]
        ),
    }


def _generate_dump_lines(rng: Random, records: list[dict]) -> list[dict]:
    lines = []
    for record in records:
        line = json.dumps(
            {name: value for name, value in record.items() if rng.random() > 0.05}
        )
        use_single_quotes = "'" not in line and '\\"' not in line and rng.random() < 0.3
        lines.append(line.replace('"', "'") if use_single_quotes else line)
    if lines:
        lines += lines[:5] + MALFORMED_LINES
    return [
        {"line_id": i, "file_name": f"part-{i % 2}.json", "raw_line": line}
        for i, line in enumerate(lines)
    ]
