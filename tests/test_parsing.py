"""Test dump line and rule document parsing. All JSON is synthetic, and much is deliberately invalid."""

from datetime import datetime

import pytest

from starsift.common import settings
from starsift.sources import rules
from tests.support import create_input_table, rows

KEY_FIELDS_JSON = '"asin": "A", "reviewerID": "U"'


def collect_rejection_reasons(spark, parse, lines):
    lines_df = settings.create_local_table(
        spark, [[line] for line in lines], "raw_line string"
    )
    return dict(rows(parse(lines_df), "raw_line", "reason"))


def test_rule_documents_must_be_objects_of_string_lists(spark):
    valid = [
        "{}",
        '{"a": []}',
        '\n{"a": [""]}\n',
        '{"a": 5, "a": ["last value counts"]}',
    ]
    invalid = [
        "",
        "null",
        '["a"]',
        '{"a": "x"}',
        '{"a": null}',
        '{"a": ["x", null]}',
        '{"a": [null]}',
        '{"a": ["x", 5]}',
        '{"a": [["x"]]}',
        '{"a": ["x"]',
        '{"a": ["x"]} {}',
        "{'a': ['x']}",
        '{"a": ["x"], "a": 5}',
    ]
    documents = settings.create_local_table(
        spark,
        [(text, text) for text in valid + invalid],
        "text string, rules_json string",
    )
    validation_results = dict(
        rows(rules.flatten_documents(documents), "text", "is_valid")
    )
    assert validation_results == dict.fromkeys(valid, True) | dict.fromkeys(
        invalid, False
    )


def test_parse_rules_decodes_json_without_normalizing_strings(spark):
    document = '{"a": ["x"], "B ": [" d\\u00e9cor", "", ""], "none": [], "a": ["y"]}'
    assert rules.parse_rules(spark, document) == {
        "a": ["y"],
        "B ": [" décor", ""],
        "none": [],
    }
    assert rules.parse_rules(spark, "{}") == {}
    with pytest.raises(rules.InvalidRules):
        rules.parse_rules(spark, '{"a": "x"}')


def test_latest_valid_edit_is_selected_by_timestamp_then_id(spark):
    def create_edits(*entries):
        records = [
            {"edit_id": edit_id, "saved_at": datetime(2024, 1, day), "rules_json": text}
            for edit_id, day, text in entries
        ]
        return create_input_table(spark, "rule_edits", records)

    edits = create_edits(
        (9, 1, '{"old": []}'), (2, 5, '{"new": []}'), (1, 5, "{}"), (3, 6, "broken")
    )
    assert rules.latest_valid_rules(edits) == {"new": []}
    versions, _ = rules.rule_history({}, edits)
    superseded_at = datetime(2024, 1, 5)
    assert rows(versions, "edit_id", "until") == [
        (1, superseded_at),
        (2, None),
        (9, superseded_at),
    ]
    assert rules.latest_valid_rules(create_edits((1, 1, "{}"))) == {}
    assert rules.latest_valid_rules(create_edits((1, 1, "broken"))) is None


def test_oversized_settings_raise_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(settings, "MAX_SETTING_ROWS", 2)
    with pytest.raises(ValueError, match="more than 2 keywords"):
        rules.parse_rules(spark, '{"a": ["x", "y", "z"]}')
