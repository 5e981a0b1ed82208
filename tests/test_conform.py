"""Tests for CSV line and JSON message validation. All malformed input is synthetic."""

from __future__ import annotations

from datetime import date

from remitlake.operators.conform import validate_lines, validate_messages
from remitlake.schemas import LINES, TRANSACTIONS
from tests.builders import at, csv_line, make_df, json_message, tx


def test_validate_lines_reports_first_failed_check(spark):
    valid_line = csv_line(tx())
    cases = [
        (valid_line, None),
        (csv_line(tx(amount=None, sender=None, country="korea, south")), None),
        (csv_line(tx(currency="\U0001f4b6" * 3)), None),
        ("   ", "blank"),
        ("\t", "field_count"),
        (f"{valid_line},extra", "field_count"),
        (valid_line.replace("usa", '"usa'), "field_count"),
        (csv_line(tx(op=None, currency="8400")), "missing_value"),
        (valid_line.replace("op", '""', 1), "missing_value"),
        (csv_line(tx(None)), "missing_value"),
        (csv_line(tx(currency="8400")).replace("10.0", "x"), "too_long"),
        (valid_line.replace("10.0", "NaN").replace("-01-", "-13-"), "bad_number"),
        (valid_line.replace("-01-", "-13-"), "bad_time"),
    ]
    lines = [
        (date(2024, 4, 1), "f", line_no, text)
        for line_no, (text, _) in enumerate(cases)
    ]
    validated = (
        validate_lines(make_df(spark, lines, LINES), TRANSACTIONS)
        .orderBy("line_no")
        .collect()
    )
    assert [row.reason for row in validated] == [reason for _, reason in cases]
    assert [row.line_text for row in validated] == [
        reason and text for text, reason in cases
    ]
    assert tuple(validated[0][name] for name in TRANSACTIONS.columns) == tx()


def test_validate_messages_requires_single_valid_json_object(spark):
    valid_json = json_message(tx())
    cases = [
        (json_message(tx(country="côte\n", sender="", kind=" a "), indent=2), None),
        (f" {valid_json}\n", None),
        (
            '{"transaction_dt": "2024-01-01 12:00:00", "operation_id": "a", "memo": {"x": [1]}}',
            None,
        ),
        (valid_json.replace("10.0", "1e2"), None),
        (valid_json.replace("10.0", "1" + "0" * 45), None),
        (None, "not_an_object"),
        ("", "not_an_object"),
        ("null", "not_an_object"),
        (f"[{valid_json}]", "not_an_object"),
        (valid_json[:-1], "not_an_object"),
        (f"{valid_json},{valid_json}", "not_an_object"),
        (f"{valid_json}]", "not_an_object"),
        (valid_json.replace('"', "'"), "not_an_object"),
        (valid_json.replace("10.0", "NaN"), "not_an_object"),
        (json_message(tx(op="")), "missing_value"),
        (valid_json.replace("operation_id", "OPERATION_ID"), "missing_value"),
        (json_message(tx(currency="8400")), "too_long"),
        (valid_json.replace("10.0", '"10.0"'), "bad_number"),
        (valid_json.replace("10.0", '""'), "bad_number"),
        (valid_json.replace("10.0", "true"), "bad_number"),
        (valid_json.replace("10.0", "1e999"), "bad_number"),
        (valid_json.replace("2024-01-01 ", "2024-01-01T"), "bad_time"),
    ]
    messages = make_df(
        spark,
        [(n, text) for n, (text, _) in enumerate(cases)],
        "n long, msg_value string",
    )
    validated = validate_messages(messages, TRANSACTIONS).orderBy("n").collect()
    assert [row.reason for row in validated] == [reason for _, reason in cases]

    parsed = [tuple(row[name] for name in TRANSACTIONS.columns) for row in validated]
    assert parsed[0] == tx(country="côte\n", sender="", kind=" a ")
    assert parsed[2] == ("a", *[None] * 7, at("2024-01-01 12:00"))
    assert (validated[3].amount, validated[4].amount) == (100, 1e45)
