"""Tests for strict value parsing, response bodies, CSV lines and encodings. All malformed input is synthetic."""

from __future__ import annotations

import csv
import io
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from bloomtide.functions.parsing import compact_date, infer_type, parse_as
from bloomtide.functions.periods import Period, batch_by_size, month_starts
from bloomtide.functions.text import enable_legacy_charsets, only_cp949
from bloomtide.operators.rows import create_literal_df
from bloomtide.sources.payloads import JsonPayload, XmlPayload
from bloomtide.sources.uploads import split_fields


def evaluate_expression(spark, expression, texts):
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", expression(F.col("text"))).collect())


@pytest.mark.parametrize(
    ("dtype", "accepted", "refused"),
    [
        ("int", {"007": 7, "-2147483648": -(2**31)}, ["2147483648", "", None]),
        (
            "bigint",
            {"-0": 0, str(2**63 - 1): 2**63 - 1},
            [str(2**63), "1,200", "3.0", " 4", "4\n", "+5", "１", "-"],
        ),
        (
            "double",
            {"-1.50": -1.5, "12": 12.0},
            ["1e3", ".5", "-.5", "2.", "NaN", "1d", "9" * 400, "*3.1"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            [
                "2023-02-29",
                "2024-1-05",
                "2024-01-05 ",
                "2024-01-05T00",
                "2024",
                "0000-01-01",
                "20240-1-05",
            ],
        ),
        ("string", {" ": " ", "null": "null"}, ["", None]),
    ],
)
def test_parse_as_requires_exact_format(spark, dtype, accepted, refused):
    expected = accepted | dict.fromkeys(refused)
    assert (
        evaluate_expression(spark, lambda text: parse_as(text, dtype), expected)
        == expected
    )


def test_compact_date_requires_valid_yyyymmdd(spark):
    invalid_dates = [
        "20230230",
        "2024015",
        "2024-01-05",
        "202401051",
        " 20240105",
        "2024011 ",
        None,
    ]
    expected = {"20240229": date(2024, 2, 29)} | dict.fromkeys(invalid_dates)
    assert evaluate_expression(spark, compact_date, expected) == expected


def test_infer_type_returns_narrowest_type_that_fits_all_values(spark):
    expected = {
        "1|-2|0|": "bigint",
        "1|0.5": "double",
        "1|" + "9" * 20: "double",
        "2024-01-05|0999-01-01": "date",
        "1|007": "string",
        "1|2024-01-05": "string",
        "1| 2": "string",
        "|": "string",
    }
    columns_df = create_literal_df(spark, [(text,) for text in expected], "text string")
    values_df = columns_df.withColumn("value", F.explode(F.split("text", r"\|")))
    assert (
        dict(values_df.groupBy("text").agg(infer_type(F.col("value"))).collect())
        == expected
    )


@pytest.mark.parametrize(
    ("payload", "counts", "unreadable"),
    [
        (
            JsonPayload("r.i"),
            {
                '{"r":{"i":[]}}': 0,
                ' {"r":{"i":[{"a":1},{}]},"z":[1]}\n': 2,
                '{"r":{"i":[{},5,null,[1]]}}': 4,
            },
            [
                *[
                    '{"r":{"i":[{"a":1}]}',
                    '{"r":{"i":[]}}}',
                    '{"r":{"i":[]}} x',
                    '{"r":{"i":[]}}{}',
                ],
                *[
                    "{'r':{'i':[]}}",
                    '{"r":{"i":[{"a":01}]}}',
                    '{"r":{"i":[{},]}}',
                    '{"r":{"i":[{"z":"\\q"}]}}',
                ],
                *[
                    '{"r":{"i":[{"a":"raw\nbreak"}]}}',
                    '[{"r":{"i":[]}}]',
                    '{"r":{"i":{}}}',
                    '{"r":{"i":""}}',
                ],
                *['{"R":{"i":[]}}', '{"r":null}', "null", '{"r":{"i":[{"a":NaN}]}}'],
                *[
                    '{"r":{"i":[]}},"x":1',
                    '{"r":{"i":[]}},{}',
                    '{"r":{"i":[]}}],"x":[1',
                    '{"r":{"i":[]}}]}',
                ],
            ],
        ),
        (
            XmlPayload("row"),
            {
                "<none/>": 0,
                "<a><row/><b><row><row/></row></b></a>": 3,
                "<a><!--<row/>--><![CDATA[<row/>]]></a>": 0,
            },
            [
                "<a><row></row>",
                "<a/><a/>",
                "<a>&nbsp;</a>",
                "<a><row></ROW></a>",
                "점검 중",
            ],
        ),
    ],
)
def test_response_body_is_fully_parsed_or_rejected(spark, payload, counts, unreadable):
    expected = counts | dict.fromkeys([*unreadable, "", None])
    assert evaluate_expression(spark, payload.record_count, expected) == expected
    assert (
        evaluate_expression(
            spark, lambda body: F.array_size(payload.records(body, ["a"])), expected
        )
        == expected
    )
    records_by_body = {body: payload.records_in(body) for body in expected}
    assert {
        body: None if records is None else len(records)
        for body, records in records_by_body.items()
    } == expected


def test_xml_values_are_decoded_but_not_trimmed(spark):
    body = "<a><row><code>0000007</code><name> a&amp;<![CDATA[<b>]]>\n</name><empty/><extra>x</extra></row></a>"
    keys = ["code", "name", "empty", "absent"]
    records = evaluate_expression(
        spark, lambda text: XmlPayload("row").records(text, keys), [body]
    )[body]
    assert records == [("0000007", " a&<b>\n", None, None)]


def test_split_fields_round_trips_csv_lines(spark):
    expected = {}
    for fields in product(
        ["", "a", " ", '"', '""', ",", '","', '가,"나"', "\\"], repeat=3
    ):
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
            line = io.StringIO()
            csv.writer(line, quoting=quoting, lineterminator="").writerow(fields)
            expected[line.getvalue()] = list(fields)
    expected['"' + 'a,""' * 50_000 + '",b'] = ['a,"' * 50_000, "b"]
    expected['5" pot,"open'] = ['5" pot', '"open']
    assert evaluate_expression(spark, split_fields, expected) == expected


def test_only_non_cp949_characters_are_dropped(spark):
    characters = [chr(code) for code in range(0x10100) if not 0xD800 <= code < 0xE000]
    texts = [
        "?".join(characters[start : start + 64])
        for start in range(0, len(characters), 64)
    ]
    with enable_legacy_charsets(spark):
        cleaned = evaluate_expression(spark, only_cp949, texts)
    assert cleaned == {
        text: text.encode("cp949", "ignore").decode("cp949") for text in texts
    }
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"


def test_periods_handle_month_and_year_boundaries():
    assert Period.rest_of_month(date(2024, 2, 27)) == Period(
        date(2024, 2, 27), date(2024, 2, 29)
    )
    assert Period.until_yesterday(date(2023, 12, 30), date(2024, 1, 1)).day_count == 2
    assert month_starts(date(2023, 12, 31), date(2024, 1, 5)) == (
        date(2023, 12, 1),
        date(2024, 1, 1),
    )
    with pytest.raises(ValueError, match="ends before"):
        Period.until_yesterday(date(2024, 1, 1), date(2024, 1, 1))
    with pytest.raises(ValueError, match="lies before"):
        month_starts(date(2024, 2, 1), date(2024, 1, 1))


def test_batches_respect_size_limit_without_dropping_oversized_period():
    assert list(batch_by_size(zip("abcde", [2, 3, 9, 1, 4], strict=True), 5)) == [
        ["a", "b"],
        ["c"],
        ["d", "e"],
    ]
