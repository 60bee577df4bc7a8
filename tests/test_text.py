import csv
import io
import math
import random
import re
from contextlib import suppress
from datetime import date, datetime

import pytest

from fundloom.functions.csv_text import has_unclosed_quote, split_fields, split_records
from fundloom.functions.sql import inline_table, literal
from fundloom.functions.sums import exact_sum
from fundloom.functions.text import (
    as_code,
    as_date,
    as_number,
    as_slug,
    as_written,
    is_number,
)
from fundloom.functions.vocabulary import standard_kyc_status, standard_transaction_type
from tests.helpers import collect_rows

DAY = date(2024, 1, 31)
NUMBER_CASES = {
    **{
        "1": 1.0,
        "-1.5": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "007": 7.0,
        "1e3": 1000.0,
        "1.E-1": 0.1,
        "\xa02\t": 2.0,
    },
    **dict.fromkeys(
        [
            None,
            "",
            ".",
            "1,000",
            "12%",
            "1d",
            "1f",
            "0x1p3",
            "inf",
            "NaN",
            "1e999",
            "-1e999",
            "1 2",
        ]
    ),
    **dict.fromkeys(
        ["1e", "1_0", "\x001", "1\x00", "\N{FULLWIDTH DIGIT ONE}", "1.2.3"]
    ),
}
PARSER_CASES = {
    as_written: {
        "NA": None,
        "": None,
        "-1.#IND": None,
        " NA": " NA",
        " ": " ",
        "none": "none",
        None: None,
    },
    as_code: {
        "012": "012",
        "\t12.0\xa0": "12.0",
        "a b": "a b",
        " ": None,
        "NA": None,
        " NA": "NA",
        "é": "é",
    },
    as_number: NUMBER_CASES,
    is_number: {text: number is not None for text, number in NUMBER_CASES.items()},
    as_date: {
        **dict.fromkeys(
            ["31-01-2024", "31/1/2024", "2024-1-31", "31-JAN-2024", "\xa031-01-2024\n"],
            DAY,
        ),
        **dict.fromkeys(
            ["2024-01-31T23:59:59+05:30", "31-01-2024 any\nthing", "31-Jan-2024T"], DAY
        ),
        **{
            "1-1-1678": date(1678, 1, 1),
            "31-12-2261": date(2261, 12, 31),
            "5-May-2024": date(2024, 5, 5),
        },
        **{" 1-01-2024": date(2024, 1, 1), "29-02-2024": date(2024, 2, 29)},
        **dict.fromkeys(
            [
                None,
                "",
                "29-02-2023",
                "31-12-1677",
                "01-01-2262",
                "31-01-24",
                "31-01/2024",
                "2024/01/31",
            ]
        ),
        **dict.fromkeys(
            [
                "1 -01-2024",
                "1T-01-2024",
                "31-Sept-2024",
                "31-01-2024x",
                "31-01-2024\t1",
                "2024",
                "1-Foo-2024",
            ]
        ),
        **dict.fromkeys(["01-01-+024", "01-1 -2024", "00-00-0000", "001-1-2024"]),
    },
    as_slug: {"Alder A&B (G)": "Alder_A_B__G", "_Été-½ ": "Été-½", "***": ""},
    standard_transaction_type: {
        **dict.fromkeys(
            ["SIP", "s.i.p.", "Systematic_Investment", " systematic  investment PLAN"],
            "SIP",
        ),
        **{
            "Lump–Sum": "LUMPSUM",
            "One-Time": "LUMPSUM",
            "SELL": "REDEMPTION",
            "Redemption": "REDEMPTION",
        },
        **dict.fromkeys(["switch", "ＳＩＰ", "sip2", " "], "UNKNOWN"),
    },
    standard_kyc_status: {
        " VERIFIED\xa0": "Verified",
        "Disabled": "Disabled",
        "done": "Unknown",
        None: "Unknown",
    },
}


def evaluate_expressions(spark, texts, *expressions):
    return collect_rows(
        spark.createDataFrame([(text,) for text in texts], "text string").selectExpr(
            "text", *expressions
        )
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", PARSER_CASES)
def test_parsers_return_expected_values(spark, settings, reader, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    assert (
        dict(evaluate_expressions(spark, PARSER_CASES[reader], reader("text")))
        == PARSER_CASES[reader]
    )


def parse_reference_number(text):
    text = text.strip()
    is_valid = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    ) and math.isfinite(float(text))
    return float(text) if is_valid else None


def parse_reference_date(text):
    text = re.split("[ T]", text.strip())[0]
    for date_format in ("%d-%m-%Y", "%d/%m/%Y", "%Y-%m-%d", "%d-%b-%Y"):
        with suppress(ValueError):
            parsed_date = datetime.strptime(text, date_format).date()
            return parsed_date if 1678 <= parsed_date.year <= 2261 else None
    return None


def test_parsers_match_reference_implementations_on_fuzzed_input(spark):
    rng, texts = random.Random(1), set()
    for _ in range(40_000):
        text = rng.choice(
            [
                "11-02-2024",
                "1/2/2024",
                "2024-02-11",
                "11-Feb-2024",
                "12.5",
                "0x1p3",
                "-1e30",
            ]
        )
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            char = rng.choice(["", *"019-+./ \t\xa0\x00Tedfé"])
            text = text[:position] + char + text[position + rng.randint(0, 1) :]
        texts.add(text)
    for text, *actual in evaluate_expressions(
        spark, texts, as_number("text"), as_date("text"), as_code("text")
    ):
        assert actual == [
            parse_reference_number(text),
            parse_reference_date(text),
            text.strip() or None,
        ], repr(text)


def test_sql_literals_preserve_special_characters(spark):
    text = "it's \\ ${spark.app.name} {x} \n é"
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text
    assert collect_rows(
        inline_table(spark, [(1, text), (2, None)], "n int, text string")
    ) == [(1, text), (2, None)]


def test_exact_sum_avoids_floating_point_error(spark):
    df = spark.createDataFrame(
        [(1e6,), (0.1,), (0.2,), (-1e6,), (-0.3,)], "x double"
    ).coalesce(1)
    float_total, exact_total = df.selectExpr("sum(x)", exact_sum("x")).first()
    assert float_total != 0 and exact_total == 0


def test_csv_splitting_matches_stdlib_reader(spark):
    rng = random.Random(3)
    texts = {
        "".join(rng.choices('a ,,"""\r\n', k=rng.randint(0, 12))) for _ in range(4000)
    }
    split_expr = f"transform({split_records('text')}, line -> {split_fields('line')})"
    for text, is_unclosed, records in evaluate_expressions(
        spark, texts, has_unclosed_quote("text"), split_expr
    ):
        *expected, last_record = [
            record
            for record in csv.reader(io.StringIO(text + "\nend", newline=""))
            if record
        ]
        assert is_unclosed == (last_record != ["end"]), text
        assert is_unclosed or records == expected, text


def test_csv_splitting_handles_long_fields_and_wide_records(spark):
    text = '\N{BYTE ORDER MARK}"' + 'a""\n' * 200_000 + '"' + ',"x"' * 50_000
    fields_expr = split_fields(f"{split_records('text')}[0]")
    [(_, *actual)] = evaluate_expressions(
        spark,
        [text],
        has_unclosed_quote("text"),
        f"size({fields_expr})",
        f"length(({fields_expr})[0])",
    )
    assert actual == [False, 50_001, 600_000]
