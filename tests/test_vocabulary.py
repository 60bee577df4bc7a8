"""Test label normalization against a Python reference implementation, using synthetic misspellings."""

import random
import re

from fundloom.functions.text import WHITESPACE
from fundloom.functions.vocabulary import (
    KYC_STATUSES,
    TRANSACTION_TYPES,
    standard_kyc_status,
    standard_transaction_type,
)
from tests.helpers import assert_rows_equal

TRANSACTION_TYPE_BY_ALIAS = {
    alias: name for name, aliases in TRANSACTION_TYPES.items() for alias in aliases
}
KYC_STATUS_BY_LOWERCASE = {status.lower(): status for status in KYC_STATUSES}


def test_label_normalization_matches_python_unicode_lowercasing(spark):
    rng = random.Random(0)
    noise_chars = [
        "",
        " ",
        "-",
        ".",
        "\n",
        "\xa0",
        "1",
        "é",
        "İ",
        "ı",
        "ſ",
        "\N{KELVIN SIGN}",
    ]
    texts = {"s İp", "S.İ.P", "sİp"}
    for label in [*TRANSACTION_TYPE_BY_ALIAS, *KYC_STATUS_BY_LOWERCASE] * 200:
        chars = [rng.choice([char, char.upper()]) for char in ["", *label, ""]]
        chars[rng.randrange(len(chars))] = rng.choice(noise_chars)
        texts.add("".join(chars))
    expected = [
        (
            text,
            TRANSACTION_TYPE_BY_ALIAS.get(
                re.sub("[^a-z0-9]+", " ", text.lower()).strip(), "UNKNOWN"
            ),
            KYC_STATUS_BY_LOWERCASE.get(text.strip(WHITESPACE).lower(), "Unknown"),
        )
        for text in texts
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert_rows_equal(
        df.selectExpr(
            "text", standard_transaction_type("text"), standard_kyc_status("text")
        ),
        expected,
    )
