"""Normalization of transaction types, KYC statuses and expense ratios."""

from __future__ import annotations

from collections.abc import Mapping

from fundloom.functions.sql import literal
from fundloom.functions.text import as_number

# Known aliases of each transaction type, lowercased and with punctuation replaced by spaces.
TRANSACTION_TYPES = {
    "SIP": ("sip", "s i p", "systematic investment", "systematic investment plan"),
    "LUMPSUM": ("lumpsum", "lump sum", "one time"),
    "REDEMPTION": ("redemption", "sell", "withdrawal"),
}

# Valid statuses of an investor's know-your-customer (KYC) check.
KYC_STATUSES = ("Pending", "Approved", "Verified", "Rejected", "Registered", "Disabled")

# Valid range of a normalized expense ratio, inclusive.
MIN_EXPENSE_RATIO, MAX_EXPENSE_RATIO = 0.001, 2.5

IS_SIP = "transaction_type = 'SIP'"
IS_LUMPSUM = "transaction_type = 'LUMPSUM'"
IS_PURCHASE = "transaction_type IN ('SIP', 'LUMPSUM')"
IS_REDEMPTION = "transaction_type = 'REDEMPTION'"

# Word separators. Excludes the dotted capital I and the Kelvin sign, whose lowercase forms contain an ASCII letter.
_SEPARATOR = r"[^a-z0-9\u0130\u212A]"
_PADDING = r"\p{IsWhite_Space}*+"


def standard_transaction_type(text: str) -> str:
    """Normalize to `SIP`, `LUMPSUM` or `REDEMPTION`, ignoring case and punctuation; otherwise return `UNKNOWN`."""
    patterns = {}
    for name, aliases in TRANSACTION_TYPES.items():
        alias_pattern = (
            "|".join(aliases)
            .replace("i ", rf"(?:i |\u0130{_SEPARATOR}*+)")
            .replace(" ", f"{_SEPARATOR}++")
        )
        patterns[name] = f"{_SEPARATOR}*+(?:{alias_pattern}){_SEPARATOR}*+"
    return _standardize(text, patterns, "UNKNOWN")


def standard_kyc_status(text: str) -> str:
    """Normalize to one of `KYC_STATUSES`, ignoring case and surrounding whitespace; otherwise return `Unknown`."""
    return _standardize(
        text,
        {status: _PADDING + status + _PADDING for status in KYC_STATUSES},
        "Unknown",
    )


def _standardize(text: str, patterns: Mapping[str, str], default: str) -> str:
    """Map `text` to a canonical name, trying its three common casings before a case-insensitive regex.

    Matching instead of lowercasing avoids the seconds Spark spends building its Unicode tables in each JVM.
    """
    common_spellings = {
        spelling: name
        for name in patterns
        for spelling in (name, name.capitalize(), name.lower())
    }
    exact_cases = " ".join(
        f"WHEN '{spelling}' THEN '{name}'"
        for spelling, name in common_spellings.items()
    )
    anchored_patterns = {
        name: literal(rf"(?i)\A{pattern}\z") for name, pattern in patterns.items()
    }
    regex_cases = " ".join(
        f"WHEN {text} RLIKE {pattern} THEN '{name}'"
        for name, pattern in anchored_patterns.items()
    )
    return f"CASE {text} {exact_cases} ELSE CASE {regex_cases} ELSE '{default}' END END"


def parse_expense_ratio(text: str) -> str:
    """Parse an expense ratio as a number, ignoring percent signs."""
    return as_number(f"replace({text}, '%', '')")


def normalize_expense_ratio(ratio: str) -> str:
    """Return the ratio if it is in the valid range, else null. Values above the range, up to 100, are divided by 100."""
    return f"""CASE WHEN {ratio} < {MIN_EXPENSE_RATIO}D THEN NULL
                    WHEN {ratio} <= {MAX_EXPENSE_RATIO}D THEN {ratio}
                    WHEN {ratio} <= 100 THEN {ratio} / 100 END"""
