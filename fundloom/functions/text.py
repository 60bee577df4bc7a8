"""Parsers for raw text: missing values, codes, numbers and dates.

Unparseable input returns null instead of raising, regardless of ANSI mode. Each parser has a fast path that
detects the common format with a few character comparisons, and falls back to a regex for the remaining rows.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from fundloom.functions.dates import MONTH_NAMES
from fundloom.functions.sql import literal, literals

# Missing-value tokens used in CSV exports. Only exact matches count.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters with the Unicode White_Space property.
WHITESPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches years 1678 to 2261. Others are treated as typos; this also caps any daily series at about 213,000 rows.
_YEAR = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"

_PADDING = r"\p{IsWhite_Space}*+"
_NUMBER = literal(
    rf"^{_PADDING}[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?{_PADDING}\z"
)
_INTEGER = literal(rf"^{_PADDING}[+-]?\d++{_PADDING}\z")


def _date_pattern(date_regex: str) -> str:
    return literal(rf"(?s)^{_PADDING}{date_regex}(?:[ T].*+|{_PADDING})\z")


_DAY_FIRST = _date_pattern(rf"(\d\d?)([-/])(\d\d?)\2({_YEAR})")
_YEAR_FIRST = _date_pattern(rf"({_YEAR}-\d\d?-\d\d?)")
_NAMED_MONTH = _date_pattern(rf"(\d\d?)-([A-Za-z]+)-({_YEAR})")


def is_missing(text: str) -> str:
    """Check whether `text` is null or a missing-value token."""
    return f"({text} IS NULL OR {text} IN ({literals(MISSING_TOKENS)}))"


def as_written(text: str) -> str:
    """Return `text` unchanged, or null if it is a missing-value token."""
    return f"if({text} IN ({literals(MISSING_TOKENS)}), NULL, {text})"


def _byte_substring(text: str, start: int, length: int = 1) -> str:
    """Slice `text` by byte position, which is several times faster than slicing by character."""
    return f"substr(binary({text}), {start}, {length})"


def _byte_between(text: str, position: int, low: str, high: str) -> str:
    return f"{_byte_substring(text, position)} >= binary('{low}') AND {_byte_substring(text, position)} <= binary('{high}')"


def _is_unpadded(text: str) -> str:
    return f"{text} >= '!' AND {text} <= '~' AND {_byte_between(text, -1, '!', '~')}"


def _strip_whitespace(text: str) -> str:
    return f"btrim({text}, {literal(WHITESPACE)})"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"if({_is_unpadded(text)}, {text}, {_strip_whitespace(text)})"


def as_code(text: str) -> str:
    """Parse a fund code as a trimmed string, or null if missing or blank. `012`, `12` and `12.0` stay distinct."""
    return f"""CASE WHEN {is_missing(text)} THEN NULL
                    WHEN {_is_unpadded(text)} THEN {text}
                    ELSE nullif({_strip_whitespace(text)}, '') END"""


def as_number(text: str) -> str:
    """Parse a finite double in decimal or scientific notation. `1,000`, `12%`, `1d`, `0x1p3` and `inf` return null."""
    # For unpadded text ending in a digit, the cast only accepts decimal notation and hexadecimal with a `p` exponent.
    is_safe_to_cast = f"""{text} >= '+' AND {text} < ':' AND contains(binary('0123456789'), {_byte_substring(text, -1)})
                AND NOT contains({text}, 'p') AND NOT contains({text}, 'P')"""
    numeric_text = f"CASE WHEN {is_safe_to_cast} THEN {text} WHEN {text} RLIKE {_NUMBER} THEN {_strip_whitespace(text)} END"
    number = f"try_cast({numeric_text} AS DOUBLE)"
    # An overflow gives infinity, and 0 * infinity is NaN. Subexpression elimination evaluates the repeated term once,
    # in its own method, which also keeps the generated code for wide numeric tables small enough to compile.
    return f"nanvl({number} + 0 * {number}, NULL)"


def is_number(text: str) -> str:
    """Check whether `as_number` can parse `text`. Cheaper than `as_number` on mostly non-numeric columns."""
    return f"""CASE WHEN {text} >= ':' AND {text} <= '~' THEN false
                    WHEN {text} RLIKE {_NUMBER} THEN abs(try_cast({trim_whitespace(text)} AS DOUBLE)) < double('inf')
                    ELSE false END"""


def inferred_type(value: str) -> str:
    """Build an aggregate that infers a column's type: `integer`, `float` or `text`. Missing values must be null.

    Integer columns containing nulls and all-null columns are inferred as `float`.
    """
    return f"""CASE WHEN bool_or({value} IS NOT NULL AND NOT {is_number(value)}) THEN 'text'
                    WHEN bool_and({value} IS NOT NULL AND {value} RLIKE {_INTEGER}) THEN 'integer'
                    ELSE 'float' END"""


def as_date(text: str) -> str:
    """Parse a valid date like `31-01-2024`, `31/01/2024`, `2024-01-31` or `31-Jan-2024`, ignoring a trailing time."""
    is_common_format = f"""octet_length({text}) = 10 AND {text} >= '0' AND {_byte_between(text, 2, '0', '9')}
                AND {_byte_substring(text, 3)} = binary('-') AND {_byte_substring(text, 6, 3)} = binary('-20')"""
    reordered = f"string(concat({_byte_substring(text, 7, 4)}, {_byte_substring(text, 3, 4)}, {_byte_substring(text, 1, 2)}))"
    month_name = f"translate(regexp_extract({text}, {_NAMED_MONTH}, 2), '{ascii_uppercase}', '{ascii_lowercase}')"
    month_number = f"string(find_in_set({month_name}, '{','.join(name[:3].lower() for name in MONTH_NAMES)}'))"
    iso_date = f"""CASE WHEN {is_common_format} THEN {reordered}
                   WHEN NOT contains({text}, '-') AND NOT contains({text}, '/') THEN NULL
                   WHEN {text} RLIKE {_YEAR_FIRST} THEN regexp_extract({text}, {_YEAR_FIRST}, 1)
                   WHEN {text} RLIKE {_DAY_FIRST} THEN regexp_replace({text}, {_DAY_FIRST}, '$4-$3-$1')
                   WHEN {text} RLIKE {_NAMED_MONTH}
                   THEN replace(regexp_replace({text}, {_NAMED_MONTH}, '$3-M-$1'), 'M', {month_number}) END"""
    return f"try_cast({iso_date} AS DATE)"


def as_slug(text: str) -> str:
    """Build a path-safe slug: replace anything but letters, numbers, `_` and `-` with `_`, then trim outer `_`."""
    unsafe_pattern = literal(r"[^\p{L}\p{N}_-]")
    return f"btrim(regexp_replace({text}, {unsafe_pattern}, '_'), '_')"
