"""SQL expressions for parsing and formatting CSV text stored in a column. Used for all CSV input.

Spark's CSV reader requires all files to share a header. With these expressions, each row can hold a file with
its own header. The regexes use possessive quantifiers, so they run in linear time on input of any length.
"""

from __future__ import annotations

from fundloom.functions.sql import literal

# A field that starts with a quote extends to its closing quote; any other quote is a literal character.
_QUOTED = r'"((?:[^"]++|"")*+)"'
_FIELD = rf'(?:{_QUOTED}|(?!"))[^,\r\n]*+'
_RECORD = literal(
    rf"\G(?:\A\ufeff)?+[\r\n]*+(?!\z)({_FIELD}(?:,{_FIELD})*+)(?![^\r\n])"
)
_CLOSED_FIELDS = rf"{_FIELD}(?:[,\r\n]{_FIELD})*+\z"
_VALID_QUOTING = literal(rf"\A\ufeff?+{_CLOSED_FIELDS}")
_LINE = literal(r"[^\r\n]*+(?:\r\n?|\n)")


def has_unclosed_quote(content: str) -> str:
    """Check whether the text ends inside a quoted field."""
    return f"""(contains({content}, '"') AND NOT {content} RLIKE {_VALID_QUOTING})"""


def ends_inside_quote(line: str, starts_inside: bool = False) -> str:
    """Check whether `line` ends inside a quoted field. It starts a record, or continues a field if `starts_inside`."""
    closed_pattern = literal(rf"\A{_CLOSED_FIELDS}")
    if starts_inside:
        return f"""NOT (contains({line}, '"') AND concat('"', {line}) RLIKE {closed_pattern})"""
    return f"""(contains({line}, '"') AND NOT {line} RLIKE {closed_pattern})"""


def split_lines(text: str) -> str:
    """Split text into lines, preserving line terminators. The text must end with a line break."""
    terminator_length = rf"if(endswith({text}, '\r\n'), 2, 1)"
    body = (
        f"string(substr(binary({text}), 1, octet_length({text}) - {terminator_length}))"
    )
    is_multiline = rf"contains({body}, '\r') OR contains({body}, '\n')"
    return f"if({is_multiline}, regexp_extract_all({text}, {_LINE}, 0), array({text}))"


def split_records(content: str) -> str:
    """Split CSV text into records, skipping a leading byte-order mark and empty lines."""
    return f"regexp_extract_all({content}, {_RECORD}, 1)"


def split_fields(record: str) -> str:
    """Split a record into fields, unquoting but not trimming them."""
    quoted_pattern = literal(f"(?s)^{_QUOTED}(.*)")
    unquoted = f"""concat(replace(regexp_extract(f, {quoted_pattern}, 1), '""', '"'), regexp_extract(f, {quoted_pattern}, 2))"""
    fields = f"regexp_extract_all(concat({record}, ','), {literal(f'({_FIELD}),')}, 1)"
    return f"""if(contains({record}, '"'),
                  transform({fields}, f -> if(startswith(f, '"'), {unquoted}, f)),
                  split({record}, ','))"""


def join_fields(fields: str) -> str:
    """Format a string array as a CRLF-terminated record, quoting where needed. Nulls become empty fields."""
    quoted = rf"""if(f RLIKE '[",\r\n]', concat('"', replace(f, '"', '""'), '"'), f)"""
    return rf"""regexp_replace(array_join(transform({fields}, f -> {quoted}), ',', ''), '\\A\\z', '""') || '\r\n'"""
