"""Extract the fields of payload elements, preserving their original formatting.

Spark's JSON parser normalizes non-string values, turning `12.3400` into `12.34`. Exports must keep the original
text, so the few valid bodies that contain such values are parsed in Python.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa

_SEPARATOR = re.compile(r"[\s,:]*")


def element_maps(bodies: pa.Array) -> pa.Array:
    """Parse each body's `data` array into a list of string-to-string maps."""
    elements = [
        None if body is None else _parse_elements(body) for body in bodies.to_pylist()
    ]
    return pa.array(elements, pa.list_(pa.map_(pa.string(), pa.string())))


def _parse_elements(body: str) -> list[dict[str, str | None]]:
    return [
        {
            _replace_lone_surrogates(key): _decode_field(raw_value)
            for key, raw_value in _parse_members(element).items()
        }
        for element in _iter_raw_items(_parse_members(body.lstrip())["data"])
    ]


def _iter_raw_items(container: str) -> Iterator[str]:
    """Yield the raw text of each top-level item in a JSON array or object, including object keys."""
    decoder, end = json.JSONDecoder(), 1
    while container[start := _SEPARATOR.match(container, end).end()] not in "]}":
        end = decoder.raw_decode(container, start)[1]
        yield container[start:end]


def _parse_members(json_object: str) -> dict[str, str]:
    raw_items = _iter_raw_items(json_object)
    return {json.loads(key): next(raw_items) for key in raw_items}


def _decode_field(raw_value: str) -> str | None:
    if raw_value == "null":
        return None
    return (
        _replace_lone_surrogates(json.loads(raw_value))
        if raw_value.startswith('"')
        else raw_value
    )


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with `?`, as Spark does. JSON can escape them, but UTF-8 cannot encode them."""
    return text.encode("utf-8", "replace").decode("utf-8")
