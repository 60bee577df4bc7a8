"""Parse, archive and export feed payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.arrow import make_arrow_udf
from fundloom.functions.csv_text import join_fields
from fundloom.functions.sql import literal
from fundloom.functions.text import as_date, as_number, as_slug
from fundloom.operators.joins import broadcast_if_small
from fundloom.operators.rows import block_filter_pushdown, deduplicate_keep_last
from fundloom.plans.feed.payloads import FETCH_ORDER, parse_payloads
from fundloom.plans.feed.verbatim import element_maps
from fundloom.session import materialize, materialize_as_parquet
from fundloom.sources.named_files import encode_name_part_expr, write_named_files


def _json_container_regex(opening: str, item_pattern: str, closing: str) -> str:
    return rf"\{opening}{_WHITESPACE_PATTERN}(?:{item_pattern}{_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}(?!\{closing})|(?=\{closing})))*+\{closing}"


def _json_object_regex(value_pattern: str) -> str:
    return _json_container_regex(
        "{",
        rf"{_STRING_PATTERN}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:{value_pattern})",
        "}",
    )


# The fast path requires strict JSON: a flat `meta`, then a `data` array of objects with only string or null values.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SCALAR_PATTERN = (
    rf"{_STRING_PATTERN}|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null"
)
_META_PATTERN = rf'"meta"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:{_json_object_regex(_SCALAR_PATTERN)}|{_SCALAR_PATTERN})'
_DATA_PATTERN = rf'"data"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?=\[{_WHITESPACE_PATTERN}\{{){_json_container_regex("[", _json_object_regex(f"{_STRING_PATTERN}|null"), "]")}'
_EXTRA_MEMBERS_PATTERN = rf'(?:,{_WHITESPACE_PATTERN}"(?!data")\w*+"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:{_SCALAR_PATTERN}){_WHITESPACE_PATTERN})*+'
_BODY_PATTERN = rf"\A{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}{_META_PATTERN}{_WHITESPACE_PATTERN},{_WHITESPACE_PATTERN}{_DATA_PATTERN}{_WHITESPACE_PATTERN}{_EXTRA_MEMBERS_PATTERN}\}}{_WHITESPACE_PATTERN}\z"
_IS_FAST_PATH = f"((http_status < 400 AND body RLIKE {literal(_BODY_PATTERN)}) IS TRUE)"


def explode_payload_fields(payloads_df: DataFrame) -> DataFrame:
    """Return one row per valid fetch, element and key, with the value as a string. All keys are preserved.

    Only fetches that are duplicated or do not qualify for the fast path are shuffled.
    """
    duplicate_ids_df = broadcast_if_small(
        materialize_as_parquet(
            payloads_df.groupBy("fetch_id").count().where("count > 1")
        )
    )
    joined_df = payloads_df.join(duplicate_ids_df, "fetch_id", "left")
    is_unique_fast_path = f"count IS NULL AND {_IS_FAST_PATH}"
    remaining_df = materialize_as_parquet(
        joined_df.where(f"NOT ({is_unique_fast_path})").dropDuplicates(["fetch_id"])
    )
    return (
        _parse_fast_path(joined_df.where(is_unique_fast_path))
        .unionByName(with_elements(remaining_df))
        .selectExpr(
            "fetch_id", "scheme_code", "posexplode_outer(elements) AS (place, element)"
        )
        .selectExpr(
            "fetch_id",
            "scheme_code",
            "place + 1 AS element_no",
            "explode(element) AS (field, value)",
        )
    )


def with_elements(payloads_df: DataFrame) -> DataFrame:
    """Add each row's `status` and, if it is ok, its `elements` as maps. Fast-path bodies skip the Python UDF."""
    element_maps_udf = make_arrow_udf(element_maps, "array<map<string, string>>")
    slow_path_df = parse_payloads(payloads_df.where(f"NOT {_IS_FAST_PATH}"))
    slow_path_df = slow_path_df.withColumn(
        "elements",
        element_maps_udf(F.expr("if(status = 'ok', make_valid_utf8(body), NULL)")),
    )
    return _parse_fast_path(payloads_df.where(_IS_FAST_PATH)).unionByName(slow_path_df)


def ingest_feed(
    schemes_df: DataFrame, payloads_df: DataFrame, output: str
) -> DataFrame:
    """Validate, archive and export each listed scheme's latest fetch, and return a status report for all schemes.

    A well-formed body, with or without rows, is archived unchanged to `output/nav_CODE.json`. The rows of a
    valid payload are exported to `output/nav_CODE_SLUG.csv`, with a header derived from their keys. Only these
    files are overwritten, so a scheme that fails keeps the files from its last successful run.

    `last_date` and `last_nav` come from the last element of the `data` array, which may not be the most recent.
    """
    latest_df = deduplicate_keep_last(payloads_df, ["scheme_code"], FETCH_ORDER).join(
        schemes_df, "scheme_code", "left_semi"
    )
    fetches_df = materialize(_prepare_exports(latest_df))
    scheme_slugs_df = schemes_df.selectExpr(
        "scheme_name", "scheme_code", f"{as_slug('scheme_name')} AS slug"
    )

    stem_expr = f"'nav_' || {encode_name_part_expr('scheme_code')}"
    archive_df = fetches_df.selectExpr(
        f"{stem_expr} AS stem", "'json' AS extension", "json_text AS text"
    )
    export_df = (
        scheme_slugs_df.select("scheme_code", "slug")
        .distinct()
        .join(fetches_df, "scheme_code")
        .selectExpr(
            f"{stem_expr} || '_' || slug AS stem",
            "'csv' AS extension",
            "csv_text AS text",
        )
    )
    write_named_files(archive_df.union(export_df).where("text IS NOT NULL"), output)

    summary_cols = ("n_rows", "csv_columns", "last_date", "last_nav")
    report_df = scheme_slugs_df.join(fetches_df, "scheme_code", "left")
    return report_df.selectExpr(
        *scheme_slugs_df.columns,
        "fetch_id",
        "coalesce(status, 'missing') AS status",
        *summary_cols,
    )


def _parse_fast_path(payloads_df: DataFrame) -> DataFrame:
    """Parse bodies with `from_json`. Spark retains duplicate map keys, so deduplicate them, keeping the last."""
    has_later_duplicate = (
        "array_contains(slice(map_keys(e), place + 2, size(e)), entry.key)"
    )
    last_entries_expr = f"map_from_entries(filter(map_entries(e), (entry, place) -> NOT {has_later_duplicate}))"
    deduplicated_map_expr = (
        f"if(size(array_distinct(map_keys(e))) = size(e), e, {last_entries_expr})"
    )
    elements_expr = f"transform(from_json(body, 'data ARRAY<MAP<STRING, STRING>>').data, e -> {deduplicated_map_expr})"
    return payloads_df.selectExpr("*", "'ok' AS status", f"{elements_expr} AS elements")


def _prepare_exports(payloads_df: DataFrame) -> DataFrame:
    """Return each payload's report columns and its JSON and CSV file contents, null where no file is to be written."""
    keys_expr = "sort_array(array_distinct(flatten(transform(elements, element -> map_keys(element))))) AS keys"
    parsed_df = block_filter_pushdown(
        block_filter_pushdown(with_elements(payloads_df), "elements").selectExpr(
            "*", keys_expr
        ),
        "keys",
    )
    csv_records_expr = "array_prepend(transform(elements, element -> transform(keys, key -> element[key])), keys)"
    return parsed_df.selectExpr(
        "scheme_code",
        "fetch_id",
        "status",
        "bigint(array_size(elements)) AS n_rows",
        "array_join(keys, ',') AS csv_columns",
        f"{as_date('element_at(elements, -1).date')} AS last_date",
        f"{as_number('element_at(elements, -1).nav')} AS last_nav",
        "if(status IN ('ok', 'no_rows'), body, NULL) AS json_text",
        f"array_join(transform({csv_records_expr}, fields -> {join_fields('fields')}), '') AS csv_text",
    )
