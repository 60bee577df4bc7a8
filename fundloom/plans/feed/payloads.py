"""Parse and validate raw feed payloads of the form `{"meta": {...}, "data": [{"date": ..., "nav": ...}, ...]}`.

A *fetch* is identified by `fetch_id`; fetches are ordered by `fetched_at`, then `fetch_id`. Its status is the
first of these errors that applies, or `ok` if none does:

- `http_error`: there was no response, or the HTTP status is 400 or higher.
- `bad_json`: the body is not strict JSON.
- `bad_structure`: the body is not an object with the keys `meta` and `data`.
- `no_rows`: `data` is not a non-empty list of objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundloom.functions.sql import exprs
from fundloom.functions.text import as_code, as_date, as_number
from fundloom.operators.rows import block_filter_pushdown, deduplicate_keep_last
from fundloom.operators.series import window_by_date
from fundloom.plans.cleaning.prices import FUND_KEY, FUND_DATE_KEY, IS_VALID_QUOTE

STATUSES = ("ok", "http_error", "bad_json", "bad_structure", "no_rows")
FETCH_ORDER = ["fetched_at", "fetch_id"]

_ELEMENTS_SCHEMA = "ARRAY<STRUCT<date: STRING, nav: STRING>>"


def _strict_from_json_expr(json_expr: str, schema: str) -> str:
    options = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'misfit'"
    return f"from_json({json_expr}, '{schema}', map({options}))"


def _last_member_expr(key: str) -> str:
    """Build a SQL expression for the value of a top-level key in `body`, as a string.

    For duplicate keys this returns the last value, whereas parsing with a struct schema may keep an earlier one.
    """
    entries = f"map_entries({_strict_from_json_expr('body', 'MAP<STRING, STRING>')})"
    return (
        f"try_element_at(filter({entries}, member -> member.key = '{key}'), -1).value"
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add a `status` column and, for `ok` rows, an `elements` array of `date` and `nav` strings.

    Spark's JSON parser ignores anything after the first value. To detect trailing content, the body's hash is
    appended as a sentinel (`seal`), which the parser reaches only if the body is exactly one value. Bodies that
    match the schema are parsed once; only the rest are parsed again to classify the error.
    """
    body_with_sentinel = (
        """concat('{"values":[', body, ',{"seal":', xxhash64(body), '}]}')"""
    )
    schema = f"values ARRAY<STRUCT<meta: STRING, data: {_ELEMENTS_SCHEMA}, seal: BIGINT>>, misfit STRING"
    parsed = payloads.selectExpr(
        "*", f"{_strict_from_json_expr(body_with_sentinel, schema)} AS typed"
    ).selectExpr(
        *payloads.columns,
        "get(typed.values, 0).data AS elements",
        """typed.misfit IS NULL AND get(typed.values, 1).seal <=> xxhash64(body)
           AND get(typed.values, 0).meta IS NOT NULL AND get(typed.values, 0).data IS NOT NULL AS regular""",
    )
    untyped_values = _strict_from_json_expr(
        "concat('[', body, ',', xxhash64(body), ']')", "ARRAY<STRING>"
    )
    last_elements = _strict_from_json_expr(
        f"concat('[', {_last_member_expr('data')}, ']')", f"ARRAY<{_ELEMENTS_SCHEMA}>"
    )
    status = f"""CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
        WHEN NOT regular AND NOT get({untyped_values}, 1) <=> string(xxhash64(body)) THEN 'bad_json'
        WHEN NOT regular AND NOT size(array_except(array('meta', 'data'), json_object_keys(body))) <=> 0
            THEN 'bad_structure'
        WHEN elements IS NULL OR size(elements) = 0 OR exists(elements, element -> element IS NULL) THEN 'no_rows'
        WHEN NOT regular AND NOT get({last_elements}, 0) <=> elements THEN 'no_rows'
        ELSE 'ok' END"""
    classified = block_filter_pushdown(
        parsed.selectExpr(*payloads.columns, f"{status} AS status", "elements"),
        "status",
    )
    return classified.selectExpr(
        *payloads.columns, "status", "if(status = 'ok', elements, NULL) AS elements"
    )


def summarize_fetches(parsed: DataFrame) -> DataFrame:
    """Return one row per fetch with its status and, if `ok`, its element count and valid price count."""
    is_valid_price = (
        f"{as_date('element.date')} IS NOT NULL AND {as_number('element.nav')} > 0"
    )
    return parsed.selectExpr(
        "fetch_id",
        "scheme_code",
        "status",
        "bigint(array_size(elements)) AS n_rows",
        f"bigint(array_size(filter(elements, element -> {is_valid_price}))) AS n_usable",
    ).distinct()


def feed_observations(parsed: DataFrame) -> DataFrame:
    """Deduplicate valid prices by fund and date, keeping the latest fetch and, within it, the last element."""
    elements = parsed.selectExpr(
        *FETCH_ORDER,
        f"{as_code('scheme_code')} AS amfi_code",
        "posexplode(elements) AS (place, element)",
    )
    typed = elements.selectExpr(
        "* EXCEPT (element)",
        f"{as_date('element.date')} AS date",
        f"{as_number('element.nav')} AS nav",
    )
    quotes = block_filter_pushdown(typed, *FUND_DATE_KEY, "nav").where(IS_VALID_QUOTE)
    return deduplicate_keep_last(quotes, FUND_DATE_KEY, [*FETCH_ORDER, "place"]).drop(
        "place"
    )


def extract_fund_metadata(payloads: DataFrame, funds: DataFrame) -> DataFrame:
    """Extract the name, fund house and category of each fund in `funds`.

    Values come from the `meta` object of the latest well-formed fetch that has a name. Non-string JSON values
    become null.
    """
    meta_keys = {
        "fund_name": "scheme_name",
        "fund_house": "fund_house",
        "category": "scheme_category",
    }
    matched = payloads.selectExpr("*", f"{as_code('scheme_code')} AS amfi_code").join(
        funds, "amfi_code", "left_semi"
    )
    well_formed = parse_payloads(matched).where(
        f"status IN ('ok', 'no_rows') AND startswith({_last_member_expr('meta')}, '{{')"
    )
    meta = _strict_from_json_expr(
        "body",
        f"meta STRUCT<{', '.join(f'{key}: VARIANT' for key in meta_keys.values())}>",
    )
    metadata = well_formed.selectExpr("*", f"{meta}.meta AS m").selectExpr(
        "amfi_code",
        *FETCH_ORDER,
        *(
            f"if(schema_of_variant(m.{key}) = 'STRING', string(m.{key}), NULL) AS {name}"
            for name, key in meta_keys.items()
        ),
    )
    with_name = block_filter_pushdown(metadata, *meta_keys).where(
        "fund_name IS NOT NULL"
    )
    return deduplicate_keep_last(with_name, FUND_KEY, FETCH_ORDER).drop("fetched_at")


def compute_latest_nav_changes(observations: DataFrame) -> DataFrame:
    """Return each fund's latest NAV by date, its previous NAV, and the relative change between them."""
    return (
        observations.selectExpr(
            "amfi_code",
            "date AS nav_date",
            "nav",
            f"lag(date) {window_by_date(FUND_KEY)} AS previous_date",
            f"lag(nav) {window_by_date(FUND_KEY)} AS previous_nav",
            f"lead(date) {window_by_date(FUND_KEY)} AS next_date",
        )
        .where("next_date IS NULL")
        .selectExpr("* EXCEPT (next_date)", "nav / previous_nav - 1 AS nav_change")
    )


def compare_with_history(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Count matching, mismatched, feed-only and history-only dates per fund, within its date range in the feed."""
    joined = feed.selectExpr(*FUND_DATE_KEY, "nav AS feed_nav").join(
        history.selectExpr(*FUND_DATE_KEY, "nav AS history_nav"), FUND_DATE_KEY, "full"
    )
    feed_date = "if(feed_nav IS NULL, NULL, date)"
    fund_window = "OVER (PARTITION BY amfi_code)"
    with_range = joined.selectExpr(
        "*",
        f"min({feed_date}) {fund_window} AS first_date",
        f"max({feed_date}) {fund_window} AS last_date",
    )
    return (
        with_range.where("date BETWEEN first_date AND last_date")
        .groupBy("amfi_code")
        .agg(
            *exprs(
                "count_if(feed_nav = history_nav) AS n_equal",
                "count_if(feed_nav != history_nav) AS n_different",
                "count_if(history_nav IS NULL) AS n_feed_only",
                "count_if(feed_nav IS NULL) AS n_history_only",
                "max(abs(feed_nav - history_nav)) AS max_difference",
            )
        )
    )
