"""Parse and inventory delivered CSV files, each of which has its own header.

Each file is parsed within a single DataFrame row, so one job can read any number of files and a malformed file
does not affect the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundloom.functions.csv_text import has_unclosed_quote, split_fields, split_records
from fundloom.functions.sql import exprs, literal, map_lookup
from fundloom.functions.text import as_written, inferred_type
from fundloom.operators.rows import block_filter_pushdown
from fundloom.operators.running import add_group_row_numbers
from fundloom.sources.roles import KIND_BY_STEM, ROLES, role_position_expr

IS_CSV = "endswith(file_name, '.csv')"

# Parse error codes and the messages shown for them in reports.
PARSE_ERROR_MESSAGES = {
    "unclosed_quote": "a quote is never closed",
    "no_record": "no header record",
    "long_record": "a record is longer than the header",
}


def filter_csv_files(files_df: DataFrame) -> DataFrame:
    """Keep the `*.csv` files, adding the file stem as `dataset` and the dataset `kind` that it maps to."""
    csv_files_df = files_df.where(IS_CSV).selectExpr(
        "*", "left(file_name, length(file_name) - 4) AS dataset"
    )
    return csv_files_df.selectExpr(
        "*", f"coalesce({map_lookup(KIND_BY_STEM, 'lower(dataset)')}, 'other') AS kind"
    )


def parse_files(csv_files_df: DataFrame) -> DataFrame:
    """Parse `content` into `header` and `records`. For unreadable files both are null and `fault` holds the error."""
    split_df = csv_files_df.selectExpr(
        "* EXCEPT (content)",
        f"{has_unclosed_quote('content')} AS unclosed",
        f"transform({split_records('content')}, line -> {split_fields('line')}) AS lines",
    )
    parse_error_expr = f"""CASE WHEN unclosed THEN '{PARSE_ERROR_MESSAGES["unclosed_quote"]}'
                     WHEN size(lines) = 0 THEN '{PARSE_ERROR_MESSAGES["no_record"]}'
                     WHEN exists(lines, line -> size(line) > size(lines[0])) THEN '{PARSE_ERROR_MESSAGES["long_record"]}' END"""
    return (
        block_filter_pushdown(split_df, "unclosed", "lines")
        .selectExpr("* EXCEPT (unclosed)", f"{parse_error_expr} AS fault")
        .selectExpr(
            "* EXCEPT (lines)",
            "if(fault IS NULL, get(lines, 0), NULL) AS header",
            "if(fault IS NULL, slice(lines, 2, size(lines)), NULL) AS records",
        )
    )


def field(position: str, record: str = "fields") -> str:
    """Return SQL for a record's field at a 1-based `position`; null if the position is null or out of range."""
    return f"get({record}, {position} - 1)"


def header_position_expr(name: str) -> str:
    """Return SQL for the 1-based position of the first column named exactly `name`; null if there is none."""
    return f"int(nullif(array_position(header, {literal(name)}), 0))"


def build_file_inventory(files_df: DataFrame) -> DataFrame:
    """Return each CSV file's sequence number within its delivery, dataset kind, readability and shape."""
    shapes_df = parse_files(filter_csv_files(files_df)).selectExpr(
        "file_id",
        "dataset",
        "kind",
        "fault IS NULL AS readable",
        "bigint(array_size(records)) AS n_rows",
        "array_size(header) AS n_columns",
    )
    file_names_df = files_df.where(IS_CSV).select("file_id", "delivery_id", "file_name")
    numbered_df = add_group_row_numbers(
        file_names_df, ["delivery_id"], ["file_name", "file_id"], "place"
    )
    return numbered_df.selectExpr(
        "file_id", "delivery_id", "int(place) AS file_no"
    ).join(shapes_df, "file_id")


def resolve_role_bindings(files_df: DataFrame) -> DataFrame:
    """Map each role to its column in every readable file of a known kind; `shared` flags multi-role columns."""
    when_clauses = []
    for kind, roles in ROLES.items():
        binding_exprs = (
            f"struct('{role.name}' AS role, {role.required} AS required, {role_position_expr('header', role)} AS column_no)"
            for role in roles
        )
        when_clauses.append(f"WHEN '{kind}' THEN array({', '.join(binding_exprs)})")
    readable_df = parse_files(
        filter_csv_files(files_df).where("kind != 'other'")
    ).where("fault IS NULL")
    with_roles_df = readable_df.selectExpr(
        "file_id", "kind", "header", f"CASE kind {' '.join(when_clauses)} END AS roles"
    )
    return (
        block_filter_pushdown(with_roles_df, "roles")
        .selectExpr("*", "inline(roles)")
        .selectExpr(
            "file_id",
            "kind",
            "role",
            "required",
            "column_no",
            f"{field('column_no', 'header')} AS header",
            "size(filter(roles, other -> other.column_no = column_no)) > 1 AS shared",
        )
    )


def infer_file_column_types(files_df: DataFrame) -> DataFrame:
    """Infer each column's type and count its missing values, per readable file. Header-only files get type `text`."""
    readable_df = parse_files(filter_csv_files(files_df)).where("fault IS NULL")
    cells_df = (
        readable_df.selectExpr("file_id", "header", "explode_outer(records) AS fields")
        .selectExpr("file_id", "fields", "posexplode(header) AS (place, header)")
        .selectExpr(
            "file_id",
            "place + 1 AS column_no",
            "header",
            "fields IS NOT NULL AS is_record",
            "get(fields, place) AS text",
        )
        .selectExpr("*", f"{as_written('text')} AS value")
    )
    type_expr = f"if(bool_and(is_record), {inferred_type('value')}, 'text')"
    return cells_df.groupBy("file_id", "column_no", "header").agg(
        *exprs(
            f"{type_expr} AS inferred_type",
            "count_if(is_record AND value IS NULL) AS n_missing",
        )
    )
