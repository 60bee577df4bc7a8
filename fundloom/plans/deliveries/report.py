"""Data quality report for each delivery: file-level findings and a referential integrity check of its fund codes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundloom.functions.sql import exprs, map_lookup
from fundloom.functions.text import as_code, as_written
from fundloom.operators.joins import join_skewed
from fundloom.plans.deliveries.files import IS_CSV, filter_csv_files, field, parse_files
from fundloom.plans.quality.messages import FILE_MESSAGES, FOLDER_MESSAGES
from fundloom.session import materialize
from fundloom.sources.roles import ROLES, role_position_expr
from fundloom.sources.storage import join_path


def build_delivery_report(files_df: DataFrame, processed: str) -> DataFrame:
    """Return one row per delivery, subject (a file name, or '' for the folder) and finding.

    Also overwrites `processed/delivery_summaries`. The part files of each `delivery_id=ID` partition, read in name
    order, form that delivery's summary: one line per file, sorted by name, followed by the folder-level notes.
    """
    profiles_df = materialize(profile_files(files_df))
    findings_df = materialize(
        profiles_df.selectExpr(
            "delivery_id", "file_name AS subject", "dataset", "fault", "findings"
        ).unionByName(
            compute_folder_findings(files_df, profiles_df).selectExpr(
                "*", "'' AS subject"
            ),
            allowMissingColumns=True,
        )
    )
    summary_df = (
        _build_summary_lines(findings_df)
        .orderBy("delivery_id", "is_note", "subject")
        .select("delivery_id", "text")
    )
    writer = summary_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("delivery_id").text(join_path(processed, "delivery_summaries"))
    return findings_df.selectExpr("delivery_id", "subject", "inline(findings)")


def profile_files(files_df: DataFrame) -> DataFrame:
    """Return each CSV file's `findings` and, for master and history files, its distinct `codes`."""
    roles_by_name = {role.name: role for role in ROLES["master"]}
    padded_records_expr = f"transform(records, fields -> transform(header, (name, place) -> {as_written('get(fields, place)')}))"
    parsed_df = parse_files(filter_csv_files(files_df)).selectExpr(
        "* EXCEPT (records)",
        f"{padded_records_expr} AS records",
        f"if(kind IN ('master', 'history'), {role_position_expr('header', roles_by_name['amfi_code'])}, NULL) AS code_place",
    )
    metrics_df = parsed_df.selectExpr(
        "*",
        "filter(header, (name, place) -> exists(records, fields -> fields[place] IS NULL)) AS incomplete",
        "size(records) - size(array_distinct(transform(records, fields -> to_json(fields)))) AS n_copies",
    )
    issues_expr = _findings_expr(
        ("unreadable", "fault IS NOT NULL"),
        ("empty", "array_size(records) = 0"),
        ("duplicate_headers", "size(array_distinct(header)) < size(header)"),
        (
            "missing_values",
            "size(incomplete) > 0",
            "size(incomplete)",
            "array_join(incomplete, ', ')",
        ),
        ("duplicate_rows", "n_copies > 0", "n_copies"),
    )
    codes_expr = f"array_compact(array_distinct(transform(records, fields -> {as_code(field('code_place'))})))"
    return metrics_df.selectExpr(
        "delivery_id",
        "file_id",
        "file_name",
        "dataset",
        "kind",
        "fault",
        f"coalesce(nullif({issues_expr}, array()), {_findings_expr(('clean', 'true'))}) AS findings",
        f"kind = 'master' AND {role_position_expr('header', roles_by_name['fund_house'])} IS NOT NULL AS has_house",
        f"if(code_place IS NULL, NULL, {codes_expr}) AS codes",
    )


def compute_folder_findings(files_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Return each folder's `findings`, based on its last readable master and history files in name order."""
    last_file_exprs = (
        f"""max(if(kind = '{kind}' AND fault IS NULL,
                   struct(file_name, file_id, has_house, codes IS NOT NULL AS has_codes), NULL)) AS {kind}"""
        for kind in ("master", "history")
    )
    folders_df = (
        profiles_df.unionByName(
            files_df.where(f"NOT {IS_CSV}").select("delivery_id"),
            allowMissingColumns=True,
        )
        .groupBy("delivery_id")
        .agg(*exprs("count(file_id) AS n_csv", *last_file_exprs))
    )
    codes_df = profiles_df.selectExpr(
        "delivery_id", "file_id", "explode(codes) AS amfi_code"
    )
    code_counts_df = (
        join_skewed(codes_df, folders_df, ["delivery_id"])
        .groupBy("delivery_id", "amfi_code")
        .agg(
            *exprs(
                "bool_or(file_id <=> master.file_id) AS listed",
                "bool_or(file_id <=> history.file_id) AS priced",
            )
        )
        .groupBy("delivery_id")
        .agg(
            *exprs(
                "count_if(listed) AS n_codes",
                "count_if(listed AND NOT priced) AS n_missing",
            )
        )
    )
    folder_findings_expr = _findings_expr(
        ("no_csv", "n_csv = 0"),
        ("no_master", "n_csv > 0 AND master IS NULL"),
        ("codes_unchecked", "master IS NULL AND history IS NOT NULL"),
        ("no_house_column", "NOT master.has_house"),
        ("no_code_column", "NOT master.has_codes"),
        ("unique_codes", "master.has_codes", "coalesce(n_codes, 0)"),
        ("no_history_code_column", "master.has_codes AND NOT history.has_codes"),
        (
            "codes_missing",
            "master.has_codes AND history.has_codes",
            "coalesce(n_missing, 0)",
        ),
    )
    return folders_df.join(code_counts_df, "delivery_id", "left").selectExpr(
        "delivery_id", f"{folder_findings_expr} AS findings"
    )


def _findings_expr(*checks: tuple[str, ...]) -> str:
    """Return SQL for an array with one finding per check whose condition is true.

    Each check is a tuple of a name, a condition, and optionally a count and a detail.
    """

    def check_expr(
        name: str, condition: str, count: str = "NULL", detail: str = "NULL"
    ) -> str:
        return f"if({condition}, struct('{name}' AS finding, bigint({count}) AS n, string({detail}) AS detail), NULL)"

    return f"array_compact(array({', '.join(check_expr(*check) for check in checks)}))"


def _build_summary_lines(findings_df: DataFrame) -> DataFrame:
    templates = {
        finding: message.format(subject="%1$s", n="%2$s", detail="%3$s")
        for finding, message in {**FILE_MESSAGES, **FOLDER_MESSAGES}.items()
    }
    template_expr = map_lookup(
        templates,
        "if(f.finding = 'codes_missing' AND f.n = 0, 'codes_covered', f.finding)",
    )
    messages_expr = f"transform(findings, f -> format_string({template_expr}, subject, f.n, coalesce(f.detail, fault)))"
    line_expr = r"""CASE WHEN subject = '' THEN array_join(texts, '\n')
                    WHEN fault IS NOT NULL THEN texts[0]
                    ELSE concat(dataset, ': ', array_join(texts, ', ')) END"""
    return findings_df.selectExpr("*", f"{messages_expr} AS texts").selectExpr(
        "*", "subject = '' AS is_note", f"{line_expr} AS text"
    )
