"""Data quality summary for a raw folder of large datasets. Spark aggregates each to a single row of metrics."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from fundloom.plans.cleaning.master import extract_fund_codes
from fundloom.plans.quality.codes import compute_code_coverage
from fundloom.plans.quality.messages import FILE_MESSAGES, FOLDER_MESSAGES
from fundloom.plans.quality.profiles import (
    get_data_columns,
    compute_dataset_shape,
    get_original_headers,
)
from fundloom.session import run_concurrently
from fundloom.sources import storage
from fundloom.sources.csv_files import get_malformed_csv_reason
from fundloom.sources.raw_folder import RawFolder
from fundloom.sources.roles import KIND_BY_STEM, ROLES, bind_roles

SUMMARY_FILE = "data_quality_summary.txt"


@dataclass(frozen=True)
class _DatasetCheckResult:
    """A dataset's summary line, and its DataFrame if the dataset was readable."""

    name: str
    line: str
    rows: DataFrame | None = None


def write_summary(folder: RawFolder, processed: str) -> list[str]:
    """Overwrite `processed/data_quality_summary.txt` and return its lines.

    There is a line per dataset, in name order, followed by notes on the master's codes. A malformed dataset
    is reported and stops no other.
    """
    results = run_concurrently(
        folder.spark,
        *(partial(_check_dataset, folder, name) for name in folder.names()),
    )
    readable_dfs = {
        KIND_BY_STEM.get(result.name.lower()): result.rows
        for result in results
        if result.rows is not None
    }
    notes = (
        _build_code_notes(readable_dfs.get("master"), readable_dfs.get("history"))
        if results
        else [FOLDER_MESSAGES["no_csv"]]
    )
    lines = [*(result.line for result in results), *notes]
    storage.write_text(
        folder.spark, storage.join_path(processed, SUMMARY_FILE), "\n".join(lines)
    )
    return lines


def _check_dataset(folder: RawFolder, name: str) -> _DatasetCheckResult:
    try:
        raw_df = folder.dataset(name)
        shape = compute_dataset_shape(raw_df).first()
    except Exception as error:
        return _DatasetCheckResult(
            name,
            FILE_MESSAGES["unreadable"].format(
                subject=f"{name}.csv", detail=get_malformed_csv_reason(error)
            ),
        )

    headers = get_original_headers(raw_df)
    incomplete_columns = [
        header for header, has_missing in zip(headers, shape.has_missing) if has_missing
    ]
    issues = {
        "empty": shape.n_rows == 0,
        "duplicate_headers": len(set(headers)) < len(headers),
        "missing_values": len(incomplete_columns),
        "duplicate_rows": shape.n_duplicates,
    }
    messages = [
        FILE_MESSAGES[issue].format(n=n, detail=", ".join(incomplete_columns))
        for issue, n in issues.items()
        if n
    ]
    return _DatasetCheckResult(
        name, f"{name}: {', '.join(messages) or FILE_MESSAGES['clean']}", raw_df
    )


def _build_code_notes(master: DataFrame | None, history: DataFrame | None) -> list[str]:
    if master is None:
        return [
            FOLDER_MESSAGES["no_master"],
            *([] if history is None else [FOLDER_MESSAGES["codes_unchecked"]]),
        ]
    notes = (
        [] if _has_role(master, "fund_house") else [FOLDER_MESSAGES["no_house_column"]]
    )
    if not _has_role(master, "amfi_code"):
        return [*notes, FOLDER_MESSAGES["no_code_column"]]
    if history is None or not _has_role(history, "amfi_code"):
        n_codes = extract_fund_codes(master).select("amfi_code").distinct().count()
        coverage_notes = (
            [] if history is None else [FOLDER_MESSAGES["no_history_code_column"]]
        )
    else:
        coverage_df = compute_code_coverage(extract_fund_codes(master), history)
        n_codes, n_missing = coverage_df.selectExpr(
            "count(*)", "count_if(NOT covered)"
        ).first()
        coverage_notes = [
            FOLDER_MESSAGES["codes_missing" if n_missing else "codes_covered"].format(
                n=n_missing
            )
        ]
    return [*notes, FOLDER_MESSAGES["unique_codes"].format(n=n_codes), *coverage_notes]


def _has_role(raw_df: DataFrame, role: str) -> bool:
    return role in bind_roles(get_data_columns(raw_df), ROLES["master"])
