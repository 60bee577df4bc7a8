"""Message templates for quality summaries. Users and scripts search for these phrases, so they must not change."""

from __future__ import annotations

# File-level findings, in reporting order.
FILE_MESSAGES = {
    "unreadable": "Failed to read {subject}: {detail}",
    "empty": "Empty dataset",
    "duplicate_headers": "Duplicate column names detected",
    "missing_values": "Missing values present in {n} column(s): {detail}",
    "duplicate_rows": "{n} duplicate row(s)",
    "clean": "no obvious anomalies detected.",
}

# Folder-level findings, in reporting order.
FOLDER_MESSAGES = {
    "no_csv": "No CSV datasets found.",
    "no_master": "fund_master dataset not found; expected file name like fund_master.csv.",
    "codes_unchecked": "nav_history found, but fund_master was not available for code validation.",
    "no_house_column": "Fund house column not detected in fund_master.",
    "no_code_column": "Could not detect an AMFI/scheme code column in fund_master.",
    "unique_codes": "Detected {n} unique AMFI/scheme codes in fund_master.",
    "no_history_code_column": "Could not detect a scheme code column in nav_history for validation.",
    "codes_missing": "{n} AMFI codes from fund_master are missing in nav_history.",
    "codes_covered": "All AMFI codes in fund_master exist in nav_history.",
}
