"""Clean the fund master. A *listed fund* is a code in the master, with the attributes of its last row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundloom.functions.text import as_code, as_written
from fundloom.operators.rows import deduplicate_keep_last
from fundloom.sources.roles import CODE_KEYWORDS, ROLES, SCHEME_NAME, Role, conform

FUND_ATTRIBUTES = ("scheme_name", "fund_house", "category", "subcategory", "risk_grade")

CODE_ROLE = Role("amfi_code", CODE_KEYWORDS, required=True)
MASTER_ROLES = (
    CODE_ROLE,
    *(role for role in ROLES["master"] if role.name != CODE_ROLE.name),
    SCHEME_NAME,
)


def parse_master(raw: DataFrame) -> DataFrame:
    """Parse every raw row, trimming the code and keeping attributes verbatim. Missing values become null."""
    return conform(raw, MASTER_ROLES).selectExpr(
        "line_no",
        f"{as_code('amfi_code')} AS amfi_code",
        *(f"{as_written(name)} AS {name}" for name in FUND_ATTRIBUTES),
    )


def deduplicate_funds(master: DataFrame) -> DataFrame:
    """Keep the last row per fund code. All attributes come from that row, even if they are null."""
    return deduplicate_keep_last(
        master.where("amfi_code IS NOT NULL"), ["amfi_code"], ["line_no"]
    ).drop("line_no")


def extract_fund_codes(raw: DataFrame) -> DataFrame:
    """Return `line_no` and `amfi_code` for every row of a raw dataset that has a code, including invalid rows."""
    codes = conform(raw, [CODE_ROLE]).selectExpr(
        "line_no", f"{as_code('amfi_code')} AS amfi_code"
    )
    return codes.where("amfi_code IS NOT NULL")
