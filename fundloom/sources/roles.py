"""Map source-specific file names to dataset kinds, and headers to canonical columns (roles)."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fundloom.functions.sql import literal

LINE_NO = "line_no"


class MissingColumnError(ValueError):
    """Raised when a dataset is missing a required column."""


@dataclass(frozen=True)
class Role:
    """A canonical column and the header keywords that identify it, in priority order."""

    name: str
    keywords: tuple[str, ...]
    required: bool = False


# Accepted lowercase file stems for each dataset kind; the first is the canonical name.
STEMS_BY_KIND = {
    "master": ("fund_master", "fund master", "fundmaster"),
    "history": ("nav_history", "nav history", "navhistory"),
    "transactions": ("investor_transactions",),
    "performance": ("scheme_performance",),
}
KIND_BY_STEM = {stem: kind for kind, stems in STEMS_BY_KIND.items() for stem in stems}

# Header keywords for each role, by dataset kind.
CODE_KEYWORDS = ("amfi", "scheme code", "scheme_code", "code")
ROLES = {
    "master": (
        Role("amfi_code", CODE_KEYWORDS),
        Role("fund_house", ("fund house", "asset management company", "amc")),
        Role("category", ("category",)),
        Role("subcategory", ("sub category", "subcategory", "sub-category")),
        Role("risk_grade", ("risk grade", "risk")),
    ),
    "history": (
        Role("amfi_code", CODE_KEYWORDS, required=True),
        Role("date", ("date",), required=True),
        Role("nav", ("nav", "net asset value"), required=True),
    ),
    "transactions": (
        Role("transaction_date", ("date",), required=True),
        Role("amount", ("amount", "folio value"), required=True),
        Role(
            "transaction_type",
            ("transaction_type", "transaction type", "type"),
            required=True,
        ),
        Role("kyc_status", ("kyc",)),
        Role("state", ("state", "region")),
        Role("amfi_code", ("amfi", "fund code", "scheme code", "scheme_code", "code")),
        Role("investor_id", ("investor", "client_id")),
    ),
    "performance": (
        Role(
            "expense_ratio",
            ("expense_ratio", "expense ratio", "expense"),
            required=True,
        ),
    ),
}
SCHEME_NAME = Role(
    "scheme_name", ("scheme name", "scheme_name", "fund name", "fund_name", "name")
)


def role_position_expr(headers_expr: str, role: Role) -> str:
    """Build a SQL expression for the 1-based index of the role's column in a header array, or null if absent.

    Keywords are tried in priority order, and the leftmost lowercased header containing one is selected. Roles are
    matched independently, so two may map to the same column. Intended for tables where each row has its own headers.
    """
    position_exprs = (
        f"nullif(array_position(transform({headers_expr}, h -> contains(lower(h), {literal(keyword)})), true), 0)"
        for keyword in role.keywords
    )
    return f"int(coalesce({', '.join(position_exprs)}))"


def bind_roles(headers: Sequence[str], roles: Sequence[Role]) -> dict[str, str]:
    """Map role names to a dataset's headers, assigning at most one role per column.

    Exact matches on a role name or keyword take precedence over substring matches on a keyword.
    Matching is case-insensitive and treats `_`, `-` and space as equivalent.
    """
    headers_by_role: dict[str, str] = {}
    unmatched = {header: _normalize_header(header) for header in headers}
    for exact in (True, False):
        for role in (role for role in roles if role.name not in headers_by_role):
            keywords = map(
                _normalize_header,
                (role.name, *role.keywords) if exact else role.keywords,
            )
            matches = [
                h
                for kw in keywords
                for h, norm in unmatched.items()
                if (kw == norm if exact else kw in norm)
            ]
            if matches:
                headers_by_role[role.name] = matches[0]
                del unmatched[matches[0]]
    if missing_roles := [
        role.name
        for role in roles
        if role.required and role.name not in headers_by_role
    ]:
        raise MissingColumnError(
            f"No column for {', '.join(missing_roles)} among: {', '.join(headers)}."
        )
    return headers_by_role


def assign_roles(raw: DataFrame, headers_by_role: Mapping[str, str]) -> DataFrame:
    """Rename the given columns to their roles, suffixing conflicting columns with `_unused` so the mapping applies."""
    if missing_headers := set(headers_by_role.values()) - set(raw.columns):
        raise MissingColumnError(
            f"No column is headed {', '.join(sorted(missing_headers))}."
        )
    normalized_roles = set(map(_normalize_header, headers_by_role))
    renames = {
        name: f"{name}_unused"
        for name in raw.columns
        if _normalize_header(name) in normalized_roles
    }
    renames |= {header: role for role, header in headers_by_role.items()}
    return (
        raw.toDF(*(renames.get(name, name) for name in raw.columns)) if renames else raw
    )


def conform(
    raw: DataFrame, roles: Sequence[Role], reserved: Collection[str] = ()
) -> DataFrame:
    """Rename columns to their roles and add missing roles as nulls, keeping unmatched and `reserved` columns."""
    mapping = bind_roles(
        [name for name in raw.columns if name != LINE_NO and name not in reserved],
        roles,
    )
    renames = {header: role for role, header in mapping.items()}
    new_names = [
        renames.get(name, f"{name}_unused" if name.lower() in mapping else name)
        for name in raw.columns
    ]
    renamed_df = raw if new_names == raw.columns else raw.toDF(*new_names)
    null_exprs = [
        f"string(NULL) AS {role.name}" for role in roles if role.name not in mapping
    ]
    return renamed_df.selectExpr("*", *null_exprs) if null_exprs else renamed_df


def _normalize_header(header: str) -> str:
    return re.sub(r"[\s_-]+", " ", header.lower()).strip()
