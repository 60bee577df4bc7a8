"""Column types and constraints for the six star-schema tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# The return horizons that funds report, with their length in months.
RETURN_HORIZONS = {
    "return_1m": 1,
    "return_3m": 3,
    "return_6m": 6,
    "return_1y": 12,
    "return_3y": 36,
    "return_5y": 60,
}


@dataclass(frozen=True)
class TableSpec:
    """A table schema and its constraints.

    The first column is the primary key. `foreign_keys` maps each column to the dimension table it references,
    where the column has the same name.
    """

    columns: str
    unique: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)

    @property
    def primary_key(self) -> str:
        """The name of the first column."""
        return self.columns.split()[0]


_DIMENSION_KEYS = {"amfi_code": "dim_fund", "date_id": "dim_date"}

TABLES = {
    "dim_fund": TableSpec(
        "fund_id bigint, amfi_code string, fund_name string, fund_house string, category string, "
        "subcategory string, risk_grade string, expense_ratio double, aum double",
        unique=("amfi_code",),
        not_null=("amfi_code",),
    ),
    "dim_date": TableSpec(
        "date_id int, date date, year int, quarter string, month int, month_name string, day int, "
        "weekday int, weekday_name string, week_of_year int",
        unique=("date",),
        not_null=("date",),
    ),
    "fact_nav": TableSpec(
        "nav_id bigint, amfi_code string, date_id int, nav double, source string",
        not_null=("amfi_code", "date_id"),
        foreign_keys=_DIMENSION_KEYS,
    ),
    "fact_transactions": TableSpec(
        "transaction_id bigint, amfi_code string, date_id int, transaction_type string, amount double, "
        "units double, price double, state string, kyc_status string, investor_id string",
        foreign_keys=_DIMENSION_KEYS,
    ),
    "fact_performance": TableSpec(
        "performance_id bigint, amfi_code string, date_id int, "
        + "".join(f"{horizon} double, " for horizon in RETURN_HORIZONS)
        + "expense_ratio double, aum double, anomaly_flag int",
        foreign_keys=_DIMENSION_KEYS,
    ),
    "fact_aum": TableSpec(
        "aum_id bigint, amfi_code string, date_id int, aum_value double",
        foreign_keys=_DIMENSION_KEYS,
    ),
}

FACT_TABLES = tuple(name for name, spec in TABLES.items() if spec.foreign_keys)
