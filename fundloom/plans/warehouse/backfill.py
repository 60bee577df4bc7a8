"""Repair fund foreign keys by backfilling funds missing from the master with metadata from the price feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from fundloom.functions.sql import exprs
from fundloom.operators.numbering import add_row_numbers
from fundloom.plans.feed.payloads import extract_fund_metadata
from fundloom.plans.warehouse.load import Warehouse
from fundloom.plans.warehouse.schema import FACT_TABLES
from fundloom.session import materialize_as_parquet


def backfill_funds(
    warehouse: Warehouse, master_funds: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Add orphan funds to `dim_fund` and return each with its fact row count and feed metadata.

    Orphan funds are referenced by fact tables but missing from the master. They are appended with the next
    available surrogate keys, so existing rows never change and a rerun inserts only funds that are still missing.
    """
    tables = warehouse.tables()
    fact_codes = reduce(
        DataFrame.union, (tables[name].select("amfi_code") for name in FACT_TABLES)
    ).dropna()
    fact_counts = fact_codes.groupBy("amfi_code").agg(*exprs("count(*) AS n_fact_rows"))
    orphans = materialize_as_parquet(
        fact_counts.join(master_funds, "amfi_code", "left_anti")
    )
    enriched = materialize_as_parquet(
        orphans.join(extract_fund_metadata(payloads, orphans), "amfi_code", "left")
    )

    max_fund_id = tables["dim_fund"].selectExpr("coalesce(max(fund_id), 0)").first()[0]
    new_funds = add_row_numbers(
        enriched.join(tables["dim_fund"], "amfi_code", "left_anti").orderBy(
            "amfi_code"
        ),
        "place",
    )
    warehouse.append(
        "dim_fund", new_funds.selectExpr("*", f"place + {max_fund_id} AS fund_id")
    )
    return enriched
