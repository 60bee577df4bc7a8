"""Star schema storage and the batch load that rebuilds it from raw data."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from operator import attrgetter, methodcaller

from pyspark.sql import DataFrame, SparkSession

from fundloom.operators.numbering import add_row_numbers
from fundloom.operators.rows import row_counts
from fundloom.plans.cleaning.outputs import write_cleaned
from fundloom.plans.cleaning.prices import filled, sort_prices
from fundloom.plans.cleaning.transactions import sort_transactions
from fundloom.plans.inputs import FundData
from fundloom.plans.warehouse import star
from fundloom.plans.warehouse.schema import FACT_TABLES, TABLES
from fundloom.session import materialize, run_concurrently
from fundloom.sources import storage
from fundloom.sources.tables import create_empty_table, replace_table

log = logging.getLogger(__name__)

_COMPLETE_MARKER = "complete"
_AUM_KEY = ("amfi_code", "as_of_date")


class IncompleteLoadError(RuntimeError):
    """Raised when a load is running or was interrupted, so the tables may come from different loads."""


class Warehouse:
    """A directory with one Parquet table per entry in `TABLES`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._status_file = storage.join_path(path, "_load_status")

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLES[name].columns).parquet(
            storage.join_path(self.path, name)
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df`, cast to the declared schema, and return the stored table."""
        return replace_table(
            df.to(self._empty(name).schema), storage.join_path(self.path, name)
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append `df` to a table, filling missing columns with nulls."""
        df.to(self._empty(name).schema).write.mode("append").parquet(
            storage.join_path(self.path, name)
        )

    def create_if_absent(self, name: str) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not storage.exists(self.spark, storage.join_path(self.path, name)):
            self.replace(name, self._empty(name))

    @contextmanager
    def changing(self, operation: str) -> Iterator[None]:
        """Mark a `load` or `merge` as in progress, so that readers are rejected until it completes."""
        storage.write_text(self.spark, self._status_file, operation)
        yield
        storage.write_text(self.spark, self._status_file, _COMPLETE_MARKER)

    def status(self) -> str | None:
        """Return `complete`, the name of the unfinished operation, or None before the first load."""
        if storage.exists(self.spark, self._status_file):
            return storage.read_text(self.spark, self._status_file)
        return None

    def tables(self) -> dict[str, DataFrame]:
        """Return all six tables from the last load. Each is pinned to its files, so it never reads a later load."""
        if (status := self.status()) not in (None, _COMPLETE_MARKER):
            raise IncompleteLoadError(
                f"The last {status} of {self.path} has not finished; run it again."
            )
        return {name: self.table(name) for name in TABLES}

    def rebuild_calendar(self) -> None:
        """Rebuild `dim_date` to cover the date range of the stored fact tables."""
        self.replace(
            "dim_date", star.dim_date([self.table(name) for name in FACT_TABLES])
        )

    def open_to_sql(self) -> dict[str, DataFrame]:
        """Register each table as a temporary view of the same name for `spark.sql`, and return the views."""
        for name, table in self.tables().items():
            table.createOrReplaceTempView(name)
        return {name: self.spark.table(name) for name in TABLES}

    def row_counts(self) -> DataFrame:
        """Return the row count of each table."""
        return row_counts(self.tables(), "table_name")

    def _empty(self, name: str) -> DataFrame:
        return create_empty_table(self.spark, TABLES[name].columns)


@dataclass(frozen=True)
class TableLoad:
    """Load spec for a table: its source `dataset`, `cleaned` rows, surrogate key `order` and final projection (`shape`).

    `cleaned` only builds a lazy plan, so the columns of all datasets can be validated before any work runs.
    """

    dataset: str
    cleaned: Callable[[FundData], DataFrame]
    order: Callable[[DataFrame], DataFrame]
    shape: Callable[[DataFrame, str], DataFrame]
    exports_csv: bool = False


def _build_fund_dimension(data: FundData) -> DataFrame:
    return star.dim_fund(
        data.funds, data.performance if data.has("scheme_performance") else None
    )


TABLE_LOADS = {
    "fact_nav": TableLoad(
        "nav_history",
        attrgetter("observations"),
        lambda df: filled(sort_prices(df)),
        star.fact_nav,
        True,
    ),
    "fact_transactions": TableLoad(
        "investor_transactions",
        attrgetter("transactions"),
        lambda df: sort_transactions(materialize(df)),
        star.fact_transactions,
        True,
    ),
    "fact_performance": TableLoad(
        "scheme_performance",
        attrgetter("performance"),
        methodcaller("orderBy", "line_no"),
        star.fact_performance,
        True,
    ),
    "fact_aum": TableLoad(
        "scheme_performance",
        attrgetter("aum_points"),
        methodcaller("orderBy", *_AUM_KEY),
        star.fact_aum,
    ),
    "dim_fund": TableLoad(
        "fund_master",
        _build_fund_dimension,
        methodcaller("orderBy", "amfi_code"),
        lambda df, _: df,
    ),
}


def load_table(
    warehouse: Warehouse, name: str, cleaned: DataFrame, processed: str | None = None
) -> DataFrame:
    """Sort the `cleaned` rows, assign surrogate keys and write them to table `name`.

    If `processed` is given and the table has a CSV export, the same sorted rows are also written there.
    """
    load_spec = TABLE_LOADS[name]
    primary_key = TABLES[name].primary_key
    keyed_df = add_row_numbers(load_spec.order(cleaned), primary_key)
    write_jobs = [
        partial(warehouse.replace, name, load_spec.shape(keyed_df, primary_key))
    ]
    if processed and load_spec.exports_csv:
        write_jobs.append(
            lambda: write_cleaned(
                keyed_df.drop(primary_key),
                processed,
                load_spec.dataset,
                keyed_df.count(),
            )
        )
    return run_concurrently(warehouse.spark, *write_jobs)[0]


def run_load(data: FundData, processed: str | None, warehouse_path: str) -> Warehouse:
    """Clean the raw datasets, write the cleaned CSV datasets to `processed` if given, and rebuild the warehouse.

    All six tables exist with their declared schemas afterwards. A missing dataset is skipped with a warning; its
    tables are left unchanged or created empty. A missing required column fails the load before anything is written.
    Every write overwrites its target, so an interrupted load is safe to rerun; until then, opening the warehouse
    raises `IncompleteLoadError`.
    """
    warehouse = Warehouse(data.spark, warehouse_path)
    jobs = []
    for name, load_spec in TABLE_LOADS.items():
        if data.has(load_spec.dataset):
            jobs.append(
                partial(load_table, warehouse, name, load_spec.cleaned(data), processed)
            )
        else:
            log.warning(
                "%s holds no %s, so %s is not reloaded.",
                data.path,
                load_spec.dataset,
                name,
            )
            jobs.append(partial(warehouse.create_if_absent, name))
    with warehouse.changing("load"):
        run_concurrently(data.spark, *jobs)
        warehouse.rebuild_calendar()
    return warehouse


def publish_prices(warehouse: Warehouse, observations: DataFrame) -> None:
    """Rebuild a loaded warehouse's `fact_nav` and `dim_date` from merged prices, exposing them to reports and SQL."""
    if warehouse.status() == "load":
        raise IncompleteLoadError(
            f"The last load of {warehouse.path} has not finished; run it again."
        )
    with warehouse.changing("merge"):
        load_table(warehouse, "fact_nav", observations)
        warehouse.rebuild_calendar()
