"""Dataset discovery and readers for the raw landing folder."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from fundloom.functions.sql import identifier
from fundloom.session import run_concurrently
from fundloom.sources import storage
from fundloom.sources.csv_files import get_malformed_csv_reason, read_csv
from fundloom.sources.landed_files import read_delivered_folders, read_payload_files
from fundloom.sources.roles import (
    KIND_BY_STEM,
    LINE_NO,
    MissingColumnError,
    assign_roles,
)

log = logging.getLogger(__name__)

CORE_DATASETS = (
    "fund_master",
    "investor_transactions",
    "nav_history",
    "scheme_performance",
)

# Overrides for the keyword-based column mapping, e.g. {"nav_history.nav": "Closing Price"}.
Overrides = Mapping[str, str] | None


class RawFolder:
    """Resolves each dataset to `NAME.parquet`, falling back to `NAME.csv`. Either may be a file or a folder.

    Datasets are read as string columns plus `line_no`, the arrival order. Parquet has no inherent row order,
    so it must include that column. A CSV column is used as `line_no` only if mapped in `overrides`.
    """

    def __init__(self, spark: SparkSession, path: str, overrides: Overrides = None):
        self.spark = spark
        self.path = str(path)
        self.overrides: dict[str, dict[str, str]] = {name: {} for name in CORE_DATASETS}
        for target, header in (overrides or {}).items():
            name, _, role = target.partition(".")
            if name not in CORE_DATASETS or not role:
                raise ValueError(f"An override must be for DATASET.ROLE, not {target}.")
            self.overrides[name][role] = header

    def has(self, name: str) -> bool:
        """Return whether the dataset exists in the folder."""
        return self._has_parquet(name) or self._csv_stem(name) is not None

    def names(self) -> list[str]:
        """List all CSV datasets and the core Parquet datasets, sorted by file name."""
        dataset_names = {*self._csv_stems, *filter(self._has_parquet, CORE_DATASETS)}
        return sorted(dataset_names, key=lambda name: f"{name}.csv")

    def dataset(self, name: str) -> DataFrame:
        """Read one raw dataset, applying its column overrides."""
        headers_by_role = dict(self.overrides.get(name, {}))
        if self._has_parquet(name):
            return _as_text(assign_roles(self._table(name), headers_by_role))
        if (stem := self._csv_stem(name)) is None:
            raise FileNotFoundError(f"{self.path} holds no dataset {name}.")
        raw_df = read_csv(
            self.spark,
            storage.join_path(self.path, f"{stem}.csv"),
            headers_by_role.pop(LINE_NO, None),
        )
        return assign_roles(raw_df, headers_by_role)

    def datasets(self, names: Sequence[str] = CORE_DATASETS) -> dict[str, DataFrame]:
        """Read the named datasets concurrently, skipping any that do not exist."""
        present = [name for name in names if self.has(name)]
        if not present:
            raise FileNotFoundError(f"{self.path} holds none of {', '.join(names)}.")
        return dict(
            zip(
                present,
                run_concurrently(
                    self.spark, *(partial(self.dataset, name) for name in present)
                ),
            )
        )

    def all_datasets(self) -> dict[str, DataFrame]:
        """Read every dataset listed by `names`, skipping malformed ones with a warning."""

        def try_read(name: str) -> DataFrame | None:
            try:
                raw_df = self.dataset(name)
                if not self._has_parquet(name):
                    raw_df.count()
            except Exception as error:
                log.warning(
                    "%s.csv is left out: %s.", name, get_malformed_csv_reason(error)
                )
                return None
            return raw_df

        names = self.names()
        results = zip(
            names,
            run_concurrently(self.spark, *(partial(try_read, name) for name in names)),
        )
        if not (
            datasets := {name: raw_df for name, raw_df in results if raw_df is not None}
        ):
            raise FileNotFoundError(f"{self.path} holds no readable dataset.")
        return datasets

    def schemes(self) -> DataFrame:
        """Return the `scheme_name` and `scheme_code` of each scheme to fetch from the price feed."""
        name = "feed_schemes"
        schemes_df = (
            self._table(name) if self._has_parquet(name) else self.dataset(name)
        )
        return schemes_df.select("scheme_name", "scheme_code")

    def payloads(self) -> DataFrame:
        """Read feed responses from the `nav_payloads` table, falling back to a JSON folder of the same name."""
        name = "nav_payloads"
        if self._has_parquet(name):
            return self._table(name)
        return read_payload_files(self.spark, storage.join_path(self.path, name))

    def deliveries(self) -> DataFrame:
        """Read the `delivery_files` table, falling back to a folder of that name with one subfolder per delivery."""
        name = "delivery_files"
        if self._has_parquet(name):
            return self._table(name)
        return read_delivered_folders(self.spark, storage.join_path(self.path, name))

    def table_path(self, name: str) -> str:
        """Return the path of the named Parquet table."""
        return storage.join_path(self.path, f"{name}.parquet")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name))

    def _has_parquet(self, name: str) -> bool:
        return storage.exists(self.spark, self.table_path(name))

    @cached_property
    def _csv_stems(self) -> list[str]:
        return [
            name[: -len(".csv")]
            for name in storage.list_names(self.spark, self.path)
            if name.endswith(".csv")
        ]

    def _csv_stem(self, name: str) -> str | None:
        """Return the CSV file stem equal to `name`, falling back to the last matching alias, e.g. `Fund Master`."""
        if name in self._csv_stems:
            return name
        kind = KIND_BY_STEM.get(name)
        return next(
            (
                s
                for s in reversed(self._csv_stems)
                if kind and KIND_BY_STEM.get(s.lower()) == kind
            ),
            None,
        )


def _as_text(df: DataFrame) -> DataFrame:
    if LINE_NO not in df.columns:
        raise MissingColumnError(
            f"A Parquet dataset needs a {LINE_NO} column that gives its order of arrival."
        )
    target_dtypes = [
        (name, "bigint" if name == LINE_NO else "string") for name in df.columns
    ]
    if df.dtypes == target_dtypes:
        return df
    return df.selectExpr(
        *(
            f"{dtype}({identifier(name)}) AS {identifier(name)}"
            for name, dtype in target_dtypes
        )
    )
