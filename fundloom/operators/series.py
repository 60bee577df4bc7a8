"""Operators on daily time series: tables with key columns, a `date`, and at most one row per key and date.

The length of such a series is bounded by its date range, however many raw rows its key had. Windows partitioned
by key are therefore safe from skew, and the operators reduce other inputs to this grain before applying one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.sql import identifier
from fundloom.operators.joins import join_skewed

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def window_by_date(keys: Sequence[str], window_frame: str = "") -> str:
    """Return a window clause partitioned by `keys` and ordered by date."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY date {window_frame})"


def forward_fill_daily(
    series: DataFrame, keys: Sequence[str], fill_cols: Sequence[str]
) -> DataFrame:
    """Forward-fill each series to one row per calendar day between its first and last date.

    Inserted days repeat `fill_cols` from the preceding row and are null in the other value columns.
    `observed_on` is the date of the source row. Each row generates the days up to the next one, so no
    calendar join is needed and the added rows are never shuffled.
    """
    return explode_days(
        with_effective_days(series, keys), keys, fill_cols, "date AS observed_on"
    )


def with_effective_days(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `_days`, the days until the next row. This is the first step of `forward_fill_daily` and its only shuffle."""
    return series.selectExpr(
        "*", f"coalesce(datediff(lead(date) {window_by_date(keys)}, date), 1) AS _days"
    )


def explode_days(
    intervals: DataFrame,
    keys: Sequence[str],
    fill_cols: Sequence[str],
    *extra_exprs: str,
) -> DataFrame:
    """Explode to one row per effective day, evaluating `extra_exprs` on the source row. Second step of `forward_fill_daily`."""
    value_exprs = (
        (
            name
            if name in fill_cols
            else f"if(_age = 0, {identifier(name)}, NULL) AS {identifier(name)}"
        )
        for name in intervals.columns
        if name not in (*keys, "date", "_days")
    )
    exploded = intervals.selectExpr("*", "explode(sequence(0, _days - 1)) AS _age")
    return exploded.selectExpr(
        *keys, "date_add(date, _age) AS date", *value_exprs, *extra_exprs
    )


def forward_fill_incremental(
    existing: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    fill_cols: Sequence[str],
    order: Sequence[str] = (),
    place: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the rows to upsert into a forward-filled table for new or corrected observations.

    `existing` is the output of `forward_fill_daily`, and `updates` is a series with the same columns except
    `observed_on`. If both have an observation for a day, the greater `order` wins, with ties going to the update.
    The `previous` struct holds the old values of an updated row; it is null for an inserted row.

    For each series, `existing` only needs the rows from its first update onward, or else its last row.
    `place` repartitions the rows by a subset of the keys instead of all, and the result keeps that partitioning.
    """
    day_keys = [*keys, "date"]
    value_cols = [name for name in existing.columns if name not in day_keys]
    value_struct = f"struct({', '.join(value_cols)})"
    order_struct = f"struct({', '.join([*order, '_arrival'])})"
    flagged_updates = updates.selectExpr("*", "date AS observed_on", "true AS _arrival")
    combined = existing.selectExpr("*", "false AS _arrival").unionByName(
        flagged_updates
    )
    merged = (
        (place(combined) if place else combined.repartition(*keys))
        .groupBy(*day_keys)
        .agg(
            F.expr(
                f"max_by({value_struct}, if(date = observed_on, {order_struct}, NULL)) AS observation"
            ),
            F.expr(f"max(if(_arrival, NULL, {value_struct})) AS previous"),
        )
        .selectExpr(
            *day_keys,
            "previous",
            f"last(observation, true) {window_by_date(keys, CUMULATIVE_FRAME)} AS in_force",
        )
    )
    all_fill_cols = (*fill_cols, "observed_on")
    value_exprs = (
        f"if({name in all_fill_cols} OR date = in_force.observed_on, in_force.{name}, NULL) AS {name}"
        for name in value_cols
    )
    # Only days outside the existing date range still need to be generated.
    refilled = forward_fill_daily(merged, keys, ["in_force"]).selectExpr(
        *day_keys, *value_exprs, "previous"
    )
    return refilled.where(f"NOT previous <=> {value_struct}")


def lookup_as_of(
    requests: DataFrame, series: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Look up the latest `value_col` on or before the date of each request (keys, `date` and any extra columns).

    Adds `value_col`, `observed_on` and `series_end`, the series' last date. Requests must be reduced to a few
    per key and date. They are unioned and sorted with the series, so the cost does not depend on gap length.
    """
    observations = series.selectExpr(*keys, "date", value_col, "date AS observed_on")
    timeline = observations.unionByName(requests, allowMissingColumns=True)
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY date, observed_on NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND"
    resolved = timeline.selectExpr(
        *requests.columns,
        "observed_on IS NULL AS _is_request",
        f"last({value_col}, true) OVER ({window_prefix} CURRENT ROW) AS {value_col}",
        f"max(observed_on) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS series_end",
        f"max(observed_on) OVER ({window_prefix} CURRENT ROW) AS observed_on",
    )
    return resolved.where("_is_request").drop("_is_request")


def join_as_of(
    events: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
) -> DataFrame:
    """Add the series' `value_col` and `observed_on` as of each event's `date_col`; both are null if there is no match.

    Only the distinct keys and dates of the events are looked up. The results are joined back with a plain
    equi-join on key and date, which distributes a hot key across its dates and which Spark can split further.
    """
    event_dates = events.selectExpr(*keys, f"{date_col} AS date").distinct()
    lookup_df = lookup_as_of(event_dates, series, keys, value_col).selectExpr(
        *keys, f"date AS {date_col}", value_col, "observed_on"
    )
    return join_skewed(events, lookup_df, [*keys, date_col], "left")
