"""Forecasts of SIP inflows and monthly returns, reported alongside actuals."""

from __future__ import annotations

from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.dates import month_index, month_start
from fundloom.functions.sql import exprs
from fundloom.functions.vocabulary import IS_SIP
from fundloom.plans.funds.returns import (
    DAYS_PER_YEAR,
    FILTERED_LOG_RETURN,
    forward_fill_month_ends,
    compute_price_changes,
)
from fundloom.session import materialize

# Priors for a fund's monthly log return: its mean, the standard deviation of that mean across funds,
# and the standard deviation of the return itself.
_PRIOR_MEAN = 0.005
_PRIOR_MEAN_SPREAD = 0.005
_PRIOR_DEVIATION = 0.04


def compute_sip_forecasts(
    transactions: DataFrame, cutoff: date, horizon: int = 3, lookback_months: int = 12
) -> DataFrame:
    """Forecast `horizon` months of inflows for each fund with a SIP in the `lookback_months` up to `cutoff`.

    SIPs are recurring payments, so the last month is the baseline. It is scaled by the mean growth factor for
    the same lead time across funds with inflows in the lookback period. Each growth factor is capped at 2,
    so one mistyped amount cannot distort the forecasts of all other funds.
    """
    last_month = month_index(f"DATE'{cutoff}'")
    month_offset = (
        f"{month_index('transaction_date')} - {last_month} + {lookback_months - 1}"
    )
    totals_expr = f"transform(sequence(0, {lookback_months + horizon - 1}), place -> coalesce(by_place[place], 0D)) AS totals"
    fund_inflows = materialize(
        transactions.where(
            f"{IS_SIP} AND amfi_code IS NOT NULL AND {month_offset} BETWEEN 0 AND {lookback_months + horizon - 1}"
        )
        .groupBy(*exprs("amfi_code", f"{month_offset} AS place"))
        .agg(*exprs("sum(amount) AS amount"))
        .groupBy("amfi_code")
        .agg(
            *exprs(
                "min(place) AS first_place",
                "map_from_entries(collect_list(struct(place, amount))) AS by_place",
            )
        )
        .where(f"first_place < {lookback_months}")
        .selectExpr("amfi_code", totals_expr)
    )
    forecast_steps = fund_inflows.selectExpr(
        "*", f"explode(sequence(1, {horizon})) AS ahead"
    )
    growth_factors = (
        forecast_steps.selectExpr("*", "posexplode(totals) AS (place, amount)")
        .where(f"amount > 0 AND place + ahead < {lookback_months}")
        .groupBy("ahead")
        .agg(*exprs("avg(least(totals[place + ahead] / amount, 2)) AS growth"))
    )
    # Safe to broadcast: there is only one growth factor per forecast month.
    return forecast_steps.join(F.broadcast(growth_factors), "ahead", "left").selectExpr(
        "amfi_code",
        f"add_months(trunc(DATE'{cutoff}', 'month'), ahead) AS month_start",
        f"totals[{lookback_months - 1} + ahead] AS actual_amount",
        f"totals[{lookback_months - 1}] * coalesce(growth, 1) AS forecast_amount",
    )


def forecast_return_intervals(
    observations: DataFrame,
    coverage: float = 0.9,
    lookback_months: int = 36,
    min_days: int = 90,
) -> DataFrame:
    """Compute a prediction interval for a fund's next monthly return at each month end with `min_days` of history.

    Log prices are modelled as a random walk, with variance and drift estimated over the last `lookback_months`.
    The drift estimate is far noisier, so it is shrunk towards a prior by precision weighting.
    """
    aggregations = {
        "n": "count(step)",
        "total": "sum(step)",
        "squares": "sum(step * step / days)",
        "days": "sum(if(step IS NULL, NULL, days))",
    }
    agg_exprs = (f"{expr} AS {name}" for name, expr in aggregations.items())
    monthly_stats = (
        compute_price_changes(observations)
        .selectExpr("*", f"{FILTERED_LOG_RETURN} AS step")
        .groupBy(*exprs("amfi_code", f"{month_index('date')} AS month"))
        .agg(
            *exprs(
                "min(date) AS first_date",
                "max(date) AS date",
                "max_by(nav, date) AS nav",
                *agg_exprs,
            )
        )
    )
    fund_window = "PARTITION BY amfi_code ORDER BY month"
    rolling_window = f"OVER ({fund_window} ROWS BETWEEN {lookback_months - 1} PRECEDING AND CURRENT ROW)"
    days_per_month = f"{DAYS_PER_YEAR / 12}D"
    half_width = (
        f"{NormalDist().inv_cdf((1 + coverage) / 2)}D * sqrt(variance + 1 / precision)"
    )
    prior_precision = f"{_PRIOR_MEAN_SPREAD**-2}D"
    posterior_mean = (
        f"({_PRIOR_MEAN}D * {prior_precision} + total / variance) / precision"
    )
    return (
        forward_fill_month_ends(monthly_stats)
        .selectExpr(
            "amfi_code",
            f"last_day({month_start('month')}) AS month_end",
            f"lead(nav) OVER ({fund_window}) / nav - 1 AS actual_return",
            f"min(first_date) OVER ({fund_window}) AS first_date",
            *(
                f"coalesce(sum(if(filled, NULL, {name})) {rolling_window}, 0) AS {name}"
                for name in aggregations
            ),
        )
        .where(f"datediff(month_end, first_date) >= {min_days}")
        .selectExpr(
            "*",
            f"""if(n < 3, {_PRIOR_DEVIATION**2}D,
                   greatest((squares - total * total / days) / (n - 1) * {days_per_month}, 1e-12)) AS variance""",
        )
        .selectExpr(
            "*", f"{prior_precision} + days / {days_per_month} / variance AS precision"
        )
        .selectExpr(
            "amfi_code",
            "month_end",
            "actual_return",
            f"expm1({posterior_mean} - {half_width}) AS low_return",
            f"expm1({posterior_mean} + {half_width}) AS high_return",
        )
    )
