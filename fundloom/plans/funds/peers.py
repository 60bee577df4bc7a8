"""Peer comparisons between funds.

Categories are skewed (one may hold a third of all funds), so no step processes a whole category in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.arrow import make_arrow_udf
from fundloom.functions.solvers import closest_mixes
from fundloom.functions.sql import exprs
from fundloom.operators.correlation import find_correlated_pairs
from fundloom.operators.joins import join_skewed
from fundloom.operators.ranking import group_medians, rank_in_groups
from fundloom.operators.rows import deduplicate_keep_last
from fundloom.plans.cleaning.performance import select_dated_metric
from fundloom.session import materialize

_YEAR_MONTH = ["year", "month"]


def rank_within_category(performance: DataFrame, funds: DataFrame) -> DataFrame:
    """Rank funds by reported one-year return per category and month, adding the quartile and category median."""
    returns = materialize(
        _join_fund_attribute(
            _get_month_end_values(performance, "return_1y"), funds, "category"
        )
    )
    return rank_in_groups(returns, ["category", *_YEAR_MONTH], "return_1y").selectExpr(
        "amfi_code",
        *_YEAR_MONTH,
        "category",
        "return_1y",
        "rank AS return_rank",
        "group_size AS n_funds",
        "int(1 + 4 * (rank - 1) DIV group_size) AS quartile",
        "median AS category_median",
    )


def compute_house_market_shares(performance: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute each fund house's monthly AUM and market share from each fund's last AUM of the month, if positive."""
    month_end_aum = _get_month_end_values(performance, "aum").where("aum > 0")
    fund_aum = month_end_aum.join(funds.select("amfi_code", "fund_house"), "amfi_code")
    house_totals = materialize(
        fund_aum.groupBy(*_YEAR_MONTH, "fund_house").agg(
            *exprs("count(*) AS n_funds", "sum(aum) AS total_aum")
        )
    )
    market_totals = house_totals.groupBy(*_YEAR_MONTH).agg(
        *exprs("sum(total_aum) AS market_aum")
    )
    # Safe to broadcast: the supported date range limits the monthly totals to about 7,000 rows.
    return house_totals.join(F.broadcast(market_totals), _YEAR_MONTH).selectExpr(
        *house_totals.columns, "total_aum / market_aum AS market_share"
    )


def compute_alpha_beta(
    monthly_returns: DataFrame, funds: DataFrame, min_months: int = 12
) -> DataFrame:
    """Fit a least-squares regression of each fund's monthly returns on its category's median returns."""
    returns, benchmarks = _compute_category_benchmarks(monthly_returns, funds)
    benchmark_varies = "min(benchmark) < max(benchmark)"
    both_vary = f"{benchmark_varies} AND min(monthly_return) < max(monthly_return)"
    covariance = "covar_pop(monthly_return, benchmark)"
    beta = f"if({benchmark_varies}, try_divide({covariance}, var_pop(benchmark)), NULL)"
    metrics = {
        "alpha": f"avg(monthly_return) - {beta} * avg(benchmark)",
        "beta": beta,
        "r_squared": f"if({both_vary}, try_divide({beta} * {covariance}, var_pop(monthly_return)), NULL)",
    }
    denoised_metrics = (
        f"if(abs({expr}) <= 1e-12, 0D, {expr}) AS {name}"
        for name, expr in metrics.items()
    )
    by_fund = join_skewed(returns, benchmarks, ["category", "month"]).groupBy(
        "amfi_code", "category"
    )
    return by_fund.agg(*exprs("count(*) AS n_months", *denoised_metrics)).where(
        f"n_months >= {min_months}"
    )


def fit_style_weights(
    monthly_returns: DataFrame, funds: DataFrame, min_months: int = 24
) -> DataFrame:
    """Fit the long-only category benchmark weights that minimize each fund's tracking error.

    Only benchmarks that cover all of the fund's months are considered.
    """
    returns, benchmarks = _compute_category_benchmarks(monthly_returns, funds)
    series = _collect_return_series(returns, min_months)
    # Funds with the same month range share candidate benchmarks, so build the candidates once per range.
    month_ranges = series.selectExpr("start", "n_months").distinct()
    candidates = (
        month_ranges.selectExpr(
            "*", "explode(sequence(start, int(start + n_months - 1))) AS month"
        )
        .join(benchmarks, "month")
        .groupBy("start", "n_months", "category")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(month, benchmark))).benchmark AS values"
            )
        )
        .where("size(values) = n_months")
        .groupBy("start", "n_months")
        .agg(*exprs("sort_array(collect_list(struct(category, values))) AS styles"))
    )
    differences = F.expr(
        "transform(styles, style -> zip_with(style.values, values, (theirs, own) -> theirs - own))"
    )
    fit_udf = make_arrow_udf(
        closest_mixes, "struct<weights: array<double>, error: double>"
    )
    return (
        join_skewed(series, candidates, ["start", "n_months"])
        .select(
            "amfi_code",
            "n_months",
            "styles.category",
            fit_udf(differences).alias("fit"),
        )
        .selectExpr("*", "posexplode(category) AS (place, style_category)")
        .selectExpr(
            "amfi_code",
            "style_category",
            "n_months",
            "fit.weights[place] AS weight",
            "fit.error AS tracking_error",
        )
    )


def find_correlated_funds(
    monthly_returns: DataFrame,
    funds: DataFrame,
    min_correlation: float = 0.9,
    min_months: int = 12,
) -> DataFrame:
    """Find fund pairs within a fund house whose returns over their common months reach `min_correlation`."""
    series = _join_fund_attribute(
        _collect_return_series(monthly_returns, min_months), funds, "fund_house"
    )
    grouped = materialize(
        series.selectExpr("fund_house AS group", "amfi_code AS id", "start", "values")
    )
    pairs = find_correlated_pairs(grouped, min_correlation, min_months)
    return pairs.toDF("fund_house", "code_a", "code_b", "n_months", "correlation")


def _get_month_end_values(performance: DataFrame, metric: str) -> DataFrame:
    with_month = select_dated_metric(performance, metric).selectExpr(
        "*", "year(as_of_date) AS year", "month(as_of_date) AS month"
    )
    return deduplicate_keep_last(
        with_month, ["amfi_code", *_YEAR_MONTH], ["as_of_date", "line_no"]
    ).drop("as_of_date", "line_no")


def _join_fund_attribute(df: DataFrame, funds: DataFrame, attribute: str) -> DataFrame:
    """Add the `attribute` column from `funds`, dropping rows where the fund is unmatched or the value is null."""
    return df.join(
        funds.select("amfi_code", attribute).where(f"{attribute} IS NOT NULL"),
        "amfi_code",
    )


def _compute_category_benchmarks(
    monthly_returns: DataFrame, funds: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the monthly returns of categorized funds, and each category's monthly median as its `benchmark`."""
    returns = materialize(_join_fund_attribute(monthly_returns, funds, "category"))
    medians = group_medians(returns, ["category", "month"], "monthly_return")
    return returns, medians.withColumnRenamed("median", "benchmark")


def _collect_return_series(returns: DataFrame, min_months: int) -> DataFrame:
    """Collect each fund's returns into a `values` array beginning at month `start`.

    The supported date range bounds the array length.
    """
    values_expr = "sort_array(collect_list(struct(month, monthly_return))).monthly_return AS values"
    series = returns.groupBy("amfi_code").agg(
        *exprs("min(month) AS start", "count(*) AS n_months", values_expr)
    )
    return series.where(f"n_months >= {min_months}")
