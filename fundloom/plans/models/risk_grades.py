"""Risk grade prediction from price volatility."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundloom.functions.sql import exprs
from fundloom.operators.joins import join_skewed
from fundloom.operators.numbering import add_row_numbers
from fundloom.plans.funds.returns import FILTERED_LOG_RETURN, compute_price_changes
from fundloom.session import materialize_as_parquet

N_FOLDS = 10

# Volatility is bucketed into bands about 10% wide. A fund also votes in `_KERNEL_RADIUS` bands on either side.
_BAND_WIDTH = 0.1
_KERNEL_RADIUS = 3


def predict_risk_grades(
    observations: DataFrame, funds: DataFrame, min_returns: int = 60
) -> DataFrame:
    """Return each listed fund's stated grade and the grade predicted by a weighted vote of similar funds.

    Votes from graded funds are weighted by a triangular kernel over volatility bands and count double within
    the same subcategory; the most frequent grade overall breaks ties. Predictions are out-of-fold, so a fund's
    own grade never leaks into its prediction. Votes are aggregated per band before the join, which avoids
    pairwise comparison of funds.
    """
    volatility_stats = (
        compute_price_changes(observations)
        .groupBy("amfi_code")
        .agg(
            *exprs(
                "sum(days) AS n_returns",
                f"avg(abs(nullif({FILTERED_LOG_RETURN}, 0)) / sqrt(days)) AS volatility",
            )
        )
        .where(f"n_returns >= {min_returns}")
    )
    group_keys = ["fold", "subcategory", "band"]
    fund_features = volatility_stats.join(funds, "amfi_code").selectExpr(
        "amfi_code",
        "n_returns",
        "risk_grade AS stated_grade",
        "coalesce(subcategory, category, '') AS subcategory",
        f"int(floor(ln(coalesce(volatility, 1e-9)) / {_BAND_WIDTH})) AS band",
    )
    # Assign folds round-robin, graded funds first, so that even two graded funds span two folds.
    ranked = add_row_numbers(
        materialize_as_parquet(fund_features).orderBy(
            *exprs("stated_grade IS NULL", "amfi_code")
        ),
        "rank",
    )
    funds_with_folds = ranked.selectExpr("* EXCEPT (rank)", f"rank % {N_FOLDS} AS fold")
    grade_counts = (
        funds_with_folds.where("stated_grade IS NOT NULL")
        .groupBy(*group_keys, "stated_grade")
        .count()
    )
    votes = (
        grade_counts.selectExpr(
            "*", f"explode(sequence(-{_KERNEL_RADIUS}, {_KERNEL_RADIUS})) AS shift"
        )
        .selectExpr("*", _voting_groups_expr("band + shift"))
        .groupBy(*exprs("ballot", "fold AS voter_fold", "stated_grade AS grade"))
        .agg(*exprs(f"sum(count * ({_KERNEL_RADIUS} + 1 - abs(shift))) AS weight"))
    )
    predictions = (
        funds_with_folds.select(*group_keys)
        .distinct()
        .selectExpr("*", _voting_groups_expr("band"))
        .join(votes, "ballot")
        .where("voter_fold != fold")
        .groupBy(*group_keys, "grade")
        .agg(
            *exprs(
                "sum(if(ballot.band IS NULL, 0, weight)) AS nearby",
                "sum(weight) AS overall",
            )
        )
        .groupBy(*group_keys)
        .agg(*exprs("max_by(grade, struct(nearby, overall, grade)) AS predicted_grade"))
    )
    return join_skewed(funds_with_folds, predictions, group_keys, "left").drop(
        *group_keys
    )


def _voting_groups_expr(band: str) -> str:
    """Build SQL that explodes a row into three `ballot` join keys: band and subcategory, band only, and all funds."""
    grouping_sets = ((band, "subcategory"), (band, "NULL"), ("NULL", "NULL"))
    key_structs = (
        f"struct(int({band_expr}) AS band, string({subcategory_expr}) AS subcategory)"
        for band_expr, subcategory_expr in grouping_sets
    )
    return f"explode(array({', '.join(key_structs)})) AS ballot"
