"""Lapse (churn) prediction for active SIP plans. A *plan* is one investor's SIP payments into one fund."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from fundloom.functions.dates import month_index
from fundloom.functions.sql import exprs
from fundloom.functions.vocabulary import IS_REDEMPTION, IS_SIP
from fundloom.operators.series import CUMULATIVE_FRAME
from fundloom.plans.cleaning.transactions import filter_attributed_transactions
from fundloom.plans.investors.holdings import HOLDING_KEY
from fundloom.session import materialize

# A plan has lapsed if a payment is followed by this many months without another.
LAPSE_INACTIVE_MONTHS = 3

# Features of a plan in a month with a payment. All have low cardinality, so any number of plan-months
# aggregates to a few thousand weighted examples before training.
FEATURES = {
    "seniority": "floor(2 * log2(age + 1))",
    "at_anniversary": "int(age % 12 = 11)",
    "missed_lately": "least(age + 1, 6) - paid_lately",
    "missed_ever": "least(age + 1 - paid_ever, 3)",
    "kyc_open": "int(kyc_open)",
    "has_redeemed": "int(has_redeemed)",
}

# The prior lapse rate, used when there are not enough labelled outcomes to fit a model.
_PRIOR_RATE = 0.1


def predict_lapses(transactions: DataFrame, cutoff: date) -> DataFrame:
    """Return the `lapse_probability` and actual `lapsed` label of each plan that paid in the month ending at `cutoff`.

    A logistic regression is trained on all earlier plan-months whose outcome was known by the cutoff.
    """
    cutoff_month = month_index(f"DATE'{cutoff}'")
    examples = materialize(
        build_plan_month_features(transactions)
        .where(
            f"month = {cutoff_month} OR month + {LAPSE_INACTIVE_MONTHS} <= {cutoff_month}"
        )
        .selectExpr(
            f"if(month = {cutoff_month}, struct({', '.join(HOLDING_KEY)}, n_payments), NULL) AS running",
            "lapsed",
            *FEATURES,
        )
    )
    probability_expr = _fit_lapse_model(examples.where("running IS NULL"))
    return examples.where("running IS NOT NULL").selectExpr(
        "running.*", "lapsed", f"{probability_expr} AS lapse_probability"
    )


def build_plan_month_features(transactions: DataFrame) -> DataFrame:
    """Return one row per plan and month with a payment, with point-in-time `FEATURES` and the `lapsed` label."""
    monthly_activity = (
        filter_attributed_transactions(transactions)
        .where(f"{IS_SIP} OR {IS_REDEMPTION}")
        .groupBy(*exprs(*HOLDING_KEY, f"{month_index('transaction_date')} AS month"))
        .agg(
            *exprs(
                f"count_if({IS_SIP}) AS n",
                f"bool_or({IS_REDEMPTION}) AS redeemed",
                "bool_or(kyc_status NOT IN ('Approved', 'Verified', 'Registered')) AS kyc_open",
            )
        )
    )
    plan_window = f"PARTITION BY {', '.join(HOLDING_KEY)} ORDER BY month"
    return (
        monthly_activity.selectExpr(
            "*",
            f"bool_or(redeemed) OVER ({plan_window} {CUMULATIVE_FRAME}) AS has_redeemed",
        )
        .where("n > 0")
        .selectExpr(
            "*",
            f"sum(n) OVER ({plan_window} {CUMULATIVE_FRAME}) AS n_payments",
            f"month - min(month) OVER ({plan_window} {CUMULATIVE_FRAME}) AS age",
            f"row_number() OVER ({plan_window}) AS paid_ever",
            f"count(*) OVER ({plan_window} RANGE BETWEEN 5 PRECEDING AND CURRENT ROW) AS paid_lately",
            f"coalesce(lead(month) OVER ({plan_window}) > month + {LAPSE_INACTIVE_MONTHS}, true) AS lapsed",
        )
        .selectExpr(
            *HOLDING_KEY,
            "month",
            "n_payments",
            "lapsed",
            *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
        )
    )


def _fit_lapse_model(training_df: DataFrame) -> str:
    """Return the fitted probability as SQL over `FEATURES`, or a smoothed rate if there are fewer than two classes."""
    weighted_examples = materialize(
        training_df.groupBy("lapsed", *FEATURES)
        .count()
        .coalesce(1)
        .sortWithinPartitions("lapsed", *FEATURES)
    )
    n_examples, n_lapses = weighted_examples.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(sum(if(lapsed, count, 0)), 0)"
    ).first()
    if n_lapses in (0, n_examples):
        return f"{(n_lapses + _PRIOR_RATE) / (n_examples + 1)}D"
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(weighted_examples)
    # The L2 penalty has the weight of one example, so it regularizes rare features and weakens as the data grows.
    regression = LogisticRegression(
        weightCol="count", regParam=1 / n_examples, tol=1e-5
    )
    model = regression.fit(
        assembled.selectExpr("features", "count", "double(lapsed) AS label")
    )
    terms = " + ".join(
        f"{weight}D * {name}"
        for weight, name in zip(model.coefficients.toArray(), FEATURES)
    )
    return f"1 / (1 + exp(-({model.intercept}D + {terms})))"
