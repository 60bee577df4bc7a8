"""Check the physical plan properties that determine whether a job scales to large data."""

import re

import pytest

from fundloom.catalog import discover_queries
from fundloom.operators.joins import join_skewed

QUERIES = discover_queries()


def get_executed_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def plan(spark, settings, data_root):
    """Return a function that gets a query's physical plan with automatic broadcast joins disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    return lambda name: get_executed_plan(
        QUERIES[name](spark, str(data_root / "sf0.001"))
    )


# Maximum number of shuffles allowed for each of these purely declarative queries, including any final sort.
EXPECTED_SHUFFLE_COUNTS = {
    "monthly_avg_nav": 4,
    "monthly_nav_volatility": 3,
    "transactions_by_state": 2,
    "top_funds_by_1y_return": 1,
    "latest_nav": 1,
    "nav_gap_report": 2,
    "nav_spikes": 2,
    "trailing_returns": 2,
    "fund_risk_metrics": 2,
    "max_drawdown": 2,
    "rolling_nav_stats": 2,
    "forecast_return_ranges": 2,
    "fund_daily_book": 3,
    "sip_streaks": 2,
    "validate_payloads": 1,
    "bind_column_roles": 0,
}


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_plans_limit_shuffles_and_avoid_unscalable_operators(plan, name):
    plan_text = plan(name)
    assert plan_text.count("Exchange ") <= EXPECTED_SHUFFLE_COUNTS[name]
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|EvalPython", plan_text
    )


def test_report_prunes_columns_and_parses_each_date_once(plan):
    plan_text = plan("monthly_redemptions")
    assert re.findall(r"ReadSchema: (.*)", plan_text) == [
        "struct<transaction_date:string,transaction_type:string,amount:string>"
    ]
    assert plan_text.count("find_in_set") == 1


def test_skewed_partition_is_split_when_joining_an_aggregate(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 5 = 0, id, 0) AS key", "xxhash64(id) AS value"
    )
    joined_df = (
        join_skewed(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .max("value", "count")
    )
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_executed_plan(joined_df)
