import json
from datetime import datetime

import pyarrow.parquet as pq

from fundloom.plans.warehouse import fund_days
from fundloom.plans.warehouse.queries import merge_feed_into_fact_nav
from tests.helpers import (
    assert_rows_equal,
    measure_max_shuffle_rows,
    write_raw_folder,
    stated,
)


def test_merge_does_not_shuffle_forward_filled_days_or_unchanged_funds(
    spark, tmp_path, settings, monkeypatch
):
    settings(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", fund_days.BUCKETS_SETTING: "2"}
    )
    monkeypatch.setattr(fund_days, "DAYS_PER_TASK", 3000, raising=False)
    history = [
        (f"F{n}", day, "1") for n in range(40) for day in ("01-01-2023", "31-12-2023")
    ]
    body = json.dumps({"meta": {}, "data": [{"date": "20-12-2023", "nav": "2"}]})
    raw_dir = write_raw_folder(
        tmp_path / "raw",
        nav_history=history,
        nav_payloads=[(1, "F0", datetime(2024, 2, 1), 200, body)],
    )
    merged_df = merge_feed_into_fact_nav(spark, raw_dir, str(tmp_path / "warehouse"))
    assert_rows_equal(merged_df, stated(raw_dir, "merge_feed_into_fact_nav"))
    assert measure_max_shuffle_rows(merged_df) <= 365
    files = list(
        tmp_path.glob("warehouse/daily_prices/*0-*/changes/partition=*2023/*.parquet")
    )
    assert len(files) == 6
    assert sum(pq.read_metadata(file).num_rows for file in files) == 40 * 365
