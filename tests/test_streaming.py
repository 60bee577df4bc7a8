"""Check that every stream matches its batch reference query regardless of arrival order, batching and restarts."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fundloom.sources.raw_folder import RawFolder
from fundloom.sources.streams import STREAM_SCHEMAS, read_stream
from fundloom.sources.tables import UpsertTable
from fundloom.streaming.job import MergeStreamJob
from fundloom.streaming.prices import DailyNavStream, FeedHealthStream, FeedPriceStream
from fundloom.streaming.queries import stream_redemption_alerts
from fundloom.streaming.transactions import RedemptionAlertStream, TransactionStream
from tests.helpers import (
    assert_rows_equal,
    write_raw_folder,
    make_raw_table,
    collect_rows,
    stated,
)
from tests.hostile_data import AdversarialDataGenerator

STATEMENT_NAME_BY_STREAM = {
    DailyNavStream: "stream_daily_nav",
    FeedPriceStream: "stream_nav_feed_upsert",
    FeedHealthStream: "stream_feed_health",
    TransactionStream: "stream_load_transactions",
    RedemptionAlertStream: "stream_redemption_alerts",
}


def write_input_batch(folder, name, table):
    target_dir = folder / f"{name}.parquet"
    target_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, target_dir / f"{len(list(target_dir.iterdir()))}.parquet")


@pytest.mark.parametrize("job_type", STATEMENT_NAME_BY_STREAM)
def test_stream_matches_batch_result_after_out_of_order_input_and_crash(
    spark, tmp_path, job_type
):
    full_input_dir = write_raw_folder(
        tmp_path / "whole", **AdversarialDataGenerator(seed=2).tables()
    )
    table = pq.read_table(f"{full_input_dir}/{job_type.source}.parquet")
    shuffled_indices = random.Random(3).sample(range(len(table)), len(table))

    def run_stream(job):
        return job.catch_up(
            read_stream(
                RawFolder(spark, tmp_path / "landing"), job.source, files_per_batch=1
            )
        )

    class CrashingJob(job_type):
        def merge(self, batch, batch_id):
            super().merge(batch, batch_id)
            raise RuntimeError("stopped after the write, before the checkpoint")

    write_input_batch(
        tmp_path / "landing", job_type.source, table.take(shuffled_indices[0::3])
    )
    run_stream(job_type(spark, tmp_path / "job"))
    write_input_batch(
        tmp_path / "landing", job_type.source, table.take(shuffled_indices[1::3])
    )
    write_input_batch(
        tmp_path / "landing", job_type.source, table.take(shuffled_indices[2::3])
    )
    if issubclass(job_type, MergeStreamJob):
        with pytest.raises(StreamingQueryException, match="stopped after the write"):
            run_stream(CrashingJob(spark, tmp_path / "job"))
    job = job_type(spark, tmp_path / "job")
    expected = stated(full_input_dir, STATEMENT_NAME_BY_STREAM[job_type])
    assert expected
    assert_rows_equal(run_stream(job), expected)
    if job_type is FeedPriceStream:
        expected_rejected = stated(
            full_input_dir,
            "fetches",
            "SELECT fetch_id, status FROM stated WHERE status <> 'ok'",
        )
        assert_rows_equal(
            job.rejected.read().select("fetch_id", "status"), expected_rejected
        )


def test_late_rows_trigger_and_retract_an_alert(spark, tmp_path):
    def ingest_and_collect_alerts(*redemptions):
        rows = [("F", None, day, "sell", amount) for day, amount in redemptions]
        write_input_batch(
            tmp_path,
            "investor_transactions",
            make_raw_table("investor_transactions", rows),
        )
        return collect_rows(
            stream_redemption_alerts(spark, str(tmp_path), str(tmp_path / "job"))
        )

    assert (
        ingest_and_collect_alerts(
            *[("20-01-2024", "0.1")] * 4, ("31-01-2024", "0.6"), ("31-12-2023", "99")
        )
        == []
    )
    assert ingest_and_collect_alerts(("01-01-2024", "0.1")) == [
        ("F", date(2024, 1, 31), 1, 0.6, 0.5)
    ]
    assert ingest_and_collect_alerts(("30-01-2024", "0.1")) == []


def test_late_prices_extend_series_at_both_ends_without_overwriting_higher_line_numbers(
    spark, tmp_path
):
    job = DailyNavStream(spark, tmp_path)
    for batch_id, (line_no, day, nav) in enumerate(
        [(5, 4, "4"), (6, 7, "7"), (1, 1, "1"), (2, 4, "9"), (9, 8, "x")]
    ):
        row = (line_no, "F", f"{day}-1-2024", nav, None)
        job.merge(spark.createDataFrame([row], STREAM_SCHEMAS["nav_history"]), batch_id)
    assert [row.nav for row in job.result().orderBy("date").collect()] == [
        1,
        1,
        1,
        4,
        4,
        4,
        7,
    ]


def test_single_row_batch_reads_and_writes_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    job = DailyNavStream(spark, tmp_path)
    schema = STREAM_SCHEMAS["nav_history"]
    history = [
        (n, f"F{n // 2}", ["1-1-2020", "30-6-2024"][n % 2], "1", None)
        for n in range(80)
    ]
    job.merge(spark.createDataFrame(history, schema), 0)

    scanned_folders = []
    original_scan = UpsertTable._scan
    monkeypatch.setattr(
        UpsertTable,
        "_scan",
        lambda table, folders: scanned_folders.extend(folders)
        or original_scan(table, folders),
    )
    job.merge(spark.createDataFrame([(99, "F7", "2-7-2024", "2", None)], schema), 1)
    assert len(list(tmp_path.glob("daily_nav/*0-*/changes/partition=*"))) > 40
    assert sorted(folder[-4:] for folder in scanned_folders) == ["2024", "9999"]
    written_changes = pq.read_table(next(tmp_path.glob("daily_nav/*1-*/changes")))
    assert sorted(written_changes["date"].to_pylist()) == [
        date(2024, 7, 1),
        date(2024, 7, 2),
        date.max,
    ]
