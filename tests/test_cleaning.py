"""Tests for the three cleaning jobs, using CSV input and hand-computed results. The invalid rows are synthetic."""

import json
from datetime import date

import pytest

from fundloom.plans.cleaning import queries
from fundloom.plans.inputs import FundData
from fundloom.plans.warehouse import star
from fundloom.sources.roles import MissingColumnError
from tests.helpers import assert_rows_equal, read_csv_rows, collect_rows

NAV_HISTORY_CSV = """Scheme Code,nav_date,Net Asset Value,note.text
100002,01-03-2024,22.0,out of order
100001,30-01-2024,10.0,superseded
" 100001 ",2024-01-30,11.0,"last valid,
wins"
100001,30-01-2024,-1,not positive
100001,31-01-2024,abc,no number
100001,02-02-2024,13.0,NA
100001,05-02-2024,0,does not extend the span
100001,31-02-2024,14.0,impossible date
,01-02-2024,9.0,no code
100002,28-02-2024,20.0,fills the leap day
"""

TRANSACTIONS_CSV = """Trade Date,Amount (INR),Type,KYC,Region,Fund Code
05-01-2023,75,Systematic_Investment,pending,Goa,
05-01-2022,100,S.I.P., VERIFIED ,Goa,B
06-01-2023,500,One-Time,NULL,Kerala,A
07-02-2021,40,SELL,done,NULL,A
07-02-2021,40,SELL,done,NULL,A
08-02-2024,10,switch,rejected,Kerala,A
09-02-2024,-40,redemption,approved,Goa,A
09-02-2024,"1,000",sip,approved,Goa,A
09-02-2024,x,NULL,approved,Goa,A
soon,20,,approved,Goa,A
"""


@pytest.fixture
def raw(tmp_path):
    (tmp_path / "nav_history.csv").write_text(NAV_HISTORY_CSV)
    (tmp_path / "investor_transactions.csv").write_text(TRANSACTIONS_CSV)
    return tmp_path


def test_prices_are_filtered_then_deduplicated_then_forward_filled(
    spark, raw, many_tasks
):
    expected = [
        ("100001", date(2024, 1, 30), 11.0, "last valid,\nwins"),
        ("100001", date(2024, 1, 31), 11.0, None),
        ("100001", date(2024, 2, 1), 11.0, None),
        ("100001", date(2024, 2, 2), 13.0, None),
        ("100002", date(2024, 2, 28), 20.0, "fills the leap day"),
        ("100002", date(2024, 2, 29), 20.0, None),
        ("100002", date(2024, 3, 1), 22.0, "out of order"),
    ]
    for _ in range(2):
        assert_rows_equal(
            queries.clean_nav_history(spark, str(raw), str(raw / "out")), expected
        )
    written_rows = read_csv_rows(raw / "out" / "nav_history_cleaned.csv")
    assert list(written_rows[0]) == ["amfi_code", "date", "nav", "note.text"]
    assert [list(record.values()) for record in written_rows] == [
        [str(value or "") for value in row] for row in expected
    ]


def test_forward_fill_covers_full_date_range_regardless_of_time_zone(
    spark, settings, tmp_path
):
    settings({"spark.sql.session.timeZone": "Pacific/Apia"})
    (tmp_path / "nav_history.csv").write_text(
        "code,date,nav\nA,1-1-1678,1\nA,31-12-2261,2\n"
    )
    daily_df = queries.clean_nav_history(spark, str(tmp_path))
    days = (date(2261, 12, 31) - date(1678, 1, 1)).days + 1
    assert tuple(
        daily_df.selectExpr("count(*)", "count(DISTINCT date)", "sum(nav)").first()
    ) == (days, days, days + 1)


def test_transactions_are_standardized_and_written_sorted_by_code_and_date(
    spark, raw, many_tasks
):
    expected = [
        (date(2021, 2, 7), 40.0, "REDEMPTION", "Unknown", None, "A", None, None, None),
        (date(2021, 2, 7), 40.0, "REDEMPTION", "Unknown", None, "A", None, None, None),
        (
            date(2023, 1, 6),
            500.0,
            "LUMPSUM",
            "Unknown",
            "Kerala",
            "A",
            None,
            None,
            None,
        ),
        (
            date(2024, 2, 8),
            10.0,
            "UNKNOWN",
            "Rejected",
            "Kerala",
            "A",
            None,
            None,
            None,
        ),
        (date(2022, 1, 5), 100.0, "SIP", "Verified", "Goa", "B", None, None, None),
        (date(2023, 1, 5), 75.0, "SIP", "Pending", "Goa", None, None, None, None),
    ]
    assert_rows_equal(
        queries.clean_transactions(spark, str(raw), str(raw / "out")).drop("line_no"),
        expected,
    )
    written_rows = read_csv_rows(raw / "out" / "investor_transactions_cleaned.csv")
    assert [record["transaction_date"] for record in written_rows] == [
        str(row[0]) for row in expected
    ]


def test_performance_rows_are_flagged_and_never_dropped(spark, tmp_path):
    non_numeric_note = "non-numeric return values present"
    cases = {
        "1.5%,12.5": (1.5, False, "ok", 12.5),
        "0.001,-3": (0.001, False, "ok", -3.0),
        "2.5,12%": (2.5, False, non_numeric_note, None),
        "3,": (0.03, False, non_numeric_note, None),
        "100,1e1": (1.0, False, "ok", 10.0),
        "101,4": (None, True, "ok", 4.0),
        "0,4": (None, True, "ok", 4.0),
        "high,4": (None, False, "ok", 4.0),
    }
    (tmp_path / "scheme_performance.csv").write_text(
        "\n".join(["Expense Ratio (%),1Y %", *cases])
    )
    cleaned_df = queries.clean_performance(spark, str(tmp_path), str(tmp_path / "out"))
    assert cleaned_df.columns[-2:] == ["performance_note", "1Y %"]
    assert collect_rows(
        cleaned_df.orderBy("line_no").drop("line_no", "amfi_code")
    ) == list(cases.values())
    assert len(
        read_csv_rows(tmp_path / "out" / "scheme_performance_cleaned.csv")
    ) == len(cases)


def test_return_columns_are_not_mapped_to_date_or_aum(spark, tmp_path):
    header = "Year to Date Return,AUM Growth %,Code,Expense %,Report Date,AUM (m)"
    (tmp_path / "scheme_performance.csv").write_text(
        f"{header}\noops,4,A,1,31-01-2024,80\n"
    )
    performance_df = FundData(spark, tmp_path).performance
    assert performance_df.columns[5:7] == ["Year to Date Return", "AUM Growth %"]
    assert performance_df.first()[4:7] == (
        "non-numeric return values present",
        None,
        4.0,
    )
    assert collect_rows(
        star.fact_performance(performance_df).select("date_id", "aum")
    ) == [(20240131, 80.0)]


def test_overrides_change_column_mapping_and_preserve_all_columns(spark, tmp_path):
    lines = [
        "code,date,NAV,close,observed_on,line_no",
        "A,1-1-2024,1,2,x,9",
        "A,1-1-2024,3,4,y,",
        "A,1-1-2024,,,z,1",
    ]
    (tmp_path / "nav_history.csv").write_text("\n".join(lines))
    cleaned_df = queries.clean_nav_history(
        spark, str(tmp_path), overrides={"nav_history.nav": "close"}
    )
    assert cleaned_df.columns[2:] == ["nav", "NAV_unused", "observed_on", "line_no_6"]
    assert collect_rows(cleaned_df) == [("A", date(2024, 1, 1), 4.0, "3", "y", None)]


def test_unclosed_quote_fails_before_writing_output(spark, tmp_path):
    lines = [
        "date,amount,type,state",
        '1-1-2024,5,sip,"Goa',
        *["1-1-2024,5,sip,Goa"] * 1000,
        "",
        "",
    ]
    (tmp_path / "investor_transactions.csv").write_text("\n".join(lines))
    with pytest.raises(ValueError, match="a quote is never closed"):
        queries.clean_transactions(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("job", "dataset"),
    [
        (queries.clean_nav_history, "nav_history"),
        (queries.clean_transactions, "investor_transactions"),
        (queries.clean_performance, "scheme_performance"),
    ],
)
def test_missing_required_column_fails_job(spark, tmp_path, job, dataset):
    (tmp_path / f"{dataset}.csv").write_text("code,date\nA,1-1-2024\n")
    with pytest.raises(MissingColumnError):
        job(spark, str(tmp_path))


def test_quarantine_stores_first_rejection_reason_and_raw_values(spark, raw):
    for _ in range(2):
        queries.quarantine_rejected_rows(spark, str(raw), str(raw / "out"))
    quarantined = (
        spark.read.parquet(str(raw / "out" / "quarantine"))
        .orderBy("dataset", "line_no")
        .collect()
    )
    assert [row.reason for row in quarantined[:4]] == [
        "not_positive",
        "no_number",
        "no_type",
        "no_date",
    ]
    assert [row.reason for row in quarantined[4:]] == [
        "superseded",
        "not_positive",
        "no_number",
        "not_positive",
        "no_date",
        "no_code",
    ]
    assert json.loads(quarantined[1].raw_values)["Amount (INR)"] == "1,000"
