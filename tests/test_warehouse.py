import gzip
import json
from datetime import date, datetime

import pytest

from fundloom.plans.inputs import FundData
from fundloom.plans.warehouse import queries, star
from fundloom.plans.warehouse.constraints import count_constraint_violations
from fundloom.plans.warehouse.load import IncompleteLoadError, Warehouse, run_load
from fundloom.plans.warehouse.merges import FundScd2Dimension
from fundloom.plans.warehouse.schema import TABLES
from fundloom.sources.roles import MissingColumnError
from fundloom.sources.tables import create_empty_table
from tests.helpers import (
    assert_rows_equal,
    read_csv_rows,
    write_raw_folder,
    collect_rows,
    stated,
)

INPUT_FILES = {
    "Fund Master.csv": (
        "AMFI Code,Fund Name,AMC,Sub Category,Category\nA,Old,H,x,y\nB,Birch,H,Gilt,Debt\nA,Alder,,Mid,Equity\n"
    ),
    "nav_history.csv": "code,date,nav,Source\nB,30-01-2024,10,feed\nB,02-02-2024,14,\nZ,31-01-2024,1,\n",
    "investor_transactions.csv": "date,amount,type,code\n29-01-2024,5,sip,A\n03-02-2024,2,sell,\n01-01-2000,0,sip,A\n",
    "scheme_performance.csv": (
        "code,date,11Y %,Return (1 year),expense,AUM\nA,31-01-2024,9,7,1.5%,80\nA,01-02-2024,9,8,x,90\n"
    ),
}
EXPECTED_ROW_COUNTS = {
    "dim_fund": 2,
    "dim_date": 6,
    "fact_nav": 5,
    "fact_transactions": 2,
    "fact_performance": 2,
    "fact_aum": 2,
}


def csv_folder(path, files):
    path.mkdir()
    for name, text in files.items():
        (path / name).write_text(text)
    return str(path)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("load")
    run_load(
        FundData(spark, csv_folder(base_dir / "raw", INPUT_FILES)),
        str(base_dir / "processed"),
        str(base_dir / "warehouse"),
    )
    return base_dir


def test_csv_load_populates_all_tables_with_declared_schemas(spark, loaded):
    warehouse = Warehouse(spark, loaded / "warehouse")
    assert dict(collect_rows(warehouse.row_counts())) == EXPECTED_ROW_COUNTS
    for name, table in TABLES.items():
        assert (
            spark.read.parquet(str(loaded / "warehouse" / name)).dtypes
            == create_empty_table(spark, table.columns).dtypes
        )
    assert_rows_equal(
        warehouse.table("dim_fund"),
        [
            (1, "A", "Alder", None, "Equity", "Mid", None, 1.5, 90.0),
            (2, "B", "Birch", "H", "Debt", "Gilt", None, None, None),
        ],
    )
    assert_rows_equal(
        warehouse.table("fact_performance").select("return_1y", "return_1m"),
        [(7.0, None), (8.0, None)],
    )
    first_navs_df = warehouse.table("fact_nav").where("nav_id <= 2")
    assert_rows_equal(
        first_navs_df,
        [(1, "B", 20240130, 10.0, "feed"), (2, "B", 20240131, 10.0, None)],
    )
    assert sorted(
        len(read_csv_rows(dataset)) for dataset in (loaded / "processed").iterdir()
    ) == [2, 2, 5]


def test_reports_are_written_sorted_and_tables_remain_queryable(spark, loaded):
    counts_df = queries.run_warehouse_reports(
        spark, str(loaded / "raw"), str(loaded / "warehouse"), str(loaded / "reports")
    )
    assert all(
        len(read_csv_rows(loaded / "reports" / f"{name}.csv")) == n
        for name, n in collect_rows(counts_df)
    )
    assert [
        row["avg_nav"]
        for row in read_csv_rows(loaded / "reports" / "monthly_avg_nav.csv")
    ] == ["10.0", "12.0"]
    weekdays_df = spark.sql(
        "SELECT weekday_name FROM fact_transactions JOIN dim_date USING (date_id) ORDER BY date"
    )
    assert collect_rows(weekdays_df) == [("Monday",), ("Saturday",)]


def test_missing_datasets_are_skipped_and_logged(spark, tmp_path, caplog):
    raw_dir = csv_folder(
        tmp_path / "raw", {"nav_history.csv": INPUT_FILES["nav_history.csv"]}
    )
    counts_df = queries.load_warehouse(
        spark, raw_dir, str(tmp_path / "processed"), str(tmp_path / "warehouse")
    )
    assert dict(collect_rows(counts_df)) == {
        **dict.fromkeys(TABLES, 0),
        "fact_nav": 5,
        "dim_date": 4,
    }
    assert "investor_transactions" in caplog.text


def test_missing_column_fails_load_before_any_write(spark, tmp_path):
    raw_dir = csv_folder(
        tmp_path / "raw", {**INPUT_FILES, "scheme_performance.csv": "code\nA\n"}
    )
    with pytest.raises(MissingColumnError):
        queries.load_warehouse(
            spark, raw_dir, str(tmp_path / "processed"), str(tmp_path / "warehouse")
        )
    assert [path.name for path in tmp_path.iterdir()] == ["raw"]


def test_incomplete_load_blocks_reads_until_rerun_succeeds(spark, tmp_path):
    output_dirs = str(tmp_path / "processed"), str(tmp_path / "warehouse")
    malformed_dir = csv_folder(
        tmp_path / "broken",
        {**INPUT_FILES, "nav_history.csv": "code,date,nav\nA,1-1-2024,1,2\n"},
    )
    with pytest.raises(Exception, match="longer than the header. See line 2"):
        queries.load_warehouse(spark, malformed_dir, *output_dirs)
    with pytest.raises(IncompleteLoadError):
        Warehouse(spark, output_dirs[1]).tables()
    assert (
        dict(
            collect_rows(
                queries.load_warehouse(
                    spark, csv_folder(tmp_path / "raw", INPUT_FILES), *output_dirs
                )
            )
        )
        == EXPECTED_ROW_COUNTS
    )


def test_counts_constraint_violations(spark):
    rows_by_table = {
        "dim_fund": [
            {"fund_id": 1, "amfi_code": "A"},
            {"fund_id": 1, "amfi_code": "A"},
            {},
            {},
        ],
        "dim_date": [{"date_id": 1, "date": date(2024, 1, 1)}],
        "fact_nav": [
            {"nav_id": 1, "amfi_code": "A", "date_id": 2},
            {"nav_id": 2, "amfi_code": "Z"},
            {"nav_id": 3, "date_id": 2},
        ],
        "fact_aum": [{"aum_id": 1, "amfi_code": "A", "date_id": 1}, {"aum_id": 2}],
    }
    tables = {
        name: spark.createDataFrame(rows_by_table.get(name, []), table.columns)
        for name, table in TABLES.items()
    }
    violation_counts = collect_rows(count_constraint_violations(tables))
    assert len(violation_counts) == 20
    assert {row for row in violation_counts if row[-1]} == {
        ("dim_fund", "primary_key", "fund_id", 3),
        ("dim_fund", "unique", "amfi_code", 1),
        ("dim_fund", "not_null", "amfi_code", 2),
        ("fact_nav", "not_null", "amfi_code", 1),
        ("fact_nav", "not_null", "date_id", 1),
        ("fact_nav", "foreign_key", "amfi_code", 1),
        ("fact_nav", "foreign_key", "date_id", 2),
    }


def test_dim_date_supports_fiscal_year(spark):
    fact_df = spark.createDataFrame([(20210331,), (None,), (20210401,)], "date_id int")
    dim_date_df = star.dim_date([fact_df], fiscal_start_month=4).select(
        "quarter", "month_name", "weekday", "week_of_year"
    )
    assert collect_rows(dim_date_df) == [("Q4", "March", 2, 13), ("Q1", "April", 3, 13)]


def test_feed_merge_forward_fills_corrections_and_is_idempotent(spark, tmp_path):
    body = json.dumps(
        {
            "meta": {},
            "data": [
                {"date": f"0{day}-01-2024", "nav": nav}
                for day, nav in [(2, 5), (4, 2), (6, 3)]
            ],
        }
    )
    raw_dir = write_raw_folder(
        tmp_path / "raw",
        nav_history=[("A", "01-01-2024", "1"), ("A", "04-01-2024", "2")],
        nav_payloads=[(1, "A", datetime(2024, 2, 1), 200, body)],
    )
    expected = [
        (1.0, "history", "unchanged"),
        (5.0, "feed", "updated"),
        (5.0, "filled", "updated"),
        (2.0, "feed", "unchanged"),
        (2.0, "filled", "inserted"),
        (3.0, "feed", "inserted"),
    ]
    for expected_rows in (
        expected,
        [(nav, origin, "unchanged") for nav, origin, _ in expected],
    ):
        merged_df = queries.merge_feed_into_fact_nav(
            spark, raw_dir, str(tmp_path / "warehouse")
        )
        assert (
            collect_rows(merged_df.orderBy("date").drop("amfi_code", "date"))
            == expected_rows
        )


def test_merged_navs_are_queryable_and_rerun_picks_up_new_history(spark, tmp_path):
    body = json.dumps(
        {
            "meta": {},
            "data": [
                {"date": "02-01-2024", "nav": "9"},
                {"date": "04-01-2024", "nav": "8"},
            ],
        }
    )
    history = [("A", "01-01-2024", "1", "desk"), ("A", "02-01-2024", "2", "desk")]
    payloads = [(1, "A", datetime(2024, 2, 1), 200, body)]
    warehouse_dir = str(tmp_path / "warehouse")

    def merge_and_query_navs(input_dir):
        queries.merge_feed_into_fact_nav(spark, input_dir, warehouse_dir)
        Warehouse(spark, warehouse_dir).open_to_sql()
        return spark.sql(
            "SELECT nav_id, amfi_code, day, nav, source FROM fact_nav JOIN dim_date USING (date_id)"
        )

    raw_dir = write_raw_folder(
        tmp_path / "raw", nav_history=history, nav_payloads=payloads
    )
    queries.load_warehouse(spark, raw_dir, warehouse=warehouse_dir)
    expected = [
        (1, "A", 1, 1.0, "desk"),
        (2, "A", 2, 9.0, "feed"),
        (3, "A", 3, 9.0, None),
        (4, "A", 4, 8.0, "feed"),
    ]
    assert_rows_equal(merge_and_query_navs(raw_dir), expected)

    history += [
        ("A", "02-01-2024", "3"),
        ("A", "03-01-2024", "4"),
        ("B", "05-01-2024", "5"),
    ]
    expected[2:] = [(3, "A", 3, 4.0, None), expected[3], (5, "B", 5, 5.0, None)]
    assert_rows_equal(
        merge_and_query_navs(
            write_raw_folder(
                tmp_path / "later", nav_history=history, nav_payloads=payloads
            )
        ),
        expected,
    )


def test_unlisted_fund_backfill_is_idempotent(spark, tmp_path):
    metas = [
        {"scheme_name": "Old"},
        {"scheme_name": "Zé", "fund_house": 7, "scheme_category": "7"},
        {"scheme_name": 1},
    ]
    bodies = [
        *(json.dumps({"meta": meta, "data": []}) for meta in metas),
        '{"meta": {"scheme_name": "Broken"}}',
    ]
    raw_dir = write_raw_folder(
        tmp_path / "raw",
        fund_master=[("A", "Alder")],
        nav_history=[
            ("A", "01-01-2024", "1"),
            ("Z", "01-01-2024", "1"),
            ("Z", "03-01-2024", "1"),
        ],
        investor_transactions=[
            (code, None, "01-01-2024", "sip", "1") for code in ("Y", "Z", None)
        ],
        nav_payloads=[
            (n, " Z", datetime(2024, 2, 1), 200, body) for n, body in enumerate(bodies)
        ],
    )
    warehouse = run_load(FundData(spark, raw_dir), None, str(tmp_path / "warehouse"))
    for _ in range(2):
        backfilled_df = queries.backfill_unlisted_funds(spark, raw_dir, warehouse.path)
        assert_rows_equal(
            backfilled_df,
            [("Y", 1, None, None, None, None), ("Z", 4, 1, "Zé", None, "7")],
        )
    funds_df = warehouse.table("dim_fund").select("fund_id", "amfi_code", "fund_name")
    assert_rows_equal(funds_df, [(1, "A", "Alder"), (2, "Y", None), (3, "Z", "Zé")])


@pytest.mark.parametrize("max_group_rows", [100, 2])
def test_scd2_merge_is_independent_of_batching_and_replays(
    spark, tmp_path, max_group_rows
):
    fund_names = ["x", "x", "y", None, "NA", "x", "x", "z", "z"]
    raw_dir = write_raw_folder(
        tmp_path / "raw",
        fund_master=[*(("A", name) for name in fund_names), ("B",), (None, "x")],
    )
    master_df = FundData(spark, raw_dir).master
    dimension = FundScd2Dimension(spark, tmp_path / "versions")
    for first_line, last_line in [(1, 1), (2, 4), (5, 11), (2, 4), (5, 11)]:
        merged_df = dimension.merge(
            master_df.where(f"line_no BETWEEN {first_line} AND {last_line}"),
            max_group_rows,
        )
    assert_rows_equal(merged_df, stated(raw_dir, "merge_fund_versions"))
    assert merged_df.count() == 6


def test_large_cleaned_datasets_are_compressed_with_identical_content(
    spark, tmp_path, loaded, settings
):
    settings({"spark.fundloom.maxPlainCsvRows": "2"})
    queries.load_warehouse(
        spark,
        str(loaded / "raw"),
        str(tmp_path / "processed"),
        str(tmp_path / "warehouse"),
    )
    gzip_parts = sorted(
        tmp_path.glob("processed/nav_history_cleaned.csv/part-*.csv.gz")
    )
    plain_parts = sorted(loaded.glob("processed/nav_history_cleaned.csv/part-*.csv"))
    assert plain_parts and [
        gzip.decompress(part.read_bytes()) for part in gzip_parts
    ] == [part.read_bytes() for part in plain_parts]
    assert (
        len(read_csv_rows(tmp_path / "processed" / "investor_transactions_cleaned.csv"))
        == 2
    )
    assert list(tmp_path.glob("warehouse/fact_nav/*.zstd.parquet"))
