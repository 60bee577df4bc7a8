"""Test data quality summaries and name matching. The malformed files and all names are synthetic."""

import pytest

from fundloom.plans.deliveries import queries as deliveries
from fundloom.plans.deliveries.matching import extract_delivered_funds, match_names
from fundloom.plans.inputs import FundData
from fundloom.plans.quality.queries import (
    data_quality_summary,
    infer_column_types,
    preview_rows,
    profile_shape,
)
from tests.helpers import (
    assert_rows_equal,
    read_csv_rows,
    get_explain_output,
    write_raw_folder,
    collect_rows,
)

MISSING_MASTER_MESSAGE = (
    "fund_master dataset not found; expected file name like fund_master.csv."
)

# Each case pairs a folder's input files with the expected summary lines.
FOLDER_CASES = [
    (
        {
            "Fund Master.csv": "Code,AMC,Risk\n1,H,NA\n1,H,\n 2,,Low\n",
            "a.csv": "x,x\n",
            "b.csv": "",
            "nav_history.csv": "code,date\n1,never\n",
            "skipped.txt": "",
        },
        [
            "Fund Master: Missing values present in 2 column(s): AMC, Risk, 1 duplicate row(s)",
            "a: Empty dataset, Duplicate column names detected",
            "Failed to read b.csv: no header record",
            "nav_history: no obvious anomalies detected.",
            "Detected 2 unique AMFI/scheme codes in fund_master.",
            "1 AMFI codes from fund_master are missing in nav_history.",
        ],
    ),
    (
        {"fund_master.csv": "code\n1\n", "navhistory.csv": "code\n1\n"},
        [
            "fund_master: no obvious anomalies detected.",
            "navhistory: no obvious anomalies detected.",
            "Fund house column not detected in fund_master.",
            "Detected 1 unique AMFI/scheme codes in fund_master.",
            "All AMFI codes in fund_master exist in nav_history.",
        ],
    ),
    (
        {"fund_master.csv": 'code,amc\n"1,H\n', "nav_history.csv": "id\n1\n"},
        [
            "Failed to read fund_master.csv: a quote is never closed",
            "nav_history: no obvious anomalies detected.",
            MISSING_MASTER_MESSAGE,
            "nav_history found, but fund_master was not available for code validation.",
        ],
    ),
    (
        {
            "_extra.csv": "Line_No,line_no\n1,\n",
            "long.csv": "a\n1,2",
            "open.csv": 'a,b\n1,"x\n2,y\n\n',
        },
        [
            "_extra: Missing values present in 1 column(s): line_no",
            "Failed to read long.csv: a record is longer than the header",
            "Failed to read open.csv: a quote is never closed",
            MISSING_MASTER_MESSAGE,
        ],
    ),
    ({"readme.txt": ""}, ["No CSV datasets found."]),
]


def read_summary_lines(processed_dir, delivery_id):
    part_files = sorted(
        (processed_dir / "delivery_summaries" / f"delivery_id={delivery_id}").glob(
            "part-*"
        )
    )
    return [
        line
        for part_file in part_files
        for line in part_file.read_text("utf-8").splitlines()
    ]


@pytest.mark.parametrize(("files", "lines"), FOLDER_CASES)
def test_raw_folder_quality_summary(spark, tmp_path, files, lines):
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    assert collect_rows(
        data_quality_summary(spark, str(tmp_path), str(tmp_path / "out"))
    ) == list(enumerate(lines, start=1))
    assert (tmp_path / "out" / "data_quality_summary.txt").read_text(
        "utf-8"
    ).splitlines() == lines


def test_delivery_summaries_match_raw_folder_summaries(spark, tmp_path):
    files = [
        (delivery_id, *file)
        for delivery_id, (folder, _) in enumerate(FOLDER_CASES)
        for file in folder.items()
    ]
    raw_dir = write_raw_folder(
        tmp_path, delivery_files=[(-n, *file) for n, file in enumerate(files)]
    )
    deliveries.delivery_quality_report(spark, raw_dir, str(tmp_path / "out"))
    for delivery_id, (_, lines) in enumerate(FOLDER_CASES):
        assert read_summary_lines(tmp_path / "out", delivery_id) == lines


def test_summary_is_ordered_across_tasks_and_rerun_removes_stale_output(
    spark, tmp_path, many_tasks
):
    for n_files, n_deliveries in [(200, 2), (2, 1)]:
        files = [
            (n, n % n_deliveries, f"{n:03}.csv", "a\n1")
            for n in reversed(range(n_files))
        ]
        deliveries.delivery_quality_report(
            spark,
            write_raw_folder(tmp_path / "raw", delivery_files=files),
            str(tmp_path),
        )
        lines = [
            f"{n:03}: no obvious anomalies detected."
            for n in range(0, n_files, n_deliveries)
        ]
        assert read_summary_lines(tmp_path, 0) == [*lines, MISSING_MASTER_MESSAGE]
    assert read_summary_lines(tmp_path, 1) == []


def test_profiles_every_readable_csv_in_raw_folder(spark, tmp_path, caplog):
    for name, text in {
        "nav_history": "code,nav\nA,1.5\n",
        "holdings": "n,n\n1,\n1,\n",
        "broken": "a\n1,2",
    }.items():
        (tmp_path / f"{name}.csv").write_text(text)
    assert_rows_equal(
        profile_shape(spark, str(tmp_path)),
        [("holdings", 2, 2, 1, 1), ("nav_history", 1, 2, 0, 0)],
    )
    assert "broken.csv is left out: a record is longer than the header" in caplog.text
    expected_types = [("holdings", "n", "integer"), ("holdings", "n", "float")]
    expected_types += [("nav_history", "code", "text"), ("nav_history", "nav", "float")]
    assert_rows_equal(
        infer_column_types(spark, str(tmp_path)).drop("column_no"), expected_types
    )
    expected_preview = [("n", "1"), ("n", None), ("code", "A"), ("nav", "1.5")]
    assert_rows_equal(
        preview_rows(spark, str(tmp_path))
        .where("row_no = 1")
        .select("column_name", "value"),
        expected_preview,
    )


def test_folder_and_table_sources_are_described_and_staged_identically(spark, tmp_path):
    files = {
        "_a b.csv": 'line_no,x\r\n1,"Hill" north\r\r2,"two\nlines"\nNA',
        "header.csv": "h",
        "empty.csv": "",
        "open.csv": 'a\n"1\n',
        "long.csv": "a\n1,2\n",
        "notes.txt": "x",
    }
    (tmp_path / "csv").mkdir()
    for name, text in files.items():
        (tmp_path / "csv" / name).write_bytes(text.encode())
    raw_dir = write_raw_folder(
        tmp_path / "raw",
        delivery_files=[(n, 0, *file) for n, file in enumerate(files.items())],
    )
    expected_descriptions = [
        (0, "_a b", 3, 2, 1, "line_no", "float", "1", "2", None, None, None),
        (0, "_a b", 3, 2, 2, "x", "text", "Hill north", "two\nlines", None, None, None),
        (0, "header", 0, 1, 1, "h", "text", *[None] * 5),
        *((0, name, None, None, 0, *[None] * 7) for name in ("empty", "open", "long")),
    ]
    values = {1: ("1", "Hill north"), 2: ("2", "two\nlines"), 3: (None, None)}
    expected_staged = [
        (n, i + 1, ["line_no", "x"][i], row[i], None)
        for n, row in values.items()
        for i in (0, 1)
    ]
    expected_errors = {
        "empty.csv": "no_record",
        "open.csv": "unclosed_quote",
        "long.csv": "long_record",
    }
    expected_staged += [(0, 0, None, None, error) for error in expected_errors.values()]
    for folder in (None, str(tmp_path / "csv")):
        assert_rows_equal(
            deliveries.describe_csv_folder(spark, raw_dir, folder, str(tmp_path)).drop(
                "file_id"
            ),
            expected_descriptions,
        )
        assert {
            row["file_name"]: row["problem"]
            for row in read_csv_rows(tmp_path / "unreadable_files.csv")
        } == expected_errors
        assert_rows_equal(
            deliveries.stage_csv_records(spark, raw_dir, folder, str(tmp_path)).drop(
                "file_id"
            ),
            expected_staged,
        )
        quarantined = (
            spark.read.parquet(str(tmp_path / "quarantined_files"))
            .orderBy("part_no")
            .collect()
        )
        assert {part.file_name: part.problem for part in quarantined} == expected_errors
        assert all(
            "".join(part.text for part in quarantined if part.file_name == name)
            == files[name]
            for name in expected_errors
        )


def test_invalid_files_are_reported_without_blocking_valid_files(spark, tmp_path):
    contents = [
        "code,date,nav\nA,1-1-2024,5",
        "date\n1-1-2024",
        "code,date,nav\nA,1-1-2024,5,6",
    ]
    raw_dir = write_raw_folder(
        tmp_path,
        delivery_files=[
            (n, n, "nav_history.csv", text) for n, text in enumerate(contents)
        ],
    )
    assert (
        deliveries.clean_delivered_nav(spark, raw_dir, str(tmp_path / "out")).count()
        == 1
    )
    assert (
        len(read_csv_rows(tmp_path / "out" / "delivered_nav_history_cleaned.csv")) == 1
    )
    errors = {
        row["delivery_id"]: row["fault"]
        for row in read_csv_rows(tmp_path / "out" / "delivered_nav_history_skipped.csv")
    }
    assert errors == {
        "1": "no column for amfi_code, nav",
        "2": "a record is longer than the header",
    }


def test_column_bound_to_two_roles_is_flagged_as_shared(spark, tmp_path):
    raw_dir = write_raw_folder(
        tmp_path, delivery_files=[(1, 1, "NAV History.csv", "nav_date,NAV")]
    )
    bindings_df = deliveries.bind_column_roles(spark, raw_dir).select(
        "role", "column_no", "shared"
    )
    assert_rows_equal(
        bindings_df, [("amfi_code", None, False), ("date", 1, True), ("nav", 1, True)]
    )


def test_fuzzy_matching_tolerates_typos_but_not_different_numbers_or_plans(
    spark, tmp_path
):
    master_rows = [
        ("1", "Alder Évolution Mid Cap Fund Series 7 Direct Growth"),
        ("2", "Birch Harbour Gilt Fund Series 1 Tranche 2"),
        ("2", "Birch Renamed Bond Fund"),
        ("3", "Cedar Savers' Liquid Fund"),
        ("4", "Cedar Savers' Liquid Fund"),
    ]
    cases = {
        "ALDER EVOLUTION MIDCAP Sr.7 - Dir (G)": ("1", "same_words", False),
        "Alder Evolutoin Mid Cap Series 7 Direct Growth": ("1", "misspelt_word", False),
        "Alder Evolution Mid Cap Equity Series 7 Direct Growth": (
            "1",
            "extra_word",
            False,
        ),
        "Alder Mid Cap Series 7 Direct Growth": ("1", "missing_word", False),
        "Birch Harbour Gilt Series 1 Tranche 2": ("2", "same_words", False),
        "Cedar Savers Liquid": ("4", "same_words", True),
        **dict.fromkeys(
            [
                "Alder Evolution Mid Cap Series 8 Direct Growth",
                "Alder Evolution Mid Cap Series 7 Regular Growth",
                "Alder Evolution Small Cap Series 7 Direct Growth",
                "Birch Harbour Gilt Series 2 Tranche 1",
                "???",
            ],
            (None, "unmatched", False),
        ),
    }
    content = "\n".join(
        ["code,name", "1,Has a listed code", *(f"x,{name}" for name in cases)]
    )
    raw_dir = write_raw_folder(
        tmp_path,
        fund_master=master_rows,
        delivery_files=[(1, 1, "fund_master.csv", content)],
    )
    matches = deliveries.match_scheme_names(spark, raw_dir).collect()
    assert {
        row.delivered_name: (row.amfi_code, row.match_kind, row.ambiguous)
        for row in matches
    } == cases


def test_name_matching_recovers_held_out_codes(spark, data_root):
    data = FundData(spark, data_root / "sf0.1")
    labeled_df = extract_delivered_funds(data.deliveries()).join(
        data.funds.selectExpr("amfi_code AS delivered_code"), "delivered_code"
    )
    matches_df = match_names(
        labeled_df.select("delivered_name").distinct(), data.master
    )
    rows = labeled_df.join(matches_df, "delivered_name", "left").collect()
    unambiguous_matches = [row for row in rows if row.amfi_code and not row.ambiguous]
    assert len(unambiguous_matches) >= 0.9 * len(rows)
    assert all(row.amfi_code == row.delivered_code for row in unambiguous_matches)


def test_master_name_join_keys_are_not_broadcast(spark, tmp_path):
    master_df = FundData(
        spark,
        write_raw_folder(tmp_path, fund_master=[("A", "Alder Mountain Equity Fund")]),
    ).master
    matches_df = match_names(
        spark.createDataFrame([("Alder Montain Equity",)], "delivered_name string"),
        master_df,
    )
    assert_rows_equal(
        matches_df.select("amfi_code", "match_kind"), [("A", "misspelt_word")]
    )
    assert "Broadcast" not in get_explain_output(matches_df)
