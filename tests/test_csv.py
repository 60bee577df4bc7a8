"""Tests for the CSV reader. The malformed files are synthetic."""

import csv
import io
import random

import pytest

from fundloom.functions.csv_text import split_fields
from fundloom.sources.csv_files import MALFORMED_CSV_PREFIX, read_csv, write_csv
from fundloom.sources.csv_records import read_records
from tests.helpers import assert_rows_equal, collect_rows


@pytest.fixture
def small_splits(settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )


def write_text_file(path, text) -> str:
    path.write_bytes(text.encode())
    return str(path)


def parse_reference_records(text) -> list[list[str]]:
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def has_unclosed_quote(text) -> bool:
    return parse_reference_records(text + "\nend")[-1] != ["end"]


def generate_random_text(seed, length) -> str:
    return "".join(
        random.Random(seed).choices(
            ['"', '"', ",", ",", "\n", "\r", "\r\n", "a", "é", " "], k=length
        )
    )


def test_line_numbers_follow_file_name_and_split_order(spark, small_splits, tmp_path):
    for name, numbers in {
        "a b.csv": range(3),
        "b.csv": range(3, 4900),
        "c%.csv": range(4900, 5000),
    }.items():
        (tmp_path / name).write_text("n\n" + "".join(f"{n}\n" for n in numbers))
    expected = [(n + 2 + (n >= 3) + (n >= 4900), str(n)) for n in range(5000)]
    assert sorted(collect_rows(read_csv(spark, str(tmp_path)))) == expected


@pytest.mark.parametrize("line_end", ["\n", "\r"])
def test_large_file_is_read_in_parallel_and_matches_python_csv(
    spark, small_splits, tmp_path, line_end, monkeypatch
):
    text = (
        "," * 39
        + line_end
        + f'"{line_end * 9000}"{line_end}'
        + generate_random_text(1, 20_000)
    )
    text += '"' * has_unclosed_quote(text)
    partition_counts = []
    original_read_text = type(spark.read).text

    def spy_read_text(*args, **kwargs):
        lines_df = original_read_text(*args, **kwargs)
        partition_counts.append(lines_df.rdd.getNumPartitions())
        return lines_df

    monkeypatch.setattr(type(spark.read), "text", spy_read_text)
    rows = sorted(
        collect_rows(read_csv(spark, write_text_file(tmp_path / "any.csv", text)))
    )
    expected = [
        [value or None for value in record] + [None] * (40 - len(record))
        for record in parse_reference_records(text)
    ]
    assert [list(row[1:]) for row in rows] == expected[1:]
    assert partition_counts[0] > 5


def test_random_files_match_python_csv_with_small_max_group_rows(spark, tmp_path):
    texts = {
        f"{n:03}.csv": generate_random_text(n, 900 if n < 4 else n % 12)
        for n in range(120)
    }
    for name, text in texts.items():
        write_text_file(tmp_path / name, text)
    records = read_records(spark, str(tmp_path), max_group_rows=50)
    unclosed = {name for name, text in texts.items() if has_unclosed_quote(text)}
    assert {row.file[-7:] for row in records.unclosed.collect()} == unclosed
    rows = collect_rows(
        records.rows.orderBy("line_no").selectExpr(
            "right(file, 7)", split_fields("record")
        )
    )
    expected = [
        (name, record)
        for name in texts
        if name not in unclosed
        for record in parse_reference_records(texts[name])
    ]
    assert [row for row in rows if row[0] not in unclosed] == expected


def test_parses_valid_edge_cases(spark, tmp_path):
    text = '\N{BYTE ORDER MARK}"a",a,,Line_No\r\n1,2,3,"Desk 4, Tower B, Fort, Mumbai\n"\n\r\n'
    text += '"Goa" north\r\nGoa\rx"y,NA'
    raw_df = read_csv(spark, write_text_file(tmp_path / "odd[1].csv", text))
    assert raw_df.columns == ["line_no", "a", "a_2", "column_3", "Line_No_4"]
    assert [field.metadata["header"] for field in raw_df.schema[1:]] == [
        "a",
        "a",
        "",
        "Line_No",
    ]
    assert sorted(collect_rows(raw_df)) == [
        (2, "1", "2", "3", "Desk 4, Tower B, Fort, Mumbai\n"),
        (5, "Goa north", None, None, None),
        (6, "Goa", None, None, None),
        (7, 'x"y', "NA", None, None),
    ]


def test_round_trip_preserves_text_and_stored_line_numbers(spark, tmp_path):
    rows, path = [
        (10, ' say "x", y ', "#1"),
        (7, "two\nlines\\", None),
        (3, None, "é"),
    ], str(tmp_path / "_out.csv")
    write_csv(spark.createDataFrame(rows, "line_no long, a string, b string"), path)
    assert_rows_equal(read_csv(spark, path, line_no_from="line_no"), rows)
    with pytest.raises(Exception, match="lacks its line number"):
        read_csv(spark, path, line_no_from="a").collect()


@pytest.mark.parametrize(
    "ending",
    [
        "1,2,3\n",
        "1,2,",
        '"1,2\n3,4\n',
        '1,"2\n3,4\n',
        '1,"2\n3,4',
        '1,"2\n3,4\n\n',
        '1,"',
    ],
)
def test_malformed_record_fails_job_despite_column_pruning(spark, tmp_path, ending):
    with pytest.raises(Exception, match=MALFORMED_CSV_PREFIX):
        read_csv(
            spark, write_text_file(tmp_path / "bad.csv", f"a,b\n0,0\n{ending}")
        ).count()


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(ValueError, match="do not share a header"):
        read_csv(spark, str(tmp_path))
