"""Tests for the price feed. All payloads, including the malformed ones, are synthetic."""

import json
from datetime import date, datetime
from unittest.mock import patch
from urllib.error import HTTPError

import pyarrow as pa

from fundloom.plans.feed import queries
from fundloom.plans.feed.ingest import with_elements
from fundloom.plans.inputs import FundData
from fundloom.sources.feed_client import fetch, land_payloads
from fundloom.sources.landed_files import read_payload_files
from tests.helpers import (
    assert_rows_equal,
    read_csv_rows,
    write_raw_folder,
    collect_rows,
)

NOON = datetime(2025, 1, 1, 12)
VALID_BODY = (
    '{"meta": {}, "data": [{"date": "02-01-2024", "nav": "11"}, '
    '{"date": "01-01-2024", "nav": 10.50, "adj": "a,\\"b\\""}]}'
)

BODIES_BY_STATUS = {
    "ok": [
        VALID_BODY,
        ' \n{"data": [{}], "meta": null}\r\n',
        '{"meta": 1, "data": "x", "data": [{"nav": 1}]}',
        '{"meta": null, "data": [], "data": [{"nav": 1.10, "date": {"a": [1e2]}}], "seal": "x", "misfit": 1}',
    ],
    "bad_json": [
        None,
        "",
        "<html>",
        VALID_BODY[:-1],
        VALID_BODY + " x",
        VALID_BODY + "," + VALID_BODY,
        VALID_BODY + "]}",
        VALID_BODY.replace('"meta"', "'meta'"),
        '{"meta": NaN, "data": [{}]}',
        '{"meta": "a\tb", "data": [{}]}',
        '{"meta": 01, "data": [{}]}',
        '{"meta": 1, "data": [{},]}',
        "\N{BYTE ORDER MARK}" + VALID_BODY,
    ],
    "bad_structure": [
        "null",
        "7",
        '"text"',
        f"[{VALID_BODY}]",
        json.dumps(VALID_BODY),
        '{"Meta": 1, "data": [{}]}',
        '{"meta": {"data": 1}}',
    ],
    "no_rows": [
        *(
            f'{{"meta": 1, "data": {data}}}'
            for data in ["[]", "null", "{}", '"[{}]"', "[{}, 1]", "[{}, null]", "[[]]"]
        ),
        *(
            f'{{"meta": 1, "data": [{{}}], "data": {data}}}'
            for data in ["[]", "null", "3", "{}", "[{}, 1]"]
        ),
    ],
}


def test_validation_assigns_expected_statuses(spark, tmp_path):
    cases = [
        (200, body, status)
        for status, bodies in BODIES_BY_STATUS.items()
        for body in bodies
    ]
    cases += [
        (None, VALID_BODY, "http_error"),
        (400, "x", "http_error"),
        (399, VALID_BODY, "ok"),
    ]
    raw_dir = write_raw_folder(
        tmp_path,
        nav_payloads=[
            (n, "A", NOON, code, body) for n, (code, body, _) in enumerate(cases)
        ]
        * 2,
    )
    actual = sorted(collect_rows(queries.validate_payloads(spark, raw_dir)))
    assert [
        (*case[:2], row[2]) for case, row in zip(cases, actual, strict=True)
    ] == cases
    assert actual[0][3:] == (2, 2)


def test_flatten_preserves_raw_field_text(spark, tmp_path):
    lone_surrogate = json.dumps("x" + chr(0xD800))
    element = '{"a": "old", "n": 1.50E2, "o": {"k": [1.0, "]"]} , "t": true, "z": null, "a": " \\n", "h": '
    element += lone_surrogate + "}"
    raw_dir = write_raw_folder(
        tmp_path,
        nav_payloads=[(1, "A", NOON, 200, f' {{"meta": 0, "data": [{{}}, {element}]}}')]
        * 2,
    )
    fields = {
        "a": " \n",
        "n": "1.50E2",
        "o": '{"k": [1.0, "]"]}',
        "t": "true",
        "z": None,
        "h": "x?",
    }
    assert_rows_equal(
        queries.flatten_payloads(spark, raw_dir),
        [(1, "A", 2, *field) for field in fields.items()],
    )


def test_payloads_with_string_fields_bypass_python_parser(spark, tmp_path, monkeypatch):
    def stub_element_maps(bodies):
        assert bodies.null_count == len(bodies)
        return pa.nulls(len(bodies), pa.list_(pa.map_(pa.string(), pa.string())))

    monkeypatch.setattr("fundloom.plans.feed.ingest.element_maps", stub_element_maps)
    body = '{"meta": {"code": 7}, "data": [{}, {"a": "old", "b": null, "a": "\\u00e9\\"]}"}], "status": "SUCCESS"}'
    payloads = [
        (1, "A", NOON, 200, body),
        *[(2, "A", NOON, 200, body)] * 2,
        (3, "A", NOON, 200, body[:-1]),
    ]
    expected = [
        (fetch_id, "A", 2, *field)
        for fetch_id in (1, 2)
        for field in [("a", 'é"]}'), ("b", None)]
    ]
    assert_rows_equal(
        queries.flatten_payloads(
            spark, write_raw_folder(tmp_path, nav_payloads=payloads)
        ),
        expected,
    )


def test_with_elements_assigns_same_statuses_as_validation(spark, tmp_path):
    cases = [
        (body, status) for status, bodies in BODIES_BY_STATUS.items() for body in bodies
    ]
    cases += [
        (body.replace("10.50", '"10.50"'), status)
        for body, status in cases
        if body and body[0] != '"'
    ]
    raw_dir = write_raw_folder(
        tmp_path,
        nav_payloads=[(n, "A", NOON, 200, body) for n, (body, _) in enumerate(cases)],
    )
    assert_rows_equal(
        with_elements(FundData(spark, raw_dir).payloads()).select("body", "status"),
        cases,
    )


def test_latest_nav_is_selected_by_date_and_ignores_failed_fetch(spark, tmp_path):
    raw_dir = write_raw_folder(
        tmp_path,
        nav_payloads=[(1, "A", NOON, 200, VALID_BODY), (2, "A", NOON, 500, "")],
    )
    assert_rows_equal(
        queries.latest_feed_nav(spark, raw_dir),
        [("A", date(2024, 1, 2), 11.0, date(2024, 1, 1), 10.5, 11 / 10.5 - 1)],
    )


def test_ingest_from_json_files(spark, tmp_path):
    long_name = "é" * 300
    (tmp_path / "feed_schemes.csv").write_text(
        f"scheme_name,scheme_code\nA&B (G),1\nA B [G],1\n{long_name},1\nEmpty,2\nBroken,3\nAbsent,4\n",
        "utf-8",
    )
    (tmp_path / "nav_payloads").mkdir()
    for code, body in {
        1: VALID_BODY,
        2: '{\n  "meta": 1,\n  "data": []\n}',
        3: "",
        9: VALID_BODY,
    }.items():
        (tmp_path / "nav_payloads" / f"nav_{code}.json").write_text(body)
    output_dir = tmp_path / "out"
    report = {
        row.scheme_name: row
        for row in queries.ingest_nav_feed(
            spark, str(tmp_path), str(output_dir)
        ).collect()
    }

    assert [
        report[name].status for name in (long_name, "Empty", "Broken", "Absent")
    ] == ["ok", "no_rows", "bad_json", "missing"]
    assert report["A&B (G)"][5:] == (2, "adj,date,nav", date(2024, 1, 1), 10.5)
    archived = dict(
        collect_rows(
            read_payload_files(spark, output_dir).select("scheme_code", "body")
        )
    )
    assert {code: json.loads(body) for code, body in archived.items()} == {
        "1": json.loads(VALID_BODY),
        "2": {"meta": 1, "data": []},
    }
    assert read_csv_rows(output_dir / "nav_1_A_B__G.csv") == [
        {"adj": "", "date": "02-01-2024", "nav": "11"},
        {"adj": 'a,"b"', "date": "01-01-2024", "nav": "10.50"},
    ]


def test_rerun_overwrites_updated_scheme_and_keeps_output_of_failed_scheme(
    spark, tmp_path
):
    schemes = [("One", "1"), ("Two", "2")]
    output_dir = tmp_path / "out"
    first_batch = [(1, "1", NOON, 200, VALID_BODY), (2, "2", NOON, 200, VALID_BODY)]
    second_batch = [
        (3, "1", NOON, 200, '{"meta": 0, "data": [{"x": 1}]}'),
        (4, "2", NOON, 503, None),
    ]
    for payloads in (first_batch, first_batch + second_batch):
        queries.ingest_nav_feed(
            spark,
            write_raw_folder(
                tmp_path / "raw", feed_schemes=schemes, nav_payloads=payloads
            ),
            str(output_dir),
        )
    assert (output_dir / "nav_1_One.csv").read_text() == "x\n1\n"
    assert (output_dir / "nav_2.json").read_text() == VALID_BODY
    assert len(list(output_dir.iterdir())) == 4


def test_land_payloads_fetches_each_code_once_per_run_and_records_failures(
    spark, tmp_path
):
    (tmp_path / "a b.json").write_text(VALID_BODY)
    schemes_df = spark.createDataFrame(
        [("a b",), ("a b",), ("absent",)], "scheme_code string"
    )
    for _ in range(2):
        land_payloads(
            schemes_df,
            tmp_path.as_uri() + "/{code}.json",
            str(tmp_path / "nav_payloads.parquet"),
            2,
        )
    statuses_df = queries.validate_payloads(spark, str(tmp_path)).select(
        "scheme_code", "status"
    )
    assert_rows_equal(statuses_df, [("a b", "ok"), ("absent", "http_error")] * 2)


def test_fetch_returns_status_on_http_error_and_none_on_timeout():
    with patch(
        "urllib.request.urlopen",
        side_effect=[HTTPError("", 503, "", {}, None), TimeoutError()],
    ):
        assert [fetch("https://feed.example/1", 1) for _ in range(2)] == [
            (503, None),
            (None, None),
        ]
