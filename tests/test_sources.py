from types import SimpleNamespace

import pytest

from fundloom.session import get_shared_folder
from fundloom.sources.landed_files import read_delivered_folders, read_payload_files
from fundloom.sources.named_files import (
    CONTINUATION_MARKER,
    encode_name_part_expr,
    write_named_files,
)
from fundloom.sources.raw_folder import RawFolder
from fundloom.sources.roles import ROLES, MissingColumnError, bind_roles
from fundloom.sources.tables import UpsertTable
from tests.helpers import assert_rows_equal, collect_rows


def test_exact_header_matches_take_precedence_over_substring_matches():
    bindings = bind_roles(
        ["Scheme-Code", "nav_date", "Net Asset Value"], ROLES["history"]
    )
    assert bindings == {
        "amfi_code": "Scheme-Code",
        "date": "nav_date",
        "nav": "Net Asset Value",
    }


def test_column_is_bound_to_at_most_one_role():
    assert (
        bind_roles(["code", "nav date", "nav (INR)"], ROLES["history"])["nav"]
        == "nav (INR)"
    )
    with pytest.raises(MissingColumnError, match="nav"):
        bind_roles(["code", "nav date"], ROLES["history"])


def test_dataset_is_resolved_by_file_name_alias(spark, tmp_path):
    (tmp_path / "Fund Master.csv").write_text("code\n7\n")
    folder = RawFolder(spark, tmp_path)
    assert folder.dataset("fund_master").first().code == "7"
    assert not folder.has("nav_history")
    with pytest.raises(FileNotFoundError):
        folder.dataset("nav_history")


def test_scheme_code_is_parsed_from_payload_file_name(spark, tmp_path):
    for name, text in {
        "nav_1 é.json": "{\n}",
        "2+%.json": "",
        "notes.txt": "x",
    }.items():
        (tmp_path / name).write_text(text)
    assert_rows_equal(
        read_payload_files(spark, tmp_path).select("scheme_code", "body"),
        [("1 é", "{\n}"), ("2+%", "")],
    )


def test_each_folder_gets_a_distinct_delivery_id(spark, tmp_path):
    for name, text in {
        "a/x.csv": "1",
        "a/_y.csv": "",
        "_b/x.csv": "2",
        "_b/c/.x.csv": "3",
        "x.csv": "4",
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    delivery_id_by_content = {
        row.content: row.delivery_id
        for row in read_delivered_folders(spark, tmp_path).collect()
    }
    assert delivery_id_by_content["1"] == delivery_id_by_content[""]
    assert (
        len(delivery_id_by_content) == 5
        and len(set(delivery_id_by_content.values())) == 4
    )


def test_scheme_codes_round_trip_through_file_names(spark, tmp_path):
    codes = [("../up",), ("a_b c+%*",), ("é",), ("長" * 200,), ("長" * 200 + "x",)]
    files_df = spark.createDataFrame(codes, "text string").selectExpr(
        f"'nav_' || {encode_name_part_expr('text')} AS stem",
        "'json' AS extension",
        "text",
    )
    write_named_files(files_df, str(tmp_path / "ö ut"))
    assert_rows_equal(
        read_payload_files(spark, tmp_path / "ö ut").select("scheme_code", "body"),
        [code * 2 for code in codes],
    )


def test_long_file_name_is_not_truncated(spark, tmp_path):
    stem = "nav_1_" + "基金" * 150
    files_df = spark.createDataFrame(
        [(stem, "csv", "x")], "stem string, extension string, text string"
    )
    write_named_files(files_df, str(tmp_path))
    (path,) = tmp_path.rglob("*.csv")
    assert (
        str(path.relative_to(tmp_path)).replace(CONTINUATION_MARKER, "")
        == f"{stem}.csv"
    )


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


class TestUpsertTable:
    COLUMNS = "key string, stamp int, value string"

    @pytest.fixture
    def upsert(self, spark):
        return lambda table, rows, version=None: table.upsert(
            spark.createDataFrame(rows, self.COLUMNS), version
        )

    def test_keeps_latest_row_per_key_across_compaction(self, spark, tmp_path, upsert):
        table = UpsertTable(
            spark, tmp_path, self.COLUMNS, ["key"], "0", max_change_sets=2
        )
        assert collect_rows(table.read()) == []
        expected = {}
        for step, keys in enumerate(["ab", "bc", "b", "ad", "c"]):
            upsert(table, [(key, 0, str(step)) for key in keys])
            expected.update({key: (key, 0, str(step)) for key in keys})
            assert_rows_equal(table.read(), expected.values())
        assert len(table.obsolete_folders()) == 3
        with pytest.raises(ValueError, match="is at version 4"):
            upsert(table, [], version=0)

    def test_only_modified_partitions_are_compacted(self, spark, tmp_path, upsert):
        table = UpsertTable(
            spark, tmp_path, self.COLUMNS, ["key"], "ascii(key)", max_change_sets=1
        )
        upsert(table, [("a1", 0, "old"), ("a2", 0, "old"), ("b", 0, "old")])
        upsert(table, [("a1", 0, "new"), ("b", 0, "new")])
        partition_a = str(ord("a"))
        partition_b = str(ord("b"))
        partition_b_files = set(table.read([partition_b]).inputFiles())
        upsert(table, [("a3", 0, "new")])
        assert len(table.read([partition_a]).inputFiles()) == 1
        assert (
            set(table.read([partition_b]).inputFiles()) == partition_b_files
            and len(partition_b_files) == 2
        )
        assert_rows_equal(
            table.read().drop("stamp"),
            [("a1", "new"), ("a2", "old"), ("a3", "new"), ("b", "new")],
        )
        with pytest.raises(ValueError, match="is partitioned by ascii"):
            UpsertTable(spark, tmp_path, self.COLUMNS, ["key"], "0").read()

    def test_order_columns_take_precedence_over_arrival_order(
        self, spark, tmp_path, upsert
    ):
        table = UpsertTable(spark, tmp_path, self.COLUMNS, ["key"], "0", ["stamp"])
        upsert(table, [("a", 5, "new"), ("b", 1, "old")])
        upsert(table, [("a", 1, "old"), ("b", 5, "new")])
        assert_rows_equal(table.read(), [("a", 5, "new"), ("b", 5, "new")])

    def test_ignores_replayed_and_uncommitted_writes(self, spark, tmp_path, upsert):
        table = UpsertTable(spark, tmp_path, self.COLUMNS, ["key"], "0")
        upsert(table, [("a", 0, "first")], version=0)
        upsert(table, [("a", 0, "replayed")], version=0)
        with pytest.raises(Exception, match="lost"):
            table.upsert(
                spark.range(9).selectExpr(
                    "'a' AS key",
                    "0 AS stamp",
                    "if(id < 8, '', raise_error('lost')) AS value",
                )
            )
        assert table.next_version() == 1
        assert collect_rows(table.read()) == [("a", 0, "first")]


def test_local_session_defaults_to_temporary_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert [
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    ] == checkpoint_dirs
