"""Tests for atomic table replacement and lossless file round trips."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from bloomtide.operators.rows import create_literal_df
from bloomtide.session import scoped_settings, get_scratch_root
from bloomtide.sources.files import Folder
from bloomtide.sources.formats import CP949_CSV, CSV, read_files
from bloomtide.sources.tables import read_table
from bloomtide.sources.views import DATABASE_SETTING, WITHDRAWN
from bloomtide.sources.warehouse import Warehouse
from tests.support import assert_rows, read_file_lines, stopping_at

EDGE_CASE_STRINGS = [
    "a\rb",
    "a\r\nb",
    "\n",
    " a ",
    '"',
    '""',
    "a\\",
    '\\"',
    "",
    None,
    "#x",
    ",",
    "null",
    "똠",
    "007",
]


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, "key int, month string")


def test_table_can_be_replaced_by_self_referencing_query(warehouse, rows):
    table = warehouse.table("numbers")
    table.replace(rows((1, "a")))
    old_df, old_paths = table.read(), table.paths
    assert table.replace(old_df.union(old_df)).rows == 2
    assert_rows(table.read(), [(1, "a")] * 2)
    assert_rows(old_df, [(1, "a")])
    assert table.superseded_folders() == old_paths


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, warehouse, rows):
    warehouse.publish("numbers", rows((1, "a")))
    with pytest.raises(Exception, match="broken task"):
        warehouse.publish(
            "numbers", spark.range(9).filter(F.raise_error("broken task").isNull())
        )
    with stopping_at("numbers"):
        warehouse.publish("numbers", rows((2, "b")))
    assert_rows(warehouse.read("numbers"), [(1, "a")])
    assert_rows(spark.table("numbers"), [(1, "a")])


def test_concurrent_writer_that_commits_second_fails(warehouse, rows):
    table = warehouse.table("numbers")
    with pytest.raises(FileExistsError):
        table.replace(
            rows((1, "slow")), check=lambda written: table.replace(rows((2, "quick")))
        )
    assert_rows(table.read(), [(2, "quick")])


def test_only_affected_partitions_are_rewritten(warehouse, rows):
    table = warehouse.table("numbers", partition_by="month")
    table.replace(rows((1, "a"), (2, "b=1/c"), (2, "b=1/c"), (3, "b=1/c"), (4, None)))
    old_paths = set(table.paths)
    assert table.upsert(rows((2, "b=1/c")), ["key"]).partitions == {"b=1/c"}
    assert len(old_paths & set(table.paths)) == 2
    assert set(table.superseded_folders()) == old_paths - set(table.paths)
    table.replace_partitions(rows((5, "d")), also={"a"})
    assert_rows(table.read(), [(2, "b=1/c"), (3, "b=1/c"), (4, None), (5, "d")])
    assert_rows(table.read({None, "absent"}), [(4, None)])


def test_append_rejects_mismatched_partition_layout(warehouse, rows):
    warehouse.table("numbers", partition_by="month").replace(rows((1, "a")))
    with pytest.raises(ValueError, match="another layout"):
        warehouse.table("numbers").append(rows((2, "b")))
    assert_rows(warehouse.read("numbers"), [(1, "a")])


def test_compaction_merges_appends_and_preserves_marks(warehouse, rows):
    table = warehouse.table("numbers", partition_by="month")
    for key in range(5):
        table.append(rows((key, "a" if key else "b")), {"last": key})
    table.compact(max_folders=3)
    assert (len(table.paths), table.marks) == (2, {"last": 4})
    assert_rows(table.read(), [(0, "b"), *((key, "a") for key in range(1, 5))])


def test_compaction_can_aggregate_partial_sums(warehouse, rows):
    table = warehouse.table("numbers", partition_by="month")
    table.append(rows((1, "a"), (4, "b"), (5, "b")))
    table.append(rows((2, "a")))
    table.compact(
        max_folders=1,
        condense=lambda df: df.groupBy("month").agg(F.sum("key").alias("key")),
    )
    assert_rows(table.read().select("key", "month"), [(3, "a"), (4, "b"), (5, "b")])


@pytest.mark.parametrize("file_format", [CSV, CP949_CSV])
def test_csv_round_trip_preserves_all_values(spark, warehouse, file_format):
    values = [
        (text, -(2**63), 1e-7, date(1999, 1, 2), datetime(2024, 1, 1, 0, 0, 0, 1), text)
        for text in EDGE_CASE_STRINGS
    ]
    values += [
        (None, None, number, None, None, None)
        for number in (None, float("nan"), float("-inf"))
    ]
    table = warehouse.table("values", file_format)
    schema = "`이름` string, whole bigint, real double, day date, moment timestamp_ntz, last string"
    table.replace(create_literal_df(spark, values, schema))
    assert_rows(table.read(), values)


def test_emptied_csv_partition_contains_only_header(warehouse, rows):
    table = warehouse.table("numbers", CSV, partition_by="month")
    table.replace(rows((1, "a")))
    table.replace_partitions(rows(), also={"a"})
    assert read_file_lines(table) == ["key"]
    assert table.read().count() == 0


def test_reordered_csv_columns_raise_header_error(spark, tmp_path):
    (tmp_path / "day.csv").write_text("quantity,amount\n1,500\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_files(spark, [str(tmp_path)], "amount int, quantity int", CSV).collect()


@pytest.mark.parametrize("partition_by", [None, "month"])
def test_other_sessions_can_read_published_table_by_name(
    spark, warehouse, rows, partition_by
):
    spark.sql("CREATE DATABASE IF NOT EXISTS dashboards")
    with scoped_settings(spark, {DATABASE_SETTING: "dashboards"}):
        for values in ([(1, "2024-01"), (2, "2024-02")], []):
            warehouse.publish("numbers", rows(*values), partition_by)
            assert_rows(spark.newSession().table("dashboards.numbers"), values)


def test_view_exposes_current_partitions_across_writes(spark, rows, tmp_path):
    table = Warehouse(spark, str(tmp_path / "ware house [1]")).table(
        "numbers", partition_by="month"
    )
    table.replace(rows((1, "2024-01"), (2, "it's\\"), (3, None)))
    table.replace_partitions(rows((4, None)))
    table.replace_partitions(rows((5, "2024-01")))
    table.append(rows((6, "2024-01")))
    spark.sql("CREATE DATABASE IF NOT EXISTS dashboards")
    with scoped_settings(spark, {DATABASE_SETTING: "dashboards"}):
        table.update_view()
    expected = [(2, "it's\\"), (4, None), (5, "2024-01"), (6, "2024-01")]
    assert_rows(spark.newSession().table("dashboards.numbers"), expected)


def test_warehouse_is_readable_as_downstream_job_input(spark, warehouse, rows):
    warehouse.publish(
        "markets",
        rows((1, "a")).toDF("market_id", "stn_id").withColumn("extra", F.lit(0)),
    )
    assert_rows(read_table(spark, warehouse.root, "markets"), [(1, None, None, "a")])
    assert read_table(spark, warehouse.root, "event_list", missing_ok=True).count() == 0
    with pytest.raises(FileNotFoundError, match="event_list"):
        read_table(spark, warehouse.root, "event_list")


def test_directory_name_is_not_treated_as_glob_pattern(spark, rows, tmp_path):
    published_df = Warehouse(spark, str(tmp_path / "ware house [1]{a}*")).publish(
        "numbers", rows((1, "a")), "month"
    )
    assert_rows(published_df, [(1, "a")])


def test_restart_skips_completed_stages_but_rerun_does_not(warehouse):
    first_stage = mock.Mock(return_value=7)
    second_stage = mock.Mock(side_effect=[RuntimeError, 8, 8, 8])

    def run_job(run_date):
        with warehouse.restartable("job", run_date) as run_stage:
            return run_stage("first", first_stage), run_stage("second", second_stage)

    with pytest.raises(RuntimeError):
        run_job(date(2024, 1, 1))
    assert (run_job(date(2024, 2, 1)), first_stage.call_count) == ((7, 8), 2)
    assert (run_job(date(2024, 1, 1)), first_stage.call_count) == ((7, 8), 2)
    assert (run_job(date(2024, 1, 1)), first_stage.call_count) == ((7, 8), 3)


def test_last_number_returns_highest_file_number(spark, tmp_path):
    for number in range(20):
        assert Folder(spark, tmp_path).last_number("{}.json") == number
        Path(tmp_path, f"{number + 1}.json").touch()


def test_scratch_root_requires_shared_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
    cluster_session.conf.get.return_value = "hdfs://shared/checkpoints/"
    assert get_scratch_root(cluster_session) == "hdfs://shared/checkpoints"


def test_keyed_table_returns_latest_revision_per_key_before_and_after_compaction(
    spark, warehouse
):
    def make_df(*values):
        return spark.createDataFrame(
            values, f"key int, value string, month string, {WITHDRAWN} boolean"
        )

    table = warehouse.keyed_table("keyed", ["key"], "month")
    table.revise(
        make_df(
            *[(key, "old", "a", None) for key in (None, 1, 1, 2, 3)],
            (4, "old", None, None),
        )
    )
    assert (
        table.revise(
            make_df(
                (None, "new", "a", None), (1, "new", "a", None), (2, None, "a", True)
            )
        ).rows
        == 3
    )
    expected = [(None, "new", "a"), (1, "new", "a"), (4, "old", None), (3, "old", "a")]
    for expected_path_count in (3, 2):
        assert len(table.paths) == expected_path_count
        assert_rows(warehouse.read("keyed"), expected)
        lookup_keys_df = make_df(
            *[(key, "", "a", None) for key in (None, 1, 2)], (4, "", None, None)
        )
        assert_rows(table.lookup(lookup_keys_df, ["key"]), expected[:3])
        table.compact(max_folders=1)


def test_raw_and_percent_encoded_names_map_to_same_partition(spark, warehouse):
    table = warehouse.table("labelled", partition_by="label")
    for number, label in enumerate(["a b", "a%20b"]):
        table.replace_partitions(
            spark.createDataFrame([(number, label)], "number int, label string")
        )
    assert_rows(table.read().select("number"), [(1,)])
