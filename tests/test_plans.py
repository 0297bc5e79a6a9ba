"""Tests for the query plan properties that determine job scalability."""

from __future__ import annotations

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from bloomtide.jobs import JOBS
from bloomtide.operators.joins import BROADCAST_LIMIT_SETTING
from bloomtide.plans.dashboards.daily_tables import join_prices_with_temperatures
from bloomtide.plans.events.graduations import count_entries
from bloomtide.session import scoped_settings
from bloomtide.sources.tables import read_table
from tests.support import assert_rows, physical_plan

NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_daily_price_prunes_columns_and_shuffles_only_daily_sums(spark, awkward_dir):
    auctions_df, weather_df = (
        read_table(spark, awkward_dir, name)
        for name in ("auction_results", "weather_days")
    )
    plan = physical_plan(join_prices_with_temperatures(auctions_df, weather_df))
    assert "ReadSchema: struct<sale_date:date,tot_amt:bigint,tot_qty:bigint>" in plan
    assert extract_operators(plan).count("Exchange") == 1


def test_keyword_filter_is_pushed_down_to_calendar_scan(spark, awkward_dir):
    plan = physical_plan(
        count_entries(read_table(spark, awkward_dir, "school_calendar"))
    )
    assert "StringContains(event_name,졸업식)" in plan
    assert "ReadSchema: struct<event_ymd:string,event_name:string>" in plan


@pytest.mark.parametrize(
    "job",
    [
        "auction_rollup",
        "item_monthly_change",
        "top_varieties",
        "category_price_index",
        "grade_price_premium",
        "smoothed_market_prices",
        "approx_price_quantiles",
        "approx_frequent_varieties",
        "graduation_season_profile",
        "ceremony_keyword_counts",
        "csv_schema_detection",
    ],
)
def test_single_table_job_scans_once_and_avoids_single_partition(
    spark, awkward_dir, job
):
    plan = physical_plan(JOBS[job](spark, awkward_dir))
    assert extract_operators(plan).count("Scan") == 1
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "job",
    [
        "calendar_outstanding_requests",
        "feed_response_report",
        "feed_schema_drift",
        "ceremony_keyword_counts",
    ],
)
def test_python_udfs_run_in_single_arrow_evaluation(spark, awkward_dir, job):
    operators = extract_operators(physical_plan(JOBS[job](spark, awkward_dir)))
    assert (operators.count("ArrowEvalPython"), operators.count("BatchEvalPython")) == (
        1,
        0,
    )


@pytest.mark.parametrize("job", ["top_varieties", "auction_stratified_sample"])
def test_rank_limit_is_applied_before_shuffle(spark, awkward_dir, job):
    assert (
        extract_operators(physical_plan(JOBS[job](spark, awkward_dir))).count(
            "WindowGroupLimit"
        )
        == 2
    )


@pytest.mark.parametrize(
    "job",
    [
        "auction_catchup",
        "roster_calendar_coverage",
        "calendar_refetch_changes",
        "auction_cancellations",
        "price_outliers",
        "market_price_spread",
        "cold_spell_prices",
        "event_price_profile",
        "price_by_days_to_event",
        "robust_temperature_slope",
        "lot_price_model",
    ],
)
def test_disabling_broadcast_preserves_equi_joins_and_results(spark, awkward_dir, job):
    expected = JOBS[job](spark, awkward_dir).collect()
    with scoped_settings(spark, NO_BROADCAST_CONF):
        result_df = JOBS[job](spark, awkward_dir)
        assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
            extract_operators(physical_plan(result_df))
        )
        assert_rows(result_df, expected, tolerance=1e-7)


@pytest.mark.parametrize(
    "job",
    [
        "auction_files_load",
        "auction_validation",
        "calendar_cp949_export",
        "daily_price_incremental_refresh",
        "feed_response_report",
        "market_daily_mart",
        "stream_feed_outages",
    ],
)
def test_job_does_not_depend_on_or_modify_session_conf(spark, awkward_dir, job):
    expected = JOBS[job](spark, awkward_dir).collect()
    conf_overrides = {
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.ansi.enabled": "false",
    }
    with scoped_settings(spark, conf_overrides):
        conf_before = spark.conf.getAll
        assert_rows(JOBS[job](spark, awkward_dir), expected)
        assert spark.conf.getAll == conf_before


@pytest.mark.parametrize("job", ["calendar_monthly_landing"])
def test_landing_scans_response_bodies_once_without_shuffling_them(
    spark, awkward_dir, job
):
    plans, dataframe_cls = [], type(spark.range(0))

    def capture_plans(cls, method_name):
        def wrapper(instance, *args, original_method=getattr(cls, method_name)):
            plans.append(
                physical_plan(instance._df if cls is DataFrameWriter else instance)
            )
            return original_method(instance, *args)

        return mock.patch.object(cls, method_name, wrapper)

    with scoped_settings(spark, NO_BROADCAST_CONF), capture_plans(
        dataframe_cls, "checkpoint"
    ):
        with capture_plans(DataFrameWriter, "parquet"), capture_plans(
            DataFrameWriter, "save"
        ):
            JOBS[job](spark, awkward_dir)
    (body_plan,) = [plan for plan in plans if "body#" in plan]
    assert (
        len(plans) >= 4
        and "Exchange" not in body_plan
        and extract_operators(body_plan).count("Scan") == 1
    )
