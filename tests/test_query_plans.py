"""Tests for physical plan properties that determine whether a job scales."""

import re
from datetime import datetime
from zoneinfo import ZoneInfo

import pytest

from martsmith.feeds import read_table
from martsmith.identity.purchases import receipt_transaction_match
from martsmith.plans.retail import load_retail_config, load_retail_feeds
from martsmith.quality.consumer_ids import feed_key_coverage, hot_join_keys
from martsmith.quality.deliveries import drop_folder_audit, missing_deliveries
from martsmith.quality.reconciliation import source_warehouse_reconciliation
from martsmith.reports import consumers, revenue
from martsmith.reports.clients import employee_tiers
from martsmith.sources.documents import with_parsed_object
from martsmith.staging.extracts import (
    current_load_date,
    document_scan,
    drop_columns,
    flatten_struct,
    preview_rows,
    warehouse_query_scan,
)
from martsmith.storage import scratch
from tests.support import sample_data, settings

FULL_PLAN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "9999",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(job) -> str:
        with settings(spark, FULL_PLAN_SETTINGS):
            job(spark, sample_data("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        consumers.consumer_profile,
        consumers.registration_cohorts,
        consumers.top_consumers_per_state,
        revenue.revenue_rollup,
        revenue.rolling_store_revenue,
        revenue.spend_by_child_age,
        drop_folder_audit,
        feed_key_coverage,
        missing_deliveries,
        receipt_transaction_match,
        source_warehouse_reconciliation,
    ],
)
def test_plan_has_no_python_udf_forced_broadcast_cross_join_or_unused_text_column(
    plan_of, job
):
    assert not re.search(
        r"Python|Arrow|Broadcast|CartesianProduct|note:string", plan_of(job)
    )


def test_unused_columns_and_nested_fields_are_pruned(plan_of):
    assert "sync_time" not in plan_of(warehouse_query_scan)
    assert "employee:struct<firstname:string>" in plan_of(employee_tiers)


def test_watermark_and_key_range_filters_are_pushed_down(plan_of):
    def read_changes(spark, data_dir):
        predicate = "sync_time >= '2024-01-01 00:00:00'"
        return (
            load_retail_config(spark, data_dir, None, "transaction_ranges")
            .feeds["SB"]
            .source.read(spark, predicate)
        )

    filters = re.findall(r"PushedFilters: .*", plan_of(read_changes))
    assert len(filters) > 1 and all(
        "GreaterThanOrEqual(sync_time" in f and "(app_transaction_id," in f
        for f in filters
    )


def test_export_is_scanned_once_and_file_prefix_filter_is_pushed_down(plan_of):
    assert (
        plan_of(
            lambda spark, data_dir: load_retail_feeds(data_dir)["SB"].source.read(spark)
        ).count("ReadSchema")
        == 1
    )
    plan = plan_of(
        lambda spark, data_dir: load_retail_feeds(data_dir)["OL"].source.lines(spark)
    )
    assert "StringStartsWith(file_name,receipts_)" in plan


@pytest.mark.parametrize(
    "job", [warehouse_query_scan, document_scan, drop_columns, flatten_struct]
)
def test_read_only_jobs_do_not_require_shared_folder(spark, monkeypatch, job):
    monkeypatch.setattr(scratch, "shared_folder", None)
    assert job(spark, sample_data("sf0.001")).count()


def test_json_is_parsed_once_when_filtering_on_parsed_column(plan_of):
    def read_valid_documents(spark, data_dir):
        raw_df = read_table(spark, data_dir, "address_export")
        return with_parsed_object(raw_df, "doc", "parsed").where("parsed IS NOT NULL")

    assert plan_of(read_valid_documents).count("parseJson") == 1


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of(preview_rows)
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(consumers.top_consumers_per_state)
    )


def test_hot_keys_are_found_without_shuffling_ids(plan_of):
    assert set(re.findall(r"hashpartitioning\((\w+)", plan_of(hot_join_keys))) == {
        "_merger",
        "feed",
    }


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "Pacific/Pago_Pago"])
def test_load_date_defaults_to_today_in_session_time_zone(spark, zone):
    """These two time zones never have the same date."""
    start_date = datetime.now(ZoneInfo(zone)).date()
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        load_dates = {
            row.ins_dt
            for row in current_load_date(spark, sample_data("sf0.001")).collect()
        }
    assert load_dates in ({start_date}, {datetime.now(ZoneInfo(zone)).date()})
