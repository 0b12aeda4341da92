"""Test the structure of physical plans, which determines the cost on a large cluster."""

import re

import pytest

from bucketmeter.plans.catalog import JOBS
from bucketmeter.schemas import BILLED_FIELDS

LOG_JOBS = [
    "billing_events",
    "billing_events_strict",
    "attributed_requests",
    "itemized_transfer_bill",
    "call_overcount_by_cause",
    "client_sessions",
    "peak_request_rates",
    "top_egress_objects",
    "delivery_allowance_tradeoff",
    "storage_rolled_forward",
    "usage_by_requester",
    "billing_audit_sample",
    "cross_workspace_transfer",
    "copy_lineage",
    "abusive_client_detection",
]


@pytest.fixture
def plan_of(spark, sample_dir, capsys, monkeypatch):
    """Return a function that captures the physical plans of a job's checkpoints, writes and final result."""
    dataframe_class = type(spark.range(0))

    def wrap_with_explain(action):
        return lambda df: df.explain("formatted") or action(df)

    monkeypatch.setattr(
        dataframe_class, "checkpoint", wrap_with_explain(dataframe_class.checkpoint)
    )
    monkeypatch.setattr(
        dataframe_class,
        "write",
        property(wrap_with_explain(dataframe_class.write.fget)),
    )

    def explain_job(name):
        JOBS[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", LOG_JOBS)
def test_logs_are_scanned_once_without_python_udfs_or_nested_loops(plan_of, name):
    plan = plan_of(name)
    assert plan.count("access_logs.parquet") == 1
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian|SinglePartition", plan
    )


def test_billing_prunes_columns_pushes_down_date_filter_and_parses_timestamps_once(
    plan_of,
):
    plan = plan_of("billing_events")
    assert (
        "GreaterThanOrEqual(log_date,2025-03-01), LessThanOrEqual(log_date,2025-04-01)"
        in plan
    )
    read_schema = re.search(r"ReadSchema: struct<(.*remoteip.*)>", plan)[1]
    assert re.findall(r"(\w+):", read_schema) == [*BILLED_FIELDS, "log_date"]
    assert plan.count("gettimestamp") == 1


def test_attribution_does_not_shuffle_logs(plan_of):
    assert "Exchange" not in extract_plan_operators(plan_of("attributed_requests"))


def test_dimensions_above_broadcast_threshold_use_salted_joins(plan_of, no_broadcasts):
    plan = plan_of("billing_events")
    assert "Broadcast" not in plan
    assert len(re.findall(r"hashpartitioning\(.*_salt", plan)) == 2


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_egress_objects"))


def test_latest_snapshot_filter_is_pushed_down(plan_of):
    assert "EqualTo(snapshot_time," in plan_of("cold_storage")


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("bill_requested_periods", "billing_requests", 1),
        ("bill_requested_periods", "access_logs", 1),
        ("catch_up", "access_logs", 2),
        ("log_quality_by_day", "raw_logs", 2),
        ("strict_accounting_impact", "access_logs", 1),
        ("strict_accounting_impact", "ip_ranges", 1),
        ("strict_accounting_impact", "listing_pages", 1),
    ],
)
def test_large_inputs_have_no_redundant_scans(plan_of, name, table, scans):
    assert plan_of(name).count(f"{table}.parquet") == scans


@pytest.mark.parametrize(
    ("name", "values"),
    [
        ("monthly_usage_statement", "event_start sku workspace quantity"),
        ("usage_summary", "sku workspace quantity"),
    ],
)
def test_ledger_reports_prune_unused_columns(plan_of, name, values):
    read_schema = re.search(r"ReadSchema: struct<(.*quantity.*)>", plan_of(name))[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "uuid",
        *values.split(),
        "message_id",
        "published_at",
    ]
