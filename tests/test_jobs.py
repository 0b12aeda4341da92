"""Test that every job with an exact result matches its reference SQL query."""

import pytest

from bucketmeter.plans.catalog import JOBS
from bucketmeter.plans.plain_sql import load_statements
from tests.comparing import assert_matches_sql, collect_rows

STATEMENTS = load_statements()

# Together, these jobs cover every type of lookup join.
LOOKUP_JOBS = [
    "billing_events",
    "unbilled_transfer_by_reason",
    "usage_by_requester",
    "transfer_by_destination_region",
    "attribute_objects",
    "bill_requested_periods",
    "copy_lineage",
    "linked_workspace_groups",
]
# Jobs that inspect their input up front to decide how to process it.
MEASURING_JOBS = [
    "billing_events",
    "bill_requested_periods",
    "catch_up",
    "closed_intervals",
    "cold_storage",
    "copy_lineage",
    "delivery_allowance_tradeoff",
    "inventory_changes",
    "ledger_overlapping_periods",
    "linked_workspace_groups",
    "merge_replays_keep_latest",
    "object_history",
    "restate_ledger",
    "storage_rolled_forward",
    "storage_samples_strict",
]


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_matches_sql(JOBS[name](spark, awkward_dir), awkward_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), sample_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", MEASURING_JOBS)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), empty_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", sorted(set(JOBS) - set(STATEMENTS)))
def test_jobs_without_sql_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert collect_rows(JOBS[name](spark, empty_dir)) == []


@pytest.mark.parametrize("name", LOOKUP_JOBS)
def test_matches_sql_with_broadcast_disabled(spark, no_broadcasts, awkward_dir, name):
    assert_matches_sql(JOBS[name](spark, awkward_dir), awkward_dir, STATEMENTS[name])


@pytest.mark.parametrize(
    "name",
    ["billing_audit_sample", "client_sessions", "top_egress_objects", "object_history"],
)
def test_matches_sql_when_groups_span_partitions(
    spark, many_partitions, awkward_dir, name
):
    assert_matches_sql(JOBS[name](spark, awkward_dir), awkward_dir, STATEMENTS[name])
