"""Test reports against hand-calculated results and reconcile their totals with billing."""

from datetime import date

from pyspark.sql import functions as F

from bucketmeter.functions.quantities import bytes_to_gib, round_six_decimals
from bucketmeter.functions.records import is_calls_event
from bucketmeter.periods import DAY, HOUR, SECOND, utc
from bucketmeter.plans import billing, storage
from bucketmeter.reports import (
    activity,
    inventory,
    ledger_checks,
    links,
    overcharges,
    statements,
    transfer,
)
from bucketmeter.schemas import EVENTS, OBJECTS, SAMPLES
from bucketmeter.sources.tables import Tables
from tests.building import (
    make_event,
    make_df,
    logs,
    to_naive_utc,
    make_request,
    sample,
    workspaces,
)
from tests.comparing import collect_rows

MIDNIGHT = utc("2025-03-05")


def test_gap_of_exactly_30_minutes_continues_session(spark):
    accesses = [(-1, "a"), (1_799, "b"), (3_599, "a"), (5_400, "a")]
    requests = logs(
        spark,
        *(
            make_request(MIDNIGHT + offset * SECOND, f"ws/{name}")
            for offset, name in accesses
        ),
    )
    sessions = activity.client_sessions(requests, workspaces(spark, "ws"))
    assert collect_rows(sessions, "session_start", "requests", "distinct_keys") == [
        (to_naive_utc("2025-03-04T23:59:59"), 3, 2),
        (to_naive_utc("2025-03-05T01:30"), 1, 1),
    ]


def test_peak_request_window_can_span_midnight(spark):
    requests = logs(
        spark,
        *(
            make_request(MIDNIGHT + offset * SECOND)
            for offset in (-31, -30, -1, 29, 29, 600)
        ),
    )
    peak = activity.peak_request_rates(requests, workspaces(spark, "ws"))
    assert collect_rows(peak, "peak_time", "peak_requests") == [
        (to_naive_utc("2025-03-05T00:00:29"), 4)
    ]


def test_sampling_point_at_request_end_selects_that_request(spark):
    requests = logs(
        spark,
        *(
            make_request(requestid=request_id, bytessent=size)
            for request_id, size in zip("abcd", (1, 1, 37, 1))
        ),
    )
    audit_sample = transfer.sample_requests_for_audit(requests, workspaces(spark, "ws"))
    assert collect_rows(audit_sample, "requestid", "marks") == [("a", 1), ("c", 19)]


def test_storage_rate_is_forward_filled_through_month_without_samples(spark):
    readings = [
        ("2025-01-31T12:00", 2),
        ("2025-01-31T18:00", 4),
        ("2025-03-01T01:00", 99),
    ]
    samples = make_df(
        spark, SAMPLES.ledger_schema, [sample("ws", *reading) for reading in readings]
    )
    assert collect_rows(
        statements.compute_storage_gib_hours(samples),
        "billing_month",
        "covered_hours",
        "gib_hours",
    ) == [
        ("2025-01", 12, 6 * 2 + 6 * 4),
        ("2025-02", 28 * 24, 28 * 24 * 4),
        ("2025-03", 1, 4),
    ]


def test_spike_detection_uses_lower_median_as_baseline(spark):
    quantities = [1, 1, 1, 2, 50, 50, 50, 50, 9]
    events = [
        make_event("ws", MIDNIGHT + day * DAY, quantity)
        for day, quantity in enumerate(quantities)
    ]
    spikes = ledger_checks.detect_usage_spikes(
        make_df(spark, EVENTS.ledger_schema, events)
    )
    assert collect_rows(spikes, "history_days", "quantity", "baseline") == [
        (7, 50, 2),
        (8, 9, 2),
    ]


def test_partial_day_interval_leaves_gap_and_overlaps_only_same_day(spark):
    daily_events = [make_event("ws", MIDNIGHT + day * DAY, 1) for day in (0, 1, 4)]
    partial_day_events = [
        make_event("ws", MIDNIGHT + day * DAY, 1, length=6 * HOUR) for day in (1, 2)
    ]
    events = make_df(spark, EVENTS.ledger_schema, daily_events + partial_day_events)
    assert collect_rows(ledger_checks.find_ledger_gaps(events)) == [
        ("ws", date(2025, 3, 7), date(2025, 3, 8), 2)
    ]
    overlaps = collect_rows(
        ledger_checks.find_overlapping_periods(events),
        "a_end",
        "overlap_seconds",
        "same_uuid",
    )
    assert overlaps == [("2025-03-06T06:00:00+00:00", 21_600, True)]


def test_folder_sizes_treat_every_slash_as_delimiter(spark):
    objects = make_df(
        spark,
        OBJECTS,
        [("store", "a//b/c", 4), ("store", "a/", 1), ("store", "loose", 8)],
    )
    sizes = collect_rows(
        inventory.compute_folder_sizes(objects), "folder", "depth", "bytes", "own_bytes"
    )
    assert sizes == [("a/", 1, 5, 1), ("a//", 2, 4, 0), ("a//b/", 3, 4, 4)]


def test_name_conflicts_include_all_pairs_in_prefix_chain(spark):
    names = [(name, name) for name in ("a", "ab", "abc", "AB", "_")]
    conflicts = overcharges.find_name_conflicts(
        make_df(spark, "access_point_name string, workspace string", names)
    )
    assert collect_rows(conflicts, "name_a", "name_b", "conflict") == [
        ("AB", "ab", "case"),
        ("a", "ab", "prefix"),
        ("a", "abc", "prefix"),
        ("ab", "abc", "prefix"),
    ]


def test_copy_lineage_links_only_to_strictly_earlier_copies(spark):
    copies = [
        ("1", "a", "b", 0),
        ("2", "b", "c", 0),
        ("3", "b", "d", 2),
        ("4", "d", "a", 3),
    ]
    copy_requests = [
        make_request(
            MIDNIGHT + day * DAY, key, requestid=request_id, operation=operation
        )
        for request_id, source, target, day in copies
        for key, operation in (
            (source, "REST.COPY.OBJECT_GET"),
            (target, "REST.COPY.OBJECT"),
        )
    ]
    lineage = collect_rows(
        links.copy_lineage(logs(spark, *copy_requests)),
        "requestid",
        "origin_key",
        "generation",
    )
    assert lineage == [("1", "a", 1), ("2", "b", 1), ("3", "a", 2), ("4", "a", 3)]


def test_itemized_requests_reconcile_with_billing_events(spark, awkward_dir):
    itemized_totals = (
        billing.itemized_transfer_bill(spark, awkward_dir)
        .groupBy("event_uuid")
        .agg(F.sum("bytes").alias("bytes"))
    )
    events = billing.billing_events(spark, awkward_dir, interval="1h").filter(
        ~is_calls_event()
    )
    assert collect_rows(
        itemized_totals.select("event_uuid", round_six_decimals(bytes_to_gib("bytes")))
    ) == collect_rows(events, "uuid", "quantity")


def test_call_counts_by_cause_reconcile_with_billed_calls(spark, awkward_dir):
    billed_calls = (
        billing.billing_events(spark, awkward_dir)
        .filter(is_calls_event())
        .groupBy("workspace")
        .sum("quantity")
    )
    assert collect_rows(
        billing.call_overcount_by_cause(spark, awkward_dir), "workspace", "billed_calls"
    ) == collect_rows(billed_calls)


def test_attributed_objects_reconcile_with_storage_samples(spark, awkward_dir):
    workspace_bytes = (
        storage.attribute_objects(spark, awkward_dir)
        .groupBy("workspace")
        .agg(F.sum("bytes").alias("bytes"))
    )
    rates = workspace_bytes.select(
        "workspace", round_six_decimals(bytes_to_gib("bytes")).alias("rate")
    ).filter("rate > 0")
    assert collect_rows(rates) == collect_rows(
        storage.storage_samples(spark, awkward_dir).filter("rate > 0"),
        "workspace",
        "rate",
    )


def test_transfer_totals_by_reason_reconcile_with_logs(spark, awkward_dir):
    report_totals = billing.unbilled_transfer_by_reason(spark, awkward_dir).selectExpr(
        "sum(requests)", "sum(bytes)"
    )
    assert collect_rows(report_totals) == collect_rows(
        Tables(spark, awkward_dir).logs.selectExpr("count(*)", "sum(bytessent)")
    )
