"""End-to-end job tests on small input tables with hand-computed expected results."""

from datetime import date

import pytest

from bucketmeter.periods import DAY, HOUR, utc
from bucketmeter.plans.catalog import JOBS
from bucketmeter.schemas import CALLS_SKU, STORAGE_SKU, TRANSFER_SKU_PREFIX
from tests.building import (
    GIB,
    INTERNET_ADDRESS,
    make_event,
    listing,
    raw_line,
    make_request,
    sample,
    make_inventory_object,
    write_tables,
)
from tests.comparing import collect_rows

INTERNET_SKU = f"{TRANSFER_SKU_PREFIX}INTERNET"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables for workspaces ``ws``, ``ws1`` and ``ws10``."""
    access_points = [
        {"bucket": "tenant-store", "name": f"lab-prod-k7-{workspace}"}
        for workspace in ("ws", "ws1", "ws10")
    ]
    pages = [{"access_point_list": access_points}]
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, access_point_pages=pages, **tables)
    )


def make_replayed_message(message, quantity):
    return message | {
        "quantity": quantity,
        "message_id": 2,
        "published_at": message["published_at"] + DAY,
    }


def test_requested_periods_use_inclusive_bounds_and_read_only_matching_partitions(run):
    periods = [
        ("05T10:00", "05T12:00"),
        ("05T12:00:01", "06T09:00"),
        ("05T12:00", "05T10:00"),
    ]
    billing_requests = [
        {
            "request_id": request_id,
            "workspace": "ws",
            "interval_start": start,
            "interval_end": end,
        }
        for request_id, (start, end) in enumerate(
            [utc(f"2025-03-{time}") for time in period] for period in periods
        )
    ]
    requests = [
        make_request(f"2025-03-{time}")
        for time in ("05T09:59:59", "05T10:00", "05T12:00", "05T23:00", "06T09:00")
    ]
    late_requests = [
        make_request(f"2025-03-05T{hour}:00", log_date=date(2025, 3, 6), remoteip="-")
        for hour in (11, 23)
    ]
    billed_df = run(
        "bill_requested_periods",
        billing_requests=billing_requests,
        access_logs=requests + late_requests,
    )
    assert collect_rows(billed_df, "request_id", "sku", "quantity") == [
        (0, CALLS_SKU, 2),
        (0, INTERNET_SKU, 2),
        (1, CALLS_SKU, 3),
        (1, INTERNET_SKU, 2),
        (2, CALLS_SKU, 0),
    ]


def test_usage_summary_uses_deduplicated_events_and_latest_sample(run):
    calls_event = make_event("ws", "2025-03-01", 5)
    transfer_events = [
        make_event("ws", "2025-03-01", 0.25, TRANSFER_SKU_PREFIX + destination)
        for destination in ("REGION", "INTERNET")
    ]
    events = [
        calls_event,
        make_replayed_message(calls_event, 99),
        make_event("ws", "2025-03-02", 2),
        *transfer_events,
        make_event("ws1", "2025-03-01", 0),
    ]
    samples = [
        sample("ws", "2025-03-02", 3),
        sample("ws", "2025-03-01", 8, published_at=utc("2025-03-09")),
    ]
    summary_df = run(
        "usage_summary",
        billing_ledger=events,
        sample_ledger=[*samples, sample("gone", "2025-03-01", 1)],
    )
    assert collect_rows(
        summary_df, "workspace", "storage_gb", "data_transfer_gb", "api_calls_count"
    ) == [
        ("ws", 3, 0.5, 7),
        ("ws1", 0, None, 0),
        ("ws10", 0, None, None),
    ]


def test_transfer_by_ip_counts_midnight_in_both_days_and_excludes_list_requests(run):
    requests = [
        make_request(),
        make_request("2025-03-06"),
        make_request(remoteip="-", bytessent=None),
        make_request(remoteip=None),
    ]
    transfer_df = run(
        "transfer_by_ip", access_logs=[*requests, listing("2025-03-05T12:00", "ws%2F")]
    )
    assert collect_rows(
        transfer_df, "usage_date", "remoteip", "total_gb_transferred"
    ) == [
        (date(2025, 3, 5), "-", 0),
        (date(2025, 3, 5), INTERNET_ADDRESS, 2),
        (date(2025, 3, 6), INTERNET_ADDRESS, 1),
    ]


def test_monthly_statement_total_counts_distinct_active_workspaces(run):
    february_event = make_event("ws", "2025-02-28", 5)
    events = [
        february_event,
        make_replayed_message(february_event, 99),
        make_event("ws", "2025-03-01", 2),
        make_event("idle", "2025-03-01", 0),
    ]
    statement_df = run("monthly_usage_statement", billing_ledger=events)
    assert collect_rows(
        statement_df,
        "billing_month",
        "workspace",
        "quantity",
        "n_events",
        "active_workspaces",
    ) == [
        ("*", "*", 7, 3, 1),
        ("2025-02", "*", 5, 1, 1),
        ("2025-02", "ws", 5, 1, 1),
        ("2025-03", "*", 2, 2, 1),
        ("2025-03", "idle", 0, 1, 0),
        ("2025-03", "ws", 2, 1, 1),
    ]


def test_reconciliation_assigns_one_outcome_per_event_id(run):
    events = [
        make_event("ws", "2025-03-05", 1),
        make_event("ws", "2025-03-06", 4),
        make_event("ws", "2025-03-06", 2, INTERNET_SKU),
    ]
    events += [
        make_replayed_message(events[0], 99),
        make_event("ws", "2025-03-07", 7, length=6 * HOUR),
    ]
    reconciled_df = run(
        "ledger_reconciliation", billing_ledger=events, access_logs=[make_request()]
    ).filter("workspace = 'ws'")
    assert collect_rows(reconciled_df) == [
        ("ws", CALLS_SKU, 1, 1, 0, 8, 5, 1),
        ("ws", INTERNET_SKU, 0, 0, 1, 1, 2, 1),
    ]


def test_log_quality_counts_only_first_defect_per_line(run):
    # The malformed values are synthetic.
    field_overrides = [
        {},
        {},
        {"requestdatetime": "noon", "bytessent": "x"},
        {"bytessent": "1e3"},
        {"remoteip": "1.2.3"},
    ]
    lines = [raw_line(make_request(**fields)) for fields in field_overrides] + [
        raw_line(make_request()) | {"log_file": "b", "line": ""}
    ]
    assert collect_rows(run("log_quality_by_day", raw_logs=lines)) == [
        (date(2025, 3, 5), 2, 6, 1, 1, 1, 1, 1, 2)
    ]


def test_strict_accounting_removes_prefix_collision_overcharges_regardless_of_date(run):
    objects = [{"key": "ws10/a", "size": 4 * GIB}, {"key": "ws1/a", "size": GIB}]
    requests = [
        listing("2024-06-01T12:00", "ws10%2F"),
        make_request("2024-06-03", "ws10/a"),
    ]
    pages = [{"bucket": "tenant-store", "contents": objects}]
    assert collect_rows(
        run("strict_accounting_impact", access_logs=requests, listing_pages=pages)
    ) == [
        ("ws", CALLS_SKU, 1, 0, -1),
        ("ws", STORAGE_SKU, 5, 0, -5),
        ("ws1", CALLS_SKU, 1, 0, -1),
        ("ws1", STORAGE_SKU, 5, 1, -4),
        ("ws10", CALLS_SKU, 3, 2, -1),
        ("ws10", INTERNET_SKU, 2, 1, -1),
    ]


def test_unlisted_folder_is_reported_with_all_its_requests(run):
    unlisted_requests = [
        make_request(key="gone/a", **fields)
        for fields in ({}, {"httpstatus": "404"}, {"requestdatetime": "-"})
    ]
    unlisted_df = run(
        "unlisted_tenant_usage",
        access_logs=[
            *unlisted_requests,
            make_request(),
            make_request(key="guess/a", httpstatus="404"),
        ],
    )
    assert collect_rows(unlisted_df, "folder", "requests", "transfer_bytes") == [
        ("gone", 3, 3 * GIB)
    ]


def test_billing_events_cover_full_log_and_round_transfer_quantity(run):
    events_df = run(
        "to_billing_events",
        access_logs=[make_request("2024-06-01", bytessent=8 * 2**20)],
    ).filter("quantity > 0")
    assert [
        (start[:10], quantity)
        for start, quantity in collect_rows(events_df, "event_start", "quantity")
    ] == [
        (day, quantity)
        for day in ("2024-05-31", "2024-06-01")
        for quantity in (0.007812, 1)
    ]


def test_daily_storage_applies_successful_changes_and_prefers_delete_on_timestamp_tie(
    run,
):
    def make_change_request(time, key, method, **fields):
        return make_request(
            f"2025-03-{time}", key, operation=f"REST.{method}.OBJECT", **fields
        )

    changes = [
        make_change_request("01T00:30", "ws/a%20b", "DELETE"),
        make_change_request("02T00:00", "ws/a%20b", "PUT", objectsize=30),
        make_change_request("03T10:00", "ws/c", "PUT", objectsize=5),
        make_change_request("03T10:00", "ws/c", "PUT", objectsize=7),
        make_change_request("03T11:00", "ws/c", "DELETE", httpstatus="403"),
        make_change_request("04T10:00", "ws/a%20b", "PUT", objectsize=99),
        make_change_request("04T10:00", "ws/a%20b", "DELETE"),
    ]
    daily_storage_df = run(
        "storage_rolled_forward",
        object_inventory=[make_inventory_object("2025-03-01T01", "ws/a b", 10)],
        access_logs=changes,
    )
    daily_totals = [
        row[1:]
        for row in collect_rows(
            daily_storage_df.filter("workspace = 'ws'"),
            "usage_date",
            "n_objects",
            "bytes",
        )
    ]
    assert daily_totals == [(1, 10), (1, 30), (2, 37), *[(1, 7)] * 28]


def test_object_is_cold_unless_modified_or_read_within_thirty_days(run):
    before_cutoff = utc("2025-02-28T23:59:59")
    last_modified_by_key = {
        "changed": utc("2025-03-01"),
        "was read": before_cutoff,
        "read early": before_cutoff,
        "refused": before_cutoff,
        "undated": None,
    }
    objects = [
        make_inventory_object(
            "2025-03-31", f"ws/{key}", 2**n, last_modified=last_modified_by_key[key]
        )
        for n, key in enumerate(last_modified_by_key)
    ]
    reads = [
        make_request("2025-03-01", "ws/was%20read"),
        make_request(before_cutoff, "ws/read%20early"),
    ]
    reads.append(make_request(key="ws/refused", httpstatus="403"))
    assert collect_rows(
        run("cold_storage", object_inventory=objects, access_logs=reads)
    ) == [("ws", "UNKNOWN", 5, 31, 3, 28)]
