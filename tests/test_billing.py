"""Test the billing rules on cases small enough to verify by hand."""

import time

import pytest

from bucketmeter.operators.attribution import attributed_requests
from bucketmeter.operators.storage import build_storage_samples
from bucketmeter.operators.usage import billing_events
from bucketmeter.operators.workspaces import (
    get_rejected_access_points,
    get_storage_targets,
)
from bucketmeter.periods import DAY, Intervals, utc
from bucketmeter.schemas import ACCESS_POINT, OBJECTS
from bucketmeter.settings import DEFAULTS, Settings
from tests.building import (
    CLOUD_ADDRESS,
    GIB,
    HOME_ADDRESS,
    make_df,
    listing,
    logs,
    ranges,
    make_request,
    workspaces,
)
from tests.comparing import collect_rows

NOON = utc("2025-02-02T12:00")
TWO_HOURS = Intervals.between(NOON, "2025-02-02T14:00", "1h")


def bill(spark, workspace_names, requests, intervals=TWO_HOURS, strict=False):
    """Return billed quantities keyed by (workspace, start hour, SKU suffix)."""
    events_df = billing_events(
        logs(spark, *requests),
        workspaces(spark, *workspace_names),
        ranges(spark),
        intervals,
        strict,
    )
    return {
        (workspace, utc(start).hour, sku.rpartition("-")[2]): quantity
        for workspace, start, sku, quantity in collect_rows(
            events_df, "workspace", "event_start", "sku", "quantity"
        )
    }


def get_billed_workspaces(spark, workspace_names, log_record, strict=False):
    return collect_rows(
        attributed_requests(
            logs(spark, log_record), workspaces(spark, *workspace_names), strict
        ),
        "workspace",
        "match_kind",
    )


def test_billing_events_have_expected_fields(spark):
    logs_df = logs(
        spark,
        make_request(
            "2025-02-02T12:15",
            "workspace1/a",
            remoteip=HOME_ADDRESS,
            bytessent=8 * 2**20,
        ),
    )
    one_hour = Intervals.between(NOON, "2025-02-02T13:00", "1h")
    bounds = ("2025-02-02T12:00:00+00:00", "2025-02-02T13:00:00+00:00")
    transfer_event, api_calls_event = collect_rows(
        billing_events(
            logs_df, workspaces(spark, "workspace1"), ranges(spark), one_hour
        )
    )
    assert api_calls_event == (
        "aece6df7-9831-511f-89a5-43b6cd4186a4",
        *bounds,
        "AWS-S3-API-CALLS",
        None,
        "workspace1",
        1,
    )
    assert transfer_event[0] == "8cab0035-1227-5d66-93aa-8233ac0f51fb"
    assert transfer_event[1:] == (
        *bounds,
        "AWS-S3-DATA-TRANSFER-OUT-REGION",
        None,
        "workspace1",
        0.007812,
    )


def test_sums_transfer_by_class_and_counts_every_request_as_api_call(spark):
    transfers = [
        (HOME_ADDRESS, 40.25),
        ("2001:db8:1::9", 2),
        (CLOUD_ADDRESS, 10),
        ("198.51.100.1", 0),
        ("-", 14),
        (None, 9),
    ]
    requests = [
        make_request(
            "2025-02-02T12:30", remoteip=ip, bytessent=int(size_gib * GIB) or None
        )
        for ip, size_gib in transfers
    ]
    assert bill(spark, ["ws"], requests) == {
        ("ws", 12, "CALLS"): 6,
        ("ws", 12, "REGION"): 42.25,
        ("ws", 12, "INTERREGION"): 10,
        ("ws", 12, "INTERNET"): 0,
        ("ws", 13, "CALLS"): 0,
    }


def test_nothing_is_billed_without_workspaces_or_intervals(spark):
    assert bill(spark, [], [make_request(NOON)]) == {}
    assert (
        bill(spark, ["ws"], [make_request(NOON)], Intervals.between(NOON, NOON)) == {}
    )


@pytest.mark.parametrize(
    ("strict", "calls"), [(False, [1, 1, 1, 1]), (True, [0, 0, 0, 1])]
)
def test_list_request_on_interval_boundary(spark, strict, calls):
    quantities = bill(
        spark, ["ws1", "ws10"], [listing("2025-02-02T13:00", "ws10%2F")], strict=strict
    )
    assert quantities == dict(
        zip(
            [(name, hour, "CALLS") for name in ("ws1", "ws10") for hour in (12, 13)],
            calls,
        )
    )


def test_counts_requests_only_from_log_partitions_of_their_interval(spark):
    requests = [
        make_request(NOON, log_date=NOON.date() + day_offset * DAY, remoteip="-")
        for day_offset in (-1, 0, 1, 2)
    ]
    assert bill(
        spark, ["ws"], requests, Intervals.between("2025-02-02", "2025-02-03")
    ) == {("ws", 0, "CALLS"): 2}


def test_event_ids_are_deterministic_and_independent_of_quantity(spark):
    def get_event_ids(*requests):
        return collect_rows(
            billing_events(
                logs(spark, *requests),
                workspaces(spark, "ws"),
                ranges(spark),
                TWO_HOURS,
            ),
            "uuid",
        )

    assert get_event_ids(make_request(NOON)) == get_event_ids(
        make_request(NOON, bytessent=5), make_request(NOON)
    )


@pytest.mark.parametrize("key", ["a_b", "A_B/x", "a_bc/x", "axb/x", "/a_b/x", None])
def test_key_match_requires_exact_workspace_prefix_and_slash(spark, key):
    assert get_billed_workspaces(spark, ["a_b"], make_request(NOON, key)) == []


def test_request_matching_both_key_and_listing_prefix(spark):
    log_record = listing(NOON, "ws/", key="ws/a")
    assert get_billed_workspaces(spark, ["ws"], log_record) == [
        ("ws", "key"),
        ("ws", "listing"),
    ]
    assert get_billed_workspaces(spark, ["ws"], log_record, strict=True) == [
        ("ws", "key")
    ]


def test_uri_with_multiple_prefixes_counts_once_per_workspace(spark):
    matches = get_billed_workspaces(
        spark, ["a", "ab", "ac", "b"], listing(NOON, "ab&prefix=ac%2F&prefix=ab")
    )
    assert matches == [("a", "listing"), ("ab", "listing"), ("ac", "listing")]


def test_workspace_names_can_contain_uri_delimiters(spark):
    assert get_billed_workspaces(spark, ["a%2", "a&b"], listing(NOON, "a%2Fb")) == [
        ("a%2", "listing")
    ]


@pytest.mark.parametrize(("strict", "rates"), [(False, [0, 3, 2]), (True, [0, 1, 2])])
def test_storage_is_charged_by_name_prefix(spark, strict, rates):
    object_sizes = [
        ("ws1/a", GIB),
        ("ws10/a", 2 * GIB),
        ("ws1/unsized", None),
        ("WS1/a", GIB),
    ]
    objects_df = make_df(
        spark,
        OBJECTS,
        [
            ("other", "ws1/a", GIB),
            *(("tenant-store", *entry) for entry in object_sizes),
        ],
    )
    samples_df = build_storage_samples(
        objects_df,
        workspaces(spark, "empty", "ws1", "ws10"),
        Settings(strict=strict),
        NOON,
    )
    assert collect_rows(samples_df, "workspace", "rate") == list(
        zip(["empty", "ws1", "ws10"], rates)
    )


@pytest.mark.parametrize(
    ("time", "record_id"),
    [
        ("2025-01-01T12:00:00+00:00", "e237c7a7-f325-561c-9d67-0db5e83dea93"),
        ("2025-01-01T12:00:00.120000+00:00", "dc3ff965-8944-57b5-8127-bad47311d6d6"),
    ],
)
def test_storage_sample_has_expected_fields(spark, time, record_id):
    samples_df = build_storage_samples(
        make_df(spark, OBJECTS, []), workspaces(spark, "workspace1"), DEFAULTS, time
    )
    assert collect_rows(samples_df) == [
        (record_id, time, "AWS-S3-STORAGE", None, "workspace1", 0)
    ]


@pytest.mark.parametrize(
    ("strict", "derived"), [(False, "My-data"), (True, "My-s3-data")]
)
def test_derives_workspace_names_from_access_points(spark, strict, derived):
    settings = Settings(bucket="shared", name_prefix="Pre.fix-", strict=strict)
    access_point_rows = [("other", "pre.fix-stranger-s3")]
    access_point_rows += [
        ("shared", name)
        for name in (
            "PRE.FIX-My-s3-data-s3",
            "preXfix-no",
            "pre.fix--s3",
            "pre.fix-a/b",
        )
    ]
    access_points_df = make_df(spark, ACCESS_POINT, access_point_rows * 2)
    assert collect_rows(get_storage_targets(access_points_df, settings)) == [
        (derived, "shared", "PRE.FIX-My-s3-data-s3")
    ]
    rejected_rows = collect_rows(get_rejected_access_points(access_points_df, settings))
    assert rejected_rows == [
        ("pre.fix--s3", "empty_name"),
        ("pre.fix-a/b", "slash_in_name"),
    ]


def test_uris_with_many_prefixes_are_billed_within_time_limit(spark):
    requests = [
        listing(
            "2025-02-02T12:30", f"{n}{'prefix=' * 1_100}ws1&prefix=last&prefix=ws10"
        )
        for n in range(1_000)
    ]
    start_time = time.monotonic()
    quantities = bill(spark, ["ws1", "ws10", "last", "prefix=pre", "absent"], requests)
    assert time.monotonic() - start_time < 60
    assert {
        name: calls for (name, hour, _), calls in quantities.items() if hour == 12
    } == {
        **dict.fromkeys(["ws1", "ws10", "last", "prefix=pre"], 1_000),
        "absent": 0,
    }
