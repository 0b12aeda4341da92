"""Streaming tests with manually supplied input. Each delivery gets its own run, so every step tests a restart."""

import os
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bucketmeter import cli, schemas
from bucketmeter.metering.ledger import Ledger
from bucketmeter.periods import DAY, HOUR, MICROSECOND, SECOND, Intervals, utc
from bucketmeter.plans import streams
from bucketmeter.plans.catalog import STREAMS
from bucketmeter.settings import DEFAULTS
from bucketmeter.sinks.exports import replay_log_deliveries
from bucketmeter.sinks.journal import Journal
from bucketmeter.sinks.targets import RecordTarget
from bucketmeter.sources.dated_exports import DatedExports, current_workspace_resolver
from bucketmeter.sources.log_folders import scan_log_days, stream_log_lines
from bucketmeter.sources.log_lines import parse_access_logs
from bucketmeter.sources.tables import Tables
from bucketmeter.streaming.alerts import (
    build_egress_alerts,
    build_missing_sample_alerts,
    write_alerts,
    write_workspace_alerts,
)
from bucketmeter.streaming.billing import get_pending_usage_table, stream_billing_events
from bucketmeter.streaming.corrections import LateCorrections
from bucketmeter.streaming.ingest import summarize_daily_ingest, read_quarantined_lines
from bucketmeter.streaming.runtime import StreamOptions, await_all, create_heartbeat
from bucketmeter.streaming.storage import stream_storage_samples
from bucketmeter.streaming.topics import MonthlyTotals, stream_merge_replays
from tests.building import (
    GIB,
    RANGES,
    make_arrow_table,
    make_event,
    make_df,
    listing,
    format_log_line,
    to_naive_utc,
    ranges,
    raw_line,
    make_request,
    sample,
    make_inventory_object,
    workspaces,
    write_tables,
)
from tests.comparing import collect_rows

TWO_DAY_INTERVALS = Intervals.between("2025-03-05", "2025-03-07")
DUE_TIME = utc("2025-03-06T03:00:01")


class FileStreamHarness:
    """Write files to an input directory and restart the streaming query after each delivery."""

    def __init__(self, spark, base_dir, schema, start):
        self.spark = spark
        self.schema = schema
        self.start = start
        self.inbox = base_dir / "inbox"
        self.inbox.mkdir()
        self.options = StreamOptions(
            str(base_dir / "checkpoint"), once=True, state_partitions=2
        )

    def deliver(self, *records):
        pq.write_table(
            make_arrow_table(self.schema, records),
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet",
        )
        return self.run()

    def beat(self, time_column, timestamp):
        create_heartbeat(self.spark, self.schema, time_column, timestamp).write.parquet(
            str(self.inbox), mode="append"
        )
        return self.run()

    def run(self, until=None):
        stream = self.spark.readStream.schema(self.schema).parquet(str(self.inbox))
        query = self.start(stream, replace(self.options, until=until))
        query.awaitTermination()
        return query


def fail_after_commit(commit_count):
    """Inject a failure after ``commit_count`` journal commits, before Spark marks the batch as complete."""
    original_commit, commits = Journal.commit, []

    def commit_then_fail(journal, **changes):
        original_commit(journal, **changes)
        commits.append(changes)
        if len(commits) == commit_count:
            raise ConnectionError("stopped")

    return mock.patch.object(Journal, "commit", commit_then_fail)


def create_billing_harness(spark, base_dir, target, tenants):
    def start_query(lines, options):
        workspace_resolver = current_workspace_resolver(
            lambda: workspaces(spark, *tenants)
        )
        return stream_billing_events(
            parse_access_logs(lines),
            workspace_resolver,
            ranges(spark),
            TWO_DAY_INTERVALS,
            target,
            options,
        )

    return FileStreamHarness(spark, base_dir, schemas.RAW_LOGS, start_query)


def test_day_is_billed_exactly_once_after_due_time(spark, tmp_path):
    target = RecordTarget(str(tmp_path / "events"), schemas.EVENTS)
    harness = create_billing_harness(spark, tmp_path, target, ["ws", "idle"])
    future_dated_request = make_request(
        "2025-03-06T23:00", delivered_at=DUE_TIME - HOUR
    )
    harness.deliver(
        *map(
            raw_line,
            [make_request(), future_dated_request, make_request(delivered_at=DUE_TIME)],
        )
    )
    assert target.read(spark).isEmpty()

    unbilled_request = make_request("2025-03-06T03:00", "nobody/a")
    with fail_after_commit(1), pytest.raises(StreamingQueryException):
        harness.deliver(
            *map(
                raw_line,
                [
                    make_request(delivered_at=DUE_TIME),
                    make_request(delivered_at=DUE_TIME + MICROSECOND),
                    unbilled_request,
                ],
            )
        )
    harness.run()
    assert collect_rows(target.read(spark), "workspace", "quantity") == [
        ("ws", 3),
        ("ws", 3),
    ]
    assert get_pending_usage_table(spark, harness.options).partitions == ["2025-03-06"]

    harness.run(until=DUE_TIME + DAY)
    assert collect_rows(target.read(spark), "quantity") == [(1,), (1,), (3,), (3,)]
    assert get_pending_usage_table(spark, harness.options).partitions == []


def test_new_tenant_is_billed_for_entire_open_day(spark, tmp_path):
    target = RecordTarget(str(tmp_path / "events"), schemas.EVENTS)
    tenants = ["ws"]
    harness = create_billing_harness(spark, tmp_path, target, tenants)
    harness.deliver(
        raw_line(make_request(key="new&longer/a")),
        raw_line(listing("2025-03-05T13:00", "new&longer%2F")),
    )
    tenants.append("new&longer")
    harness.run(until=DUE_TIME)
    assert collect_rows(target.read(spark), "workspace", "quantity") == [
        ("new&longer", 1),
        ("new&longer", 2),
    ]


def test_replay_bundles_deliveries_and_preserves_timestamps(spark, tmp_path):
    # These synthetic lines are deliberately malformed.
    root = str(tmp_path / "logs")
    table_path = str(tmp_path / "table")
    malformed_lines = ["", " 12 é\t東 ", "34 junk"] * 40
    deliveries = [
        {
            "log_file": "file",
            "log_date": date(2025, 3, 5),
            "delivered_at": DUE_TIME + i * SECOND / 7,
            "line": line,
        }
        for i, line in enumerate(malformed_lines)
    ]
    lines = make_df(spark, schemas.RAW_LOGS, deliveries)
    preserved_columns = ("line", "log_date", "delivered_at")
    replay_log_deliveries(lines, root)
    assert len(list(Path(root).glob("2025/03/05/[!.]*"))) == 1
    await_all(
        streams.ingest(
            spark,
            root,
            table_path,
            StreamOptions(str(tmp_path / "checkpoint"), once=True),
        )
    )
    assert collect_rows(
        read_quarantined_lines(spark, table_path), *preserved_columns
    ) == collect_rows(lines, *preserved_columns)
    assert collect_rows(scan_log_days(spark, root, date.min)) == collect_rows(
        lines, "line", "log_date"
    )


def test_day_stays_open_until_all_bundles_around_due_time_are_read(spark, tmp_path):
    root = str(tmp_path / "logs")
    target = RecordTarget(str(tmp_path / "events"), schemas.EVENTS)
    lines = make_df(
        spark,
        schemas.RAW_LOGS,
        [
            raw_line(make_request(delivered_at=DUE_TIME + delay))
            for delay in (0 * HOUR, HOUR)
        ],
    )
    for file_lines in (2, 2, 1):
        replay_log_deliveries(lines, root, file_lines=file_lines)
    options = StreamOptions(
        str(tmp_path / "checkpoint"), once=True, batch_bytes=1, until=DUE_TIME
    )
    logs = parse_access_logs(stream_log_lines(spark, root, **options.source_options))
    workspace_resolver = current_workspace_resolver(lambda: workspaces(spark, "ws"))
    query = stream_billing_events(
        logs, workspace_resolver, ranges(spark), TWO_DAY_INTERVALS, target, options
    )
    assert query.lastProgress["batchId"] == 3
    assert collect_rows(target.read(spark), "workspace", "quantity") == [
        ("ws", 3),
        ("ws", 3),
    ]


def test_running_service_meters_new_tenant_and_writes_logs_for_corrections(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "data", ip_ranges=RANGES)
    target = str(tmp_path / "out")
    log_dir = tmp_path / "logs/2025/03/05"
    snapshots = DatedExports(spark, str(tmp_path / "snapshots"))
    log_dir.mkdir(parents=True)

    def write_access_points(*tenants):
        entries = [
            {"bucket": "tenant-store", "name": f"lab-prod-k7-{name}"}
            for name in tenants
        ]
        write_tables(
            tmp_path / "data",
            ip_ranges=RANGES,
            access_point_pages=[{"access_point_list": entries}],
        )

    def deliver_log_file(delivered_at):
        (staging_file := tmp_path / f"{delivered_at:%d-%H}").write_text(
            format_log_line(make_request(key="newcomer/a", remoteip="-"))
        )
        os.utime(staging_file, (delivered_at.timestamp(),) * 2)
        staging_file.rename(log_dir / staging_file.name)

    def process_all_available():
        for query in queries:
            query.processAllAvailable()

    write_access_points("ws")
    for hours in (2, 1):
        deliver_log_file(DUE_TIME - hours * HOUR)
    options = StreamOptions(
        str(tmp_path / "checkpoint"), every="200 milliseconds", batch_bytes=1
    )
    inputs = {name: str(tmp_path / name) for name in ("logs", "snapshots")}
    queries = streams.service(
        spark, data_dir, target, options, start="2025-03-05", **inputs
    )
    try:
        process_all_available()
        assert [
            batch.numInputRows
            for batch in queries[0].recentProgress
            if batch.numInputRows
        ] == [1, 1]
        write_access_points("ws", "newcomer")
        snapshots.add(
            DUE_TIME,
            make_df(
                spark, schemas.OBJECTS, [make_inventory_object(DUE_TIME, "newcomer/a")]
            ).write.parquet,
        )
        deliver_log_file(DUE_TIME + HOUR)
        process_all_available()
    finally:
        for query in queries:
            query.stop()
    events, samples = (
        RecordTarget(f"{target}/{kind.name}s", kind)
        for kind in (schemas.EVENTS, schemas.SAMPLES)
    )
    assert collect_rows(events.read(spark), "workspace", "quantity") == [
        ("newcomer", 2),
        ("ws", 0),
    ]
    assert collect_rows(samples.read(spark), "workspace", "rate") == [
        ("newcomer", 1),
        ("ws", 0),
    ]

    job = LateCorrections(
        spark,
        f"{tmp_path}/revised",
        lambda: workspaces(spark, "newcomer"),
        ranges(spark),
        TWO_DAY_INTERVALS,
    )
    job.start(
        Tables(spark, target).follow("access_logs"),
        replace(options, once=True, until=DUE_TIME + DAY),
    )
    assert collect_rows(
        job.published().filter("quantity > 0"), "revision", "quantity"
    ) == [(1, 2), (2, 3)]
    assert (
        Tables(spark, target)
        .logs.filter("delivered_at IS NOT NULL AND log_date = '2025-03-05'")
        .count()
        == 3
    )


def test_out_of_order_row_produces_revision(spark, tmp_path):
    job = LateCorrections(
        spark,
        str(tmp_path / "out"),
        lambda: workspaces(spark, "ws"),
        ranges(spark),
        TWO_DAY_INTERVALS,
    )
    harness = FileStreamHarness(spark, tmp_path, schemas.ACCESS_LOGS, job.start)
    harness.deliver(
        make_request(remoteip="-"),
        make_request(key="nobody/a", delivered_at=DUE_TIME + SECOND),
    )
    harness.deliver(make_request(remoteip="-", delivered_at=DUE_TIME - SECOND))
    harness.run(until=DUE_TIME + DAY)
    assert collect_rows(
        job.published().filter("quantity > 0"), "revision", "quantity"
    ) == [(1, 1), (2, 2)]


def test_late_logs_produce_sequential_revisions_after_failure(spark, tmp_path):
    tenants = workspaces(spark, "ws")
    ip_ranges = ranges(spark)

    def create_job():
        return LateCorrections(
            spark, str(tmp_path / "out"), lambda: tenants, ip_ranges, TWO_DAY_INTERVALS
        )

    def collect_revisions():
        """Return (cycle day, billed day, SKU suffix, quantity, revision) for each published revision."""
        revisions = collect_rows(
            create_job().published(),
            "cycle_time",
            "event_start",
            "sku",
            "quantity",
            "revision",
        )
        return [
            (cycle.day, utc(start).day, sku.rpartition("-")[2], *rest)
            for cycle, start, sku, *rest in revisions
        ]

    harness = FileStreamHarness(
        spark,
        tmp_path,
        schemas.ACCESS_LOGS,
        lambda logs, options: create_job().start(logs, options),
    )
    harness.deliver(make_request(delivered_at=DUE_TIME))
    assert collect_revisions() == []
    with fail_after_commit(1), pytest.raises(StreamingQueryException):
        harness.deliver(
            make_request(delivered_at=DUE_TIME),
            make_request(delivered_at=DUE_TIME + MICROSECOND, bytessent=1),
        )
    harness.beat("delivered_at", "2025-03-20")
    assert collect_revisions() == [
        (6, 5, "CALLS", 2, 1),
        (6, 5, "INTERNET", 2, 1),
        (7, 5, "CALLS", 3, 2),
        (7, 6, "CALLS", 0, 1),
    ]


def test_snapshot_is_sampled_only_when_complete(spark, tmp_path):
    target = RecordTarget(str(tmp_path / "samples"), schemas.SAMPLES)
    tenants = workspaces(spark, "ws")

    def start_query(inventory, options):
        return stream_storage_samples(
            inventory,
            current_workspace_resolver(lambda: tenants),
            DEFAULTS,
            target,
            options,
        )

    harness = FileStreamHarness(spark, tmp_path, schemas.OBJECT_INVENTORY, start_query)
    harness.deliver(make_inventory_object("2025-03-01T01:00:00.000431", "ws/a"))
    assert target.read(spark).isEmpty()
    harness.deliver(
        make_inventory_object("2025-03-01T01:00:00.000431", "ws.bak"),
        make_inventory_object("2025-03-07", "ws/a", bucket="other"),
    )
    harness.beat("snapshot_time", "2025-03-08")
    samples = collect_rows(target.read(spark), "sample_time", "rate")
    assert samples == [
        ("2025-03-01T01:00:00.000431+00:00", 2),
        ("2025-03-07T00:00:00+00:00", 0),
    ]


def test_lines_are_ingested_exactly_once(spark, tmp_path):
    root = tmp_path / "logs"
    table_path = str(tmp_path / "table")
    options = StreamOptions(str(tmp_path / "checkpoint"), once=True)
    # The first two files each include a deliberately malformed line.
    deliveries = {
        "2025/03/05/a": " junk\t",
        "2025/03/06/b": "",
        "2025/03/05/late": format_log_line(make_request()),
    }
    for name, second_line in deliveries.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(f"{format_log_line(make_request())}\n{second_line}\n")
        await_all(streams.ingest(spark, str(root), table_path, options))
    noon = to_naive_utc("2025-03-05T12:00")
    assert collect_rows(summarize_daily_ingest(spark, table_path)) == [
        (date(2025, 3, 5), 3, 1, 3 * GIB, noon, noon),
        (date(2025, 3, 6), 1, 1, GIB, noon, noon),
    ]
    assert collect_rows(
        read_quarantined_lines(spark, table_path), "log_file", "line"
    ) == [("a", " junk\t"), ("b", "")]


def test_replays_are_deduplicated_by_id_regardless_of_lateness(spark, tmp_path):
    def open_ledger():
        return Ledger(spark, str(tmp_path / "accepted"), schemas.SAMPLES)

    def start_query(messages, options):
        return stream_merge_replays(messages, open_ledger(), options)

    harness = FileStreamHarness(
        spark, tmp_path, schemas.SAMPLES.ledger_schema, start_query
    )
    with fail_after_commit(1), pytest.raises(StreamingQueryException):
        harness.deliver(
            sample("ws", "2025-01-01", 2, message_id=9),
            sample("ws", "2025-01-01", 1, message_id=8),
        )
    harness.deliver(
        sample("ws", "2025-01-01", 3, published_at=utc("2035-01-01")),
        sample("ws", "2035-01-02", 4),
    )
    assert collect_rows(open_ledger().read(), "rate") == [(1,), (4,)]


@pytest.mark.parametrize("stop_after", [1, 2])
def test_replayed_event_replaces_its_quantity_in_monthly_total(
    spark, tmp_path, stop_after
):
    def open_totals():
        return MonthlyTotals(spark, str(tmp_path / "totals"))

    harness = FileStreamHarness(
        spark,
        tmp_path,
        schemas.EVENTS.ledger_schema,
        lambda events, options: open_totals().start(events, options),
    )
    duplicate_event = make_event("ws", "2025-03-02", 10, message_id=3)
    harness.deliver(
        make_event("ws", "2025-02-28", 7, message_id=1),
        make_event("ws", "2025-03-01", 5, message_id=2),
        duplicate_event,
    )
    with fail_after_commit(stop_after), pytest.raises(StreamingQueryException):
        harness.deliver(
            duplicate_event,
            make_event(
                "ws", "2025-03-01", 1, message_id=4, published_at=utc("2025-04-01")
            ),
        )
    harness.run()
    stored_totals = collect_rows(
        open_totals().read(), "billing_month", "quantity", "n_events", "replayed_events"
    )
    assert stored_totals == [("2025-02", 7, 1, 0), ("2025-03", 11, 2, 1)]


def test_egress_alert_is_emitted_only_after_window_closes(spark, tmp_path):
    path = str(tmp_path / "alerts")
    tenants = workspaces(spark, "ws", "quiet")
    ip_ranges = ranges(spark)

    def start_query(logs, options):
        return write_workspace_alerts(
            build_egress_alerts(logs, ip_ranges, limit_bytes=GIB),
            lambda: tenants,
            path,
            options,
        )

    harness = FileStreamHarness(spark, tmp_path, schemas.ACCESS_LOGS, start_query)
    delivery_cutoff = utc("2025-03-05T15:14:59")
    harness.deliver(make_request("2025-03-05T12:00", "nobody/a", bytessent=9 * GIB))
    harness.deliver(
        make_request("2025-03-05T12:00", "quiet/a"),
        make_request("2025-03-05T12:14:59", delivered_at=delivery_cutoff),
    )
    harness.deliver(
        make_request("2025-03-05T12:14:59", delivered_at=delivery_cutoff),
        make_request("2025-03-05T12:14:59", delivered_at=utc("2025-03-05T15:31")),
    )
    alerts = collect_rows(
        spark.read.parquet(path), "workspace", "window_start", "requests"
    )
    assert alerts == [
        ("ws", to_naive_utc("2025-03-05T11:15"), 2),
        ("ws", to_naive_utc("2025-03-05T11:30"), 2),
    ]


def test_missing_sample_alert_is_emitted_once_during_gap(spark, tmp_path):
    path = str(tmp_path / "alerts")
    last_seen = utc("2025-03-08T12:00:00.000500")

    def start_query(samples, options):
        return write_alerts(build_missing_sample_alerts(samples), path, options)

    harness = FileStreamHarness(
        spark, tmp_path, schemas.SAMPLES.ledger_schema, start_query
    )
    harness.deliver(
        sample("silent", last_seen, 1),
        sample("steady", last_seen, 1),
        sample("new", last_seen + 36 * HOUR, 1),
    )
    assert spark.read.parquet(path).isEmpty()
    expected = [
        ("silent", to_naive_utc(last_seen), to_naive_utc(last_seen + 36 * HOUR))
    ]
    harness.deliver(
        sample("steady", last_seen + 36 * HOUR, 1),
        sample("new", last_seen + 36 * HOUR + MICROSECOND, 1),
    )
    assert collect_rows(spark.read.parquet(path)) == expected
    harness.deliver(sample("silent", last_seen + 70 * HOUR, 1))
    assert collect_rows(spark.read.parquet(path)) == expected


@pytest.mark.parametrize("name", STREAMS)
def test_cli_runs_stream_once(spark, awkward_dir, tmp_path, name):
    data_dir = tmp_path / "data"
    target = tmp_path / "target"
    for table in Path(awkward_dir).iterdir():
        (data_dir / table.name).mkdir(parents=True)
        shutil.copy(table, data_dir / table.name)
    (data_dir / "2025/03/05").mkdir(parents=True)
    (data_dir / "2025/03/05/file").write_text(format_log_line(make_request()))
    path_args = [
        f"--data={data_dir}",
        f"--target={target}",
        f"--checkpoint={tmp_path}/checkpoint",
    ]
    assert (
        cli.main(["stream", name, "--once", "--state-partitions=2", *path_args], spark)
        == 0
    )
    assert (
        sum(pq.read_metadata(file).num_rows for file in target.rglob("part-*.parquet"))
        > 0
    )


def test_cli_flushes_last_snapshot_and_day_at_end_of_input(spark, sample_dir, tmp_path):
    for table in ("object_inventory", "access_point_pages", "ip_ranges"):
        (table_dir := tmp_path / f"data/{table}.parquet").mkdir(parents=True)
        shutil.copyfile(f"{sample_dir}/{table}.parquet", table_dir / "all.parquet")
    replay_log_deliveries(
        make_df(spark, schemas.RAW_LOGS, [raw_line(make_request(key="opendata/a"))]),
        f"{tmp_path}/logs",
    )

    def run_stream(name, kind, *extra_args):
        path_args = [
            f"--data={tmp_path}/data",
            f"--target={tmp_path}/{name}",
            f"--checkpoint={tmp_path}/state/{name}",
        ]
        assert (
            cli.main(
                [
                    "stream",
                    name,
                    "--once",
                    "--until=2025-04-01",
                    "--batch-bytes=1",
                    *path_args,
                    *extra_args,
                ],
                spark,
            )
            == 0
        )
        return RecordTarget(f"{tmp_path}/{name}", kind).read(spark)

    assert (
        run_stream("storage", schemas.SAMPLES)
        .filter("rate > 0")
        .select("sample_time")
        .distinct()
        .count()
        == 6
    )
    assert collect_rows(
        run_stream("billing", schemas.EVENTS, f"--logs={tmp_path}/logs"), "quantity"
    ) == [(1,), (1,)]
