"""Test the ledger, object history, billing cycles and end-to-end runs, including failure recovery and idempotency."""

import json
from functools import partial
from unittest import mock

import pytest

from bucketmeter import cli
from bucketmeter.metering import service
from bucketmeter.metering.consumer import ConsumerLedger
from bucketmeter.metering.cycles import CycleBilling, CycleTracker
from bucketmeter.metering.history import ObjectHistory
from bucketmeter.metering.ledger import Ledger, catch_up, restate_events
from bucketmeter.metering.runs import Locations, read_published_records, run_metering
from bucketmeter.operators.storage import at_snapshots, get_snapshot_times
from bucketmeter.periods import DAY, HOUR, Intervals, utc
from bucketmeter.schemas import CALLS_SKU, EVENTS, STORAGE_SKU, TRANSFER_SKU_PREFIX
from bucketmeter.sinks.journal import Journal
from bucketmeter.sinks.targets import TARGET_FORMATS, RecordTarget
from bucketmeter.sources.tables import Tables
from tests.building import (
    GIB,
    make_event,
    make_df,
    format_log_line,
    logs,
    to_naive_utc,
    ranges,
    make_request,
    workspaces,
    write_tables,
)
from tests.comparing import collect_rows

INTERNET_SKU = f"{TRANSFER_SKU_PREFIX}INTERNET"
CURRENT_TIME = "2025-03-06T03:00:01"


def create_messages_df(spark, *events):
    return make_df(spark, EVENTS.ledger_schema, events)


def patch_commit_failure():
    return mock.patch.object(Journal, "commit", side_effect=ConnectionError("stopped"))


def unreachable(*_):
    raise ConnectionError("the store is unreachable")


class TestLedger:
    EARLY = make_event("ws", "2025-03-01", 5, message_id=7)
    TIED = make_event("ws", "2025-03-01", 6, message_id=8)
    LATE = make_event(
        "ws", "2025-03-01", 1, message_id=2, published_at=utc("2025-04-01")
    )

    def test_insert_new_keeps_first_message(self, spark, tmp_path):
        ledger = Ledger(spark, str(tmp_path))
        for batch in ([self.TIED, self.EARLY, self.EARLY], [self.LATE], [self.EARLY]):
            ledger.insert_new(create_messages_df(spark, *batch))
        assert collect_rows(ledger.read(), "quantity") == [(5,)]

    def test_upsert_keeps_latest_message_regardless_of_arrival_order(
        self, spark, tmp_path
    ):
        ledger = Ledger(spark, str(tmp_path))
        for message in (self.EARLY, self.LATE, self.TIED):
            ledger.upsert(create_messages_df(spark, message))
        assert collect_rows(ledger.read(), "quantity") == [(1,)]

    def test_failed_upsert_preserves_existing_rows(self, spark, tmp_path):
        Ledger(spark, str(tmp_path)).upsert(
            create_messages_df(spark, self.EARLY, make_event("other", "2025-03-01", 3))
        )
        with patch_commit_failure(), pytest.raises(ConnectionError):
            Ledger(spark, str(tmp_path)).upsert(create_messages_df(spark, self.LATE))
        assert collect_rows(Ledger(spark, str(tmp_path)).read(), "quantity") == [
            (3,),
            (5,),
        ]

    def test_catch_up_recovers_from_failure_and_is_idempotent(self, spark, tmp_path):
        Ledger(spark, str(tmp_path)).append(
            create_messages_df(
                spark,
                make_event("ws", "2025-03-04", 99),
                make_event("ws", "2025-03-05", 77, INTERNET_SKU),
            )
        )
        requests_df = logs(
            spark,
            make_request("2025-03-03T08:00"),
            make_request("2025-03-04T08:00"),
            make_request("2025-03-05T08:00"),
        )

        def run_catch_up():
            ledger = Ledger(spark, str(tmp_path))
            intervals = Intervals.closed("2025-03-03", CURRENT_TIME)
            catch_up(
                ledger,
                requests_df,
                workspaces(spark, "ws"),
                ranges(spark),
                intervals,
                CURRENT_TIME,
            )
            return [
                (start[8:10], *rest)
                for start, *rest in collect_rows(
                    ledger.read(), "event_start", "sku", "quantity"
                )
            ]

        with patch_commit_failure(), pytest.raises(ConnectionError):
            run_catch_up()
        expected = [
            ("03", CALLS_SKU, 1),
            ("03", INTERNET_SKU, 1),
            ("04", CALLS_SKU, 99),
            ("05", CALLS_SKU, 1),
            ("05", INTERNET_SKU, 77),
        ]
        assert run_catch_up() == expected
        assert run_catch_up() == expected

    def test_catch_up_rerun_returns_no_rows_even_after_restatement_at_same_time(
        self, spark, tmp_path
    ):
        ledger = Ledger(spark, str(tmp_path))
        intervals = Intervals.closed("2025-03-05", CURRENT_TIME)
        run_catch_up = partial(
            catch_up,
            ledger,
            logs(spark, make_request()),
            workspaces(spark, "ws"),
            ranges(spark),
            intervals,
            CURRENT_TIME,
        )
        assert collect_rows(run_catch_up(), "sku") == [(CALLS_SKU,), (INTERNET_SKU,)]
        assert collect_rows(run_catch_up()) == []
        restate_events(
            ledger,
            make_df(spark, EVENTS.schema, [make_event("ws", "2025-03-05", 4)]),
            CURRENT_TIME,
        )
        assert collect_rows(run_catch_up()) == []

    def test_catch_up_reads_only_four_log_partitions_for_two_distant_gaps(
        self, spark, tmp_path
    ):
        march = Intervals.between("2025-03-01", "2025-04-01")
        ledger = Ledger(spark, str(tmp_path / "ledger"))
        ledger.append(
            create_messages_df(
                spark,
                *(make_event("ws", str(day), 9) for day in march.start_days()[1:-1]),
            )
        )
        end_of_day_requests = [
            make_request(f"2025-03-{day}T23:59", remoteip="-") for day in ("01", "31")
        ]
        requests_df = logs(
            spark,
            *end_of_day_requests,
            *(row | {"log_date": row["log_date"] + DAY} for row in end_of_day_requests),
        )
        requests_df.write.parquet(
            str(tmp_path / "access_logs.parquet"), partitionBy="log_date"
        )
        for day in march.start_days()[2:-1]:
            # Write a deliberately corrupt file so the test fails if this partition is read.
            (partition_dir := tmp_path / f"access_logs.parquet/log_date={day}").mkdir()
            (partition_dir / "damaged.parquet").write_text("not Parquet")
        logs_df = Tables(spark, str(tmp_path)).logs
        inserted_df = catch_up(
            ledger, logs_df, workspaces(spark, "ws"), ranges(spark), march, CURRENT_TIME
        )
        assert collect_rows(inserted_df, "quantity") == [(2,), (2,)]

    def test_repeated_restatement_confirms_all_events(self, spark, tmp_path):
        ledger = Ledger(spark, str(tmp_path))
        other_events = [
            make_event("short", "2025-03-01", 4, length=6 * HOUR),
            make_event("gone", "2025-03-01", 2),
        ]
        ledger.append(create_messages_df(spark, self.LATE, *other_events))
        billed_df = make_df(
            spark,
            EVENTS.schema,
            [make_event(name, "2025-03-01", 4) for name in ("ws", "short", "new")],
        )
        outcomes = collect_rows(
            restate_events(ledger, billed_df, CURRENT_TIME), "outcome", "old_quantity"
        )
        assert outcomes == [("inserted", None), ("updated", 1), ("updated", 4)]
        assert (
            collect_rows(restate_events(ledger, billed_df, CURRENT_TIME), "outcome")
            == [("confirmed",)] * 3
        )
        assert collect_rows(ledger.read(), "workspace", "quantity") == [
            ("gone", 2),
            ("new", 4),
            ("short", 4),
            ("ws", 4),
        ]


class TestObjectHistory:
    def test_incremental_merge_reproduces_every_snapshot(
        self, spark, awkward_dir, tmp_path
    ):
        inventory_df = Tables(spark, awkward_dir).inventory
        incremental, bulk = (
            ObjectHistory(spark, str(tmp_path / name))
            for name in ("stepwise", "at-once")
        )
        times = get_snapshot_times(inventory_df)
        for time in [*times, times[-1], times[0]]:
            incremental.merge(at_snapshots(inventory_df, [time]))
        bulk.merge(inventory_df)
        assert collect_rows(incremental.read()) == collect_rows(bulk.read())
        columns = ("bucket", "key", "size", "etag", "storage_class")
        for time in times:
            assert collect_rows(incremental.as_of(time), *columns) == collect_rows(
                at_snapshots(inventory_df, [time]), *columns
            )

    def test_merge_rejects_out_of_order_snapshot(self, spark, awkward_dir, tmp_path):
        inventory_df = Tables(spark, awkward_dir).inventory
        history = ObjectHistory(spark, str(tmp_path))
        history.merge(at_snapshots(inventory_df, get_snapshot_times(inventory_df)[1:]))
        with pytest.raises(ValueError, match="older than the history"):
            history.merge(inventory_df)


class TestCycles:
    @staticmethod
    def days(tracker, now):
        return [day.day for day in tracker.run(now, lambda *_: None).start_days()]

    def test_backfills_then_bills_one_day_at_a_time(self, spark, tmp_path):
        tracker = CycleTracker(spark, str(tmp_path))
        assert self.days(tracker, "2025-03-10T12:00") == [7, 8, 9]
        assert self.days(tracker, "2025-03-11T03:00") == []
        assert self.days(tracker, "2025-03-11T03:00:01") == [10]

    def test_failed_cycle_is_retried_from_same_day(self, spark, tmp_path):
        tracker = CycleTracker(spark, str(tmp_path))
        with pytest.raises(ConnectionError):
            tracker.run("2025-03-10T23:55", unreachable)
        assert tracker.billed_until is None
        assert self.days(tracker, "2025-03-11T00:05") == [7, 8, 9]

    def test_restart_backfills_without_gaps(self, spark, tmp_path):
        assert self.days(CycleTracker(spark, str(tmp_path)), "2025-03-10T12:00") == [
            7,
            8,
            9,
        ]
        assert self.days(CycleTracker(spark, str(tmp_path)), "2025-03-11T12:00") == [
            8,
            9,
            10,
        ]
        assert self.days(CycleTracker(spark, str(tmp_path)), "2025-03-17T12:00") == [
            11,
            12,
            13,
            14,
            15,
            16,
        ]

    def test_intervals_shorter_than_delivery_allowance_are_not_skipped(
        self, spark, tmp_path
    ):
        tracker = CycleTracker(spark, str(tmp_path), "1h", backfill=6)
        billed_periods = [
            tracker.run(f"2025-03-10T{hour}:00:01", lambda *_: None)
            for hour in (12, 13, 20)
        ]
        assert [(period.start.hour, period.end.hour) for period in billed_periods] == [
            (6, 9),
            (9, 10),
            (10, 17),
        ]

    def test_cycle_excludes_logs_delivered_after_cycle_time(self, spark, tmp_path):
        data_dir = write_tables(
            tmp_path / "tables",
            access_logs=[
                make_request(remoteip="-"),
                make_request(remoteip="-", delivered_at=utc("2025-03-07")),
            ],
            access_point_pages=[
                {
                    "access_point_list": [
                        {"bucket": "tenant-store", "name": "lab-prod-k7-ws"}
                    ]
                }
            ],
        )
        billing = CycleBilling(spark, data_dir, str(tmp_path / "events"))
        for cycle_time in (CURRENT_TIME, "2025-03-07"):
            billing.bill(Intervals.between("2025-03-05", "2025-03-06"), utc(cycle_time))
        assert collect_rows(billing.published(), "cycle_time", "quantity") == [
            (to_naive_utc(CURRENT_TIME), 1),
            (to_naive_utc("2025-03-07"), 2),
        ]


class TestRuns:
    @pytest.fixture
    def locations(self, tmp_path):
        access_points = [
            {"Bucket": "tenant-store", "Name": f"lab-prod-k7-{name}-s3"}
            for name in ("ws", "a/b")
        ]
        files = {
            "logs/2025/03/05/first": f"{format_log_line(make_request())}\njunk\n",
            "access-points/page.json": json.dumps({"AccessPointList": access_points}),
            "listing/page.json": json.dumps(
                {"Name": "tenant-store", "Contents": [{"Key": "ws/a", "Size": 3 * GIB}]}
            ),
            "ip-ranges.json": json.dumps(
                {"prefixes": [{"ip_prefix": "10.0.0.0/8", "region": "north-1"}]}
            ),
        }
        for name, content in files.items():
            (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / name).write_text(content)
        names = (
            "logs",
            "access-points",
            "listing",
            "ip-ranges.json",
            "out/events",
            "out/samples",
        )
        return Locations(*(str(tmp_path / name) for name in names))

    @staticmethod
    def meter(spark, locations, *options):
        names = ("logs", "access_points", "listing", "ip_ranges", "events", "samples")
        path_args = [
            f"--{name.replace('_', '-')}={getattr(locations, name)}" for name in names
        ]
        return cli.main(["meter", *path_args, *options], spark)

    def test_rerun_does_not_publish_duplicates(self, spark, locations, caplog):
        for _ in range(2):
            run_metering(spark, locations, "2025-03-05", CURRENT_TIME)
        published = collect_rows(
            read_published_records(spark, locations), "record_type", "sku", "amount"
        )
        assert published == [
            ("event", CALLS_SKU, 1),
            ("event", INTERNET_SKU, 1),
            ("sample", STORAGE_SKU, 3),
        ]
        assert "lab-prod-k7-a/b-s3" in caplog.text

    def test_single_run_backfills_three_days_by_default(self, spark, locations):
        assert (
            self.meter(
                spark,
                locations,
                "--once",
                f"--clock={CURRENT_TIME}",
                "--log-table=run_logs",
            )
            == 0
        )
        events_df = locations.event_target.read(spark).filter(f"sku = '{CALLS_SKU}'")
        calls_by_day = {
            utc(start).day: calls
            for start, calls in collect_rows(events_df, "event_start", "quantity")
        }
        assert calls_by_day == {3: 0, 4: 0, 5: 1}
        assert spark.table("run_logs").count() == 2

    def test_log_table_does_not_exclude_days_from_billing(
        self, spark, locations, tmp_path
    ):
        (tmp_path / "logs/2024/12/30").mkdir(parents=True)
        (tmp_path / "logs/2024/12/30/old").write_text(
            format_log_line(make_request("2024-12-30T12:00"))
        )
        assert (
            self.meter(
                spark,
                locations,
                "--once",
                "--backfill=1",
                "--clock=2024-12-31T04",
                "--log-table=old",
            )
            == 0
        )
        assert collect_rows(locations.event_target.read(spark), "sku", "quantity") == [
            (CALLS_SKU, 1),
            (INTERNET_SKU, 1),
        ]

    def test_reports_all_rejected_access_point_names(
        self, spark, locations, tmp_path, caplog
    ):
        invalid_access_points = [
            {"Bucket": "tenant-store", "Name": f"lab-prod-k7-a/{number}"}
            for number in range(149)
        ]
        (tmp_path / "access-points/more.json").write_text(
            json.dumps({"AccessPointList": invalid_access_points})
        )
        assert (
            self.meter(
                spark,
                locations,
                "--once",
                f"--clock={CURRENT_TIME}",
                f"--reports={tmp_path}/reports",
            )
            == 0
        )
        assert spark.read.json(f"{tmp_path}/reports/*").distinct().count() == 150
        assert "150 access points" in caplog.text

    @pytest.mark.parametrize("file_format", TARGET_FORMATS)
    def test_consumer_receives_republished_events(
        self, spark, locations, tmp_path, file_format
    ):
        ledger = ConsumerLedger(spark, str(tmp_path / "consumer"))

        def publish_and_consume(now):
            options = (
                "--once",
                "--backfill=1",
                "--allowance=1h",
                "--republish",
                f"--target-format={file_format}",
            )
            assert self.meter(spark, locations, *options, f"--clock={now}") == 0
            ledger.consume(RecordTarget(locations.events, EVENTS, file_format))
            return collect_rows(
                ledger.read(), "quantity", "publications", "previous_quantity"
            )

        assert publish_and_consume("2025-03-06T01:00:01") == [(1, 1, None)] * 2
        (tmp_path / "logs/2025/03/05/late").write_text(format_log_line(make_request()))
        assert (
            publish_and_consume("2025-03-06T09:00:00.000007")
            == publish_and_consume("2025-03-06T09:00:00.000007")
            == [(2, 2, 1)] * 2
        )

    @pytest.mark.parametrize(
        "option",
        [
            "--interval=1w",
            "--interval=0h",
            "--interval=h",
            "--backfill=-1",
            "--first-log-day=9999-01-01",
        ],
    )
    def test_invalid_option_is_rejected_before_writing_output(
        self, spark, locations, tmp_path, option
    ):
        assert self.meter(spark, locations, "--once", option) == 2
        assert not (tmp_path / "out").exists()

    def test_missing_log_root_fails_permanently_but_storage_is_still_sampled(
        self, spark, locations, tmp_path
    ):
        assert (
            self.meter(spark, locations, "--once", f"--logs={tmp_path}/mistyped") == 2
        )
        assert collect_rows(
            read_published_records(spark, locations), "record_type"
        ) == [("sample",)]

    def test_connection_error_is_transient_failure(self, spark, locations):
        with mock.patch.object(RecordTarget, "append", unreachable):
            assert self.meter(spark, locations, "--once") == 1

    def test_meter_command_requires_once_flag(self, spark, locations, caplog):
        with mock.patch.object(
            service, "run_metering", side_effect=ValueError()
        ) as mock_run:
            assert self.meter(spark, locations) == 2
        assert not mock_run.called and "stream service" in caplog.text

    def test_scheduled_runs_retry_failed_cycle_and_report_permanent_failure(
        self, spark, locations, tmp_path
    ):
        run_times = (
            "01-01T12:00:00",
            "01-02T03:00:01",
            "01-02T03:10:01",
            "01-03T03:00:01",
        )
        meter = partial(
            self.meter, spark, locations, "--once", f"--progress={tmp_path}/progress"
        )
        outcomes = [None, ConnectionError(), None, ValueError()]
        with mock.patch.object(
            service, "run_metering", side_effect=outcomes
        ) as mock_run:
            assert [meter(f"--clock=2025-{run_time}") for run_time in run_times] == [
                0,
                1,
                0,
                2,
            ]
        # Each run counts as a restart, so it backfills three intervals.
        assert [
            f"{call.args[2]:%m-%d} at {call.args[3]:%m-%d %X}"
            for call in mock_run.call_args_list
        ] == [
            "12-29 at 01-01 12:00:00",
            "12-30 at 01-02 03:00:01",
            "12-30 at 01-02 03:10:01",
            "12-31 at 01-03 03:00:01",
        ]

    def test_job_accepts_cli_options(self, spark, awkward_dir, tmp_path):
        output = str(tmp_path / "result")
        argv = [
            "job",
            "delivery_allowance_tradeoff",
            "--data",
            awkward_dir,
            "--output",
            output,
        ]
        argv += ["--allowance-hours", "1", "5"]
        assert cli.main(argv, spark) == 0
        assert collect_rows(spark.read.parquet(output), "allowance_hours") == [
            (1,),
            (5,),
        ]
        assert cli.main(argv, spark) == 2
