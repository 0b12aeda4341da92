"""Tests for record targets, versioned tables and the shared checkpoint directory."""

import json
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bucketmeter.plans.ledger import publish_record_messages
from bucketmeter.schemas import EVENTS, SAMPLES
from bucketmeter.session import new_scratch_path, get_checkpoint_dir, run_concurrently
from bucketmeter.sinks.journal import Journal
from bucketmeter.sinks.targets import TARGET_FORMATS, RecordTarget
from bucketmeter.sinks.versioned import MAX_FOLDERS, VersionedTable
from tests.building import make_event, make_df, sample
from tests.comparing import collect_rows, collect_sql_rows

SCHEMA_DDL = "day int, value string"


def open_table(spark, path):
    return VersionedTable(
        spark, str(path), StructType.fromDDL(SCHEMA_DDL), F.col("day")
    )


@pytest.mark.parametrize("file_format", TARGET_FORMATS)
def test_republish_inserts_only_new_ids(spark, tmp_path, file_format):
    target = RecordTarget(str(tmp_path / "events"), EVENTS, file_format)
    original = make_event('é"', "2025-03-01", 0.000001)
    updated = make_event('é"', "2025-03-01", 9)
    new = make_event("b", "2025-03-02", 2)
    assert target.read(spark).isEmpty()
    target.publish(make_df(spark, EVENTS.schema, [original]))
    target.publish(
        make_df(spark, EVENTS.schema, [updated, new]),
        [date(2025, 3, 1), date(2025, 3, 2)],
    )
    assert collect_rows(target.read(spark), *EVENTS.schema.names) == collect_rows(
        make_df(spark, EVENTS.schema, [original, new])
    )


@pytest.mark.parametrize("file_format", TARGET_FORMATS)
def test_publish_reads_only_affected_partitions(spark, tmp_path, file_format):
    target = RecordTarget(str(tmp_path), EVENTS, file_format)
    target.publish(
        make_df(
            spark,
            EVENTS.schema,
            [make_event("a", f"2025-03-0{day}", 1) for day in (1, 2, 3)],
        )
    )
    for day in (1, 3):
        # Add a corrupt file so that any scan of this partition fails.
        (tmp_path / f"record_day=2025-03-0{day}/damaged.gz").write_text(
            "not compressed"
        )
    target.publish(
        make_df(
            spark,
            EVENTS.schema,
            [make_event("a", "2025-03-02", 9), make_event("b", "2025-03-02", 2)],
        )
    )
    assert collect_rows(
        target.publications(spark, [date(2025, 3, 2)]), "workspace", "quantity"
    ) == [("a", 1), ("b", 2)]


def test_target_rejects_schema_mismatch(spark, tmp_path):
    target = RecordTarget(str(tmp_path / "events"), EVENTS, "messages")
    events = make_df(spark, EVENTS.schema, [make_event("a", "2025-03-01", 1)])
    samples = make_df(spark, SAMPLES.schema, [sample("a", "2025-03-01", 1)])
    for invalid_df in (
        samples,
        events.drop("user"),
        events.withColumn("quantity", F.lit("1")),
    ):
        for write in (target.publish, target.append):
            with pytest.raises(ValueError, match="billing-events takes"):
                write(invalid_df)
    assert not (tmp_path / "events").exists()


def test_messages_deserialize_to_current_records(spark, awkward_dir):
    messages = collect_rows(publish_record_messages(spark, awkward_dir))
    for kind, view_name in ((EVENTS, "standing_events"), (SAMPLES, "standing_samples")):
        decoded_rows, summary_fields = [], (
            "uuid",
            "workspace",
            "sku",
            kind.time_column,
            kind.amount_column,
        )
        for _, key, value, *summary_values in (
            message for message in messages if message[0] == kind.topic
        ):
            record = json.loads(value)
            assert list(record) == kind.schema.names
            assert [key, *summary_values] == [record[name] for name in summary_fields]
            decoded_rows.append(tuple(record.values()))
        fields = ", ".join(f'"{name}"' for name in kind.schema.names)
        assert decoded_rows == collect_sql_rows(
            awkward_dir, f"SELECT {fields} FROM {view_name}"
        )


def test_replace_overwrites_only_affected_partitions(spark, tmp_path):
    table = open_table(spark, tmp_path)
    table.append(
        make_df(spark, SCHEMA_DDL, [(1, "a"), (2, "b"), (3, "c"), (None, "d")]), step=1
    )
    previous_snapshot = table.read()
    table.replace(make_df(spark, SCHEMA_DDL, [(2, "new")]), emptied=["3"])

    reopened = open_table(spark, tmp_path)
    assert collect_rows(reopened.read()) == [(None, "d"), (1, "a"), (2, "new")]
    assert reopened.notes == {"step": 1}
    assert set(reopened.read([1]).inputFiles()) < set(previous_snapshot.inputFiles())
    assert previous_snapshot.count() == 4
    assert sorted(Path(path).name for path in reopened.superseded()) == [
        "part=2",
        "part=3",
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = open_table(spark, tmp_path)
    table.append(make_df(spark, SCHEMA_DDL, [(1, "a")]))
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "1 AS day", "if(id = 3, raise_error('lost'), 'b') AS value"
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df, step=2)
    reopened = open_table(spark, tmp_path)
    assert (collect_rows(reopened.read()), reopened.notes) == ([(1, "a")], {})


def test_small_appends_keep_active_file_count_bounded(spark, tmp_path):
    table = open_table(spark, tmp_path)
    for i in range(3 * MAX_FOLDERS):
        table.append(spark.sql(f"SELECT 1 AS day, '{i:02}' AS value"))
        assert len(table.files(1)) <= MAX_FOLDERS + 1
    assert collect_rows(open_table(spark, tmp_path).read()) == [
        (1, f"{i:02}") for i in range(3 * MAX_FOLDERS)
    ]


def test_compaction_preserves_rows_and_large_files_after_failed_commit(spark, tmp_path):
    table, size_threshold = open_table(spark, tmp_path), 20_000
    df = spark.range(6_000).selectExpr(
        "nullif(int(id % 2), 0) AS day", "sha2(string(id div 4), 256) AS value"
    )
    table.append(df.filter("day = 1").union(make_df(spark, SCHEMA_DDL, [(2, "a")])))
    initial_files = table.read().inputFiles()
    table.append(df, apart=F.ascii("value"))
    expected_rows = collect_rows(table.read())
    with mock.patch.object(
        Journal, "commit", side_effect=ConnectionError("stopped")
    ), pytest.raises(ConnectionError):
        table.compact(file_bytes=size_threshold)

    table = open_table(spark, tmp_path)
    assert len(table.files(1)) == 17
    table.compact(file_bytes=size_threshold)
    compacted_files = set(table.read().inputFiles())
    assert collect_rows(table.read()) == expected_rows and compacted_files >= set(
        initial_files
    )
    assert all(
        sum(size < size_threshold for size in table.files(day).values()) <= 1
        for day in table.partitions
    )
    assert not any(
        path in file for path in table.superseded() for file in compacted_files
    )
    table.compact(file_bytes=size_threshold)
    assert set(table.read().inputFiles()) == compacted_files


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = open_table(spark, tmp_path)
    second_writer = open_table(spark, tmp_path)
    first_writer.append(make_df(spark, SCHEMA_DDL, [(1, "a")]))
    with pytest.raises(FileExistsError):
        second_writer.append(make_df(spark, SCHEMA_DDL, [(1, "b")]))
    assert collect_rows(open_table(spark, tmp_path).read()) == [(1, "a")]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert first_path != second_path
    assert first_path.startswith(get_checkpoint_dir(spark))


def test_cluster_requires_checkpoint_dir():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_concurrent_steps_all_finish_before_errors_are_raised(spark):
    results = []
    assert run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ExceptionGroup):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
