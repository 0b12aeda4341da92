"""Tests for reading log lines, log folders, listings and IP ranges."""

import json
import re
from datetime import date
from random import Random

import pytest
from py4j.protocol import Py4JJavaError

from bucketmeter.schemas import LOG_FIELDS, LOG_TABLE
from bucketmeter.sinks.exports import (
    export_access_points,
    export_listing,
    write_log_folders,
)
from bucketmeter.sources.listings import (
    LISTING_FORMATS,
    read_access_points,
    read_object_inventory,
)
from bucketmeter.sources.log_folders import LOG_LINES, read_period, scan_log_days
from bucketmeter.sources.log_lines import parse_access_logs, tokenize
from bucketmeter.sources.log_table import (
    create_log_view,
    register_log_table,
    summarize_log_table,
)
from bucketmeter.sources.ranges import read_ip_ranges
from bucketmeter.sources.tables import Tables
from tests.building import GIB, make_df, format_log_line, make_request
from tests.comparing import collect_rows

# Synthetic access log line.
SAMPLE_LOG_LINE = (
    'own store [02/Feb/2025:13:30:00 +0100] 203.0.113.7 user-1 R1 REST.GET.OBJECT ws/a%20b "GET /ws/a%20b HTTP/1.1" '
    '200 - 512 - 41 9 - "cli/2.0 (x86_64)" - host SigV4 TLS_AES AuthHeader store.example TLSv1.3'
)


def parse(spark, line):
    return parse_access_logs(make_df(spark, "line string", [(line,)])).first().asDict()


def deliver(root, day, *lines):
    folder = root / day
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"file-{len(list(folder.iterdir()))}").write_text(
        "".join(f"{line}\n" for line in lines)
    )


def test_parser_preserves_raw_tokens(spark):
    record = parse(spark, SAMPLE_LOG_LINE)
    assert list(record) == [*LOG_FIELDS, "is_valid"]
    assert record["requestdatetime"] == "02/Feb/2025:13:30:00 +0100"
    assert (record["key"], record["referrer"], record["useragent"]) == (
        "ws/a%20b",
        "-",
        '"cli/2.0 (x86_64)"',
    )
    assert (record["bytessent"], record["objectsize"], record["errorcode"]) == (
        512,
        None,
        "-",
    )


@pytest.mark.parametrize(
    ("ending", "last_field"),
    [("", None), (" ", ""), (" arn", "arn"), (' arn "more" x', "arn")],
)
def test_last_field_is_optional(spark, ending, last_field):
    assert parse(spark, SAMPLE_LOG_LINE + ending)["accesspointarn"] == last_field


@pytest.mark.parametrize(
    "line", ["", "this is not a log line", SAMPLE_LOG_LINE.rpartition(" ")[0], None]
)
def test_malformed_line_parses_to_null_fields(spark, line):
    assert parse(spark, line) == dict.fromkeys(LOG_FIELDS) | {"is_valid": False}


def test_tokenizer_matches_reference_regex(spark):
    delimited_patterns = {2: r"\[([^\]]*)\]"} | dict.fromkeys(
        (8, 15, 16), '(-|"[^"]*")'
    )
    reference_regex = re.compile(
        " ".join(delimited_patterns.get(position, "([^ ]*)") for position in range(24))
        + "(?: ([^ ]*))?"
    )
    rng, lines = Random(4), set()
    # Fuzz the sample line with up to three random edits per case.
    for _ in range(8_000):
        line = SAMPLE_LOG_LINE + " arn"
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(line))
            replacement = rng.choice(["", " ", '"', '" ', "[", "]", "-", "\t", "é"])
            line = line[:offset] + replacement + line[offset + rng.randrange(2) :]
        lines.add(line)
    expected = {
        line: match.groups() if (match := reference_regex.match(line)) else (None,) * 25
        for line in lines
    }
    tokens = collect_rows(
        tokenize(make_df(spark, "line string", [(line,) for line in lines])),
        "line",
        *LOG_FIELDS,
    )
    assert {line: tuple(fields) for line, *fields in tokens} == expected


def test_log_folders_round_trip_across_appends(spark, tmp_path):
    lines = [
        ("", date(2024, 12, 31)),
        ("a", date(2025, 3, 1)),
        ("a", date(2025, 3, 1)),
        ("é\t ", date(2025, 3, 2)),
    ]
    for _ in range(2):
        write_log_folders(make_df(spark, LOG_LINES, lines), str(tmp_path))
    assert (tmp_path / "2024/12/31").is_dir()
    assert collect_rows(scan_log_days(spark, str(tmp_path), date.min)) == sorted(
        lines * 2
    )


def test_scan_reads_only_days_in_date_range(spark, tmp_path):
    for day in (
        "2024/03/01",
        "2025/02/27",
        "2025/02/28",
        "2025/02/30",
        "2025/03/02",
        "2025/03/03",
        "2025/03/xx",
    ):
        deliver(tmp_path, day, day)
    lines = scan_log_days(spark, str(tmp_path), date(2025, 2, 28), date(2025, 3, 2))
    assert collect_rows(lines) == [
        ("2025/02/28", date(2025, 2, 28)),
        ("2025/03/02", date(2025, 3, 2)),
    ]
    assert len(lines.inputFiles()) == 2
    assert read_period(spark, str(tmp_path), "2023-01-01", "2023-12-31").isEmpty()


def test_registering_existing_table_is_noop(spark, tmp_path):
    root = tmp_path / "logs"
    location = str(tmp_path / "table")
    deliver(root, "2024/12/31", SAMPLE_LOG_LINE)
    deliver(root, "2025/02/02", SAMPLE_LOG_LINE, SAMPLE_LOG_LINE, "")
    assert register_log_table(spark, "registered", str(root), location)
    deliver(root, "2025/02/03", SAMPLE_LOG_LINE)
    assert not register_log_table(spark, "registered", str(root), location)
    assert collect_rows(summarize_log_table(spark, "registered")) == [
        (date(2025, 2, 2), 3, 1, 2, 1, 1024)
    ]
    assert [
        column.name
        for column in spark.catalog.listColumns("registered")
        if column.isPartition
    ] == ["log_date"]


def test_dropped_table_is_reregistered_over_existing_files(spark, tmp_path):
    root = tmp_path / "logs"
    location = str(tmp_path / "table")
    deliver(root, "2025/02/02", SAMPLE_LOG_LINE)
    register_log_table(spark, "forgotten", str(root), location)
    spark.sql("DROP TABLE forgotten")
    register_log_table(spark, "forgotten", str(root), location)
    assert spark.table("forgotten").count() == 1


def test_log_view_exposes_new_files_and_partitions_to_other_sessions(spark, tmp_path):
    line = format_log_line(make_request())
    reader_session = spark.newSession()

    def query_daily_totals():
        return collect_rows(
            reader_session.sql(
                "SELECT log_date, count(*), sum(bytessent) FROM live GROUP BY log_date"
            )
        )

    for _ in range(2):
        create_log_view(spark, "live", str(tmp_path), first_day=date(2025, 1, 1))
    assert (
        reader_session.table("live").schema.simpleString() == LOG_TABLE.simpleString()
    )
    assert query_daily_totals() == []
    for folder in ("2024/12/31", "2025/02/30", "copies/2025/03/05", "2025/03/05"):
        deliver(tmp_path, folder, line)
    assert query_daily_totals() == [(date(2025, 3, 5), 1, GIB)]
    deliver(tmp_path, "2025/03/05", line, "")
    deliver(tmp_path, "2025/03/06", line)
    assert query_daily_totals() == [
        (date(2025, 3, 5), 3, 2 * GIB),
        (date(2025, 3, 6), 1, GIB),
    ]
    with pytest.raises(ValueError, match="not over the log folders"):
        create_log_view(spark, "live", str(tmp_path / "elsewhere"))


def test_log_view_query_prunes_partitions(spark, tmp_path):
    create_log_view(spark, "pruned", str(tmp_path))
    for folder in ("2025/03/05", "2025/03/06"):
        deliver(tmp_path, folder, SAMPLE_LOG_LINE)
    # Add a corrupt file so that any scan of this partition fails.
    (tmp_path / "2025/03/06/damaged.gz").write_text("not compressed")
    assert collect_rows(
        spark.sql("SELECT bytessent FROM pruned WHERE log_date = '2025-03-05'")
    ) == [(512,)]
    with pytest.raises(Py4JJavaError):
        spark.table("pruned").collect()


@pytest.mark.parametrize("file_format", LISTING_FORMATS)
def test_listings_round_trip(spark, awkward_dir, tmp_path, file_format):
    tables = Tables(spark, awkward_dir)
    path = str(tmp_path / "export")
    export_listing(tables.read("listing_pages"), path, file_format)
    assert collect_rows(
        read_object_inventory(spark, path, file_format)
    ) == collect_rows(tables.objects)


def test_access_points_round_trip(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    path = str(tmp_path / "export")
    export_access_points(tables.read("access_point_pages"), path)
    assert collect_rows(read_access_points(spark, path)) == collect_rows(
        tables.access_points
    )


def test_listing_reader_uses_api_response_field_names(spark, tmp_path):
    pages = [
        {
            "Name": "store",
            "KeyCount": 1,
            "Contents": [{"Key": "a/b", "Size": 3, "Owner": {}}],
        },
        {"Name": "store"},
    ]
    (tmp_path / "pages.json").write_text("\n".join(map(json.dumps, pages)))
    assert collect_rows(
        read_object_inventory(spark, str(tmp_path)), "bucket", "key", "size"
    ) == [("store", "a/b", 3)]


def test_malformed_page_raises_on_read(spark, tmp_path):
    # Deliberately truncated JSON page.
    (tmp_path / "pages.json").write_text('{"AccessPointList": [{"Bucket": "store", "Na')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_access_points(spark, str(tmp_path)).collect()


def test_unknown_listing_format_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="xml"):
        read_object_inventory(spark, str(tmp_path), "xml")


def test_reads_published_ipv4_and_ipv6_ranges(spark, tmp_path):
    document = {
        "prefixes": [
            {"ip_prefix": "10.0.0.0/8", "region": "north-1", "service": "ANY"}
        ],
        "ipv6_prefixes": [
            {"ipv6_prefix": "2001:db8::/32", "region": "south-1", "service": "ANY"}
        ],
    }
    path = tmp_path / "ip-ranges.json"
    path.write_text(json.dumps(document, indent=2))
    ip_ranges = collect_rows(read_ip_ranges(spark, str(path)), "cidr", "region")
    assert ip_ranges == [("10.0.0.0/8", "north-1"), ("2001:db8::/32", "south-1")]
