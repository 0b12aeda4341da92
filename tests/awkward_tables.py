"""Randomly generated test tables covering boundary cases, ties and deliberately malformed values.

The value pools are deliberately small to force collisions: equal timestamps, duplicate keys, shared name prefixes.
"""

from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random
from urllib.parse import quote

from bucketmeter.periods import (
    DAY,
    DUE_AFTER,
    HOUR,
    MICROSECOND,
    SECOND,
    floor_to_interval,
    utc,
)
from bucketmeter.schemas import CALLS_SKU, LOG_FIELDS, TRANSFER_SKU_PREFIX
from tests.building import (
    GIB,
    Row,
    make_event,
    raw_line,
    make_request,
    sample,
    make_inventory_object,
    write_tables,
)

WORKSPACE_NAMES = [
    "a",
    "ab",
    "abc",
    "AB",
    "a_b",
    "axb",
    "a.b",
    "50%",
    "it's",
    "x&y",
    "größe",
    "GRÖßE",
    "🗺",
    "idle",
]
FOLDERS = [*WORKSPACE_NAMES[:-1], "my-data", "my-s3-data", "nobody", "abcd", ""]
PATHS = [
    "f",
    "g h",
    "d/f",
    "d//f",
    "d/e/",
    "1+1",
    "100%",
    'say "hi", ok',
    "é/地図",
    " lead",
    "prefix=ab/f",
]
ADDRESSES = [
    *(
        "10.1.0.0",
        "10.1.255.255",
        "10.2.0.0",
        "10.1.7.7",
        "10.9.8.7",
        "10.9.8.8",
        "11.0.0.0",
        "9.255.255.255",
    ),
    *(
        "203.0.113.9",
        "255.255.255.255",
        "0.0.0.0",
        "192.0.2.1",
        "2001:db8:1::5",
        "2001:0DB8:0001:0:0:0:0:5",
    ),
    *(
        "2001:db8:2::",
        "2001:db9::1",
        "::",
        "::1",
        "::ffff:10.1.2.3",
        "64:ff9b::192.0.2.1",
        "1:2:3:4:5:6:7::",
    ),
    *(
        "-",
        "-",
        None,
        "",
        "10.01.0.1",
        "10.1.0",
        "10.1.0.256",
        "10.1.0.1:80",
        "2001:db8:1:::5",
        "2001:db8:1",
        "n/a",
    ),
]
NETWORKS = [
    *(
        ("10.0.0.0/8", "south-1"),
        ("10.0.0.0/8", "east-1"),
        ("10.1.0.0/16", "north-1"),
        ("10.1.0.0/16", "north-1"),
    ),
    *(
        ("10.1.7.0/24", "west-1"),
        ("10.9.8.7/32", "west-1"),
        ("10.9.8.99/25", "global"),
        ("224.0.0.0/3", "east-1"),
    ),
    *(
        ("2001:db8::/32", "south-1"),
        ("2001:DB8:1::/48", "north-1"),
        ("::1/128", "north-1"),
        ("64:ff9b::/96", "east-1"),
    ),
    *(
        ("203.0.113.0/33", "north-1"),
        ("203.0.113.9", "north-1"),
        ("203.0.113/24", "north-1"),
        ("pending", "north-1"),
    ),
]
UNPARSEABLE_TIMESTAMPS = [
    *(
        None,
        "",
        "-",
        "30/Feb/2025:10:00:00 +0000",
        "05/mar/2025:10:00:00 +0000",
        "5/Mar/2025:10:00:00 +0000",
    ),
    *("05/Mar/2025:25:00:00 +0000", "05/Mar/2025:10:00:00", "2025-03-05T10:00:00Z"),
]
BUCKETS = ["tenant-store"] * 6 + ["other-store"]
SIZES = [None, 0, 1, 1, 8 * 2**20, 24 * 2**20, 128 * 2**20, 256 * 2**20, 3 * GIB + 1]
MARCH = utc("2025-03-01")
SNAPSHOT_TIMES = [
    MARCH + HOUR,
    MARCH + 6 * DAY,
    MARCH + 12 * DAY + 431 * MICROSECOND,
    MARCH + 18 * DAY,
    MARCH + 30 * DAY,
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write all tables to ``output_dir`` and return its path."""
    rng = Random(seed)
    return write_tables(
        output_dir,
        access_logs=_generate_requests(rng, 2500) + _generate_copy_requests(rng),
        raw_logs=[
            _maybe_corrupt_line(rng, raw_line(record))
            for record in _generate_requests(rng, 1200)
        ],
        access_point_pages=_generate_access_point_pages(),
        listing_pages=_generate_listing_pages(rng),
        object_inventory=_generate_inventory(rng),
        ip_ranges=[{"cidr": cidr, "region": region} for cidr, region in NETWORKS],
        billing_requests=[
            _generate_work_item(rng, request_id) for request_id in range(150)
        ],
        billing_ledger=_simulate_delivery(rng, _generate_events(rng)),
        sample_ledger=_simulate_delivery(rng, _generate_samples(rng)),
    )


def _random_timestamp(rng: Random) -> datetime:
    day = rng.choice([-1, 0, 0, 1, 4, 8, 9, 15, 16, 17, 18, 19, 25, 28, 30, 30, 31])
    second = rng.choice(
        [
            0,
            0,
            0,
            1,
            59,
            60,
            1799,
            1800,
            3570,
            3599,
            3600,
            3601,
            5401,
            19800,
            21600,
            43200,
            86399,
        ]
    )
    return MARCH + day * DAY + second * SECOND


def _random_key(rng: Random) -> str:
    folder = rng.choice(FOLDERS)
    return rng.choice(
        [f"{folder}/{rng.choice(PATHS)}"] * 8 + [folder, f"{folder}.bak", f"{folder}/"]
    )


def _random_uri(rng: Random, key: str | None) -> str | None:
    prefix, other_prefix = rng.choices(FOLDERS, k=2)
    listing_uris = [
        f'"GET /?prefix={prefix}%2F HTTP/1.1"',
        f'"GET /?list-type=2&prefix={prefix}/d&prefix={other_prefix} HTTP/1.1"',
        f'"GET /?prefix=prefix={prefix}&x=prefix={prefix}%2f HTTP/1.1"',
        f'"GET /?xprefix={prefix}&prefix={quote(other_prefix)}%2Fd HTTP/1.1"',
        f'"GET /?prefix={prefix}%2F%zz HTTP/1.1"',
        f'"GET /?prefix={prefix}"',
    ]
    return rng.choice([f'"GET /{key} HTTP/1.1"'] * 8 + listing_uris + ["-", None])


def _generate_requests(rng: Random, count: int) -> list[Row]:
    operations = ["GET"] * 6 + ["PUT", "PUT", "DELETE", "HEAD"]
    records = []
    for _ in range(count):
        time = _random_timestamp(rng)
        key = quote(_random_key(rng), safe="/+=&'") + rng.choice(
            [""] * 9 + ["%zz", "%FF", "%"]
        )
        key = rng.choice([key] * 8 + [_random_key(rng).replace(" ", "_"), "-", None])
        due_at = floor_to_interval(time, DAY) + DAY + DUE_AFTER
        tz = timezone(timedelta(minutes=rng.choice([0, 0, 60, -300, 330, 780])))
        formatted_time = time.astimezone(tz).strftime("%d/%b/%Y:%H:%M:%S %z")
        record = make_request(
            time,
            key,
            requestdatetime=(
                formatted_time
                if rng.random() < 0.95
                else rng.choice(UNPARSEABLE_TIMESTAMPS)
            ),
            bucket=rng.choice([*BUCKETS, None]),
            remoteip=rng.choice(ADDRESSES),
            requester=rng.choice(["-", None, f"user-{rng.randrange(60)}"]),
            requestid=rng.choice([None, *(f"R{rng.randrange(900)}" for _ in range(9))]),
            operation=rng.choice(
                [f"REST.{verb}.OBJECT" for verb in operations]
                + ["S3.EXPIRE.OBJECT", None]
            ),
            request_uri=_random_uri(rng, key),
            httpstatus=rng.choice(
                ["200"] * 6 + ["206", "304", "404", "503", "-", None]
            ),
            errorcode=rng.choice(["-", None, "NoSuchKey", "AccessDenied", "SlowDown"]),
            bytessent=rng.choice(SIZES),
            objectsize=rng.choice(SIZES),
            accesspointarn=rng.choice(
                [f"arn:accesspoint/lab-prod-k7-{rng.choice(WORKSPACE_NAMES)}-s3"] * 3
                + ["-", None]
            ),
            log_date=time.date() + rng.choice([0, 0, 0, 0, 1, 1, -1, 2, -90]) * DAY,
            delivered_at=rng.choice(
                [time + HOUR] * 4
                + [
                    time,
                    time - 2 * DAY,
                    time + 3 * HOUR,
                    time + 3 * HOUR + MICROSECOND,
                    due_at,
                    due_at + MICROSECOND,
                ]
                + [due_at + DAY, due_at + 3 * HOUR, due_at + 4 * DAY + 1.5 * SECOND]
            ),
        )
        if rng.random() < 0.01:
            record |= dict.fromkeys(LOG_FIELDS)
        redelivered_at = record["delivered_at"] + rng.choice([0, 1]) * DAY
        redelivered_record = record | {
            "log_date": record["log_date"] - DAY,
            "delivered_at": redelivered_at,
        }
        records += rng.choice(
            [[record]] * 12 + [[record, record], [record, redelivered_record]]
        )
    return records


def _generate_copy_requests(rng: Random) -> list[Row]:
    """Generate copies over a few keys and timestamps, some missing the write record, plus one long copy chain."""
    copies = [
        (f"a/{rng.randrange(9)}", f"a/{rng.randrange(9)}", _random_timestamp(rng))
        for _ in range(120)
    ]
    copies += [
        (f"ab/{step}", f"ab/{step + 1}", MARCH + step * SECOND) for step in range(21)
    ]
    records = []
    for i, (source, target, time) in enumerate(copies):
        shared_fields = {"requestid": f"C{i}", "objectsize": rng.choice(SIZES)}
        pair = [
            make_request(
                time, source, operation="REST.COPY.OBJECT_GET", **shared_fields
            ),
            make_request(time, target, operation="REST.COPY.OBJECT", **shared_fields),
        ]
        records += (
            pair
            if source.startswith("ab/")
            else rng.choice([pair] * 6 + [pair * 2, pair[:1]])
        )
    return records


def _maybe_corrupt_line(rng: Random, row: Row) -> Row:
    line = row["line"]
    pos = rng.randrange(len(line))
    variants = [
        *(
            "",
            "junk",
            line[:pos],
            line + line,
            line + " extra",
            line.rpartition(" ")[0],
            line.rpartition(" ")[0] + " ",
        ),
        *(line[:pos] + char + line[pos:] for char in ('"', " ", "\t", "]", " ")),
        *(
            line.replace(" 1 ", f" {count} ", 1)
            for count in ("12k", "", "9" * 20, "\t5", "1.0")
        ),
    ]
    return row | {"line": line if rng.random() < 0.8 else rng.choice(variants)}


def _generate_access_point_pages() -> list[Row]:
    names = [f"lab-prod-k7-{name}-s3" for name in WORKSPACE_NAMES]
    names += [
        f"lab-prod-k7-{suffix}"
        for suffix in ("a", "my-s3-data-s3", "up-S3", "-s-s33", "-s3", "a/d-s3")
    ]
    names += [
        "LAB-PROD-K7-ab-s3",
        "lab-prod-\N{KELVIN SIGN}7-nobody-s3",
        "x-lab-prod-k7-nobody",
        None,
    ]
    entries = [{"bucket": "tenant-store", "name": name} for name in names]
    unrelated = [
        None,
        {"bucket": "other-store", "name": "lab-prod-k7-nobody-s3"},
        {"name": "lab-prod-k7-abcd-s3"},
    ]
    pages = [entries[:9], None, [], entries[7:], unrelated]
    return [
        {"page_id": page_id, "access_point_list": page}
        for page_id, page in enumerate(pages)
    ]


def _generate_object(rng: Random, key: str | None) -> Row:
    return {
        "key": key,
        "size": rng.choice(SIZES),
        "last_modified": rng.choice(
            [None, MARCH - MICROSECOND, MARCH, MARCH - 400 * DAY]
        ),
        "etag": rng.choice([None, "e1", "e1", "e2", f"e{rng.randrange(99)}"]),
        "storage_class": rng.choice([None, "STANDARD", "STANDARD", "COLD", "UNKNOWN"]),
    }


def _generate_listing_pages(rng: Random) -> list[Row]:
    edge_case_keys = [
        None,
        "",
        "#a/f",
        "a/line\nbreak",
        "a/back\\slash\\",
        '"a/quoted"',
        "a/trail ",
        "a/\t",
        "a/cr\r\nlf\r",
    ]
    pages = [
        [_generate_object(rng, _random_key(rng)) for _ in range(60)] for _ in range(8)
    ]
    pages += [None, [], [None], pages[0][:5]]
    records = [
        {"page_id": i, "bucket": rng.choice(BUCKETS), "contents": page}
        for i, page in enumerate(pages)
    ]
    return [
        *records,
        {
            "page_id": -1,
            "bucket": "tenant-store",
            "contents": [_generate_object(rng, key) for key in edge_case_keys],
        },
    ]


def _generate_inventory(rng: Random) -> list[Row]:
    records = [
        make_inventory_object(
            MARCH + 24 * DAY, "a/alone-in-its-snapshot", bucket="other-store"
        )
    ]
    for bucket, key in sorted(
        {(rng.choice(BUCKETS), _random_key(rng)) for _ in range(300)}
    ):
        version = _generate_object(rng, key)
        for time in SNAPSHOT_TIMES:
            if rng.random() < 0.3:
                field = rng.choice(["size", "etag", "storage_class"])
                version = version | {field: _generate_object(rng, key)[field]}
            if rng.random() < 0.8:
                records.append(make_inventory_object(time, bucket=bucket, **version))
    return records


def _generate_work_item(rng: Random, request_id: int) -> Row:
    start = (
        rng.choice([_random_timestamp(rng)] * 20 + [utc("1990-01-01")])
        + rng.choice([0, 0, 0.5]) * SECOND
    )
    end = rng.choice(
        [
            _random_timestamp(rng),
            start,
            start - 0.25 * SECOND,
            start + HOUR,
            start + DAY,
            utc("2200-01-01"),
        ]
    )
    period = {"interval_start": start, "interval_end": end}
    return {
        "request_id": request_id,
        "workspace": rng.choice([*FOLDERS, "a/d"]),
        "bucket_name": "any",
        **period,
    }


def _generate_events(rng: Random) -> list[Row]:
    events = []
    for workspace in ("a", "ab", "AB", "größe", "nobody"):
        for sku in (CALLS_SKU, f"{TRANSFER_SKU_PREFIX}INTERNET"):
            unit = 1 if sku == CALLS_SKU else 0.007812
            for day in range(-32, 10):
                for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 3])):
                    offset = rng.choice([0] * 20 + [6, 12.5]) * HOUR
                    duration = rng.choice(
                        [DAY] * 20 + [6 * HOUR, 7 * DAY, 1.5 * SECOND, 0 * SECOND]
                    )
                    quantity = round(rng.choice([0, 1, 2, 2, 3, 8, 9, 40]) * unit, 6)
                    events.append(
                        make_event(
                            workspace,
                            MARCH + day * DAY + offset,
                            quantity,
                            sku,
                            duration,
                        )
                    )
    return events


def _generate_samples(rng: Random) -> list[Row]:
    samples = [
        sample("abc", MARCH, 5),
        *(sample("axb", MARCH + day * DAY, 2.5) for day in range(3)),
    ]
    gaps = [
        HOUR,
        12 * HOUR,
        DAY,
        DAY,
        36 * HOUR,
        36 * HOUR + MICROSECOND,
        2 * DAY,
        2 * DAY - MICROSECOND,
    ]
    for workspace, long_gap_days in (
        ("a", 0),
        ("ab", 45),
        ("größe", 70),
        ("nobody", 0),
    ):
        time = utc("2024-12-29")
        for i in range(40):
            time += rng.choice(gaps) + (long_gap_days * DAY if i == 15 else timedelta())
            rate = round(rng.uniform(0, 90 - 2 * i), 6)
            samples += [sample(workspace, time, rate)] * rng.choice([1, 1, 2])
    return samples


def _simulate_delivery(rng: Random, records: list[Row]) -> list[Row]:
    """Assign message IDs in random order, and simulate late and duplicate messages."""
    message_ids = rng.sample(range(len(records)), len(records))
    messages = [
        record
        | {
            "message_id": message_id,
            "published_at": record["published_at"]
            + rng.choice([0] * 6 + [1, 35]) * DAY,
        }
        for message_id, record in zip(message_ids, records)
    ]
    return messages + rng.sample(messages, 20)
