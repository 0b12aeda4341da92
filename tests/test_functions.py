"""Test column expressions against Python's standard library using generated values."""

import ipaddress
import uuid
from random import Random

import pytest
from pyspark.sql import functions as F

from bucketmeter.functions.addresses import (
    IPV4_TAG,
    IPV6_TAG,
    is_address,
    with_address_bits,
)
from bucketmeter.functions.quantities import bytes_to_gib, round_six_decimals
from bucketmeter.functions.records import uuid5
from bucketmeter.functions.text import percent_decode
from bucketmeter.functions.times import (
    parse_iso_timestamp,
    format_iso_timestamp,
    parse_log_time,
    utc_date,
)
from bucketmeter.periods import from_micros
from tests.building import make_df, to_naive_utc, ranges
from tests.comparing import collect_rows


def evaluate(spark, data_type, values, expression):
    return dict(
        collect_rows(
            make_df(spark, f"x {data_type}", [(value,) for value in values]).select(
                "x", expression
            )
        )
    )


def parse_address(text):
    try:
        return ipaddress.ip_address(text)
    except ValueError:
        return None


def generate_ip_strings(rng, count):
    """Generate valid IP addresses in several notations, plus a copy of each mutated by one random edit."""
    ip_strings = []
    for _ in range(count):
        ipv4 = ipaddress.IPv4Address(
            bytes(rng.choice([0, 1, 10, 99, 128, 255]) for _ in range(4))
        )
        groups = [
            rng.choice(["0", "0", "0", "1", "a0", "ffff", "1234"]) for _ in range(8)
        ]
        ipv6 = ipaddress.IPv6Address(":".join(groups))
        mixed = [f"{':'.join(groups[:6])}:{ipv4}", f"1::{ipv4}"]
        text = rng.choice([str(ipv4), str(ipv6), ipv6.exploded.upper(), *mixed])
        index = rng.randrange(len(text))
        replacement = rng.choice(["", ":", "::", ".", "0", "g", " ", "+", "-", "\n"])
        ip_strings += [text, text[:index] + replacement + text[index + 1 :]]
    return sorted(set(ip_strings))


def test_record_ids_are_version_5_uuids(spark):
    names = ["", "größe-🗺", *(f"workspace-{number}" for number in range(300))]
    expected = {name: str(uuid.uuid5(uuid.NAMESPACE_DNS, name)) for name in names}
    assert evaluate(spark, "string", names, uuid5("x")) == expected


def test_iso_timestamp_matches_isoformat_and_round_trips(spark):
    rng = Random(1)
    seconds = [
        *range(1_741_478_400, 1_741_521_600, 1_800),
        *(rng.randrange(-(10**9), 10**10) for _ in range(200)),
    ]
    times = [
        from_micros(second * 10**6 + rng.choice([0, 0, 1, 120_000]))
        for second in seconds
    ]
    formatted_df = make_df(
        spark, "time timestamp", [(time,) for time in times]
    ).withColumn("text", format_iso_timestamp("time"))
    actual = collect_rows(
        formatted_df.select(parse_iso_timestamp("text"), "text", utc_date("time"))
    )
    assert actual == sorted(
        (to_naive_utc(time), time.isoformat(), time.date()) for time in times
    )


def test_gib_is_rounded_half_to_even(spark):
    rng = Random(2)
    ties = [odd * 2**23 for odd in range(1, 200, 2)]
    near_tie_offsets = [
        (2**23 + delta) * pow(15_625, -1, 2**24) % 2**24 for delta in (-1, 1)
    ]
    near_ties = [
        offset + tebibytes * 2**40
        for offset in near_tie_offsets
        for tebibytes in range(50)
    ]
    sizes = (
        ties
        + near_ties
        + [rng.randrange(2 ** rng.randrange(1, 53)) for _ in range(2_000)]
    )
    assert evaluate(spark, "bigint", sizes, round_six_decimals(bytes_to_gib("x"))) == {
        size: round(size / 2**30, 6) for size in sizes
    }


def test_parse_log_time(spark):
    expected = {
        "05/Mar/2025:14:03:09 +0100": to_naive_utc("2025-03-05T13:03:09"),
        "28/Feb/2025:23:00:00 -0530": to_naive_utc("2025-03-01T04:30"),
        "29/Feb/2024:00:00:00 +0000": to_naive_utc("2024-02-29"),
        "29/Feb/2025:00:00:00 +0000": None,
        "05/MAR/2025:14:03:09 +0100": None,
        "05/Mar/0000:14:03:09 +0100": None,
        "05/Mar/2025:24:00:00 +0000": None,
        "05/Mar/2025:14:03:09 +0100 ": None,
        "05/Mar/2025:14:03:09": None,
        "": None,
    }
    assert evaluate(spark, "string", expected, parse_log_time("x")) == expected


def test_percent_decoding(spark):
    expected = {
        "a+b": "a+b",
        "caf%c3%A9+%2B": "café++",
        "é%20🗺": "é 🗺",
        "100%2525": "100%25",
        "bad%FFbyte": "bad\N{REPLACEMENT CHARACTER}byte",
        "a%20b%": "a%20b%",
        "a%20b%zz": "a%20b%zz",
        "a%-0": "a%-0",
        None: None,
    }
    assert evaluate(spark, "string", expected, percent_decode("x")) == expected


def test_address_bits(spark):
    def expected_bits(text):
        address = parse_address(text)
        return (
            address and f"{IPV4_TAG if address.version == 4 else IPV6_TAG}{address:b}"
        )

    ip_strings = [
        *generate_ip_strings(Random(3), 3_000),
        "::",
        "",
        "1.2.3.99999999999999999999",
    ]
    bits_df = with_address_bits(
        make_df(spark, "x string", [(text,) for text in ip_strings]), "x"
    )
    actual = collect_rows(bits_df.withColumn("is_address", is_address("x")))
    assert actual == sorted(
        (text, expected_bits(text), parse_address(text) is not None)
        for text in ip_strings
    )


@pytest.mark.parametrize("shortest", [0, 6, 20])
def test_classification_matches_brute_force_cidr_lookup(spark, shortest):
    rng = Random(shortest)
    ip_strings = generate_ip_strings(rng, 1_500)
    networks = [
        (
            f"{address}/{rng.randint(shortest, address.max_prefixlen)}",
            rng.choice(["north-1", "south-1"]),
        )
        for address in rng.sample(
            list(filter(None, map(parse_address, ip_strings))), 40
        )
    ] + [(f"::/{shortest}", "east-1")]
    parsed_networks = [
        (ipaddress.ip_network(cidr, strict=False), region) for cidr, region in networks
    ]

    def expected_egress_class(text):
        address = parse_address(text)
        regions = {
            region
            for network, region in parsed_networks
            if address and address in network
        }
        return (
            "REGION"
            if "north-1" in regions
            else "INTERREGION" if regions else "INTERNET"
        )

    clients_df = make_df(
        spark, "remoteip string", [(text,) for text in ip_strings]
    ).filter(F.col("remoteip") != "-")
    assert collect_rows(ranges(spark, networks).classify(clients_df)) == [
        (text, expected_egress_class(text)) for text in ip_strings
    ]
