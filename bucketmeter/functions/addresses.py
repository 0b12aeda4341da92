"""Convert IPv4 and IPv6 addresses to bit strings so that network ranges can be matched by prefix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading character of the bit string, used to distinguish the two address families.
IPV4_TAG, IPV6_TAG = "1", "0"

_OCTET_SHIFTS = (24, 16, 8, 0)

# The address grammar of RFC 3986, section 3.2.2.
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_GROUP = "[0-9A-Fa-f]{1,4}"
_IPV4 = f"{_OCTET}(?:[.]{_OCTET}){{3}}"


def _leading_groups_pattern(max_groups: int) -> str:
    return f"(?:{_GROUP}(?::{_GROUP}){{0,{max_groups - 1}}})?" if max_groups else ""


def _trailing_groups_pattern(count: int) -> str:
    if count < 2:
        return _GROUP * count
    return f"(?:{_GROUP}:){{{count - 2}}}(?:{_GROUP}:{_GROUP}|{_IPV4})"


# Either all eight groups, or ``::`` with n groups after it and at most 7 - n before.
_IPV6 = "|".join(
    [
        _trailing_groups_pattern(8),
        *(
            f"{_leading_groups_pattern(7 - n)}::{_trailing_groups_pattern(n)}"
            for n in range(8)
        ),
    ]
)


def is_address(text: str) -> Column:
    """Return whether the string is a valid IPv4 or IPv6 address."""
    return F.expr(_full_match_sql(text, f"{_IPV4}|{_IPV6}"))


def with_address_bits(df: DataFrame, address: str) -> DataFrame:
    """Add ``address_bits``: the address family tag followed by 32 or 128 bits, or null for an invalid address.

    Intermediate results use separate columns because each is referenced several times by the next step.
    """
    # Both address families can end in four dotted octets.
    suffix = f"substring_index({address}, ':', -1)"
    is_ipv6 = f"contains({address}, ':') AND {_full_match_sql(address, _IPV6)}"
    bits = f"if(_groups IS NULL, {_ipv4_bits_sql(address, '_number')}, {_ipv6_bits_sql('_groups')})"
    return (
        df.withColumn("_octets", F.expr(rf"split({suffix}, r'\.')"))
        .withColumn("_number", F.expr(_octets_to_number_sql("_octets")))
        .withColumn(
            "_ipv6",
            F.expr(
                f"if({is_ipv6}, {_ipv4_suffix_to_hex_sql(address, suffix, '_number')}, NULL)"
            ),
        )
        .withColumn("_groups", F.expr(_expand_ipv6_groups_sql("_ipv6")))
        .withColumn("address_bits", F.expr(bits))
        .drop("_octets", "_number", "_ipv6", "_groups")
    )


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def _octets_to_number_sql(octets: str) -> str:
    shifted = [
        f"shiftleft(try_cast({octets}[{n}] AS bigint), {shift})"
        for n, shift in enumerate(_OCTET_SHIFTS)
    ]
    return f"if(size({octets}) = 4, {' | '.join(shifted)}, NULL)"


def _ipv4_bits_sql(address: str, number: str) -> str:
    """Convert an IPv4 address to tagged bits, validating with a round trip because that is cheaper than a regex."""
    octets = ", ".join(
        f"shiftright({number}, {shift}) & 255" for shift in _OCTET_SHIFTS
    )
    return f"if({address} = concat_ws('.', {octets}), bin({number} | shiftleft({IPV4_TAG}L, 32)), NULL)"


def _ipv4_suffix_to_hex_sql(ipv6: str, suffix: str, number: str) -> str:
    """Rewrite an IPv4 suffix such as ``10.3.2.1`` as the two hex groups ``A03:201``."""
    groups = f"hex(shiftright({number}, 16)) || ':' || hex({number} & 65535)"
    return (
        f"coalesce(left({ipv6}, length({ipv6}) - length({suffix})) || {groups}, {ipv6})"
    )


def _expand_ipv6_groups_sql(ipv6: str) -> str:
    """Split an IPv6 address into groups, expanding ``::`` to zeros."""
    zeros = f"repeat('0:', 8 - regexp_count({ipv6}, '{_GROUP}'))"
    return f"split(btrim(replace({ipv6}, '::', ':' || {zeros}), ':'), ':')"


def _ipv6_bits_sql(groups: str) -> str:
    """Convert IPv6 groups to tagged bits, in two halves because ``conv`` is limited to 64 bits."""
    halves = [
        " || ".join(f"lpad({groups}[{n}], 4, '0')" for n in half)
        for half in (range(4), range(4, 8))
    ]
    return " || ".join(
        [f"'{IPV6_TAG}'", *(f"lpad(conv({half}, 16, 2), 64, '0')" for half in halves)]
    )
