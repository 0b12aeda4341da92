"""Parse server access log lines into typed fields.

Fields are delimited by a single space. Most are unquoted and contain no spaces; the timestamp is in brackets,
and three fields are quoted or ``-``. The last field is optional, and anything after it is ignored.

Lines are parsed left to right with simple splits, which is faster than a single regular expression. The
``_rest`` column holds the unparsed remainder and becomes null as soon as the line violates the grammar.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketmeter.schemas import LOG_FIELDS, LOG_RECORD, LONG

# For each field that may contain spaces, the SQL that extracts its token from the start of ``_rest``.
_QUOTED_TOKEN_SQL = (
    """if(startswith(_rest, '"'), substring_index(_rest, '"', 2) || '"', '-')"""
)
_BRACKETED_TOKEN_SQL = (
    "if(startswith(_rest, '['), substring_index(_rest, ']', 1) || ']', NULL)"
)
_ENCLOSED_FIELD_SQL = {
    "requestdatetime": _BRACKETED_TOKEN_SQL,
    "request_uri": _QUOTED_TOKEN_SQL,
    "referrer": _QUOTED_TOKEN_SQL,
    "useragent": _QUOTED_TOKEN_SQL,
}
_UNWRAP_FIELD_SQL = {
    "requestdatetime": "substr(requestdatetime, 2, length(requestdatetime) - 2) AS requestdatetime"
}
_LAST_REQUIRED_FIELD = LOG_FIELDS[-2]


def parse_access_logs(
    lines: DataFrame, fields: Sequence[str] = LOG_FIELDS
) -> DataFrame:
    """Replace the ``line`` column with typed log ``fields`` and ``is_valid``. Never fails on malformed lines.

    Tokens are preserved as logged: quotes are kept, nothing is decoded, and ``-`` becomes null only in numeric fields.
    """
    numeric_columns = {
        field: as_integer(field)
        for field in fields
        if LOG_RECORD[field].dataType == LONG
    }
    return tokenize(lines, fields).withColumns(numeric_columns).drop("line")


def build_parse_query(query: str, passthrough_columns: Sequence[str]) -> str:
    """Wrap ``query`` in the ``parse_access_logs`` SQL for views, selecting all fields, then ``passthrough_columns``."""
    typed_exprs = [
        f"{_integer_sql(name)} AS {name}" if LOG_RECORD[name].dataType == LONG else name
        for name in LOG_FIELDS
    ]
    for projection in [
        *_build_parse_projections(LOG_FIELDS, passthrough_columns),
        [*typed_exprs, *passthrough_columns],
    ]:
        query = f"SELECT {', '.join(projection)} FROM ({query})"
    return query


def tokenize(lines: DataFrame, fields: Sequence[str] = LOG_FIELDS) -> DataFrame:
    """Extract ``fields`` from each ``line`` as strings and add ``is_valid``. Malformed lines get null fields."""
    for projection in _build_parse_projections(fields, lines.columns):
        lines = lines.selectExpr(*projection)
    return lines.fillna({"is_valid": False})


def as_integer(token: str) -> Column:
    """Parse the token as a 64-bit integer, or null if invalid. A plain cast would also accept surrounding tabs."""
    return F.expr(_integer_sql(token))


def _integer_sql(token: str) -> str:
    return rf"if({token} RLIKE r'\A[+-]?[0-9]+\z', try_cast({token} AS bigint), NULL)"


def _build_parse_projections(
    fields: Sequence[str], passthrough_columns: Sequence[str]
) -> list[list[str]]:
    """Build the projections that tokenize ``line`` when applied in order."""
    projections = [["*", "line AS _rest"]]
    for is_enclosed, group in groupby(
        LOG_FIELDS, key=lambda field: field in _ENCLOSED_FIELD_SQL
    ):
        projections += (
            _parse_enclosed_fields(list(group))
            if is_enclosed
            else _parse_unquoted_fields(list(group))
        )

    # Emit the record through a generator so Catalyst does not inline the projections above into downstream filters.
    record_sql = ", ".join(
        [
            *(
                _UNWRAP_FIELD_SQL.get(name, name)
                for name in LOG_FIELDS
                if name in fields
            ),
            "true AS is_valid",
        ]
    )
    return [
        *projections,
        [
            f"inline_outer(if({_LAST_REQUIRED_FIELD} IS NOT NULL, array(struct({record_sql})), NULL))",
            *passthrough_columns,
        ],
    ]


def _parse_unquoted_fields(fields: list[str]) -> Iterator[list[str]]:
    field_exprs = [
        f"get(_parts, {position}) AS {name}"
        for position, name in enumerate([*fields, "_rest"])
    ]
    yield ["* EXCEPT (_rest)", f"split(_rest, ' ', {len(field_exprs)}) AS _parts"]
    yield ["* EXCEPT (_parts)", *field_exprs]


def _parse_enclosed_fields(fields: list[str]) -> Iterator[list[str]]:
    for field in fields:
        # Slicing bytes is a plain copy, whereas slicing a string would count every character in the remainder.
        remainder_sql = f"string(substr(binary(_rest), octet_length({field}) + 2))"
        yield ["*", f"{_ENCLOSED_FIELD_SQL[field]} AS {field}"]
        yield [
            "* EXCEPT (_rest)",
            f"if(startswith(_rest, {field} || ' '), {remainder_sql}, NULL) AS _rest",
        ]
