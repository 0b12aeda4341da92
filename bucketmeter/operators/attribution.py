"""Attribute requests and stored objects to the workspaces billed for them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketmeter.functions.quantities import sum_where
from bucketmeter.functions.text import (
    extract_listed_folder,
    extract_listing_prefixes,
    top_level_folder,
    top_level_name,
)
from bucketmeter.operators.workspaces import Workspaces
from bucketmeter.settings import Settings


def with_candidate_owner(df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` is in a folder and add the top-level folder name as an unvalidated ``workspace``.

    Reports aggregate these rows before applying ``Workspaces.keep``. If the workspace names are broadcast,
    Catalyst pushes that join down to the scan; if there are too many to broadcast, only aggregates are shuffled.
    """
    return df.filter("contains(key, '/')").withColumn(
        "workspace", top_level_name("key")
    )


def attribute_by_key(df: DataFrame, workspaces: Workspaces) -> DataFrame:
    """Keep rows whose ``key`` is in a workspace's folder and add the owner as ``workspace``."""
    return workspaces.keep(with_candidate_owner(df))


def attribute_by_listing(
    logs: DataFrame, workspaces: Workspaces, strict: bool = False
) -> DataFrame:
    """Return one row per listing request and ``workspace`` matched by its ``prefix`` parameter."""
    listings = logs.filter("contains(request_uri, 'prefix=')")
    return (
        attributed_requests(listings, workspaces, strict)
        .filter("match_kind = 'listing'")
        .drop("match_kind")
    )


def attributed_requests(
    logs: DataFrame, workspaces: Workspaces, strict: bool = False
) -> DataFrame:
    """Return one row per billable call: the request, the billed ``workspace`` and the ``match_kind``.

    A request matches by ``key`` if its key is in the workspace's folder, and by ``listing`` if the workspace name
    directly follows a ``prefix=`` in its URI. Listing ``ws10`` is therefore also billed to ``ws1``, and a request
    that matches both ways counts as two calls. Under strict accounting the listed folder must equal the name, and
    a request counts at most once per workspace.
    """
    return _resolve_workspaces(
        _extract_candidate_prefixes(logs, workspaces, strict), workspaces
    )


def aggregate_calls(
    logs: DataFrame,
    workspaces: Workspaces,
    by: Sequence[Column | str],
    strict: bool = False,
    count_expr: str = "1",
) -> DataFrame:
    """Return partial ``calls`` and ``bytes`` totals of ``attributed_requests`` per workspace, match kind and ``by``.

    Requests with the same candidate prefixes are pre-aggregated before the workspace join, so the join and all
    downstream steps process a small fraction of the log. A group may span several rows. ``count_expr`` is a SQL
    expression for the number of requests that each row of ``logs`` represents.
    """
    totals = (
        _extract_candidate_prefixes(logs, workspaces, strict)
        .groupBy(*by, "match_kind", "_stems", "_is_whole")
        .agg(
            sum_where(count_expr).alias("calls"), sum_where("bytessent").alias("bytes")
        )
    )
    return _resolve_workspaces(totals, workspaces)


def _extract_candidate_prefixes(
    logs: DataFrame, workspaces: Workspaces, strict: bool
) -> DataFrame:
    """Return up to two rows per request with workspace candidates in ``_stems``: key folder and listing prefixes.

    Candidates never contain a slash, so it is safe as a delimiter. Exploding one array instead of unioning two
    selections scans the log only once.
    """
    owner = top_level_folder("key")
    if strict:
        candidates = F.array_distinct(
            F.array(owner, extract_listed_folder("request_uri"))
        )
    else:
        prefixes = extract_listing_prefixes(
            "request_uri", workspaces.longest_name, workspaces.unused_delimiters
        )
        candidates = F.array(owner, F.array_join(prefixes, "/"))
    return (
        logs.select("*", F.posexplode_outer(candidates).alias("_position", "_stems"))
        .filter("_stems != ''")
        .selectExpr(
            "* EXCEPT (_position)",
            "if(_position = 0, 'key', 'listing') AS match_kind",
            f"_position = 0 OR {strict} AS _is_whole",
        )
    )


def _resolve_workspaces(candidates: DataFrame, workspaces: Workspaces) -> DataFrame:
    return workspaces.starting(candidates, "_stems", whole="_is_whole").drop(
        "_stems", "_is_whole"
    )


def get_owned_objects(
    objects: DataFrame, workspaces: Workspaces, settings: Settings
) -> DataFrame:
    """Return the shared bucket's objects that are in a workspace's folder, with the owner as ``workspace``."""
    return attribute_by_key(
        objects.filter(F.col("bucket") == settings.bucket), workspaces
    )


def with_top_level_name(objects: DataFrame, settings: Settings) -> DataFrame:
    """Keep the shared bucket's objects and add the attribution columns ``top_name`` and ``in_folder``."""
    return objects.filter(F.col("bucket") == settings.bucket).withColumns(
        {"top_name": top_level_name("key"), "in_folder": F.expr("contains(key, '/')")}
    )


def attribute_by_top_level_name(
    df: DataFrame, workspaces: Workspaces, settings: Settings
) -> DataFrame:
    """Join raw or aggregated rows from ``with_top_level_name`` to every ``workspace`` charged for them.

    A workspace is charged for every key that starts with its name, so ``ws1`` also pays for ``ws10/a``;
    ``is_owner`` distinguishes the two cases. Under strict accounting only the owner is charged.
    """
    if settings.strict:
        charged = workspaces.keep(
            df.filter("in_folder").withColumn("workspace", F.col("top_name"))
        )
    else:
        charged = workspaces.starting(df, "top_name")
    return charged.withColumn("is_owner", F.expr("in_folder AND workspace = top_name"))


def attribute_objects(
    objects: DataFrame, workspaces: Workspaces, settings: Settings
) -> DataFrame:
    """Return one row per object and charged ``workspace``, with an ``is_owner`` flag."""
    charged = attribute_by_top_level_name(
        with_top_level_name(objects, settings), workspaces, settings
    )
    return charged.drop("top_name", "in_folder")
