"""Reports on overcharges and unbilled usage under the default accounting rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketmeter.functions.quantities import to_decimal, sum_where
from bucketmeter.functions.requests import is_direct_request, is_successful
from bucketmeter.functions.text import ascii_lower, top_level_folder
from bucketmeter.functions.times import parse_iso_timestamp, utc_midnight, utc_date
from bucketmeter.operators.attribution import (
    attributed_requests,
    attribute_by_top_level_name,
    with_top_level_name,
)
from bucketmeter.operators.intervals import assign_intervals, with_request_time
from bucketmeter.operators.storage import aggregate_charged_storage
from bucketmeter.operators.usage import aggregate_traffic
from bucketmeter.operators.workspaces import Workspaces
from bucketmeter.periods import Intervals
from bucketmeter.session import materialize
from bucketmeter.settings import Settings

# Delimiters that can follow a complete folder name in a list request URI.
_NAME_DELIMITERS = ("/", "%2F", "%2f", "&", " ")
_CAUSES = ("boundary", "double", "lookalike", "sound")


def call_overcount_by_cause(
    logs: DataFrame, workspaces: Workspaces, intervals: Intervals
) -> DataFrame:
    """Count each workspace's billed calls by the first matching cause of possible overbilling.

    A call is ``boundary`` if it falls exactly on its interval's end, ``double`` if it is the listing match of a
    request that also matches by key, ``lookalike`` if only a longer name was listed, and otherwise ``sound``.
    """
    matches_full_name = " OR ".join(
        f"contains(request_uri, 'prefix=' || workspace || '{delimiter}')"
        for delimiter in _NAME_DELIMITERS
    )
    cause_sql = f"""
        CASE WHEN request_time = interval_end THEN 'boundary'
             WHEN match_kind = 'key' THEN 'sound'
             WHEN startswith(key, workspace || '/') THEN 'double'
             WHEN {matches_full_name} THEN 'sound'
             ELSE 'lookalike' END
    """
    return (
        attributed_requests(assign_intervals(logs, intervals), workspaces)
        .selectExpr("workspace", f"{cause_sql} AS cause")
        .unionByName(workspaces.names, allowMissingColumns=True)
        .groupBy("workspace")
        .agg(
            F.expr("count(cause) AS billed_calls"),
            *(
                F.expr(f"count_if(cause = '{name}') AS {name}_calls")
                for name in _CAUSES
            ),
        )
    )


def find_storage_overcharges(
    objects: DataFrame, workspaces: Workspaces, settings: Settings
) -> DataFrame:
    """Aggregate the storage that each workspace is charged for but does not own, by top-level name."""
    overcharges = (
        aggregate_charged_storage(objects, workspaces, settings)
        .filter("NOT is_owner")
        .groupBy("workspace", "top_name")
        .agg(F.expr("sum(n_objects) AS n_objects"), F.expr("sum(bytes) AS bytes"))
    )
    flagged = workspaces.flag(overcharges, "top_name", "top_is_workspace")
    return flagged.select(
        "workspace", "top_name", "top_is_workspace", "n_objects", "bytes"
    )


def find_name_conflicts(targets: DataFrame) -> DataFrame:
    """Find pairs of access points with conflicting workspace names, labeled ``same``, ``case`` or ``prefix``.

    Names are joined to the prefixes of every name, ignoring case, so only candidate conflicts are compared.
    """
    full_names = targets.select(
        "access_point_name", "workspace", ascii_lower("workspace")
    )
    prefixes = targets.selectExpr(
        "*", "explode(sequence(1, length(workspace))) AS cut"
    ).select(
        "access_point_name", "workspace", ascii_lower(F.expr("left(workspace, cut)"))
    )
    conflict_sql = """
        CASE WHEN length(workspace_a) < length(workspace_b)
                 THEN if(startswith(workspace_b, workspace_a), 'prefix', NULL)
             WHEN name_a < name_b THEN if(workspace_a = workspace_b, 'same', 'case') END
    """
    return (
        full_names.toDF("name_a", "workspace_a", "folded")
        .join(prefixes.toDF("name_b", "workspace_b", "folded"), "folded")
        .selectExpr(
            "name_a",
            "name_b",
            "workspace_a",
            "workspace_b",
            f"{conflict_sql} AS conflict",
        )
        .filter("conflict IS NOT NULL")
    )


def unbilled_transfer_by_reason(logs: DataFrame, workspaces: Workspaces) -> DataFrame:
    """Classify all logged bytes per date partition as billable under daily billing, or unbilled with a reason."""
    request_date = utc_date("request_time")
    days_late = F.datediff("log_date", request_date)
    in_expected_partition = days_late.between(0, 1) | (
        (days_late == -1) & (utc_midnight(request_date) == F.col("request_time"))
    )
    reason_if_owned = (
        F.when(F.isnull("request_time"), "unreadable_time")
        .when(F.expr("key IS NULL OR key = '-'"), "no_key")
        .when(~is_direct_request(), "not_direct")
        .when(~in_expected_partition, "misfiled")
        .otherwise("billable")
    )
    traffic_by_folder = aggregate_traffic(
        with_request_time(logs),
        "log_date",
        top_level_folder("key").alias("folder"),
        reason_if_owned.alias("reason"),
    )
    reason_sql = (
        "if(has_owner OR reason IN ('unreadable_time', 'no_key'), reason, 'no_owner')"
    )
    return (
        workspaces.flag(traffic_by_folder, "folder", "has_owner")
        .groupBy("log_date", F.expr(f"{reason_sql} AS reason"))
        .agg(F.expr("sum(requests) AS requests"), F.expr("sum(bytes) AS bytes"))
    )


def find_orphan_storage(
    objects: DataFrame, workspaces: Workspaces, settings: Settings
) -> DataFrame:
    """Aggregate shared-bucket data that no workspace owns by top-level name, including how much is uncharged."""
    totals = (
        with_top_level_name(objects, settings)
        .groupBy("top_name", "in_folder")
        .agg(
            F.expr("count(*) AS n_objects"),
            sum_where("size").alias("bytes"),
            F.expr("max(last_modified) AS newest"),
        )
    )
    orphans = materialize(
        workspaces.flag(totals, "top_name", "is_named").filter(
            "NOT (is_named AND in_folder)"
        )
    )
    charged_names = (
        attribute_by_top_level_name(orphans, workspaces, settings)
        .selectExpr("top_name", "true AS is_charged")
        .distinct()
    )
    return (
        orphans.join(charged_names, "top_name", "left")
        .groupBy("top_name")
        .agg(
            F.expr("sum(n_objects) AS n_objects"),
            F.expr("sum(bytes) AS bytes"),
            sum_where("bytes", "is_charged IS NULL").alias("uncharged_bytes"),
            F.expr("max(newest) AS newest"),
        )
    )


def unlisted_tenant_usage(
    logs: DataFrame, events: DataFrame, workspaces: Workspaces, settings: Settings
) -> DataFrame:
    """Find active folders in the shared bucket that have no access point and are therefore not billed.

    A folder is active if any request to it succeeded. All of its requests are then counted, as in billing.
    ``billed_until`` is the end of the folder's last event: set if it lost its access point, null if it never had one.
    """
    folder_requests = logs.filter(
        (F.col("bucket") == settings.bucket) & F.expr("contains(key, '/')")
    )
    traffic = (
        with_request_time(folder_requests)
        .groupBy(top_level_folder("key").alias("folder"))
        .agg(
            F.expr("count(*) AS requests"),
            sum_where("bytessent", is_direct_request()).alias("transfer_bytes"),
            F.expr("max(request_time) AS last_request"),
            F.bool_or(is_successful()).alias("serves"),
        )
        .filter("serves")
        .drop("serves")
    )
    last_billed = events.groupBy(F.expr("workspace AS folder")).agg(
        F.max(parse_iso_timestamp("event_end")).alias("billed_until")
    )
    unlisted = (
        workspaces.flag(traffic, "folder", "is_listed")
        .filter("NOT is_listed")
        .drop("is_listed")
    )
    return unlisted.join(last_billed, "folder", "left")


def compare_strict_billing(
    default_bill: DataFrame, strict_bill: DataFrame
) -> DataFrame:
    """Return the ``quantity`` totals per workspace and SKU that differ between default and strict billing."""
    default, strict = (
        bill.select("workspace", "sku", to_decimal("quantity").alias(quantity_col))
        for bill, quantity_col in (
            (default_bill, "by_default"),
            (strict_bill, "if_strict"),
        )
    )
    return (
        default.unionByName(strict, allowMissingColumns=True)
        .groupBy("workspace", "sku")
        .agg(
            sum_where("by_default").cast("double").alias("default_quantity"),
            sum_where("if_strict").cast("double").alias("strict_quantity"),
            (sum_where("if_strict") - sum_where("by_default"))
            .cast("double")
            .alias("change"),
        )
        .filter("change != 0")
    )
