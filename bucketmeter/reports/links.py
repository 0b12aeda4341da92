"""Graph reports: workspaces connected by shared writers, and object lineage from server-side copies."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bucketmeter.functions.quantities import sum_where
from bucketmeter.functions.requests import is_direct_request, is_successful
from bucketmeter.functions.times import utc_date
from bucketmeter.operators.attribution import with_candidate_owner
from bucketmeter.operators.graphs import connected_components, trace_to_roots
from bucketmeter.operators.intervals import filter_valid_time_requests
from bucketmeter.operators.joins import sparse_salted_join
from bucketmeter.operators.workspaces import Workspaces
from bucketmeter.session import materialize


def find_connected_workspaces(logs: DataFrame, workspaces: Workspaces) -> DataFrame:
    """Assign each workspace to a connected component, where workspaces that share a writer are connected.

    Each of a writer's workspaces gets an edge only to the first one by name, which avoids generating all pairs.
    """
    is_write = is_successful() & F.expr(
        "operation = 'REST.PUT.OBJECT' AND requester != '-'"
    )
    activity = materialize(
        with_candidate_owner(logs)
        .groupBy("workspace", F.when(is_write, F.col("requester")).alias("writer"))
        .agg(sum_where("bytessent", is_direct_request()).alias("bytes"))
        .transform(workspaces.keep)
    )
    writer_workspaces = activity.filter("writer IS NOT NULL").selectExpr(
        "writer", "workspace AS a"
    )
    first_workspaces = writer_workspaces.groupBy("writer").agg(F.expr("min(a) AS b"))
    components = connected_components(
        sparse_salted_join(writer_workspaces, first_workspaces, ["writer"])
    )
    members = materialize(
        activity.unionByName(workspaces.names, allowMissingColumns=True)
        .groupBy("workspace")
        .agg(sum_where("bytes").alias("bytes"))
        .join(components.withColumnRenamed("node", "workspace"), "workspace", "left")
        .withColumn("component", F.coalesce("component", "workspace"))
    )
    component_stats = members.groupBy("component").agg(
        F.expr("min(workspace) AS group_id"),
        F.expr("count(*) AS group_size"),
        F.expr("sum(bytes) AS group_bytes"),
    )
    return sparse_salted_join(members, component_stats, ["component"]).select(
        "workspace", "group_id", "group_size", "group_bytes"
    )


def copy_lineage(logs: DataFrame) -> DataFrame:
    """Return each server-side copy with its original source object and its depth in the lineage.

    A copy logs two rows with the same request ID. Its parent is the latest earlier copy that wrote its source key.
    """
    is_target = "operation = 'REST.COPY.OBJECT'"
    copy_logs = logs.filter(is_successful()).filter(
        f"{is_target} OR operation = 'REST.COPY.OBJECT_GET'"
    )
    copies = materialize(
        filter_valid_time_requests(copy_logs.dropna(subset=["requestid", "key"]))
        .groupBy("requestid")
        .agg(
            F.expr(f"min(if({is_target}, request_time, NULL)) AS copied_at"),
            F.expr(f"min(if({is_target}, NULL, key)) AS source_key"),
            F.expr(f"min(if({is_target}, key, NULL)) AS target_key"),
        )
        .dropna()
    )
    lineage_nodes = sparse_salted_join(
        copies, _find_parent_copies(copies), ["source_key", "copied_at"], "left"
    ).selectExpr(
        "requestid AS node",
        "parent",
        "source_key AS origin",
        "copied_at",
        "source_key",
        "target_key",
    )
    return trace_to_roots(lineage_nodes).selectExpr(
        "node AS requestid",
        "copied_at",
        "source_key",
        "target_key",
        "origin AS origin_key",
        "depth AS generation",
    )


def _find_parent_copies(copies: DataFrame) -> DataFrame:
    """For each source or target key and copy time, find the latest earlier copy that wrote the key, if any.

    The writing request's ID is forward-filled within each day and then across days, so that a hot key is not
    sorted in a single task.
    """
    key_events = (
        copies.selectExpr(
            "copied_at",
            "stack(2, target_key, requestid, source_key, string(NULL)) AS (key, writer)",
        )
        .groupBy("key", utc_date("copied_at").alias("day"), "copied_at")
        .agg(F.expr("min(writer) AS writer"))
    )

    def previous_writer(window: WindowSpec) -> Column:
        return F.last("writer", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    prior_day_writers = (
        key_events.groupBy("key", "day")
        .agg(
            F.expr(
                "max_by(writer, copied_at) FILTER (WHERE writer IS NOT NULL) AS writer"
            )
        )
        .select(
            "key",
            "day",
            previous_writer(Window.partitionBy("key").orderBy("day")).alias(
                "before_day"
            ),
        )
    )
    return (
        key_events.withColumn(
            "within_day",
            previous_writer(Window.partitionBy("key", "day").orderBy("copied_at")),
        )
        .join(prior_day_writers, ["key", "day"])
        .selectExpr(
            "key AS source_key",
            "copied_at",
            "coalesce(within_day, before_day) AS parent",
        )
    )
