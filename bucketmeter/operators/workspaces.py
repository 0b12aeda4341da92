"""Discover the workspaces to meter from the names of the shared bucket's access points."""

import logging
import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from bucketmeter.functions.text import URI_DELIMITERS, ascii_lower
from bucketmeter.operators.joins import lookup_join
from bucketmeter.session import materialize, new_scratch_path
from bucketmeter.settings import Settings

logger = logging.getLogger(__name__)

# The marker that follows the workspace name in an access point name.
NAME_MARKER = "-s3"

_ROW_OVERHEAD_BYTES = 32
_ROWS_PER_TASK = 500_000


def filter_access_points(access_points: DataFrame, settings: Settings) -> DataFrame:
    """Keep the shared bucket's access points whose name starts with the deployment prefix (case-insensitive)."""
    has_prefix = ascii_lower("name").startswith(
        ascii_lower(F.lit(settings.name_prefix))
    )
    return access_points.filter((F.col("bucket") == settings.bucket) & has_prefix)


def derive_workspaces(access_points: DataFrame, settings: Settings) -> DataFrame:
    """Derive a workspace name from each of the deployment's access points and flag whether it is valid.

    The name is the text after the prefix with every ``-s3`` removed. Strict accounting removes only a trailing one.
    """
    unprefixed_name = F.expr(f"substr(name, {len(settings.name_prefix) + 1})")
    marker_pattern = NAME_MARKER + r"\z" if settings.strict else NAME_MARKER
    workspaces_df = filter_access_points(access_points, settings).select(
        F.regexp_replace(unprefixed_name, marker_pattern, "").alias("workspace"),
        F.expr("bucket AS bucket_name"),
        F.expr("name AS access_point_name"),
    )
    return workspaces_df.withColumn("is_usable", is_valid_workspace_name())


def is_valid_workspace_name() -> Column:
    """Check that ``workspace`` is non-empty and contains no slash, since it names a top-level folder."""
    return F.expr("workspace != '' AND NOT contains(workspace, '/')")


def get_storage_targets(access_points: DataFrame, settings: Settings) -> DataFrame:
    """Return one row of ``workspace``, ``bucket_name`` and ``access_point_name`` per valid access point."""
    return (
        derive_workspaces(access_points, settings)
        .filter("is_usable")
        .drop("is_usable")
        .distinct()
    )


def get_rejected_access_points(
    access_points: DataFrame, settings: Settings
) -> DataFrame:
    """Return the deployment's access points that yield an invalid workspace name, with the rejection reason."""
    return (
        derive_workspaces(access_points, settings)
        .filter("NOT is_usable")
        .selectExpr(
            "access_point_name",
            "if(workspace = '', 'empty_name', 'slash_in_name') AS reason",
        )
        .distinct()
    )


def report_rejected(
    access_points: DataFrame, settings: Settings, reports: str | None = None
) -> DataFrame:
    """Write the rejected access points as JSON, log their count and the output path, and return them.

    One invalid name must not block billing for other workspaces. The report is written to a new directory under
    ``reports``, or under the shared directory by default.
    """
    spark = access_points.sparkSession
    rejected_df = get_rejected_access_points(access_points, settings)
    path = (
        f"{reports}/rejected-{uuid.uuid4().hex}"
        if reports
        else new_scratch_path(spark, "rejected")
    )
    rejected_df.write.json(path)
    report_df = spark.read.json(path, rejected_df.schema)
    count, example = report_df.selectExpr("count(*)", "min(access_point_name)").first()
    if count:
        logger.warning(
            "%d access points, such as %r, are not metered; %s lists them all",
            count,
            example,
            path,
        )
    return report_df


class Workspaces:
    """A set of workspace names with helpers for joining against it.

    The set grows with the number of tenants, so it is kept as a DataFrame. A single aggregation on first use
    collects its size, used to choose between a broadcast and a salted join, and the distinct name lengths.
    """

    def __init__(self, df: DataFrame):
        """Select the valid names from the ``workspace`` column of ``df``. Duplicates are allowed."""
        self._entries = df.select("workspace").filter(is_valid_workspace_name())

    @classmethod
    def discover(cls, access_points: DataFrame, settings: Settings) -> "Workspaces":
        """Build the workspace set from an access point table with ``bucket`` and ``name`` columns."""
        return cls(derive_workspaces(access_points, settings))

    def frozen(self) -> "Workspaces":
        """Return a materialized copy so that multiple passes see a consistent snapshot."""
        return Workspaces(materialize(self._entries))

    @property
    def names(self) -> DataFrame:
        """The distinct workspace names."""
        return self._entries.distinct()

    @cached_property
    def _extent(self) -> Row:
        delimiter_checks = [
            f"bool_or(contains(workspace, '{delimiter}'))"
            for delimiter in URI_DELIMITERS
        ]
        return self._entries.selectExpr(
            "count(*) AS entries",
            f"coalesce(sum(octet_length(workspace) + {_ROW_OVERHEAD_BYTES}), 0) AS bytes",
            "sort_array(collect_set(length(workspace))) AS lengths",
            f"array({', '.join(delimiter_checks)}) AS delimiter_in_names",
        ).first()

    @property
    def longest_name(self) -> int:
        """The maximum name length in characters. Text beyond this length cannot affect prefix matching."""
        return max(self._extent.lengths, default=0)

    @property
    def unused_delimiters(self) -> str:
        """The URI delimiters absent from all names. Truncating text at one does not affect prefix matching."""
        return "".join(
            c
            for c, used in zip(URI_DELIMITERS, self._extent.delimiter_in_names)
            if not used
        )

    def _join(
        self, df: DataFrame, lookup_df: DataFrame, join_key: str, how: str
    ) -> DataFrame:
        lookup_bytes = self._extent.bytes + 8 * self._extent.entries * (
            len(lookup_df.columns) - 1
        )
        lookup_df = lookup_df.withColumnRenamed("workspace", "_name")
        return lookup_join(
            df, lookup_df, lookup_bytes, F.expr(f"{join_key} = _name"), how
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Keep the rows whose ``workspace`` is in the set."""
        return self._join(df, self._entries, "workspace", "left_semi")

    def flag(self, df: DataFrame, join_key: str, flag_column: str) -> DataFrame:
        """Add a boolean ``flag_column`` indicating whether ``join_key`` matches a workspace name."""
        joined_df = self._join(df, self.names, join_key, "left")
        return joined_df.withColumn(flag_column, F.isnotnull("_name")).drop("_name")

    def attach(self, df: DataFrame, metrics_df: DataFrame) -> DataFrame:
        """Left join the numeric columns of ``metrics_df``, which must have at most one row per workspace."""
        return self._join(df, metrics_df, "workspace", "left").drop("_name")

    def starting(
        self, df: DataFrame, text_expr: str, whole: str = "false"
    ) -> DataFrame:
        """Emit each row once per ``workspace`` that is a prefix of any slash-separated segment of ``text_expr``.

        Joining on a prefix condition would produce a nested loop join. Instead, extract a prefix for each
        name length (a few dozen at most) and equi-join on the distinct prefixes. Rows that satisfy the SQL
        condition ``whole`` require an exact match on the full text.
        """
        lengths = self._extent.lengths or [1]
        text_prefixes = ", ".join(f"left({text_expr}, {length})" for length in lengths)
        segment_prefixes = ", ".join(
            f"regexp_extract_all({text_expr}, '(?<![^/])[^/]{{{length}}}', 0)"
            for length in lengths
        )
        prefixes = f"array_distinct(if(contains({text_expr}, '/'), concat({segment_prefixes}), array({text_prefixes})))"
        return self.keep(
            df.withColumn(
                "workspace",
                F.expr(f"explode(if({whole}, array({text_expr}), {prefixes}))"),
            )
        )

    def each_with(
        self, output_column: str, values: Column, num_values: int
    ) -> DataFrame:
        """Return one row per workspace and element of ``values``, a constant array of length ``num_values``."""
        num_partitions = self._extent.entries * num_values // _ROWS_PER_TASK
        names_df = (
            self.names.repartition(num_partitions, "workspace")
            if num_partitions > 1
            else self.names
        )
        return names_df.withColumn(output_column, F.explode(values))
