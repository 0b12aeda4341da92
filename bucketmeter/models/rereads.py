"""Predict which stored objects will be read again, to recommend moving the rest to a cheaper storage tier."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketmeter.functions.quantities import sum_where
from bucketmeter.operators.attribution import get_owned_objects
from bucketmeter.operators.storage import at_snapshots, get_snapshot_times
from bucketmeter.operators.workspaces import Workspaces
from bucketmeter.periods import DAY, MICROSECOND, TimestampLike, epoch_micros, utc
from bucketmeter.reports.inventory import get_object_reads
from bucketmeter.session import materialize
from bucketmeter.settings import Settings

# Exponentially decayed sums over an object's read history: (value per day with reads, half-life in days).
_HISTORY_FEATURES = {"habit": ("1", 14), "recency": ("1", 3), "volume": ("reads", 14)}
_REGULARIZATION = 0.001
_SCORE_DECIMALS = 6


def predict_rereads(
    inventory: DataFrame,
    logs: DataFrame,
    workspaces: Workspaces,
    settings: Settings,
    cutoff: TimestampLike,
    horizon_days: int = 7,
) -> DataFrame:
    """Predict each object's probability of being read within ``horizon_days`` after ``cutoff``.

    Objects come from the latest snapshot before the cutoff. A logistic regression is trained one horizon earlier,
    where labels are already known, so no data from the cutoff onwards leaks into ``score``.
    ``was_read`` is the ground-truth label, for evaluation.
    """
    latest_snapshot = [
        time for time in get_snapshot_times(inventory) if time < utc(cutoff)
    ][-1:]
    day_offset = F.floor(
        (F.unix_micros("request_time") - epoch_micros(cutoff)) / (DAY // MICROSECOND)
    )
    read_stats = (
        get_object_reads(logs, settings)
        .groupBy("key", day_offset.alias("day"))
        .agg(F.expr("count(*) AS reads"))
        .groupBy("key")
        .agg(
            *_history_aggregates("training", before_day=-horizon_days),
            F.expr(f"bool_or(day BETWEEN {-horizon_days} AND -1) AS training_outcome"),
            *_history_aggregates("scoring", before_day=0),
            sum_where("reads", "day < 0").alias("past_reads"),
            F.expr(f"bool_or(day BETWEEN 0 AND {horizon_days - 1}) AS was_read"),
        )
    )
    owned_objects = get_owned_objects(
        at_snapshots(inventory, latest_snapshot), workspaces, settings
    ).select("workspace", "key")
    objects = materialize(
        owned_objects.join(read_stats, "key", "left").fillna(0).fillna(False)
    )
    workspace_features = objects.groupBy("workspace").agg(
        *(
            F.expr(f"avg({phase}_habit) AS {phase}_neighbours")
            for phase in ("training", "scoring")
        )
    )
    return _score_objects(workspaces.attach(objects, workspace_features)).select(
        "workspace", "key", "past_reads", "score", "was_read"
    )


def _history_aggregates(phase: str, before_day: int) -> list[Column]:
    return [
        sum_where(
            f"{value_expr} * pow(2, (day - ({before_day})) / {half_life})",
            f"day < {before_day}",
        ).alias(f"{phase}_{name}")
        for name, (value_expr, half_life) in _HISTORY_FEATURES.items()
    ]


def _feature_vector(phase: str) -> Column:
    return array_to_vector(
        F.array(
            *(F.log1p(f"{phase}_{name}") for name in (*_HISTORY_FEATURES, "neighbours"))
        )
    )


def _score_objects(objects: DataFrame) -> DataFrame:
    training_data = objects.select(
        _feature_vector("training").alias("features"),
        F.expr("double(training_outcome) AS label"),
    )
    base_rate = training_data.agg(F.avg("label")).first()[0] or 0.0
    if base_rate in (0.0, 1.0):
        return objects.withColumn("score", F.lit(base_rate))
    model = LogisticRegression(regParam=_REGULARIZATION).fit(training_data)
    # Round off floating-point noise caused by the nondeterministic aggregation order during training.
    score = F.round(vector_to_array("probability")[1], _SCORE_DECIMALS)
    return model.transform(
        objects.withColumn("features", _feature_vector("scoring"))
    ).withColumn("score", score)
