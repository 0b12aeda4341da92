"""Detect clients whose behaviour is anomalous relative to their peers and incurs costs for tenants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketmeter.functions.quantities import sum_where
from bucketmeter.functions.requests import is_direct_request, is_object_read
from bucketmeter.operators.attribution import attributed_requests
from bucketmeter.operators.egress import NetworkRanges
from bucketmeter.operators.intervals import with_request_time
from bucketmeter.operators.workspaces import Workspaces
from bucketmeter.session import materialize

# Counts are log-transformed and proportions use log-odds, so that features are unimodal for ordinary clients.
# Reads are averaged per workspace, so that a gateway shared by many tenants does not look like one scraper.
_BEHAVIOUR_FEATURES = {
    "refusals": "ln((refused + 1) / (calls - refused + 1))",
    "reach": "ln(workspaces)",
    "harvest": "log1p(objects_read / workspaces)",
    "volume": "log1p(greatest(bytes, 0) / 1e9 / workspaces)",
    "burst": "ln(greatest(peak_minute_calls, 1))",
    "persistence": "ln(greatest(timed_calls, 1) / greatest(active_minutes, 1))",
}
# A behaviour is flagged only if all of its features are unusually high.
BEHAVIOURS = {
    "scanner": ("refusals", "reach"),
    "scraper": ("harvest", "volume"),
    "runaway": ("burst", "persistence"),
}
# One extreme cost feature is enough to flag a client, even if no behaviour matches.
COST_FEATURES = {
    "bulk_transfer": "log1p(greatest(bytes, 0) / 1e9)",
    "call_flood": "ln(calls / workspaces)",
    "rereading": "ln((reads + 1) / (objects_read + 1))",
    "guessing": "log1p(refused / workspaces)",
}
# The call count at which a client's evidence weight is 0.5.
_HALF_EVIDENCE_CALLS = 5
# In a normal distribution this quantile lies one standard deviation above the median.
_UPPER_QUANTILE = 0.8413
_MIN_SPREAD = 0.25
# Cost features have higher variance. At the default threshold, a cost must be at least ~40x the median to be flagged.
_MIN_COST_SPREAD = 1.5


def build_client_profiles(
    logs: DataFrame, workspaces: Workspaces, ranges: NetworkRanges, strict: bool = False
) -> DataFrame:
    """Aggregate billable activity per client IP: calls, 4xx errors, distinct workspaces, reads, bytes and request rate.

    Only the request rate metrics require a parseable timestamp.
    """
    calls = with_request_time(
        attributed_requests(logs.filter(is_direct_request()), workspaces, strict)
    )
    activity = materialize(
        calls.groupBy(
            "remoteip",
            "workspace",
            F.expr("unix_seconds(request_time) div 60 AS minute"),
            F.when(is_object_read(), F.xxhash64("key")).alias("object"),
        ).agg(
            F.expr("count(*) AS calls"),
            F.expr("count_if(startswith(httpstatus, '4')) AS refused"),
            sum_where("bytessent", "match_kind = 'key'").alias("bytes"),
            F.count_if(is_object_read()).alias("reads"),
        )
    )
    sum_exprs = [
        sum_where(name).alias(name) for name in ("calls", "refused", "bytes", "reads")
    ]
    traffic_stats = (
        activity.groupBy("remoteip", "minute")
        .agg(*sum_exprs)
        .withColumn("timed_calls", F.expr("if(minute IS NULL, 0, calls)"))
        .groupBy("remoteip")
        .agg(
            *sum_exprs,
            F.expr("sum(timed_calls) AS timed_calls"),
            F.expr("count(minute) AS active_minutes"),
            F.expr("max(timed_calls) AS peak_minute_calls"),
        )
    )
    distinct_counts = activity.groupBy("remoteip").agg(
        F.expr("count(DISTINCT workspace) AS workspaces"),
        F.expr("count(DISTINCT object) AS objects_read"),
    )
    return ranges.classify(traffic_stats.join(distinct_counts, "remoteip"))


def flag_abusive_clients(profiles: DataFrame, threshold: float = 2.5) -> DataFrame:
    """Add ``anomaly_score``, ``is_abusive`` and, for flagged clients, the triggering ``behaviour`` or cost feature.

    Baselines are computed per egress class, since batch jobs in the cloud differ from users on the internet.
    Features are converted to robust z-scores, using the median and an upper quantile so that outliers do not
    skew the baseline. A behaviour's score is the minimum over its features. Clients with few calls provide little
    evidence, so they are down-weighted in the baseline and in behaviour scores. Cost scores are not down-weighted.
    """
    feature_exprs = _BEHAVIOUR_FEATURES | COST_FEATURES
    clients = materialize(profiles).withColumns(
        {name: F.expr(expr) for name, expr in feature_exprs.items()}
    )
    clients = clients.withColumn(
        "evidence", F.expr(f"1 / (1 + pow({_HALF_EVIDENCE_CALLS} / calls, 2))")
    )
    # Rounding bounds the size of the percentile histogram. The result has one row per egress class, so at most three.
    percentile_args = f"array(0.5, {_UPPER_QUANTILE}), ceil(1000 * evidence)"
    baselines = clients.groupBy("egress_class").agg(
        *(
            F.expr(f"percentile(round({name}, 2), {percentile_args}) AS {name}_norm")
            for name in feature_exprs
        )
    )

    def z_score_expr(name: str) -> str:
        min_spread = _MIN_COST_SPREAD if name in COST_FEATURES else _MIN_SPREAD
        return f"({name} - {name}_norm[0]) / greatest({name}_norm[1] - {name}_norm[0], {min_spread})"

    def get_top_score(scores: dict[str, str]) -> Column:
        return F.greatest(
            *(
                F.expr(f"struct({score} AS score, '{name}' AS name)")
                for name, score in scores.items()
            )
        )

    behaviour_scores = {
        name: f"evidence * least({', '.join(map(z_score_expr, features))})"
        for name, features in BEHAVIOURS.items()
    }
    return (
        clients.join(F.broadcast(baselines), "egress_class")
        .withColumns(
            {
                "pattern": get_top_score(behaviour_scores),
                "cost": get_top_score(
                    {name: z_score_expr(name) for name in COST_FEATURES}
                ),
            }
        )
        .withColumn("anomaly_score", F.expr("greatest(pattern.score, cost.score, 0)"))
        .withColumn("is_abusive", F.col("anomaly_score") >= threshold)
        .withColumn(
            "behaviour",
            F.expr(
                f"if(pattern.score >= {threshold}, pattern, if(is_abusive, cost, NULL)).name"
            ),
        )
        .select(*profiles.columns, "anomaly_score", "is_abusive", "behaviour")
    )
