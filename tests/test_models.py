"""Evaluate models on held-out data."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bucketmeter.functions.times import timestamp_literal
from bucketmeter.models import abuse, forecasts, rereads, segments
from bucketmeter.operators.intervals import filter_valid_time_requests
from bucketmeter.periods import DAY, HOUR, SECOND, utc
from bucketmeter.plans import insights
from bucketmeter.schemas import EVENTS
from bucketmeter.settings import DEFAULTS
from bucketmeter.sources.tables import Tables
from tests.building import (
    GIB,
    make_event,
    make_df,
    listing,
    logs,
    ranges,
    make_request,
    workspaces,
)
from tests.comparing import assert_same_rows, collect_rows, collect_sql_rows


def area_under_curve(scores, labels):
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    scores, labels = np.array(scores), np.array(labels)
    negative_scores = np.sort(scores[~labels])
    concordant_counts = (
        sum(
            np.searchsorted(negative_scores, scores[labels], side)
            for side in ("left", "right")
        )
        / 2
    )
    return concordant_counts.mean() / len(negative_scores)


class TestCallForecast:
    @pytest.mark.parametrize("tables", ["awkward_dir", "larger_dir"])
    def test_baseline_and_actuals_match_sql(self, spark, request, tables):
        data_dir = request.getfixturevalue(tables)
        reference_sql = """
            WITH known AS (FROM standing_events WHERE is_daily AND is_calls)
            SELECT workspace, usage_date, mean_calls, quantity
            FROM (SELECT workspace, avg(quantity) AS mean_calls FROM known WHERE opens < '2025-03-01' GROUP BY ALL)
            JOIN days ON day(usage_date) <= 7 LEFT JOIN known USING (workspace, usage_date)
        """
        forecast = collect_rows(insights.api_call_forecast(spark, data_dir))
        assert_same_rows(
            [(*row[:2], *row[3:]) for row in forecast],
            collect_sql_rows(data_dir, reference_sql),
        )
        assert all(0 <= row[2] < np.inf for row in forecast)

    @pytest.mark.parametrize("first_day", ["2025-02-15", "2025-03-01"])
    def test_outperforms_mean_baseline(self, spark, larger_dir, first_day):
        forecast_df = insights.api_call_forecast(spark, larger_dir, first_day)
        error_ratio_df = forecast_df.selectExpr(
            "sum(abs(predicted_calls - actual_calls)) / sum(abs(mean_calls - actual_calls))"
        )
        assert error_ratio_df.first()[0] <= 0.9

    def test_learns_weekly_seasonality_without_data_leakage(self, spark):
        days = [utc("2025-01-04") + offset * DAY for offset in range(56) if offset % 10]
        history = [
            make_event("ws", day, 100 if day.weekday() < 5 else 10) for day in days
        ]

        def predict_calls(events):
            forecast_df = forecasts.api_calls(
                make_df(spark, EVENTS.ledger_schema, events), "2025-03-01"
            )
            return [
                calls
                for _, calls in collect_rows(
                    forecast_df, "usage_date", "predicted_calls"
                )
            ]

        assert predict_calls(history) == pytest.approx(
            [10, 10, 100, 100, 100, 100, 100], abs=10
        )
        assert predict_calls(
            [*history, make_event("ws", "2025-03-01", 10_000)]
        ) == predict_calls(history)


class TestRereads:
    @pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
    def test_read_counts_and_labels_match_sql(self, spark, request, tables):
        data_dir = request.getfixturevalue(tables)
        reference_sql = """
            SELECT workspace, o.key, count(*) FILTER (request_time < '2025-03-20'),
                   count(*) FILTER (request_time >= '2025-03-20' AND request_time < '2025-03-27') > 0
            FROM owned_inventory AS o
            LEFT JOIN (FROM requests JOIN decoded ON text = key WHERE is_read) AS r
                   ON r.bucket = o.bucket AND plain = o.key
            WHERE snapshot_time = (SELECT max(snapshot_time) FROM snapshots WHERE snapshot_time < '2025-03-20')
            GROUP BY ALL
        """
        predictions = collect_rows(insights.object_reread_prediction(spark, data_dir))
        assert [(*row[:3], row[4]) for row in predictions] == collect_sql_rows(
            data_dir, reference_sql
        )
        assert all(0 <= row[3] <= 1 for row in predictions)

    def test_scores_predict_next_week_reads_without_data_leakage(
        self, spark, larger_dir
    ):
        tables = Tables(spark, larger_dir)
        cutoff = "2025-03-20"
        predictions = collect_rows(
            insights.object_reread_prediction(spark, larger_dir, cutoff),
            "key",
            "score",
            "was_read",
        )
        _, scores, labels = zip(*predictions)
        assert area_under_curve(scores, labels) >= 0.75

        past_logs_df = (
            filter_valid_time_requests(tables.logs)
            .filter(F.col("request_time") < timestamp_literal(cutoff))
            .drop("request_time")
        )
        past_inventory_df = tables.inventory.filter(
            F.col("snapshot_time") < timestamp_literal(cutoff)
        )
        past_only_predictions_df = rereads.predict_rereads(
            past_inventory_df, past_logs_df, tables.workspaces, DEFAULTS, cutoff
        )
        assert collect_rows(past_only_predictions_df, "key", "score") == [
            row[:2] for row in predictions
        ]


class TestSegments:
    @pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "larger_dir"])
    def test_segments_have_low_within_cluster_variance(self, spark, request, tables):
        data_dir = request.getfixturevalue(tables)
        conditions = ["operation = 'REST.GET.OBJECT'", "operation LIKE 'REST.PUT.%'"]
        conditions += [
            f"egress_class = '{name}'" for name in ("REGION", "INTERREGION", "INTERNET")
        ]
        reference_sql = f"""
            SELECT workspace, {", ".join(f"count(*) FILTER ({condition}) / count(*)" for condition in conditions)}
            FROM owned_requests LEFT JOIN classes USING (remoteip) GROUP BY ALL HAVING count(*) >= 20
        """
        result = collect_rows(insights.workspace_usage_segments(spark, data_dir))
        assert_same_rows(
            [row[:-1] for row in result], collect_sql_rows(data_dir, reference_sql)
        )

        points = np.array([row[1:-1] for row in result])
        labels = np.array([row[-1] for row in result])
        assert set(labels) == set(range(5))
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
        assert (
            assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12
        ).mean() >= 0.98
        assert (
            assigned_sq_distances.sum()
            <= ((points - points.mean(axis=0)) ** 2).sum() / 2
        )

    def test_small_input_gets_one_segment_per_distinct_profile(self, spark):
        schema = ", ".join(
            ["workspace string", *(f"{name} double" for name in segments.FEATURES)]
        )
        profiles_df = make_df(
            spark,
            schema,
            [(name, share, 0, 0, 0, 1) for name, share in zip("abc", (0.5, 0.25, 0.5))],
        )
        assert collect_rows(
            segments.assign_segments(profiles_df), "workspace", "segment"
        ) == [("a", 1), ("b", 0), ("c", 1)]


class TestAbuse:
    def test_flags_only_injected_abusive_clients(self, spark):
        rng = Random(5)
        start = utc("2025-03-05")
        names = [f"ws{number}" for number in range(20)]
        requests = [
            make_request(
                start + rng.randrange(3_600) * SECOND,
                f"{names[client % 20]}/{rng.randrange(15)}",
                remoteip=f"198.51.100.{client}",
                httpstatus=rng.choice(["200"] * 19 + ["404"]),
                bytessent=rng.randrange(10**7),
            )
            for client in range(150)
            for _ in range(rng.randint(1, 60))
        ]
        # Inject three synthetic abusive clients.
        scanner_fields = {"remoteip": "192.0.2.1", "httpstatus": "403"}
        requests += [
            make_request(start + n * HOUR, f"{names[n % 20]}/{n}", **scanner_fields)
            for n in range(40)
        ]
        requests += [
            make_request(start + n * 60 * SECOND, f"ws1/{n}", remoteip="192.0.2.2")
            for n in range(400)
        ]
        requests += [
            make_request(
                start + n % 60 * SECOND, "ws2/a", remoteip="192.0.2.3", bytessent=1
            )
            for n in range(400)
        ]
        requests += [
            make_request(remoteip=None),
            make_request(remoteip="-"),
            make_request(key=None),
            make_request(requestdatetime="-"),
        ]
        profiles_df = abuse.build_client_profiles(
            logs(spark, *requests), workspaces(spark, *names), ranges(spark)
        )
        flagged = collect_rows(
            abuse.flag_abusive_clients(profiles_df).filter("is_abusive"),
            "remoteip",
            "behaviour",
        )
        assert flagged == [
            ("192.0.2.1", "scanner"),
            ("192.0.2.2", "scraper"),
            ("192.0.2.3", "runaway"),
        ]

    def test_flag_rate_is_low_over_full_month(self, spark, larger_dir):
        clients_df = insights.abusive_client_detection(spark, larger_dir)
        assert 0 < clients_df.selectExpr("avg(int(is_abusive))").first()[0] < 0.02
        likely_scanners_df = clients_df.filter(
            "calls >= 20 AND refused > 0.9 * calls AND workspaces >= 10"
        )
        assert set(collect_rows(likely_scanners_df, "behaviour")) == {("scanner",)}

    def test_extreme_cost_alone_flags_client(self, spark, larger_dir):
        tables = Tables(spark, larger_dir)
        request_times = [utc("2025-03-05") + n * 60 * SECOND for n in range(5_000)]
        # Inject three synthetic clients.
        requests = [
            make_request(time, "opendata/large", remoteip="a", bytessent=5 * GIB)
            for time in request_times
        ]
        requests += [
            make_request(
                time, f"opendata/{time}", remoteip="b", httpstatus="403", bytessent=0
            )
            for time in request_times
        ]
        requests += [
            make_request(
                key="opendata/huge",
                remoteip="c",
                bytessent=100 * GIB,
                requestdatetime="-",
            )
        ] * 9
        profiles_df = abuse.build_client_profiles(
            tables.logs.union(logs(spark, *requests)), tables.workspaces, tables.ranges
        )
        behaviours = dict(
            collect_rows(
                abuse.flag_abusive_clients(profiles_df), "remoteip", "behaviour"
            )
        )
        assert [behaviours[client] for client in "abc"] == [
            "bulk_transfer",
            "guessing",
            "bulk_transfer",
        ]
        assert sum(map(bool, behaviours.values())) < 0.02 * len(behaviours)

    @pytest.mark.parametrize(("strict", "calls"), [(False, 3), (True, 2)])
    def test_client_profile_counts_billed_calls(self, spark, strict, calls):
        requests_df = logs(
            spark,
            listing("2025-03-05", "ws10%2F"),
            make_request(key="ws1/a", requestdatetime="-"),
        )
        profiles_df = abuse.build_client_profiles(
            requests_df, workspaces(spark, "ws1", "ws10"), ranges(spark), strict
        )
        assert collect_rows(profiles_df, "calls", "timed_calls", "active_minutes") == [
            (calls, calls - 1, 1)
        ]
