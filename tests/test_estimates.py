"""Test approximate aggregations against exact results."""

import math

import pytest

from bucketmeter.plans import traffic
from bucketmeter.reports import estimates
from tests.building import workspaces
from tests.comparing import collect_rows, collect_sql_rows


@pytest.fixture(params=["awkward_dir", "larger_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_counts_are_close(estimated_rows, exact_rows):
    """Assert that the last column is within 4% or 1 (whichever is larger) and all other columns are equal."""
    assert [row[:-1] for row in estimated_rows] == [row[:-1] for row in exact_rows]
    errors = [
        (abs(estimated[-1] - exact[-1]), exact[-1])
        for estimated, exact in zip(estimated_rows, exact_rows)
    ]
    assert all(error <= max(0.04 * count, 1) for error, count in errors)


def test_distinct_clients(spark, data_dir):
    exact_sql = """
        SELECT scope, if(scope = 'platform', '*', workspace), left(request_time::VARCHAR, width),
               count(*), count(DISTINCT remoteip)
        FROM owned_requests, (VALUES ('workspace'), ('platform')) AS scopes(scope), (VALUES (7), (10)) AS periods(width)
        WHERE is_direct AND request_time IS NOT NULL GROUP BY ALL
    """
    assert_counts_are_close(
        collect_rows(traffic.approx_distinct_clients(spark, data_dir)),
        collect_sql_rows(data_dir, exact_sql),
    )


def test_working_set(spark, data_dir):
    exact_sql = """
        SELECT workspace, usage_date, count(*), count(DISTINCT key)
        FROM owned_requests JOIN days ON usage_date - request_time::DATE BETWEEN 0 AND 6 WHERE is_read GROUP BY ALL
    """
    assert_counts_are_close(
        collect_rows(traffic.approx_working_set(spark, data_dir)),
        collect_sql_rows(data_dir, exact_sql),
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    requests_df = spark.range(300_000).selectExpr(
        "'ws/a' AS key",
        "string(id % 200000) AS remoteip",
        "'0' || (id % 3 + 1) || '/Mar/2025:12:00:00 +0000' AS requestdatetime",
    )
    sketches_df = estimates.build_client_sketches(requests_df, workspaces(spark, "ws"))
    assert sketches_df.selectExpr("max(length(sketch))").first()[0] < 17_000
    monthly_df = estimates.distinct_clients(sketches_df).filter(
        "period = '2025-03' AND scope = 'platform'"
    )
    assert_counts_are_close(
        collect_rows(monthly_df, "requests", "distinct_clients"), [(300_000, 200_000)]
    )


def test_response_size_quantiles(spark, data_dir):
    exact_sql = """
        SELECT workspace, list(bytessent ORDER BY bytessent)
        FROM owned_requests WHERE is_read AND bytessent IS NOT NULL GROUP BY ALL
    """
    sizes_by_workspace = dict(collect_sql_rows(data_dir, exact_sql))
    estimated_rows = collect_rows(
        traffic.approx_response_size_quantiles(spark, data_dir)
    )
    assert [row[0] for row in estimated_rows] == list(sizes_by_workspace)
    for workspace, count, *quantiles, max_size in estimated_rows:
        sizes = sizes_by_workspace[workspace]
        assert (count, max_size) == (len(sizes), sizes[-1])
        for probability, size in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                size
                in sizes[
                    max(math.floor((probability - 0.001) * count) - 1, 0) : math.ceil(
                        (probability + 0.001) * count
                    )
                ]
            )


def test_heavy_hitter_clients(spark, data_dir):
    exact_counts = dict(
        collect_sql_rows(
            data_dir,
            "SELECT remoteip, count(*) FROM requests WHERE is_direct GROUP BY ALL",
        )
    )
    total = sum(exact_counts.values())
    heavy_hitters = collect_rows(traffic.approx_heavy_clients(spark, data_dir))
    assert {
        address for address, count in exact_counts.items() if count >= 0.005 * total
    } <= {row[0] for row in heavy_hitters}
    for address, count, reported_total in heavy_hitters:
        assert reported_total == total
        assert exact_counts[address] >= 0.004 * total
        assert abs(count - exact_counts[address]) <= 0.0005 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    address_expr = "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 600 IN (1, 2, 4) THEN 'heavy' ELSE string(id) END"
    heavy_hitters = collect_rows(
        estimates.find_heavy_hitters(
            spark.range(1_500_000).selectExpr(f"{address_expr} AS remoteip")
        )
    )
    assert heavy_hitters == [
        ("heavy", pytest.approx(7_500, abs=750), 1_500_000),
        ("third", pytest.approx(500_000, abs=750), 1_500_000),
    ]
