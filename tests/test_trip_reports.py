"""Reports on single trips: right rows, with each costly step taken once and on no more rows than it needs."""

from __future__ import annotations

from pyspark.sql import types as T

from cairn.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_medians_of_zone_pairs_are_worked_out_once(spark):
    trips = [(f"t{i}", 1, 2, 1.0, 10.0 + i % 3) for i in range(30)] + [("far", 1, 2, 1.0, 500.0), ("other pair", 3, 2, 1.0, 500.0)]
    valid = spark.createDataFrame(trips, "trip_id string, pulocationid int, dolocationid int, trip_distance double, total_amount double")
    found = reports.fare_outlier_trips(valid)
    assert "Window" not in _plan(found)
    assert [(r.trip_id, r.pair_median, r.pair_mad) for r in found.collect()] == [("far", 11.0, 1.0)]
