"""Checking stored trips against their files, and pairs of trips that could share a taxi."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from cairn.plans import pooling
from cairn.plans.schema import TRIP_FILE_SCHEMA, TRIP_SOURCE_COLUMNS

START = dt.datetime(2024, 1, 31, 23, 50)


def _trips(spark, file: str, seconds: list[float], zones=(1, 2), **other):
    rows = []
    for s in seconds:
        row = dict.fromkeys(TRIP_SOURCE_COLUMNS)
        at = START + dt.timedelta(seconds=s)
        row.update(tpep_pickup_datetime=at, tpep_dropoff_datetime=at + dt.timedelta(hours=1), PULocationID=zones[0], DOLocationID=zones[1], **other)
        rows.append(tuple(row.values()))
    return spark.createDataFrame(rows, TRIP_FILE_SCHEMA).withColumn("source_file", F.lit(file))


def test_pairs_across_hours_months_and_files(spark):
    # Exactly 300 s apart, over midnight at the month's end; then 300.000001 s; then a group of three.
    seconds = [599, 899, 1199.000001, 3000, 3000.5, 3001]
    bronze = _trips(spark, "a", seconds).unionByName(_trips(spark, "b", seconds[:2])).unionByName(_trips(spark, "a", [0, 900], (1, 3)))
    bronze = bronze.unionByName(_trips(spark, "a", [1], (1, 3), total_amount=-1.0)).unionByName(_trips(spark, "a", [1], (None, 3)))
    got = {tuple(r) for r in pooling.ride_pooling_potential(bronze).collect()}
    assert got == {(1, 2, 6, 2), (1, 3, 2, 0)}


def test_a_long_chain_is_one(spark):
    bronze = _trips(spark, "a", [i * 299.5 for i in range(101)])
    assert [tuple(r) for r in pooling.ride_pooling_potential(bronze).collect()] == [(1, 2, 101, 50)]
