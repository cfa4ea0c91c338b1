"""Published versions of gold: what changes, what stays, and what a stopped run leaves."""

from __future__ import annotations

import datetime as dt
import tempfile
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.jobs import pipeline
from cairn.plans import history
from cairn.plans.oracle_pipeline import CUTOFF, GOLD_ZONE_PAIR_METRICS_SQL
from cairn.sources.stored import append_entry
from tests.compare import assert_same, duck

GOLD = "gold_record_id string, month timestamp_ntz, pickup_zone string, dropoff_zone string, trip_count long, total_revenue double, avg_distance double"
MONTH = dt.datetime(2024, 1, 1)
NAN = float("nan")


def _gold(spark, **groups):
    return spark.createDataFrame([(k, MONTH, k, None, *v) for k, v in groups.items()], GOLD)


def _stretches(spark, table):
    rows = history.read_history(spark, table).select("gold_record_id", F.unix_micros("published_from"), F.unix_micros("published_to"), "trip_count")
    return sorted(map(tuple, rows.collect()), key=str)


@pytest.fixture()
def table():
    return tempfile.mkdtemp(prefix="cairn-history-")


def test_restated_removed_and_returned_groups(spark, table):
    assert _stretches(spark, table) == []
    history.publish(_gold(spark, a=(1, 5.0, 2.0), b=(1, None, NAN)), table, 10)
    history.publish(_gold(spark, a=(2, 9.0, 2.0), b=(1, None, NAN)), table, 20)
    history.publish(_gold(spark, b=(1, None, NAN)), table, 30)
    history.publish(_gold(spark, a=(2, 9.0, 2.0), b=(1, None, NAN)), table, 40)
    want = [("a", 10, 20, 1), ("a", 20, 30, 2), ("a", 40, None, 2), ("b", 10, None, 1)]
    assert _stretches(spark, table) == sorted(want, key=str)
    then = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=35)
    assert [r.gold_record_id for r in history.gold_as_of(spark, table, then).collect()] == ["b"]


def test_replays_stops_and_late_versions(spark, table):
    history.publish(_gold(spark, a=(1, 5.0, 2.0)), table, 10)
    before = _stretches(spark, table)
    assert not history.publish(_gold(spark, a=(7, 5.0, 2.0)), table, 10)
    assert _stretches(spark, table) == before
    # A run that stopped before its version was complete: rows are there, but don't count.
    spark.createDataFrame([("a", MONTH, "a", None, 9, 1.0, 1.0, False)], f"{GOLD}, removed boolean").write.parquet(f"{table}/entry=20")
    assert _stretches(spark, table) == before
    history.publish(_gold(spark, a=(2, 5.0, 2.0)), table, 20)
    assert _stretches(spark, table) == sorted([("a", 10, 20, 1), ("a", 20, None, 2)], key=str)
    with pytest.raises(ValueError):
        history.publish(_gold(spark, a=(1, 5.0, 2.0)), table, 15)


def test_versions_published_together_equal_those_published_singly(spark, table):
    """Also when some were there before; a group without a row at a version keeps its figures."""
    a1, a2, b1 = (_gold(spark, **g) for g in ({"a": (1, 5.0, 2.0)}, {"a": (2, 5.0, 2.0)}, {"b": (1, None, NAN)}))
    rows = [(a1, 10), (a1, 20), (b1, 20), (a2, 30), (b1, 40)]
    changes = reduce(DataFrame.union, [gold.withColumn("at", F.lit(at).cast("long")) for gold, at in rows])
    assert history.publish_versions(changes.where("at <= 20"), table, [10, 20]) == [10, 20]
    assert history.publish_versions(changes, table, [10, 20, 30, 40, 50]) == [30, 40, 50]
    want = sorted([("a", 10, 30, 1), ("a", 30, None, 2), ("b", 20, None, 1)], key=str)
    assert _stretches(spark, table) == want
    assert history.publish_versions(changes, table, [10, 40]) == [] and not history.publish(a1, table, 50)
    assert _stretches(spark, table) == want


def test_many_runs_publish_with_one_write(spark, sf001, monkeypatch):
    """However many versions there are, the work is that of the trips behind them."""
    written = []
    monkeypatch.setattr(history, "append_entry", lambda df, table, number: written.append(table) or append_entry(df, table, number))
    pipeline.gold_revision_history(spark, sf001)
    assert len(written) == len(set(written)) == 2


def test_history_gives_gold_of_a_past_date(spark, sf001):
    got = pipeline.gold_revision_history(spark, sf001).cache()
    assert got.groupBy("gold_record_id", "published_from").count().where("count > 1").isEmpty()
    runs = "(SELECT max(requested_at) FROM ingest_runs WHERE outcome = 'succeeded' AND requested_at <= {})"
    counted = "WHERE t.delivery_id IN (SELECT delivery_id FROM first_delivery"
    assert counted in GOLD_ZONE_PAIR_METRICS_SQL
    for time in (CUTOFF, "TIMESTAMPTZ '2030-01-01 00:00:00+00'"):
        as_of = F.expr(time.replace("TIMESTAMPTZ", "TIMESTAMP"))
        then = got.where((F.col("published_from") <= as_of) & (F.col("published_to").isNull() | (F.col("published_to") > as_of)))
        sql = GOLD_ZONE_PAIR_METRICS_SQL.replace(counted, f"{counted} WHERE arrived_at <= {runs.format(time)}")
        assert_same(then.drop("published_from", "published_to"), duck(sf001, sql))
