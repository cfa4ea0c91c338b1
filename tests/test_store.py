"""Stored layers are reused for unchanged inputs and rebuilt when an input changes."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T
from cairn.plans import bronze
from cairn.plans.bronze import bronze_trips
from cairn.plans.schema import TRIP_SOURCE_FIELDS
from cairn.sources.tables import materialize


def test_many_rows_are_shared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(bronze, "TASK_ROWS", 10)
    schema = T.StructType([T.StructField("source_file", T.StringType()), *[T.StructField(n, t) for n, t in TRIP_SOURCE_FIELDS]])
    rows = [("yellow_tripdata_2024-01.parquet", i % 300, *[None] * (len(TRIP_SOURCE_FIELDS) - 1)) for i in range(600)]
    raw = spark.createDataFrame(rows, schema)
    for pieces in (None, F.lit(60)):
        loaded = bronze_trips(raw, pieces=pieces, rows=600)
        shares = loaded.select("VendorID").rdd.glom().collect()
        assert len(shares) == 60
        assert max(map(len, shares)) < 60
        assert sorted(r.VendorID for share in shares for r in share) == list(range(300))


def test_python_functions_get_small_batches(spark):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)]), pa.array([batch.nbytes])], ["n", "bytes"])

    texts = spark.range(0, 8000, 1, 1).selectExpr("id", "repeat('text', 500) as text")
    got = materialize(texts.mapInArrow(sizes, "n long, bytes long"), spark, "sizes").collect()
    assert sum(r.n for r in got) == 8000 and max(r.bytes for r in got) < 5 << 20
    assert spark.conf.get(setting) == before
