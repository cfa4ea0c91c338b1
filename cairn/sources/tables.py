"""Reading stored tables and writing them back.

Tables are Parquet directories addressed by path. Writes replace a table through
a fresh directory and never overwrite a path that the same plan reads.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from cairn.sources.stored import settings

# How much a Python worker is handed at once. It holds several copies while it works, and so does the JVM beside it.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# Shuffle files go as soon as the rows are written; otherwise they stay until the session happens to collect its garbage.
DROP_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_optional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table that may not exist yet; an absent table reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible filesystem."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that the session names for lineage cuts and intermediate tables.

    A session that runs on one machine and names none gets a new local folder; on
    a cluster, where executors would not see it, a missing setting raises.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError("spark.checkpoint.dir is not set; it must name a shared folder")
        base = tempfile.mkdtemp(prefix="cairn-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for intermediate tables under the session's checkpoint dir."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/cairn-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint dir and read it back.

    Cuts the lineage so that later actions start from stored rows; unlike a
    cached or locally checkpointed frame, the result survives executor loss.
    Python functions on the way get their rows in small batches.
    """
    path = work_dir(spark, purpose)
    with settings(spark, SMALL_BATCHES | DROP_SHUFFLES):
        df.write.parquet(path)
    # With the schema at hand, Spark needs no job to read it from the files.
    return spark.read.schema(df.schema).parquet(path)
