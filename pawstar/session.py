"""Session helpers: the shared scratch folder and lineage cuts.

Intermediate results that must stay fixed once computed (surrogate ids,
message ranks) are written as Parquet under the cluster's shared checkpoint
folder, ``spark.checkpoint.dir``.  The folder is read from the session; only a
``local[...]`` session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "pawstar") -> SparkSession:
    """A local session configured like the tests and the timing runs."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts and scratch tables."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="pawstar-")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


_SCOPE: ContextVar[str | None] = ContextVar("pawstar_scratch", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder (or the open scratch scope)."""
    root = _SCOPE.get() or shared_dir(spark)
    return f"{root}/pawstar-{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession, label: str):
    """Collect the intermediate files written inside the block in one new
    folder and remove that folder afterwards.

    For self-contained units of work such as a stream micro-batch, whose
    results are stored elsewhere before the block ends; nothing read after
    the block may point into it.  The scope holds for this thread and what it
    hands to ``run_concurrently``; jobs of other threads keep their own files.  Only the folder made here is removed.
    """
    folder = f"{shared_dir(spark)}/pawstar-{label}-{uuid.uuid4().hex}"
    outer = _SCOPE.set(folder)
    try:
        yield folder
    finally:
        _SCOPE.reset(outer)
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            fs.delete(path, True)


def materialize(df: DataFrame, label: str = "cut") -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage so that non-deterministic steps (range-partition bounds,
    partition positions) are evaluated exactly once, and so that a lost
    executor recomputes from the written files, not from the source.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread a narrow input over the cluster before row-wise work.

    A few large files can scan as fewer partitions than there are cores;
    only then are the rows redistributed.  A wide scan is left alone, so at
    scale this adds no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def write_counted(df: DataFrame, write) -> int:
    """Run ``write(df)`` and return the number of rows it wrote, counted
    while writing (no second pass over the data)."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    return int(seen.get["rows"])


def run_concurrently(tasks: dict[str, Callable[[], object]], workers: int = 8) -> dict[str, object]:
    """Run independent actions (one Spark job chain each) at the same time.

    Spark schedules jobs submitted from different driver threads side by
    side, so small independent loads (five dimensions, twenty marts) overlap
    instead of queueing.  Results are returned by name; the first error is
    raised.
    """
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(copy_context().run, fn) for name, fn in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
