"""Spark session and shared-folder helpers.

Every job runs on a plain SparkSession.  The helpers here only read settings
from the session (the shared checkpoint folder, the warehouse folder) and fill
in defaults where a setting is unset, as in local runs and tests.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count we broadcast after an explicit count.  A side above it is
# joined by shuffle, where adaptive execution may still switch strategy.
BROADCAST_MAX_ROWS = 1_000_000


def build_session(master: str | None = None, app_name: str = "salesmart",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Return a session configured the way the jobs expect.

    Adaptive execution (with skew-join splitting) and ANSI mode stay on; the
    session time zone is UTC so that timestamps without zone round-trip.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for staging tables and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only when that is unset
    (local runs) is a folder under the session's warehouse directory used,
    and registered as the checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            base = None
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_salesmart_shared"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base.rstrip("/") + "/checkpoints")
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/salesmart-runs/{purpose}-{uuid.uuid4().hex[:12]}"


_working: list[str] = []


@contextlib.contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """A fresh folder for the staged copies and checkpoints of one operation, deleted when it ends.

    Results must be written by then: a frame that reads from the folder can't be
    used afterwards.  It lies in the shared folder, so an executor may be lost meanwhile.
    """
    shared_dir(spark)
    context = spark.sparkContext
    # Spark adds a folder of its own to the one that it is given
    before = context.getCheckpointDir().rstrip("/").rpartition("/")[0]
    folder = new_run_dir(spark, "work")
    context.setCheckpointDir(folder)
    _working.append(folder)
    try:
        yield folder
    finally:
        _working.remove(folder)
        context.setCheckpointDir(before)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def staging_path(spark: SparkSession, purpose: str) -> str:
    """A fresh path for a staged copy, in the innermost :func:`working_folder` if there is one."""
    return f"{_working[-1]}/{purpose}-{uuid.uuid4().hex[:12]}" if _working else new_run_dir(spark, purpose)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      known_rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven to be small.

    ``known_rows`` is an upper bound the caller already holds (for example the
    size of a listing the frame is derived from); otherwise ``df`` is counted.
    Above the limit the frame is returned unhinted and joins shuffle.
    """
    rows = known_rows if known_rows is not None else df.count()
    return F.broadcast(df) if rows <= max_rows else df
