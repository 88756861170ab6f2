"""Session helpers: building a session and finding the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "cohortlab",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    On a cluster, leave ``master`` unset so that spark-submit decides, and
    set ``spark.checkpoint.dir`` to a shared folder in the cluster config.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    The folder named in ``spark.checkpoint.dir`` is used as it is. Only a
    local session without one gets a fresh folder of its own, so that
    tests and single-machine runs work; a cluster session without the
    setting is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="cohortlab-ckpt-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir() or local
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for job outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it as a Parquet table in the shared folder.

    The stage is computed once, by one write job, and later stages read it
    back as a file scan, so column pruning and filter pushdown apply to it.
    A reliable RDD checkpoint without a cache would compute the stage twice
    (once to count, once to write) and store rows that cannot be pruned.
    An executor lost after the write costs nothing: the files are shared.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def data_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors' Python workers (once per application).

    Jobs whose Python kernels call functions of this package need it on the
    workers; the package is zipped into a fresh local folder and added with
    ``addPyFile``, which copies it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil

    here = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="cohortlab-lib-")
    archive = shutil.make_archive(os.path.join(out, "cohortlab"), "zip",
                                  root_dir=os.path.dirname(here), base_dir=os.path.basename(here))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
