"""Spark session and shared-storage helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "shotwise",
                  extra: dict | None = None, driver_memory: str = "16g") -> SparkSession:
    """A session tuned for these jobs.

    AQE stays on so that joins against small summary tables are turned into
    broadcast joins only after the runtime size is known, skewed shuffle
    partitions are split, and small ones coalesced.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_base(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    sc = spark.sparkContext
    return sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the cluster's shared checkpoint directory.

    Intermediate tables, stream checkpoints and model stores live there so
    that every executor sees them and a lost executor loses nothing.
    """
    base = checkpoint_base(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return os.path.join(base.rstrip("/"), f"{purpose}-{uuid.uuid4().hex[:12]}")


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def frees_shuffles(job: Callable) -> Callable:
    """Decorate a job on a DataFrame that runs many steps before it returns.

    Each step's shuffle files are deleted when the step is done.  Otherwise they
    fill the executors' disks until the driver next collects its garbage.
    """

    @wraps(job)
    def run(df: DataFrame, *args, **kwargs):
        conf = df.sparkSession.conf
        before = conf.get(SHUFFLE_CLEANUP, None)
        conf.set(SHUFFLE_CLEANUP, "true")
        try:
            return job(df, *args, **kwargs)
        finally:
            if before is None:
                conf.unset(SHUFFLE_CLEANUP)
            else:
                conf.set(SHUFFLE_CLEANUP, before)

    return run


ROWS_A_TASK = 200_000
# Some 400,000 sensor rows, as they compress.
READ_A_TASK = "16m"


@contextmanager
def even_tasks(spark: SparkSession, rows: int, rows_a_task: int = ROWS_A_TASK) -> Iterator[int]:
    """Within the block, shuffles of up to ``rows`` rows deal about ``rows_a_task`` at most to each task.

    Adaptive execution merges partitions by their compressed bytes.  Sensor rows
    compress well, so that a task of few bytes may need a lot of memory to sort
    them.  For the same reason tasks read ``READ_A_TASK`` of a table at most: what
    they read waits in memory to be dealt once there are over 200 tasks to deal to.
    The block must write or collect its results.
    """
    tasks = max(spark.sparkContext.defaultParallelism, -(-rows // rows_a_task))
    chosen = {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.adaptive.coalescePartitions.enabled": "false",
              "spark.sql.files.maxPartitionBytes": READ_A_TASK}
    before = {k: spark.conf.get(k) for k in chosen}
    for k, v in chosen.items():
        spark.conf.set(k, v)
    try:
        yield tasks
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def read_if_there(reader, path: str) -> DataFrame | None:
    """What ``reader`` reads at ``path``, or None where nothing has been written yet; other errors are raised."""
    try:
        return reader(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Keep the session's checkpoint dir; set ``fallback`` only where none is set."""
    base = checkpoint_base(spark)
    if not base:
        spark.sparkContext.setCheckpointDir(fallback)
        base = spark.sparkContext.getCheckpointDir() or fallback
    return base


def ensure_local_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh scratch folder.

    A cluster session must name shared storage in ``spark.checkpoint.dir``;
    a machine-local folder is never used there.
    """
    base = checkpoint_base(spark)
    if base:
        return base
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="shotwise-ckpt-"))


def _write(df: DataFrame, purpose: str, folders: tuple[str, ...] = ()) -> str:
    ensure_local_checkpoint_dir(df.sparkSession)
    path = shared_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path, partitionBy=list(folders) or None)
    return path


def materialize(df: DataFrame, purpose: str = "stage", folders: tuple[str, ...] = ()) -> DataFrame:
    """Cut the lineage of ``df`` by writing it once as a Parquet table in the shared folder.

    The table lives under ``spark.checkpoint.dir`` (fault tolerant, visible
    to every executor), so later stages read it instead of recomputing a
    long chain of windows and joins, and a lost executor loses nothing.  A
    local session without a checkpoint folder gets a fresh scratch folder; a
    cluster session without one is an error.  Each value of the columns
    ``folders`` gets a folder of its own.
    """
    return df.sparkSession.read.schema(df.schema).parquet(_write(df, purpose, folders)) if folders else df.sparkSession.read.parquet(_write(df, purpose))


@contextmanager
def scratch_table(df: DataFrame, purpose: str = "scratch") -> Iterator[DataFrame]:
    """``df`` as a table in the shared folder that is deleted at the end of the block.

    What is derived from it must have been written or collected by then.
    """
    spark = df.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(_write(df, purpose))
    try:
        yield spark.read.parquet(folder.toString())
    finally:
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
