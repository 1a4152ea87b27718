"""Session helpers: where iterative jobs cut lineage and write their working tables.

Long iterative jobs (greedy covers, farthest-first traversal, incremental stores)
write intermediate tables into the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared by all executors; the
library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    Taken from the session (``spark.checkpoint.dir``). Only a local-mode session,
    where driver and executors share one machine, gets a fresh temporary folder
    when none is set; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="hubspan-checkpoints-")
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


@contextmanager
def sized_shuffles(spark: SparkSession, rows: int, rows_per_partition: int = 50_000):
    """Within the block, shuffle into about ``rows / rows_per_partition`` partitions.

    Iterative jobs run many small shuffles over a state of known size; splitting
    a few thousand rows into hundreds of shuffle partitions costs more in task
    overhead than the work itself. The count never drops below the default
    parallelism nor rises above the session's own setting, which is restored on
    exit.
    """
    key = "spark.sql.shuffle.partitions"
    current = spark.conf.get(key)
    wanted = max(spark.sparkContext.defaultParallelism, -(-rows // rows_per_partition))
    spark.conf.set(key, str(min(int(current), wanted)))
    try:
        yield
    finally:
        spark.conf.set(key, current)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (shared) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def write_attempt(df: DataFrame, base: str, batch: int, tag: str | None = None) -> str:
    """Write ``df`` once, to a new attempt folder of ``batch`` under ``base``, and commit it.

    Nothing is overwritten or removed: a batch run again (after a failure or a
    replay) writes a new attempt, and readers take one committed attempt per
    batch (see :func:`committed_attempts`). The commit row is written after the
    data, so an attempt cut short is never read.
    """
    spark = df.sparkSession
    tag = tag or uuid.uuid4().hex
    path = f"{base}/batch={batch}/attempt={tag}"
    df.write.mode("errorifexists").parquet(path)
    spark.createDataFrame([(int(batch), tag, path)], "batch int, attempt string, path string").coalesce(1).write.mode(
        "errorifexists"
    ).parquet(f"{base}/commits/{tag}")
    return path


def committed_attempts(spark: SparkSession, base: str) -> dict[int, str]:
    """batch -> path of one committed attempt (the earliest-named), for every committed batch."""
    if not path_exists(spark, f"{base}/commits"):
        return {}
    chosen: dict[int, tuple[str, str]] = {}
    commits = (
        spark.read.option("recursiveFileLookup", "true")
        .schema("batch int, attempt string, path string")
        .parquet(f"{base}/commits")
    )
    for row in commits.collect():
        b = int(row["batch"])
        if b not in chosen or row["attempt"] < chosen[b][0]:
            chosen[b] = (row["attempt"], row["path"])
    return {b: p for b, (_, p) in chosen.items()}


def read_latest(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """The committed attempt of the highest batch number (a complete result per batch)."""
    paths = committed_attempts(spark, base)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(paths[max(paths)])


def read_committed(spark: SparkSession, base: str, schema: str, batches=None) -> DataFrame:
    """Union of one committed attempt per batch (optionally only ``batches``)."""
    paths = committed_attempts(spark, base)
    chosen = [p for b, p in sorted(paths.items()) if batches is None or b in batches]
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*chosen)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the checkpoint folder for one working table."""
    return f"{checkpoint_root(spark)}/hubspan-work/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a reliable checkpoint in the shared folder.

    Iterative operators call this every few rounds so that a lost executor
    recomputes at most those rounds, and the plan does not grow with the round
    count. The frame is persisted first, so writing the checkpoint reads the
    computed blocks instead of running the plan a second time.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


class RollingState:
    """Holds the current frame of an iterative job: cached each round, checkpointed every few.

    ``advance(new)`` persists the next round's frame; the first action on it fills
    the cache, after which the previous round's blocks are released. Every
    ``every`` rounds the frame is written as a reliable checkpoint instead.
    """

    def __init__(self, df: DataFrame, every: int = 8):
        self.every = max(1, every)
        self.rounds = 0
        self.df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._previous: DataFrame | None = None

    def advance(self, new: DataFrame) -> DataFrame:
        self.rounds += 1
        self.release()
        if self.rounds % self.every == 0:
            old = self.df
            self.df = cut_lineage(new)
            old.unpersist()
        else:
            self._previous = self.df
            self.df = new.persist(StorageLevel.MEMORY_AND_DISK)
        return self.df

    def settled(self) -> None:
        """Call after an action on the current frame: frees the previous round."""
        self.release()

    def release(self) -> None:
        if self._previous is not None:
            self._previous.unpersist()
            self._previous = None

    def close(self) -> None:
        self.release()
        self.df.unpersist()
