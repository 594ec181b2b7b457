"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around. Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions (one credited artist can
# hold a large share of all rows) and turns joins into broadcasts only when
# the measured side is below the threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Streams keep a state row per key; on disk it can outgrow an executor's memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "cadence",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state between runs write below it. The
    folder must be visible to every executor (HDFS, S3, a shared mount), so
    it is never invented here: callers configure it on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # temporary folder is shared by every task of that one process.
        root = tempfile.mkdtemp(prefix="cadence-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that checkpoint or keep state")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext.checkpoint`` use the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used where a result is reused several times or where recomputation after
    a lost executor must see exactly the same rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_once(df: DataFrame, label: str) -> DataFrame:
    """Store ``df`` as compressed columns in a fresh shared folder and read it back.

    For results that several later jobs read, so that none of them shuffles
    the inputs again. Smaller on disk than :func:`cut_lineage`.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Within it, a join broadcasts a side only once its size has been measured.

    Otherwise Spark estimates sizes from compressed files. A million ids look like
    a few MB there but take a few hundred in the driver's memory, and so for
    every table that is written at the same time.
    """
    planned, adaptive = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
    limit, measured = spark.conf.get(planned), spark.conf.get(adaptive, None)
    spark.conf.set(planned, "-1")
    spark.conf.set(adaptive, measured or limit)
    try:
        yield
    finally:
        spark.conf.set(planned, limit)
        if measured is None:
            spark.conf.unset(adaptive)
        else:
            spark.conf.set(adaptive, measured)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, so that Python tasks can import it there.

    Once per Spark application; executors that start later get it as well.
    """
    context = spark.sparkContext
    package = os.path.dirname(os.path.abspath(__file__))
    name = f"{os.path.basename(package)}.zip"
    if name not in context._python_includes:
        archive = os.path.join(tempfile.mkdtemp(prefix="cadence-package-"), name)
        with zipfile.ZipFile(archive, "w") as out:
            for folder, _, files in os.walk(package):
                for file in files:
                    if file.endswith(".py"):
                        path = os.path.join(folder, file)
                        out.write(path, os.path.relpath(path, os.path.dirname(package)))
        context.addPyFile(archive)
