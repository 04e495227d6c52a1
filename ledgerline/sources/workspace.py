"""Where jobs write their tables, reports and checkpoints.

Jobs write to a shared folder so that every executor and a rerun see the same
files.  The output root comes from the session setting ``spark.ledgerline.outputDir``;
without it, a ``ledgerline`` folder under the session's checkpoint folder
(``spark.checkpoint.dir``) is used.  Only a local-mode session may fall back to
a fresh temporary folder, since there the driver's disk is the only disk.
"""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.ledgerline.outputDir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up if needed.

    The folder named by ``spark.checkpoint.dir`` wins.  A local-mode session
    without one gets a fresh temporary folder; a cluster session without one
    is an error, because a machine-local folder would not survive the loss of
    an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getConf().get(CHECKPOINT_DIR_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="ledgerline-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the output root, e.g. ``output_dir(spark, 'reports')``."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        configured = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getConf().get(
            CHECKPOINT_DIR_CONF, None
        )
        if configured:
            root = os.path.join(configured, "ledgerline")
        elif _is_local(spark):
            root = tempfile.mkdtemp(prefix="ledgerline-out-")
        else:
            raise RuntimeError(f"set {OUTPUT_DIR_CONF} to a folder shared by the cluster")
        spark.conf.set(OUTPUT_DIR_CONF, root)
    return os.path.join(root, *parts)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run, in whatever store it lies."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


_kept: dict[int, tuple] = {}


def keep(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below the checkpoint folder, for results that read it several times.

    A lost executor then costs a re-read and not a recomputation.  The files are
    removed by :func:`release`, or when the Python process ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/kept/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stored = spark.read.schema(df.schema).parquet(path)
    _kept[id(stored)] = stored, target, spark.sparkContext._jsc.hadoopConfiguration()
    return stored


def release(stored: DataFrame) -> None:
    """Remove the files of a DataFrame that :func:`keep` returned; others are left alone."""
    if id(stored) in _kept:
        _, path, settings = _kept.pop(id(stored))
        path.getFileSystem(settings).delete(path, True)


@atexit.register
def _remove_kept() -> None:
    for stored, *_ in list(_kept.values()):
        release(stored)
