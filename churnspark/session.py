"""Where jobs keep the tables and checkpoints they write.

Jobs that store tables or cut lineage use the shared folder named by the
session's ``spark.checkpoint.dir``. A local session without that setting gets
one fixed folder under the system temporary folder, so single-machine runs
and tests work unchanged and find saved models again; a cluster session
without it is an error, because a machine-local folder is not visible to
every executor.
"""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder, set up as Spark's checkpoint folder.

    ``spark.checkpoint.dir`` names it. A local session without the setting
    uses one fixed folder under the system temporary folder, so saved models
    are found again by later local sessions; on a cluster the setting is
    required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(_CONF, None) or sc.getConf().get(_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        configured = os.path.join(tempfile.gettempdir(), "churnspark-shared")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one job run inside the shared folder."""
    return "/".join([shared_dir(spark).rstrip("/"), "churnspark", *parts, uuid.uuid4().hex[:12]])


@contextlib.contextmanager
def case_sensitive(spark: SparkSession):
    """Resolve column names case-sensitively inside the block.

    Dummy columns keep their levels as written, so ``SEXO_M`` and ``SEXO_m``
    are two different model inputs; they can only be told apart, written and
    read back with case-sensitive resolution.
    """
    key = "spark.sql.caseSensitive"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def mark_done(spark: SparkSession, path: str) -> None:
    """Write an empty ``_READY`` marker inside ``path``."""
    p, fs = _fs(spark, path.rstrip("/") + "/_READY")
    fs.create(p, True).close()
