"""The shared work folder of a job.

Jobs that persist intermediate tables (bucket store staging, models, exports) write
under the folder the cluster names in ``spark.checkpoint.dir``, which must be shared
storage visible to every executor. The folder is read from the session, never
invented, so a cluster run cannot fall back to a machine-local temporary path.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def has_work_root(spark: SparkSession) -> bool:
    return bool(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))


def work_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir`` on shared storage);
    without it the job stops. Only a local-mode session, where driver and executors
    share one machine, gets a fresh temporary folder when none is set.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadcast-work-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder for job outputs and checkpoints"
        )
    return root.rstrip("/")


def materialize_small(df):
    """Checkpoint a small, reused DataFrame into the work folder (cuts its lineage)."""
    work_root(df.sparkSession)
    return df.checkpoint()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the work root."""
    return "/".join([work_root(spark), *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the work root for one run of a job."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def staging_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder name for a copy that is deleted once the block has succeeded.

    After an error the copy stays, since the table written from it may be incomplete.
    """
    path = fresh_path(spark, name)
    yield path
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
