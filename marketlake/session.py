"""Session settings and the shared working folder the jobs write into."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Event times without an offset are UTC by definition, and silver dates are
    UTC dates, so every job runs with a UTC session zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for tables, checkpoints and extracts.

    The cluster names it in ``spark.checkpoint.dir``, or the application with
    ``SparkContext.setCheckpointDir``.  Only a local session may leave both unset and
    gets a fresh folder; on a cluster, executors could not share one.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not root:
        master = context.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="marketlake-")
    if not context.getCheckpointDir():
        # Dataset.checkpoint() writes under the context's folder; use the same one.
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the working root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def at_once(*jobs: Callable) -> list:
    """Run Spark jobs that don't need each other side by side; their results in order.

    The last tasks of one job and the file commits of another leave cores idle, which the
    others then use.  If one fails, the others still end before its error is raised.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = [pool.submit(job) for job in jobs]
    return [job.result() for job in running]
