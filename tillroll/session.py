"""Session settings and shared work folders.

The caller owns the session.  ``build_session`` is a convenience for scripts
and tests; library functions never create or stop sessions.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, and splits skewed join
# partitions (one OrderId, city or product may hold a large share of rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = "local[*]",
    app_name: str = "tillroll",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the recommended settings.

    ``master=None`` leaves the master to the environment (``spark-submit``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and job output.

    It is the folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint folder).  Only when neither is set and Spark runs in local
    mode, as in tests, a fresh temporary folder is made and registered as
    the checkpoint folder; on a cluster an unset folder is an error, since a
    machine-local folder would not be visible to other executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
        base = tempfile.mkdtemp(prefix="tillroll-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under :func:`shared_dir` for one run."""
    return f"{shared_dir(spark)}/tillroll/{name}-{uuid.uuid4().hex[:12]}"


def run_together(spark: SparkSession, calls: Sequence[Callable[[], Any]]) -> list[Any]:
    """Run independent Spark actions as concurrent jobs; return their results in order.

    Useful when each action alone leaves the cluster partly idle, for
    example writes limited to a few files.  Submitting threads inherit the
    caller's job group, tags and properties, so cancelling the caller's jobs
    cancels these too.  Every call finishes before the first failure, if
    any, is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(calls))) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(call)) for call in calls]
    return [future.result() for future in futures]
