"""Session settings and shared work locations.

Jobs that store a layer write under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never to a machine-local temporary folder, so
that a lost executor can be replaced and any node can read the result.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings a production session should carry.  Adaptive execution re-plans
# joins from measured shuffle sizes (broadcasting a side only when it really
# is small) and splits skewed partitions such as the counter-sales customer.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Small shuffles (dimension reductions) still use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "dealerlake", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for stored layers and stream checkpoints.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session,
    where driver and executors share one machine, gets a scratch folder of
    its own when the setting is unset; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dealerlake-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder for one stored layer of one run."""
    return f"{shared_folder(spark)}/dealerlake/{name}-{uuid.uuid4().hex[:12]}"


def side_by_side(spark: SparkSession, *jobs: Callable[[], object], at_once: int = 4) -> list:
    """Run jobs that don't depend on each other at once and return their results in order; the first error is raised.

    Storing a table takes several small steps that leave most cores idle; other tables use them meanwhile.
    """
    with ThreadPoolExecutor(at_once) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]
