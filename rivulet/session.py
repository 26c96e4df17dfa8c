"""Spark session defaults for event analytics.

Event times are epoch seconds or UTC timestamps, so the session zone is pinned to
UTC; adaptive execution re-plans joins and coalesces or splits skewed shuffle
partitions at run time.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "rivulet",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a URI with scheme, on the file system where Spark itself would look for it.

    Code that opens files without Spark then uses the same store on every executor.
    """
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = found.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(found).toString()
    scheme, _, rest = uri.partition(":")
    return uri if rest.startswith("//") else f"{scheme}://{rest}"


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder for checkpoints and staged tables.

    The cluster names it in ``spark.checkpoint.dir``. Only where that setting is
    unset is ``fallback`` installed in its place; a local-mode session with
    neither gets a fresh folder of its own, a cluster session an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if fallback is None and spark.sparkContext.master.startswith("local"):
            fallback = tempfile.mkdtemp(prefix="rivulet-checkpoints-")
        if fallback is None:
            raise RuntimeError("spark.checkpoint.dir is not set and no fallback was given")
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str, fallback: str | None = None) -> str:
    """A fresh, run-unique folder below the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark, fallback)}/{name}-{uuid.uuid4().hex[:12]}"
