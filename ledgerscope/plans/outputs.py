"""Where jobs write: a folder under the cluster's shared checkpoint location.

The shared folder is the one named by ``spark.checkpoint.dir``; it must be visible to every
executor. Jobs never choose a machine-local folder themselves.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from ledgerscope.sources.files import qualified

PACKAGE_FOLDER = "ledgerscope"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, wherever the session sets it.

    The setting may come from the Spark configuration, the session's runtime configuration
    or ``SparkContext.setCheckpointDir``. A folder named only at runtime is also given to the
    context, so that ``DataFrame.checkpoint`` writes there too.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if folder and not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return folder


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job`` over the tables at ``source``, the same across sessions."""
    tag = hashlib.sha1(qualified(spark, source).encode()).hexdigest()[:12]
    return f"{shared_folder(spark).rstrip('/')}/{PACKAGE_FOLDER}/{job}/{tag}"
