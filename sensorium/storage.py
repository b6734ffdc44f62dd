"""Where jobs keep the state and tables they write.

Jobs that land files, keep checkpoints or create tables need a folder that every
executor can reach. On a cluster that is the shared folder named by
``spark.checkpoint.dir``; it is read from the session and never replaced. Each job
run takes its own sub-folder so runs never collide.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings.

    Only a local-mode session without the setting (a laptop or a test run) gets a
    private folder of its own; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        jdir = sc._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="sensorium-")
        log.warning("%s is not set; using %s for this local session", CHECKPOINT_CONF, root)
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet files under ``path``, or ``None`` if nothing was written there yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def sql_path(path: str) -> str:
    """Quote a path for use inside a SQL string literal."""
    return path.replace("\\", "\\\\").replace("'", "\\'")
