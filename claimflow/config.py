"""Session settings and the shared storage folder for written tables.

Jobs that write tables (stream sinks, bulk files, saved models) put them under
the folder the cluster names in ``spark.checkpoint.dir``.  That folder is
shared by all executors, so written tables also cut long lineages safely.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_KEY = "spark.checkpoint.dir"


def storage_root(spark: SparkSession) -> str:
    """Return the shared folder for written tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a private folder is created and registered as
    the checkpoint folder, so local runs work; on a cluster the setting is
    required, because a machine-local folder is not visible to executors.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; name a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="claimflow-")
    spark.sparkContext.setCheckpointDir(root)
    log.warning("%s unset; using local folder %s", CHECKPOINT_KEY, root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the storage root for one run of one job."""
    return f"{storage_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote schemes."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def build_session(
    master: str = "local[*]", app: str = "claimflow", conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE coalesces small shuffles and splits skewed join partitions; timestamps
    are handled in UTC; the web UI is off.
    """
    b = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in (conf or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()
