"""Session helpers: building a session and finding shared storage for outputs.

Jobs that store tables, checkpoints or stream progress need a folder every
executor can reach. The cluster names it in ``spark.checkpoint.dir``; this
module reads that setting and never substitutes a machine-local folder on a
cluster. Only a ``local[...]`` session without the setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "spark.casework.outputRoot"


def build_session(app_name: str = "casework", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Adaptive execution coalesces small shuffles and splits skewed join
    partitions at run time; the session time zone is pinned to UTC so dates
    derived from timestamps do not depend on the machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Where
    neither is set, a local session gets a fresh temporary folder; a cluster
    session fails, because a machine-local folder would lose data with its
    executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0] if _looks_like_context_subdir(current) else current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
    folder = tempfile.mkdtemp(prefix="casework-")
    sc.setCheckpointDir(folder)
    return folder


def _looks_like_context_subdir(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a random UUID folder to the given path.
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(tail)
        return True
    except ValueError:
        return False


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable in this session."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs store their tables when no path is given.

    ``spark.casework.outputRoot`` wins; otherwise a ``casework`` folder under
    the shared checkpoint folder.
    """
    configured = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return join_path(checkpoint_root(spark), "casework")


def join_path(root: str, *parts: str) -> str:
    """Join path parts with ``/`` whether ``root`` is a URI or a local path."""
    out = root.rstrip("/")
    for part in parts:
        out = out + "/" + part.strip("/")
    return out


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the output root, for one run's scratch output."""
    return join_path(output_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")



@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the actions run inside the block, then restore the previous values."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield spark
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
