"""Spark session defaults and the shared work folder of the engine.

Every job that writes (corpus tables, final tables, CSV parts, stream state)
writes below one root folder. That root is the cluster's shared checkpoint
folder, read from the session: ``spark.checkpoint.dir`` in the Spark
configuration, or the folder given to ``SparkContext.setCheckpointDir``. A
cluster session without either is refused; a local session, whose tasks all run
on one machine, gets a new folder of that machine.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings a job of this engine relies on. They are applied by ``tune`` and are
# safe on a cluster: adaptive execution coalesces small shuffle partitions,
# splits skewed join partitions (hot child n-grams, hot tokens) and turns a
# join into a broadcast only after measuring the real size of one side.
ENGINE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    # Partition overwrite never touches partitions a write does not produce.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the engine's SQL settings to an existing session."""
    for key, value in ENGINE_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "seriesloom") -> SparkSession:
    """A local session for trials and tests (no web UI, loopback only)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.host", "127.0.0.1")
        .config("spark.driver.bindAddress", "127.0.0.1")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(shuffle_partitions))
        .config("seriesloom.scan.partitions", str(cores))
    )
    for key, value in ENGINE_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


WORK_DIR_CONF = "seriesloom.work.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder of the cluster, as the session names it.

    ``seriesloom.work.dir`` (a runtime SQL setting) moves the engine's tables
    elsewhere; otherwise they live below the checkpoint folder.
    """
    override = spark.conf.get(WORK_DIR_CONF, None)
    if override:
        return override.rstrip("/")
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir adds one random sub-folder per SparkContext.
        return current.rstrip("/").rsplit("/", 1)[0]
    if spark.sparkContext.master.startswith("local"):
        # A local session runs on one machine, so a folder of that machine is
        # shared by all its tasks. Clusters must name their folder.
        folder = tempfile.mkdtemp(prefix="seriesloom-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder every executor can reach."
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder: below the shared root."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the engine's part of the shared root."""
    return "/".join([shared_root(spark), "seriesloom", *[p.strip("/") for p in parts if p]])


def new_token() -> str:
    """A sortable unique name for one write attempt (UTC time, then random)."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Identity of the input files: path, length and modification time.

    Tables derived from an input live below this name, so that a rerun on the
    same input finds them again and a changed input never reads stale ones.
    Only file metadata is listed; no data is read.
    """
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    items = []
    for path in paths:
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(hconf)
        if not fs.exists(jpath):
            items.append(f"{path}:missing")
            continue
        files = fs.listFiles(jpath, True)
        while files.hasNext():
            status = files.next()
            items.append(
                f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}"
            )
    return hashlib.sha1("\n".join(sorted(items)).encode()).hexdigest()[:16]
