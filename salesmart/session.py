"""Session defaults and the shared scratch folder.

Jobs never pick a machine-local folder on their own: anything they write
outside an explicit target goes under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a fresh folder under the system temp directory (the test set-up).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here assumes: adaptive execution re-plans joins from
# runtime sizes (size-checked broadcasts, partition coalescing, skewed
# partition splitting), and timestamps are read and shown in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Spark removes the checkpoint files it wrote once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def scale_conf(input_bytes: int, target_partition_bytes: int = 256 << 20,
               max_partitions: int = 100_000) -> dict[str, str]:
    """Shuffle and scan sizing for an input of ``input_bytes`` (compressed).

    The widest shuffle here carries the distinct order lines (a narrow
    projection, about the size of the input's line columns), so shuffle
    partitions are sized for ``target_partition_bytes`` each after
    decompression (about 3x); adaptive execution then coalesces small
    partitions and splits skewed join partitions at that advisory size.  The
    cap keeps the shuffle's map-status bookkeeping bounded; near 100 TB it
    applies, and larger partitions spill through Spark's external sort.
    """
    expanded = input_bytes * 3
    partitions = max(8, min(max_partitions, -(-expanded // target_partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes * 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.files.maxPartitionBytes": str(min(target_partition_bytes, 512 << 20)),
    }


def build_session(master: str | None = None, app_name: str = "salesmart",
                  shuffle_partitions: int | None = None, input_bytes: int | None = None,
                  **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``input_bytes`` (the size of the exports) sizes shuffles and scans with
    :func:`scale_conf`; ``shuffle_partitions`` and ``conf`` (pass real keys
    as ``**{"spark.x": "y"}``) override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    if master and master.startswith("local"):
        # local mode runs every task inside the driver JVM
        settings.setdefault("spark.driver.memory", "8g")
    if input_bytes is not None:
        settings.update(scale_conf(input_bytes))
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only in local mode.

    On a cluster the folder must be shared storage named by the cluster in
    ``spark.checkpoint.dir``; a missing setting there is an error rather than
    a silent fallback to a disk only one machine sees.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that write intermediate tables")
    folder = tempfile.mkdtemp(prefix="salesmart-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set up if needed)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Where the demonstration jobs keep their warehouse loads."""
    return f"{shared_root(spark)}/salesmart/warehouse"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder for one run."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/salesmart/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme, for libraries that need a plain local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
