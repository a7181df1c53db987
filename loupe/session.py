"""Session helpers: recommended settings and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

#: Settings the jobs are written for.  AQE re-plans joins from runtime sizes
#: (broadcast only when the measured side is small) and splits skewed join
#: partitions; timestamps are handled in UTC; streaming state (per-account
#: totals, de-duplication keys) lives in RocksDB so it can exceed memory;
#: checkpointed copies are deleted once no DataFrame uses them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "loupe", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Without ``shuffle_partitions`` a local session uses 8 and a cluster keeps its own setting.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions or master.startswith("local"):
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or 8)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only where none is configured.

    On a cluster ``spark.checkpoint.dir`` must name shared storage; it is read
    from the session.  Only a local-mode session without the setting gets a
    fresh temporary folder, because a machine-local folder is unusable once
    executors live on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running loupe jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loupe-ckpt-"))
    return sc.getCheckpointDir()


def checkpoint(df):
    """Reliable checkpoint to the shared checkpoint folder (cuts lineage, survives lost executors)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for written tables."""
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/loupe/{name}-{uuid.uuid4().hex[:12]}"


def delete_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`scratch_dir` named for this run and that nothing reads any more."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def make_once(spark: SparkSession, path: str, make: Callable[[str], None]) -> str:
    """Let ``make`` write the folder ``path`` unless it exists; an unfinished folder never has that name."""
    files = spark._jvm.org.apache.hadoop.fs
    target = files.Path(path)
    system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not system.exists(target):
        # Readers skip names that begin with a dot, so what a stopped job leaves does no harm.
        unfinished = files.Path(target.getParent(), f".{target.getName()}-{uuid.uuid4().hex[:12]}")
        make(unfinished.toString())
        if not system.exists(target):
            system.rename(unfinished, target)
    return path


def table_path(data_dir: str, name: str) -> str:
    """Path of a standard table (one Parquet file or folder per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read a standard table; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(data_dir, name))
