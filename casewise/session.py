"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive execution: coalesce small shuffle partitions to about 128 MB and
    # split skewed join partitions (a busy hospital, placeholder cards).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    # Streaming state per case lives in RocksDB (off the JVM heap, spilled to
    # local disk, snapshotted into the checkpoint).
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "casewise",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the reports assume.

    The reports compare timestamps without time zone and cut them to hours and
    days; the session zone is pinned to UTC so those cuts never move.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Materialized tables, streaming checkpoints and lineage cuts all live below
    it. On a cluster the setting must name shared storage and is required;
    only a local session without it gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set: name a shared folder (e.g. on the cluster's "
                             "distributed file system) for checkpoints and stored tables")
        import tempfile

        root = tempfile.mkdtemp(prefix="casewise-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint root for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table that several steps read to the shared folder, and return it from there."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the file system that Spark would read it from."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if it doesn't exist."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop.getFileSystem(spark._jsc.hadoopConfiguration())
    return [x.getPath().getName() for x in files.listStatus(hadoop)] if files.exists(hadoop) else []


def replace_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Store ``df`` at ``path`` so that a failed write leaves the old table in place.

    The new table is written beside it and takes its name once it is whole. The
    old one moves to ``<path>.previous-<id>``, where a retention job may clear it.
    """
    spark, mark = df.sparkSession, uuid.uuid4().hex[:12]
    path = path.rstrip("/")
    new, old, here = (spark._jvm.org.apache.hadoop.fs.Path(x) for x in (f"{path}.new-{mark}", f"{path}.previous-{mark}", path))
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(f"{path}.new-{mark}")
    files = here.getFileSystem(spark._jsc.hadoopConfiguration())
    had_one = files.exists(here)
    if had_one and not files.rename(here, old):
        raise OSError(f"can't move the previous table at {path}")
    if not files.rename(new, here):
        if had_one:
            files.rename(old, here)
        raise OSError(f"can't put the new table at {path}")


def path_join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)
