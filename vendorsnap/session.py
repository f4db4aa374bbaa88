"""Session helpers: building a session for the command line and locating shared storage."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "vendorsnap") -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; the session time zone is pinned to UTC so that dates derived from
    delivery timestamps do not depend on the machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write.

    On a cluster this is the folder named by `spark.checkpoint.dir` (or the
    context's checkpoint folder), which every executor can reach.  Only when
    neither is set is a fresh temporary folder created and registered as the
    context's checkpoint folder, and only for a local session: on a cluster other
    machines could not see it, so there this raises.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^]]*\])?", master):
            raise RuntimeError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
        # The setting cannot change in a running session; the context's folder can.
        root = tempfile.mkdtemp(prefix="vendorsnap-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df):
    """Write `df` once to the shared checkpoint folder and continue from the stored copy.

    Used for small intermediate tables that a plan reads several times: the
    lineage is cut, every later use reads the stored files, and a lost executor
    never forces the table to be recomputed.
    """
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared storage root for one job run."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the storage the session writes to (local, HDFS or object store)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on the storage it names."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def complete_parts(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of `path` that a finished Spark write committed (they hold a _SUCCESS marker)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        if status.isDirectory():
            sub = status.getPath()
            if fs.exists(sub.suffix("/_SUCCESS")):
                out.append(sub.toString())
    return sorted(out)


def move_files(spark: SparkSession, folder: str, target) -> None:
    """Move each file below `folder` to the path that `target(path)` gives; files for which it gives None stay.

    Raises FileExistsError rather than replace a file.
    """
    fs, p = _fs(spark, folder)
    found, files = fs.listFiles(p, True), []
    while found.hasNext():
        path = found.next().getPath()
        if to := target(path.toString()):
            files.append((path, to))
    for path, to in files:
        to = _fs(spark, to)[1]
        fs.mkdirs(to.getParent())
        if fs.exists(to) or not fs.rename(path, to):
            raise FileExistsError(to.toString())
