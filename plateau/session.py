"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import hashlib
import posixpath
import tempfile
import time
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins at run time
# (broadcasting small shuffle outputs, splitting skewed partitions) and the
# session time zone keeps day arithmetic free of offsets.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

OUTPUT_DIR_SETTING = "spark.plateau.outputDir"

# Staged tables of this process that are still on disk, by the identity of the
# DataFrame that reads them.
_STAGED: dict[int, tuple[weakref.ref, str]] = {}


def build_session(master: str | None = None, app: str = "plateau",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _hadoop_path(spark: SparkSession, path: str):
    """``path`` as a Hadoop path with the file system that holds it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the cluster's ``spark.checkpoint.dir``.

    Only a local-mode session, where this machine is the whole cluster, may
    get a fresh temporary folder when the setting is missing.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder the "
                "whole cluster can read and write")
        configured = tempfile.mkdtemp(prefix="plateau-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured


def job_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """The stable folder of one job over one source folder, which holds its runs.

    It lies under ``spark.plateau.outputDir``, or under the SQL warehouse when
    that is not set, so that later sessions find what earlier ones wrote.
    """
    root = (spark.conf.get(OUTPUT_DIR_SETTING, None)
            or posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "plateau-jobs"))
    path, fs = _hadoop_path(spark, source_dir)
    tag = hashlib.sha1(fs.makeQualified(path).toString().encode()).hexdigest()[:12]
    return posixpath.join(root, job, tag)


def new_run(folder: str) -> str:
    """A folder of its own for one run of a job, named so that later runs sort last.

    Runs at the same time never share files, and readers of an earlier run keep
    theirs. Old runs are left to whoever keeps the output folder.
    """
    return posixpath.join(folder, f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def output_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """A new run folder of ``job`` over ``source_dir``."""
    return new_run(job_dir(spark, job, source_dir))


def publish_run(spark: SparkSession, run_dir: str, signature: str) -> None:
    """Mark a run as finished and made from what ``signature`` describes.

    The mark is an empty file whose name says it all, so it appears at once or not at all.
    """
    folder, name = posixpath.split(run_dir)
    marker, fs = _hadoop_path(spark, posixpath.join(
        folder, "finished", f"{name}.{hashlib.sha1(signature.encode()).hexdigest()}"))
    fs.create(marker).close()


def published_run(spark: SparkSession, folder: str, signature: str) -> str | None:
    """The latest finished run in a job's folder with this signature, if there is one."""
    finished, fs = _hadoop_path(spark, posixpath.join(folder, "finished"))
    if not fs.exists(finished):
        return None
    names = (status.getPath().getName().rpartition(".") for status in fs.listStatus(finished))
    runs = [name for name, _, made_from in names if made_from == hashlib.sha1(signature.encode()).hexdigest()]
    return posixpath.join(folder, max(runs)) if runs else None


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This cuts the lineage the way a checkpoint does, but the plan runs once
    and later reads are columnar scans with pruning and pushdown. Each call
    writes a fresh folder, so concurrent jobs never share one. The folder goes
    when the session's file systems close, or earlier with :func:`drop_staged`.
    """
    spark = df.sparkSession
    path = posixpath.join(shared_dir(spark), "plateau-stages", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    hadoop_path, fs = _hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    staged = spark.read.schema(df.schema).parquet(path)
    _STAGED[id(staged)] = (weakref.ref(staged), path)
    return staged


def drop_staged(*tables: DataFrame) -> None:
    """Delete the files of tables made by :func:`stage_table` that no later step reads."""
    for table in tables:
        made, path = _STAGED.pop(id(table), (None, None))
        if made is not None and made() is table:
            hadoop_path, fs = _hadoop_path(table.sparkSession, path)
            fs.delete(hadoop_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark uses for it."""
    hadoop_path, fs = _hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def source_signature(spark: SparkSession, paths: list[str]) -> str:
    """A fingerprint of the files under ``paths`` (names, sizes, modification
    times), used to tell whether a job's stored output is still current."""
    parts = []
    for path in paths:
        hadoop_path, fs = _hadoop_path(spark, path)
        if not fs.exists(hadoop_path):
            parts.append(f"{path}:missing")
            continue
        files = fs.listFiles(hadoop_path, True)
        while files.hasNext():
            status = files.next()
            parts.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()
