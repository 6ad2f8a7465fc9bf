"""Where jobs keep what they write: the session's shared checkpoint folder.

Jobs that save stages, totals tables or reports write under the folder named by
``spark.checkpoint.dir``, which a cluster points at shared storage that survives
the loss of any executor. Each run takes a fresh sub-folder, so writers never
collide with an earlier run and never remove anything they did not make.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session (``spark.checkpoint.dir``).

    Falls back to the SparkContext checkpoint folder set with
    ``setCheckpointDir``. Raises when neither is set: a job must not invent a
    machine-local folder on a cluster.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a shared folder; jobs write their stages there")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unused folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into a fresh folder and read it back.

    This cuts the lineage, so a lost executor costs only its own tasks, and steps that
    share the table read it instead of computing it again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists).

    A folder without the marker is a partly written stage and must not be read.
    """
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def write_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Create the small file ``path`` holding ``text``; False if it exists already.

    The text is written under another name first and then renamed without
    overwriting, so a reader sees the whole file or none, and of two writers only
    one succeeds. The file system must rename atomically, as HDFS does.
    """
    jvm = spark.sparkContext._jvm
    fs, target = _hadoop_path(spark, path)
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    renames = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    renames[0] = jvm.org.apache.hadoop.fs.Options.Rename.NONE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(draft, target, renames)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
            raise
        fs.delete(draft, False)
        return False
    return True


def newest_commit(spark: SparkSession, folder: str, schema: str) -> Row | None:
    """The commit file with the highest ``version`` in ``folder``; None without any."""
    if not path_exists(spark, folder):
        return None
    commits = spark.read.schema(schema).json(folder)
    return commits.agg(F.max_by(F.struct("*"), "version").alias("newest")).first()["newest"]
