"""Where jobs write their outputs and checkpoints.

Jobs that write (new table locations, sorted copies, stream state) place their
files under the shared folder the cluster names in ``spark.checkpoint.dir``.
On a cluster that setting must point at storage every executor can reach.
Only a local-mode session without the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# Names a run, so that starting the same job again under this name resumes it.
RUN_KEY = "spark.keyshift.run"


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, as a URI or path.

    Reads ``spark.checkpoint.dir``, or else the folder set with
    ``setCheckpointDir``; when neither is there and the session runs in
    local mode, creates a new folder, registers it as the checkpoint
    directory and returns it.  A cluster session without the setting is an
    error, since a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    root = (spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
            or sc.getCheckpointDir())
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_KEY} to a shared folder before running jobs that write"
            )
        root = tempfile.mkdtemp(prefix="keyshift-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused location for one run of a job called ``name``."""
    return f"{scratch_root(spark)}/jobs/{name}-{uuid.uuid4().hex[:12]}"


def run_path(spark: SparkSession, name: str) -> str:
    """Where a job that can resume keeps its tables and markers.

    With the setting ``spark.keyshift.run``, each start of the job under the same run name
    gets the same folder and goes on where the last one stopped.  Without it, every start
    is a run of its own.
    """
    run = spark.conf.get(RUN_KEY, None)
    return f"{scratch_root(spark)}/jobs/{name}-run-{run}" if run else work_path(spark, name)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that holds it."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file rather than a folder."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under the folder ``path`` (none if it is missing)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small text file, used to record finished steps."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that readers see either whole or not at all."""
    write_marker(spark, f"{path}.unfinished", text)
    fs, source = _fs_path(spark, f"{path}.unfinished")
    if not fs.rename(source, _fs_path(spark, path)[1]):
        raise FileExistsError(f"{path} is there already")


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a marker written by :func:`write_marker`, or None."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        return bytes(data).decode("utf-8")
    finally:
        stream.close()
