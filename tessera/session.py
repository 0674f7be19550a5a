"""Session construction and the shared work folder.

Jobs that materialise intermediate results (checkpoints, stored tables,
streaming state) write below the folder the cluster names in
``spark.checkpoint.dir``. The folder is read from the session; only a local
session without one gets a private temporary folder, which is what tests and
single-machine runs need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


ROWS_PER_TASK = 500_000


def build_session(master: str | None = None, app: str = "tessera",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Without ``master`` the session takes the one ``spark-submit`` was given
    (``local[*]`` when run as a plain script).
    """
    builder = SparkSession.builder.appName(app)
    if master is not None:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a fresh temporary folder; a cluster
    session without one is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and stored tables")
    root = tempfile.mkdtemp(prefix="tessera-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, for plans that read it several times.

    Unlike a cached table it is tied to this one result: a later run of the
    same job reads its input tables afresh. The files go with the result where
    the cluster sets ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks ``rows`` rows should be dealt to, for steps that sort or group them in memory.

    Left to itself, Spark may merge partitions that are small only because
    they compress well, so that a task's rows grow with the table.
    """
    return max(spark.sparkContext.defaultParallelism, 1 + rows // ROWS_PER_TASK)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder name for one run of one job, below the shared root.

    The folder is not created; the first write into it does that.
    """
    return f"{checkpoint_root(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Operators that run Python on executors (Pandas functions, grouped state)
    call this; it zips the package on the driver and hands it to
    ``SparkContext.addPyFile``, which distributes it with the job.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tessera-pkg-"), "tessera.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
