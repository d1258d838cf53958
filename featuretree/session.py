"""Session helpers: building a session, and the shared folders jobs write to.

Jobs that cut lineage (iterative tree growth) or keep intermediate results
(staged extraction, streaming sinks, CSV exports) need a folder every executor
can reach.  That folder is the one the cluster names in ``spark.checkpoint.dir``.
A local session with no such setting gets a fresh temporary folder, which is
only acceptable because everything then runs on one machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "featuretree.work.dir"


def build_session(master: str = "local[*]", app_name: str = "featuretree",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="featuretree-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_table_path(spark: SparkSession, label: str) -> str:
    """A path under the checkpoint folder that nothing else uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tables/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Like an eager checkpoint this cuts the lineage and keeps the rows safe
    from lost executors.  Unlike a checkpoint, the table read back is sized by
    its files: a checkpoint keeps the size estimate of the plan it replaced,
    and in a loop that joins rows with a table derived from the same rows
    (tree growth) that estimate squares on every pass until planning alone
    exhausts the driver's memory.
    """
    spark = df.sparkSession
    path = new_table_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class ScratchTables:
    """Intermediate tables of one job, removed when the ``with`` block ends.

    Only the folders written through :meth:`store` are removed, so results
    that are read later must be stored elsewhere before the block ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: list[str] = []

    def __enter__(self) -> ScratchTables:
        return self

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` to a new folder and read it back, as :func:`materialize` does."""
        path = new_table_path(self._spark, label)
        self._paths.append(path)
        df.write.mode("errorifexists").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *failure) -> None:
        sc = self._spark.sparkContext
        for path in self._paths:
            folder = sc._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables, exports and stream state written by the jobs.

    ``featuretree.work.dir`` wins when set; otherwise a sub-folder of the
    checkpoint folder is used, so everything lands in shared storage.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    # The checkpoint folder carries an application-specific sub-folder; keep
    # work output beside it so that it outlives the application id.
    return os.path.join(os.path.dirname(base) if "/" in base else base, "featuretree-work")


def new_output_path(spark: SparkSession, label: str) -> str:
    """A path in the work folder that nothing else uses, so no run touches another's files."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"


def table_path(base_dir: str, name: str) -> str:
    """Path of the Parquet file or folder holding input table ``name``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"
