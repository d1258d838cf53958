"""The corrected extraction as restartable stages.

Every stage (three rollups, labels, debut dates, the final table) is written
to its own folder with Spark's commit protocol: a folder counts as finished
only once the job committed it and left its ``_SUCCESS`` marker, so a stage
that stopped half way is simply written again (``overwrite``), and a rerun
skips every finished stage.  The final table is always rebuilt from the
finished stages and replaced, never appended to.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from featuretree.plans import career as C
from featuretree.session import table_path, work_dir
from featuretree.sources import catalog
from featuretree.sources.tables import RAW_TABLES


class StageStopped(RuntimeError):
    """Raised when a run is told to stop after a number of stages."""


def _finished(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def stage_root(spark: SparkSession, base_dir: str) -> str:
    """A folder for each state of the sources: new or changed files start new stages."""
    files = []
    for name in RAW_TABLES:
        listed = spark.read.format("binaryFile").load(table_path(base_dir, name))
        files += sorted(map(str, listed.select("path", "length", "modificationTime").collect()))
    tag = hashlib.md5("\n".join(files).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/staged_extract-{tag}"


def run_staged_extract(spark: SparkSession, base_dir: str, stop_after: int | None = None,
                       root: str | None = None) -> DataFrame:
    """Run (or resume) the staged extraction; ``stop_after`` simulates a stop.

    ``root`` overrides the stage folder (by default one per state of the sources).
    """
    root = root or stage_root(spark, base_dir)
    builders = {
        "batting_rollup": lambda: C.career_rollup(spark, base_dir, C.BATTING),
        "fielding_rollup": lambda: C.career_rollup(spark, base_dir, C.FIELDING),
        "pitching_rollup": lambda: C.career_rollup(spark, base_dir, C.PITCHING),
        "labels": lambda: C.election_labels_df(spark, base_dir),
        "debut": lambda: C.people_debut(spark, base_dir),
    }
    written = 0
    for name, build in builders.items():
        path = f"{root}/{name}"
        if _finished(spark, path):
            continue
        if stop_after is not None and written >= stop_after:
            raise StageStopped(f"stopped before stage {name}")
        build().write.mode("overwrite").parquet(path)
        written += 1
    stage = {name: spark.read.parquet(f"{root}/{name}") for name in builders}
    table = C.assemble_corrected(stage["labels"], stage["batting_rollup"], stage["fielding_rollup"],
                                 stage["pitching_rollup"], stage["debut"])
    return catalog.write_table(table, "career_feature_table_staged")


def staged_extract_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_staged_extract(spark, base_dir)
