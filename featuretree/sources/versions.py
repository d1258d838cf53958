"""Outputs that readers always find complete: versions of a name, and folders replaced as a whole.

A run writes its output to a new folder.  Only when that is complete does the
name stand for it, by one step that replaces a small file or renames a folder,
so readers never meet half an output or rows of two runs.

Replaced folders are removed if this process wrote them; those that an earlier
process left are not touched.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from featuretree.session import new_output_path, work_dir

KEEP_VERSIONS = 3
_PUBLISHED = "_published"
_written: set[str] = set()   # folders that this process made and may remove


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and a function that makes its path objects."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    make = jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(conf), make


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace the file ``path`` in one step."""
    fs, make = _file_system(spark, path)
    new = f"{path}.{uuid.uuid4().hex}"
    out = fs.create(make(new))
    out.write(bytearray(text.encode()))
    out.close()
    sc = spark.sparkContext
    rename = getattr(sc._jvm.org.apache.hadoop.fs, "Options$Rename")
    options = sc._gateway.new_array(rename, 1)
    options[0] = rename.valueOf("OVERWRITE")
    context = sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(make(new)), fs.makeQualified(make(path)), options)


def _remove_own(spark: SparkSession, path: str) -> None:
    if path in _written:
        fs, make = _file_system(spark, path)
        fs.delete(make(path), True)
        _written.discard(path)


def manifest_path(spark: SparkSession, name: str) -> str:
    """The file that lists the versions of ``name``, newest first."""
    return f"{work_dir(spark)}/current/{name}.txt"


def versions(spark: SparkSession, name: str) -> list[str]:
    """Folders of the versions of ``name``, newest first; none if it was never written."""
    path = manifest_path(spark, name)
    fs, make = _file_system(spark, path)
    if not fs.exists(make(path)):
        return []
    return [r.value for r in spark.read.text(path).collect()]


def write_version(spark: SparkSession, name: str, write: Callable[[str], None],
                  keep: int = KEEP_VERSIONS) -> str:
    """Let ``write`` fill a new folder, make it the newest of the ``keep`` versions of ``name``, and return it."""
    path = new_output_path(spark, name)
    write(path)
    _written.add(path)
    found = [path, *versions(spark, name)]
    _write_text(spark, manifest_path(spark, name), "\n".join(found[:keep]))
    for old in found[keep:]:
        _remove_own(spark, old)
    return path


def publish(spark: SparkSession, folder: str, writers: Mapping[str, Callable[[str], None]]) -> dict[str, str]:
    """Write several outputs and put them all at once under ``folder/current``; return their paths by name.

    If any of them fails, what was there before stays.  A ``current`` that this
    function did not make is an error.
    """
    folder = folder.rstrip("/")
    run, current, old = f"{folder}/_run-{uuid.uuid4().hex}", f"{folder}/current", f"{folder}/_old-{uuid.uuid4().hex}"
    _written.add(run)
    try:
        for name, write in writers.items():
            write(f"{run}/{name}")
        _write_text(spark, f"{run}/{_PUBLISHED}", "\n".join(writers))
        fs, make = _file_system(spark, folder)
        replaces = fs.exists(make(current))
        if replaces and not fs.exists(make(f"{current}/{_PUBLISHED}")):
            raise FileExistsError(f"{current} holds something else")
    except BaseException:
        _remove_own(spark, run)
        raise
    if replaces:
        fs.rename(make(current), make(old))
    fs.rename(make(run), make(current))
    if current in _written:  # the replaced one was made here too
        _written.add(old)
        _remove_own(spark, old)
    _written.discard(run)
    _written.add(current)
    return {name: f"{current}/{name}" for name in writers}
