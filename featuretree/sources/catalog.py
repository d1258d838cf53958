"""Writing results as tables and reporting their schemas.

Tables are external Parquet tables in the shared work folder.  Every run writes
a folder of its own and then points the table's name at it, so a table never
mixes rows of two runs, keeps its old rows until the new ones are complete, and
its last versions (of another source folder, say) stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretree.sources.versions import write_version


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df``, let table ``name`` stand for it from now on, and return the stored rows."""
    spark = df.sparkSession
    path = write_version(spark, f"tables/{name}", lambda new: df.write.mode("errorifexists").parquet(new))
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.catalog.createTable(name, path, "parquet", schema=df.schema)
    return spark.read.schema(df.schema).parquet(path)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def append_by_position(df: DataFrame, name: str) -> None:
    """INSERT INTO ``name``: rows are matched to the table's columns by position."""
    df.write.insertInto(name)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """``(position, column_name, data_type)`` of a table, from DESCRIBE TABLE."""
    rows = spark.sql(f"DESCRIBE TABLE {_quote(name)}")
    # DESCRIBE lists the columns first; partition and detail sections follow
    # after an empty or '#'-prefixed line.  Our tables are unpartitioned.
    columns = [f.name for f in spark.table(name).schema.fields]
    described = rows.where(F.col("col_name").isin(columns))
    positions = spark.createDataFrame([(c, i + 1) for i, c in enumerate(columns)],
                                      "column_name string, position int")
    return (described.join(positions, described["col_name"] == positions["column_name"])
            .select("position", "column_name", F.col("data_type")))
