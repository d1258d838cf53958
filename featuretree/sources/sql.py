"""Running SQL text over DataFrames.

Wide statements (dozens of feature columns) are cheapest to plan as one SQL
text: the whole statement crosses into the JVM in one call and is analysed
once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def sql_over(sql: str, **frames: DataFrame) -> DataFrame:
    """Run ``sql`` with ``{name}`` placeholders bound to the given DataFrames.

    Only the placeholders of the given names are replaced, so other braces
    (regular-expression quantifiers such as ``{4}``) stay as written.
    """
    spark = next(iter(frames.values())).sparkSession
    names = {}
    for key, df in frames.items():
        view = f"_ft_{key}_{uuid.uuid4().hex[:12]}"
        df.createOrReplaceTempView(view)
        names[key] = view
    text = sql
    for key, view in names.items():
        text = text.replace("{" + key + "}", view)
    try:
        return spark.sql(text)
    finally:
        for view in names.values():
            spark.catalog.dropTempView(view)
