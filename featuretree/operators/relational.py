"""Relational building blocks: stacking sources, equality filters, NOT IN, joins.

Everything here is a thin composition of DataFrame operators so that Catalyst
keeps full control of pruning, pushdown and join strategy.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featuretree.functions.columns import q

ROWS_PER_TASK = 500_000   # different rows that one task counts


def stack_sources(sources: Mapping[str, DataFrame], columns: Sequence[str],
                  source_col: str | None = None) -> DataFrame:
    """Stack several tables on shared columns, keeping every row (UNION ALL).

    Columns are taken by name from each source; a column a source lacks is
    NULL in that source's rows.  With ``source_col`` each row is tagged with
    the name of the table it came from.
    """
    types = {}
    for df in sources.values():
        for field in df.schema.fields:
            types.setdefault(field.name.lower(), field.dataType)
    parts = []
    for name, df in sources.items():
        present = {c.lower() for c in df.columns}
        cols = [df[c].alias(c) if c.lower() in present
                else F.lit(None).cast(types.get(c.lower(), "string")).alias(c) for c in columns]
        if source_col:
            cols = [F.lit(name).alias(source_col)] + cols
        parts.append(df.select(cols))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def not_in(df: DataFrame, column: str, excluded: DataFrame, excluded_column: str) -> DataFrame:
    """Rows where ``column NOT IN (SELECT excluded_column FROM excluded)``.

    SQL three-valued logic: against an empty list every row qualifies;
    otherwise a NULL on the left never qualifies, and a NULL in the list makes
    the predicate unknown for every row, so nothing qualifies.

    The list is not broadcast: it grows with the data.  Instead the non-NULL
    keys go through an ordinary (shuffled, adaptive) anti join and the two
    facts about the list that decide the NULL cases are evaluated as scalar
    subqueries, each a single global aggregate.
    """
    keys = excluded.select(F.col(excluded_column).alias("_k"))
    list_rows = keys.select(F.count(F.lit(1))).scalar()
    list_nulls = keys.select(F.count_if(F.col("_k").isNull())).scalar()
    present = keys.where(F.col("_k").isNotNull())
    kept = df.join(present, df[column] == present["_k"], "left_anti")
    qualifies = (list_rows == 0) | (F.col(column).isNotNull() & (list_nulls == 0))
    return kept.where(qualifies)


def not_in_null_safe(df: DataFrame, column: str, excluded: DataFrame,
                     excluded_column: str) -> DataFrame:
    """Rows with a non-NULL key absent from the non-NULL keys of ``excluded``."""
    present = excluded.select(F.col(excluded_column).alias("_k")).where(F.col("_k").isNotNull())
    return df.where(F.col(column).isNotNull()).join(present, F.col(column) == present["_k"],
                                                    "left_anti")


def copies_counted(dealt: DataFrame, name: str) -> DataFrame:
    """The different rows of ``dealt``, where equal rows are in one partition already, and as ``name`` how often each occurs.

    Each task sorts its rows, which takes less memory than tables of whole rows as keys.
    """
    columns = [F.col(q(c)) for c in dealt.columns]
    same = Window.partitionBy(*columns).orderBy(columns[0])
    everything = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (dealt.withColumns({name: F.count(F.lit(1)).over(everything), "_copy": F.row_number().over(same)})
            .where(F.col("_copy") == 1).drop("_copy"))


def counted_rows(df: DataFrame, name: str, rows_per_task: int = ROWS_PER_TASK, by: Sequence[str] | None = None) -> DataFrame:
    """The different rows of ``df``, NULL equal to NULL, and as ``name`` how often each occurs.

    Whole rows are long keys, so they are dealt to tasks by their content before
    they are counted, few enough for the memory of one.  Floating-point columns
    come back as text, which Spark can group by as they are dealt.  Rows dealt
    ``by`` some of their columns need not move again to be grouped by them.
    """
    columns = [(F.col(q(c)) + F.lit(0.0)).cast("string").alias(c) if kind in ("double", "float") else F.col(q(c)) for c, kind in df.dtypes]
    tasks = max(1, math.ceil(df.count() / rows_per_task))
    if by is not None:
        return copies_counted(df.select(*columns).repartition(tasks, *(F.col(q(c)) for c in by)), name)
    return (df.select(*columns).repartition(tasks, *(F.col(q(c)) for c in df.columns))
            .groupBy(*(F.col(q(c)) for c in df.columns)).agg(F.count(F.lit(1)).alias(name)))
