"""Standing within the league: how often a player was among its ten best of a season."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuretree.operators.relational import counted_rows
from featuretree.plans import career as C
from featuretree.session import materialize
from featuretree.sources.tables import scan_table

TOP = 10
ROWS_PER_TASK = 200_000   # whole rows that one task sorts, about half a kilobyte each
# The measures of each source with their names in the result.
MEASURES = {"batting": {m: m for m in ("R", "H", "X2B", "X3B", "HR", "RBI")},
            "pitching": {"W": "W", "SHO": "SHO", "SV": "SV", "SO": "SOF"}}


def season_values(rows: DataFrame, measures: dict[str, str]) -> DataFrame:
    """``(playerID, yearID, lgID)`` and the sums of each measure over a player's season in a league; repeated rows count once."""
    return (counted_rows(rows, "copies", ROWS_PER_TASK, [C.KEY, C.PERIOD]).groupBy(C.KEY, C.PERIOD, "lgID")
            .agg(*(F.sum(m).alias(name) for m, name in measures.items())))


def top_seasons(values: DataFrame, top: int = TOP) -> DataFrame:
    """The seasons with fewer than ``top`` higher values in the same year, league and measure.

    Players are counted by value first, which is enough to find the lowest value
    that counts in each league.  So no task sorts the seasons of all players.
    """
    league = [C.PERIOD, "lgID", "measure"]
    scored = values.where(F.col("lgID").isNotNull() & (F.col("value") > 0))
    down = Window.partitionBy(*league).orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    limits = (scored.groupBy(*league, "value").agg(F.count(F.lit(1)).alias("players"))
              .withColumn("higher", F.coalesce(F.sum("players").over(down), F.lit(0))).where(F.col("higher") < top)
              .groupBy(*(F.col(c).alias(f"_{c}") for c in league)).agg(F.min("value").alias("_least")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in league]
    return (scored.join(materialize(limits, "league-limits"), [*same, F.col("value") >= F.col("_least")])
            .select(*values.columns))


def league_top_ten_seasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-ten seasons of every batter and pitcher by measure, with the election label if nominated."""
    seasons = {name: materialize(season_values(scan_table(spark, base_dir, name), measures), f"league-{name}")
               for name, measures in MEASURES.items()}
    values = reduce(DataFrame.unionByName, [seasons[name].unpivot([C.KEY, C.PERIOD, "lgID"], list(measures.values()), "measure", "value")
                                            for name, measures in MEASURES.items()])
    everyone = (reduce(DataFrame.unionByName, [rows.select(C.KEY) for rows in seasons.values()]).distinct()
                .withColumn("measure", F.lit(None).cast("string")))
    names = [name for measures in MEASURES.values() for name in measures.values()]
    counts = (top_seasons(values).select(C.KEY, "measure").unionByName(everyone).groupBy(C.KEY)
              .agg(*(F.count_if(F.col("measure").eqNullSafe(name)).alias(f"top_{name}") for name in names)))
    return counts.join(C.election_labels_df(spark, base_dir), C.KEY, "left")
