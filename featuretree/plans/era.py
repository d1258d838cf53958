"""Careers relative to their time: what a player did against what the average player would have done.

Rates differ by season, so a career is compared with the sum of what its seasons
led to expect.  The season rows are reduced to sums by player and year first;
both the rates and the careers come from those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretree.operators.relational import stack_sources
from featuretree.plans import career as C
from featuretree.session import materialize
from featuretree.sources.tables import scan_table

# Sources, the base that rates refer to, and the measures with the names of their indexes.
BATTING = (("batting", "batting_post"), "AB",
           {m: m for m in ("R", "H", "X2B", "X3B", "HR", "RBI", "SO")})
PITCHING = (("pitching", "pitching_post"), "IPOuts",
            {"ER": "ER", "H": "HA", "HR": "HRA", "BB": "BB", "SO": "SOF"})


def relative_careers(spark: SparkSession, base_dir: str, sources: tuple[str, ...], base: str,
                     measures: dict[str, str]) -> DataFrame:
    """``playerID`` and, for each measure, its sum over the sum expected from each season's rate.

    Rows without the measure or its base don't count for it.  An index is NULL
    where nothing is expected.
    """
    rows = stack_sources({name: scan_table(spark, base_dir, name) for name in sources},
                         [C.KEY, C.PERIOD, base, *measures], None)
    both = {m: F.col(m).isNotNull() & F.col(base).isNotNull() for m in measures}
    seasons = materialize(rows.groupBy(C.KEY, C.PERIOD).agg(
        *(F.sum(F.when(both[m], F.col(m))).alias(f"{m}_sum") for m in measures),
        *(F.sum(F.when(both[m], F.col(base))).alias(f"{m}_base") for m in measures)), "player-seasons")
    # One row for each year.
    rates = F.broadcast(seasons.groupBy(C.PERIOD).agg(*(
        F.try_divide(F.sum(f"{m}_sum").cast("double"), F.sum(f"{m}_base")).alias(f"{m}_rate") for m in measures)))
    return seasons.join(rates, C.PERIOD).groupBy(C.KEY).agg(*(
        F.try_divide(F.sum(F.when(F.col(f"{m}_rate").isNotNull(), F.col(f"{m}_sum"))).cast("double"),
                     F.sum(F.col(f"{m}_base") * F.col(f"{m}_rate"))).alias(f"{name}_index")
        for m, name in measures.items()))


def era_adjusted_careers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batting and pitching indexes of every player in the season tables, with the election label if nominated."""
    batting, pitching = (relative_careers(spark, base_dir, *family) for family in (BATTING, PITCHING))
    return (batting.join(pitching, C.KEY, "full").where(F.col(C.KEY).isNotNull())
            .join(C.election_labels_df(spark, base_dir), C.KEY, "left"))
