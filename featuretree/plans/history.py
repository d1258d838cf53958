"""What was known before each ballot, and how well it would have told the outcome.

A player's seasons and ballots are put on one line by year.  Sums that run along
it, up to the year before, give every ballot the career and the votes until
then.  No ballot is compared with seasons one by one, and later seasons never
change an earlier row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuretree.plans import career as C
from featuretree.plans.experiment import run_experiment
from featuretree.plans.prepare import LABEL, prepare_rows
from featuretree.sources import catalog

BALLOT_FEATURES = ("earlier_ballots", "best_earlier_share", "years_since_played")


def _player_years(spark: SparkSession, base_dir: str, ballots: DataFrame) -> DataFrame:
    """One row per nominated player and season: the sums of each family, and ``played``, the year."""
    nominees = ballots.select(C.KEY).distinct()
    families = []
    for spec in C.ROLLUPS:
        seasons = C.seasons_stacked(spark, base_dir, spec, None).join(nominees, C.KEY, "left_semi")
        families.append(seasons.groupBy(C.KEY, C.PERIOD).agg(
            F.lit(1).alias(spec.years), *(F.sum(m).alias(out) for m, out in spec.measures)))
    return (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), families)
            .withColumn("played", F.col(C.PERIOD)))


def ballot_history_df(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per player and ballot year: career and votes from before that ballot, and the outcome."""
    rows = C.player_ballots_df(spark, base_dir).where(F.col(C.KEY).isNotNull())
    share = F.when(F.col("ballots") != 0, F.col("votes") / F.col("ballots"))
    ballots = rows.groupBy(C.KEY, C.PERIOD).agg(
        F.lit(1).alias("ballot"), F.max(share).alias("share"),
        F.max(F.when(F.col("inducted") == C.POSITIVE, 1).otherwise(0)).alias("elected"))
    line = _player_years(spark, base_dir, rows).unionByName(ballots, allowMissingColumns=True)
    before = Window.partitionBy(C.KEY).orderBy(C.PERIOD).rangeBetween(Window.unboundedPreceding, -1)
    known = line.select(
        C.KEY, C.PERIOD, "ballot", *(F.sum(c).over(before).alias(c) for c in C.FEATURES),
        F.coalesce(F.sum("ballot").over(before), F.lit(0).cast("long")).alias("earlier_ballots"),
        F.max("share").over(before).alias("best_earlier_share"),
        (F.col(C.PERIOD) - F.max("played").over(before)).alias("years_since_played"), "elected")
    return (known.where("ballot = 1").join(C.people_debut(spark, base_dir), C.KEY, "left")
            .select(C.KEY, C.PERIOD, *C.FEATURES, "debut", *BALLOT_FEATURES, "elected"))


def ballot_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows without hindsight, written as the table ``ballot_history_features``."""
    return catalog.write_table(ballot_history_df(spark, base_dir), "ballot_history_features")


# ---------------------------------------------------------------- backtest

def _decades(rows: DataFrame) -> DataFrame:
    """Each ballot in the test of its own decade and in the training of all later ones.

    The decade is the iteration.  The first one has nothing to learn from and no test.
    """
    own = F.floor(F.col("rid")[C.PERIOD] / 10).cast("int") * 10
    decades = sorted(r[0] for r in rows.select(own).distinct().collect())   # as many as a century has, or two
    later = F.filter(F.array(*map(F.lit, decades[1:])).cast("array<int>"), lambda d: d >= own)
    return (rows.withColumn("iteration", F.explode(later))
            .withColumn("is_test", F.col("iteration") == own))


def ballot_backtest_by_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per decade, how a tree that knows only earlier ballots would have called its elections.

    Leaves every ballot's prediction in the table ``ballot_backtest_predictions``.
    """
    history = ballot_history_df(spark, base_dir)
    features = [*C.FEATURES, *BALLOT_FEATURES, "debut"]
    rows = prepare_rows(history.select(F.struct(C.KEY, C.PERIOD).alias("ballot"), *features, "elected"), positive="1")
    exp = run_experiment(rows, "ballot", features, criteria=("gini",), select_on="train", split=_decades)
    predictions = catalog.write_table(exp.predictions.select(
        F.col("rid")[C.KEY].alias(C.KEY), F.col("rid")[C.PERIOD].alias(C.PERIOD), F.col("iteration").alias("decade"),
        F.col("truth").alias(LABEL), "prediction"), "ballot_backtest_predictions")
    sizes = exp.splits.groupBy(F.col("iteration").alias("decade")).agg(F.count_if(~F.col("is_test")).alias("train_rows"))
    hit, truth = F.col("prediction") == 1, F.col(LABEL) == 1
    return sizes.join(predictions.groupBy("decade").agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(truth).alias("elected"), F.count_if(hit).alias("predicted"),
        F.count_if(hit & truth).alias("hits")), "decade").select(
        "decade", "train_rows", "test_rows", "elected", "predicted", "hits")
