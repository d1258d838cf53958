"""Job-level tests: laws of the experiment, restartable stages and streams, estimates."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from featuretree.plans import career as C
from featuretree.plans import experiment, extraction, forecast, prepare, quality, staged
from featuretree.streaming import streams

from .conftest import data_dir, duck

SMALL = "sf0.001"


def test_experiment_laws(spark):
    base = data_dir(SMALL)
    exp = experiment.corrected_experiment(spark, base, "train")
    n = prepare.prepared_corrected(spark, base).count()
    acc = exp.accuracy.collect()
    assert len(acc) == 10
    assert all(r.test_rows == math.ceil(0.2 * n) and 0 <= r.correct <= r.test_rows for r in acc)
    nodes = exp.node_rows().collect()
    for crit in experiment.CRITERIA:
        for it in range(1, 6):
            tree = [r for r in nodes if r.criterion == crit and r.iteration == it]
            root = next(r for r in tree if r.node_id == 0)
            assert root.count_0 + root.count_1 == n - math.ceil(0.2 * n)
            by_parent = {}
            for r in tree:
                if r.parent_id is not None:
                    by_parent.setdefault(r.parent_id, []).append(r)
            for r in tree:
                if r.feature is not None:
                    kids = by_parent[r.node_id]
                    assert sum(k.count_0 + k.count_1 for k in kids) == r.count_0 + r.count_1
    report = experiment.best_tree_report_df(exp).collect()
    assert {r.criterion for r in report} == set(experiment.CRITERIA)
    for r in report:
        assert r.n == math.ceil(0.2 * n)
        assert all(0.0 <= v <= 1.0 for v in (r.accuracy, r.precision, r.recall, r.f1))
    metrics = {r.criterion: r for r in report}
    matrix = {(r.criterion, r.actual): r for r in experiment.best_tree_confusion_df(exp).collect()}
    for crit in experiment.CRITERIA:
        yes, no, total = (matrix[crit, a] for a in ("1", "0", "total"))
        assert total.total == metrics[crit].n == yes.total + no.total
        assert math.isclose((yes.pred_1 + no.pred_0) / total.total, metrics[crit].accuracy)
    trees = {}
    for r in experiment.tree_depth_profile_df(exp).collect():
        trees.setdefault((r.criterion, r.iteration), []).append(r)
    assert len(trees) == 10
    for leaves in trees.values():
        assert {r.leaves for r in leaves} == {len(leaves)}
        assert {r.tree_depth for r in leaves} == {max(r.leaf_depth for r in leaves)}
        assert math.isclose(sum(2.0 ** -r.leaf_depth for r in leaves), 1.0)
        assert sum(r.test_rows for r in leaves) == math.ceil(0.2 * n)
        assert sum(r.train_rows for r in leaves) == n - math.ceil(0.2 * n)
        assert math.isclose(sum(r.test_share for r in leaves), 1.0)
    selected = exp.selected.collect()
    assert all(len(r.feature_names) == 10 for r in selected)


def test_original_experiment_writes_reports(spark):
    base = data_dir(SMALL)
    out = experiment.election_tree_experiment(spark, base).collect()
    assert len(out) == 10 and all(0 <= r.accuracy_pct <= 100 for r in out)
    nodes = spark.table("experiment_best_tree_nodes").collect()
    assert {r.criterion for r in nodes} == set(experiment.CRITERIA)
    assert spark.table("experiment_best_class_report").count() == 8


def test_forecast_covers_players_without_ballots_and_follows_the_saved_tree(spark):
    base = data_dir(SMALL)
    got = {r.playerID: r for r in forecast.unnominated_player_forecast(spark, base).collect()}
    want = duck(base).sql("SELECT playerID FROM people WHERE playerID NOT IN (SELECT playerID FROM "
                          "nominations WHERE category = 'Player' AND playerID IS NOT NULL)").fetchall()
    assert set(got) == {p for p, in want}
    nodes = {n.node_id: n for n in spark.table(forecast.TREE_TABLE).collect()}
    child = {(n.parent_id, n.is_left): n.node_id for n in nodes.values()}
    for player in forecast.unnominated_players(spark, base).collect():
        at = nodes[0]
        while at.feature is not None:
            at = nodes[child[at.node_id, player[at.feature] <= at.threshold]]
        assert (got[player.playerID].node_id, got[player.playerID].prediction) == (at.node_id, at.prediction)


def test_results_of_two_source_folders_stay_readable(spark):
    first = extraction.career_feature_table(spark, data_dir(SMALL))
    rows = first.count()
    other = extraction.career_feature_table(spark, data_dir("odd"))
    assert first.count() == rows and other.count() == spark.table("career_feature_table").count()


def test_staged_extract_resumes_after_a_stop(spark):
    base = data_dir(SMALL)
    root = tempfile.mkdtemp(prefix="run-stages-") + "/stages"
    with pytest.raises(staged.StageStopped):
        staged.run_staged_extract(spark, base, stop_after=2, root=root)
    assert staged._finished(spark, f"{root}/fielding_rollup")
    assert not staged._finished(spark, f"{root}/pitching_rollup")
    with pytest.raises(staged.StageStopped):
        staged.run_staged_extract(spark, base, stop_after=1, root=root)
    done = sorted(map(tuple, staged.run_staged_extract(spark, base, root=root).collect()), key=str)
    again = sorted(map(tuple, staged.run_staged_extract(spark, base, root=root).collect()), key=str)
    want = sorted(map(tuple, C.career_feature_table_df(spark, base).collect()), key=str)
    assert done == want and again == want


def test_streaming_rollup_survives_restarts_and_late_files(spark):
    base = data_dir(SMALL)
    landing = tempfile.mkdtemp(prefix="run-landing-")
    batting = spark.read.parquet(f"{base}/batting.parquet")
    post = spark.read.parquet(f"{base}/batting_post.parquet")
    half = F.pmod(F.xxhash64(*[F.col(c) for c in batting.columns]), F.lit(2))
    batting.where(half == 0).write.parquet(f"{landing}/batting.parquet")
    post.write.parquet(f"{landing}/batting_post.parquet")
    first = streams.career_rollups_stream(spark, landing).count()
    assert first > 0
    batting.where(half == 1).write.mode("append").parquet(f"{landing}/batting.parquet")
    streams.career_rollups_stream(spark, landing)
    final = streams.career_rollups_stream(spark, landing)
    batch = extraction.batting_rollup(spark, landing)
    assert sorted(map(tuple, final.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_ingest_replay_adds_nothing(spark):
    base = data_dir(SMALL)
    landing = tempfile.mkdtemp(prefix="run-landing-")
    ballots = spark.read.parquet(f"{base}/nominations.parquet")
    ballots.write.parquet(f"{landing}/nominations.parquet")
    ballots.write.mode("append").parquet(f"{landing}/nominations.parquet")
    table = streams.nominations_stream_ingest(spark, landing)
    assert table.count() == ballots.distinct().count()


def test_roster_sizes_within_five_percent(spark):
    base = data_dir("sf0.01")
    got = {r.yearID: (r.players, r.rows) for r in
           quality.season_roster_sizes_approx(spark, base).collect()}
    sql = " UNION ALL ".join(f"SELECT playerID, yearID FROM {t}" for t in
                             ("batting", "batting_post", "fielding", "fielding_of_split",
                              "fielding_post", "pitching", "pitching_post"))
    exact = duck(base).sql(f"SELECT yearID, count(DISTINCT playerID), count(*) FROM ({sql}) "
                           "GROUP BY yearID").fetchall()
    for year, players, rows in exact:
        est, got_rows = got[year]
        assert got_rows == rows and abs(est - players) <= 0.05 * players


def test_heavy_players_report_the_hot_player(spark):
    base = data_dir("sf0.01")
    got = {r.playerID: r.share_est for r in quality.heavy_players_approx(spark, base).collect()}
    top = quality.fielding_heavy_players_top10(spark, base).orderBy("rank").first()
    assert top.playerID in got and got[top.playerID] >= 0.01


def test_stage_schemas(spark):
    rows = extraction.describe_feature_stages(spark, data_dir(SMALL)).collect()
    sizes = {}
    for r in rows:
        sizes[r.stage] = sizes.get(r.stage, 0) + 1
        assert r.data_type == ("string" if r.column_name in ("playerID", "inducted", "debut")
                               else "bigint")
    assert sizes == {"batting_rollup": 11, "fielding_rollup": 10, "pitching_rollup": 14,
                     "labels": 2, "feature_table": 35}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
