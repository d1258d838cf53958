"""Merges in any order, restarts after the sources changed, and the clean side of the quarantine."""

from __future__ import annotations

from pyspark.sql import functions as F

from featuretree.plans import career as C
from featuretree.plans import extraction, quality, staged
from featuretree.sources.tables import RAW_TABLES, scan_table
from featuretree.streaming.incremental import CareerTable, LabelTable, batch_of

from .conftest import data_dir

BALLOT = "playerID string, yearID int, category string, inducted string"


def test_labels_do_not_depend_on_the_order_of_batches(spark, tmp_path):
    batches = {0: [("a", 1990, "Player", "Y")], 1: [("a", 1980, "Player", "N"), ("b", 1985, "Player", "N")],
               2: [("b", 1986, "Player", "N")]}
    for name, order in {"up": (0, 1, 2), "down": (2, 1, 0), "replayed": (1, 0, 2, 1, 0)}.items():
        table = LabelTable(spark, str(tmp_path / name))
        for batch in order:
            table.merge(spark.createDataFrame(batches[batch], BALLOT), batch)
        rows = {r.playerID: (r.inducted, r.first_year, r.ballots) for r in table.current().collect()}
        assert rows == {"a": ("Y", 1980, 2), "b": ("N", 1985, 2)}


def test_career_table_merged_backwards_equals_a_rebuild(spark, tmp_path):
    base, table = data_dir("sf0.001"), CareerTable(spark, str(tmp_path))
    tables = {name: scan_table(spark, base, name) for name in RAW_TABLES}
    for batch in (1, 0, 1):
        table.merge({n: t.where(batch_of(t, 2) == batch) for n, t in tables.items()}, batch)
    merged, rebuilt = table.current(), C.career_feature_table_df(spark, base)
    assert merged.count() == rebuilt.count()
    assert merged.exceptAll(rebuilt).count() == 0


def test_partial_careers_are_written_without_reading_earlier_batches(spark, tmp_path, monkeypatch):
    store = CareerTable(spark, str(tmp_path)).rollups["batting"]
    rows = spark.createDataFrame([("a", 1990, *[1] * 9), (None, None, *[None] * 9)], store.schema)

    def read():
        raise AssertionError("the earlier batches were read")

    with monkeypatch.context() as patched:
        patched.setattr(store, "read", read)
        for batch in (0, 1, 0):
            store.write(rows, batch)
    assert sorted((r.batch_id, r.playerID or "") for r in store.read().collect()) == [(0, ""), (0, "a"), (1, ""), (1, "a")]


def test_stages_start_anew_when_sources_change(spark, tmp_path):
    for name in RAW_TABLES:
        scan_table(spark, data_dir("sf0.001"), name).write.parquet(str(tmp_path / f"{name}.parquet"))
    before = staged.staged_extract_resume(spark, str(tmp_path)).count()
    new = scan_table(spark, str(tmp_path), "nominations").limit(1).withColumn("playerID", F.lit("new player"))
    new = new.withColumn("category", F.lit("Player"))
    new.write.mode("append").parquet(str(tmp_path / "nominations.parquet"))
    assert staged.staged_extract_resume(spark, str(tmp_path)).count() == before + 1


def test_quarantine_passes_clean_rows_on(spark):
    base = data_dir("sf0.001")
    rejected = {r.source: r.n for r in quality.source_quarantine(spark, base).groupBy("source").agg(
        F.sum("rows").alias("n")).collect()}
    for name in ("fielding", "pitching_post"):
        assert spark.table(f"clean_{name}").count() + rejected.get(name, 0) == scan_table(spark, base, name).count()


def test_extraction_stores_the_schemas_of_its_stages(spark):
    extraction.career_feature_extract(spark, data_dir("sf0.001"))
    stages = {r.stage for r in spark.table("extract_stage_schemas").select("stage").distinct().collect()}
    assert stages == set(extraction.STAGES)
