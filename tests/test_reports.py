"""Published files, versions of outputs, and experiments on other CSV files."""

from __future__ import annotations

import math
import os

import pytest

from featuretree.plans import prepare, reports
from featuretree.sources import versions
from featuretree.sources.tables import SCHEMAS, SchemaMismatch, check_schema

from .conftest import data_dir

SMALL = "sf0.001"


def text_writer(spark, text):
    return lambda path: spark.createDataFrame([(text,)], "v string").coalesce(1).write.text(path)


def test_versions_keep_the_last_ones_and_name_the_newest(spark):
    paths = [versions.write_version(spark, "exports/trial", text_writer(spark, str(i)), keep=2) for i in range(4)]
    assert versions.versions(spark, "exports/trial") == paths[:1:-1]
    assert [os.path.exists(p) for p in paths] == [False, False, True, True]
    with open(versions.manifest_path(spark, "exports/trial")) as manifest:
        assert spark.read.text(manifest.readline().strip()).first().value == "3"


def test_publishing_replaces_all_outputs_or_none(spark, tmp_path):
    folder = str(tmp_path)
    first = versions.publish(spark, folder, {"a": text_writer(spark, "1"), "b": text_writer(spark, "1")})

    def fails(path):
        raise RuntimeError("no")

    with pytest.raises(RuntimeError):
        versions.publish(spark, folder, {"a": text_writer(spark, "2"), "b": fails})
    assert [spark.read.text(p).first().value for p in first.values()] == ["1", "1"] and os.listdir(folder) == ["current"]
    again = versions.publish(spark, folder, {"a": text_writer(spark, "3"), "b": text_writer(spark, "3")})
    assert again == first and os.listdir(folder) == ["current"]
    assert [spark.read.text(p).first().value for p in again.values()] == ["3", "3"]
    os.makedirs(tmp_path / "other" / "current")
    with pytest.raises(FileExistsError):
        versions.publish(spark, str(tmp_path / "other"), {"a": text_writer(spark, "4")})
    assert os.listdir(tmp_path / "other") == ["current"]


def test_published_run_and_report(spark, tmp_path):
    rows = {r.name: r for r in reports.publish_run(spark, data_dir(SMALL), str(tmp_path)).collect()}
    n = rows["extracted_features.csv"].rows
    size = math.ceil(0.2 * n)
    assert len(rows) == 5 and rows["extracted_features.csv"].header.startswith("playerID,yearsActiveBatting,")
    for criterion in ("gini", "entropy"):
        accuracy, log = (rows[f"DT_{criterion}_{x}.csv"] for x in ("accuracy", "predictions"))
        assert (accuracy.header, accuracy.rows) == ("Dataset number, Accuracy", 5)
        assert (log.header, log.rows) == ("Iteration, Classification, Prediction", 5 * size)
    report = reports.original_experiment_report(spark, data_dir(SMALL)).collect()
    assert {r.criterion for r in report} == {"gini", "entropy"} and len({r.tp + r.fn for r in report}) == 1
    for r in report:
        assert (r.n, r.test_rows) == (n, size) and r.tp + r.fn + r.fp + r.tn == size
        assert len(r.selected) == 10 and list(r.scores) == sorted(r.scores, reverse=True)
        assert math.isclose(r.accuracy, (r.tp + r.tn) / size)


def test_experiment_on_a_file_with_names_of_its_own(spark, tmp_path):
    lines = ['"rid","label","it\'s","when","x"']   # made up for the test
    lines += [f'"p{i % 7}","{i % 10}",{chr(92)}N,"{1990 + i % 3}-05-01","{"Y" if i % 10 > 6 else "N"}"' for i in range(40)]
    path = tmp_path / "own.csv"
    path.write_text("\n".join(lines) + "\n")
    found = reports.csv_experiment(spark, str(path)).collect()
    assert len(found) == 10
    for r in found:
        assert r.selected == ["label", "it's", "when"] and r.test_rows == 8 == r.tp + r.tn and r.fp == r.fn == 0
    path.write_text("\n".join([*lines, '"q","1","2"']) + "\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        reports.csv_experiment(spark, str(path))


@pytest.mark.parametrize("value", ["12d", "1f", "NaN", "Infinity", "0x1", "1,5", "abc", "1e"])
def test_text_that_is_no_number_fails(spark, value):
    df = spark.createDataFrame([("a", value, "1990", "Y")], "id string, v string, day string, y string")
    with pytest.raises(Exception, match="malformed number"):
        prepare.prepare_rows(df).collect()


def test_numbers_in_all_forms_are_read(spark):
    values = ["1", "-2", "+3", " 4 ", "5.", ".5", "6.25", "1e3", "2.5E-1"]
    df = spark.createDataFrame([(v, v, "1990", "Y") for v in values], "id string, v string, day string, y string")
    assert {r.id: r.v for r in prepare.prepare_rows(df).collect()} == {v: float(v) for v in values}


def test_an_undeclared_column_is_a_mismatch(spark):
    changed = spark.createDataFrame([], SCHEMAS["nominations"]).selectExpr("*", "'x' AS extra")
    with pytest.raises(SchemaMismatch, match="undeclared column extra"):
        check_schema(changed, SCHEMAS["nominations"], "nominations")


def test_features_are_all_columns_between_id_and_label(spark):
    row = prepare.feature_label_split(spark, data_dir(SMALL)).first()
    assert row.feature_names == prepare.PREPARED_FEATURES and len(row.features) == len(row.feature_names)
    assert row.feature_names[:2] == ["yearsActiveBatting", "GBatting"] and row.feature_names[-2:] == ["BFP", "debut"]
