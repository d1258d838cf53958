"""Turning the labelled career table into numeric training rows.

Column roles: the first column is the id, the last the label, and every column
between is a feature; the last feature is a date of which only the year (its
first four characters) is used.  Missing features become zero, the label
becomes 1.0 for exactly ``Y`` and 0.0 otherwise, and text that is not a number
fails the job instead of turning into NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from featuretree.functions.columns import (encode_label_sql, impute_zero_sql,
                                           impute_zero_text_sql, q, strict_double_sql,
                                           year_prefix_sql)
from featuretree.plans import career as C
from featuretree.plans.extraction import export_features
from featuretree.sources.feature_csv import read_feature_csv
from featuretree.sources.tables import scan_table

LABEL = "label"


def column_roles(columns: Sequence[str]) -> tuple[str, list[str], str]:
    """(id, features, label) by position: first, middle, last."""
    if len(columns) < 3:
        raise ValueError("need an id, at least one feature and a label")
    return columns[0], list(columns[1:-1]), columns[-1]


def split_features_label(df: DataFrame) -> DataFrame:
    """Keep the id out of the features: id, features array (text), names, label."""
    key, features, label = column_roles(df.columns)
    values = ", ".join(f"CAST({q(c)} AS STRING)" for c in features)
    names = ", ".join(f"'{c}'" for c in features)
    return df.selectExpr(q(key), f"ARRAY({values}) AS features",
                         f"ARRAY({names}) AS feature_names", f"{q(label)} AS label")


def prepare_rows(df: DataFrame, keep_id: bool = True, positive: str = "Y") -> DataFrame:
    """Numeric rows: imputed features as doubles, date year, 0/1 label.

    Works on text (a CSV read) and on typed columns alike.
    """
    key, features, label = column_roles(df.columns)
    *numeric, date = features
    exprs = [q(key)] if keep_id else []
    exprs += [f"{strict_double_sql(impute_zero_text_sql(q(c)), c)} AS {q(c)}" for c in numeric]
    exprs.append(f"{strict_double_sql(year_prefix_sql(q(date)), date)} AS {q(date)}")
    exprs.append(f"{encode_label_sql(q(label), positive)} AS {LABEL}")
    return df.selectExpr(*exprs)


# ---------------------------------------------------------------- jobs

def feature_label_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_features_label(C.career_feature_table_df(spark, base_dir))


def impute_zero_features(spark: SparkSession, base_dir: str) -> DataFrame:
    table = C.career_feature_table_df(spark, base_dir)
    return table.selectExpr(q(C.KEY), *[f"{impute_zero_sql(q(c))} AS {q(c)}" for c in C.FEATURES])


def debut_year_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    people = C.people_debut(spark, base_dir)
    return people.selectExpr(q(C.KEY), "debut",
                             f"{strict_double_sql(year_prefix_sql('debut'), 'debut')} AS debut_year")


def encode_inducted_label(spark: SparkSession, base_dir: str) -> DataFrame:
    ballots = scan_table(spark, base_dir, "nominations")
    return ballots.selectExpr(q(C.KEY), "inducted", f"{encode_label_sql('inducted')} AS {LABEL}")


def cast_features_double(spark: SparkSession, base_dir: str) -> DataFrame:
    """Imputed feature text of the corrected table parsed into doubles (strictly)."""
    table = C.career_feature_table_df(spark, base_dir)
    text = table.selectExpr(q(C.KEY), *[f"{impute_zero_text_sql(q(c))} AS {q(c)}"
                                        for c in C.FEATURES])
    return text.selectExpr(q(C.KEY), *[f"{strict_double_sql(q(c), c)} AS {q(c)}"
                                       for c in C.FEATURES])


def prepared_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """One numeric row per labelled player from the corrected career table."""
    return prepare_rows(C.career_feature_table_df(spark, base_dir))


def prepared_corrected_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepared_corrected(spark, base_dir)


def feature_csv_prepare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the original extraction, read its CSV export and prepare the rows.

    The id column is dropped, as the original training script does.
    """
    _, path = export_features(spark, base_dir)
    return prepare_rows(read_feature_csv(spark, path), keep_id=False)


PREPARED_FEATURES = C.FEATURES + ["debut"]
