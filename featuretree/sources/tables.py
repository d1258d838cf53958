"""Declared schemas of the career tables and a strict reader for them.

Sources are read with the schema their producer declares.  A file whose column
names or types differ is rejected instead of coerced, so that a changed export
upstream stops the job before it silently changes the features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from featuretree.session import table_path


_TYPES = {"STRING": T.StringType(), "INT": T.IntegerType(), "DOUBLE": T.DoubleType(),
          "BIGINT": T.LongType()}


def _schema(spec: str) -> T.StructType:
    """Schema from ``"name TYPE, name TYPE, ..."`` with the flat types used here."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name.upper()], True))
    return T.StructType(fields)


_BATTING_MEASURES = ("G INT, AB INT, R INT, H INT, X2B INT, X3B INT, HR INT, RBI INT, SB INT, "
                     "CS INT, BB INT, SO INT, IBB INT, HBP INT, SH INT, SF INT, GIDP INT")
_PITCHING_MEASURES = ("W INT, L INT, G INT, GS INT, CG INT, SHO INT, SV INT, IPOuts INT, H INT, "
                      "ER INT, HR INT, BB INT, SO INT, BAOpp DOUBLE, ERA DOUBLE, IBB INT, WP INT, "
                      "HBP INT, BK INT, BFP INT, GF INT, R INT, SH INT, SF INT, GIDP INT")
_FIELDING_MEASURES = ("G INT, GS INT, InnOuts INT, PO INT, A INT, E INT, DP INT, PB INT, WP INT, "
                      "SB INT, CS INT, ZR DOUBLE")

# Declared layout of every raw table, in stored column order.
SCHEMAS: dict[str, T.StructType] = {
    "people": _schema(
        "playerID STRING, birthYear INT, birthMonth INT, birthDay INT, birthCountry STRING, "
        "birthState STRING, birthCity STRING, deathYear INT, deathMonth INT, deathDay INT, "
        "nameFirst STRING, nameLast STRING, nameGiven STRING, weight INT, height INT, "
        "bats STRING, throws STRING, debut STRING, finalGame STRING, retroID STRING, "
        "bbrefID STRING"),
    "batting": _schema(
        "playerID STRING, yearID INT, stint INT, teamID STRING, lgID STRING, " + _BATTING_MEASURES),
    "batting_post": _schema(
        "yearID INT, round STRING, playerID STRING, teamID STRING, lgID STRING, "
        + _BATTING_MEASURES),
    "pitching": _schema(
        "playerID STRING, yearID INT, stint INT, teamID STRING, lgID STRING, "
        + _PITCHING_MEASURES),
    "pitching_post": _schema(
        "playerID STRING, yearID INT, round STRING, teamID STRING, lgID STRING, "
        + _PITCHING_MEASURES),
    "fielding": _schema(
        "playerID STRING, yearID INT, stint INT, teamID STRING, lgID STRING, Pos STRING, "
        + _FIELDING_MEASURES),
    "fielding_of_split": _schema(
        "playerID STRING, yearID INT, stint INT, teamID STRING, lgID STRING, Pos STRING, "
        + _FIELDING_MEASURES),
    "fielding_post": _schema(
        "playerID STRING, yearID INT, teamID STRING, lgID STRING, round STRING, Pos STRING, "
        "G INT, GS INT, InnOuts INT, PO INT, A INT, E INT, DP INT, TP INT, PB INT, SB INT, "
        "CS INT"),
    "nominations": _schema(
        "playerID STRING, yearID INT, votedBy STRING, ballots INT, needed INT, votes INT, "
        "inducted STRING, category STRING, needed_note STRING"),
}

FACT_TABLES = ("batting", "batting_post", "fielding", "fielding_of_split", "fielding_post",
               "pitching", "pitching_post")
RAW_TABLES = ("people", "batting", "batting_post", "pitching", "pitching_post", "fielding",
              "fielding_of_split", "fielding_post", "nominations")


class SchemaMismatch(ValueError):
    """A source does not carry the declared columns and types."""


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Return ``df`` with the declared columns, or raise if any differ.

    Names compare without case, like the analyzer does; types must be equal.
    A column that isn't declared is a mismatch too.
    """
    stored = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        found = stored.get(field.name.lower())
        if found is None:
            problems.append(f"missing column {field.name}")
        elif found.dataType != field.dataType:
            problems.append(f"{field.name} is {found.dataType.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    known = {f.name.lower() for f in declared.fields}
    problems += [f"undeclared column {c}" for c in df.columns if c.lower() not in known]
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select([df[f.name].alias(f.name) for f in declared.fields])


def scan_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``base_dir`` and validate it against its schema."""
    declared = schema if schema is not None else SCHEMAS[name]
    df = spark.read.parquet(table_path(base_dir, name))
    return check_schema(df, declared, name)
