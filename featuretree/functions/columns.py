"""Column expressions used when cleaning features and reporting results.

All are built-in Spark SQL expressions, so they stay inside whole-stage
codegen.  Each is available as SQL text (``*_sql``, taking an SQL expression)
and as a :class:`Column` (taking a column name).  Wide selections are built
from the SQL text in one call, which keeps plan construction cheap when a
table has dozens of feature columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TEXT = "\\N"
# The missing-value marker as a Spark SQL string literal (backslash escaped).
_MISSING_SQL = "'\\\\N'"

_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def q(name: str) -> str:
    """Quote an identifier for SQL (names such as ``2B`` start with a digit)."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """``value`` as a SQL string, whatever quotes or backslashes it holds."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _text(expr: str) -> str:
    return f"CAST({expr} AS STRING)"


def impute_zero_text_sql(expr: str) -> str:
    """Text feature: NULL, the empty string and ``\\N`` become '0'."""
    t = _text(expr)
    return f"CASE WHEN {t} IS NULL OR {t} IN ('', {_MISSING_SQL}) THEN '0' ELSE {t} END"


def impute_zero_sql(expr: str) -> str:
    """Numeric feature: NULL becomes 0."""
    return f"COALESCE({expr}, 0)"


def year_prefix_sql(expr: str) -> str:
    """First four characters of a date text, after missing values became '0'."""
    return f"SUBSTRING({impute_zero_text_sql(expr)}, 1, 4)"


def strict_double_sql(expr: str, name: str) -> str:
    """Parse text as a double; text that is not a number fails the job.

    Surrounding white space is ignored.  A number has digits, and may have a
    sign, a decimal point and an exponent; a cast alone would also take the type
    suffixes of ``12d`` and ``1f``, and ``NaN``.  The check does not depend on the
    session's ANSI setting, and its error names the column.
    """
    label = name.replace("'", "")
    text = f"TRIM({_text(expr)})"
    parsed = f"CASE WHEN {text} RLIKE '{_NUMBER}' THEN TRY_CAST({text} AS DOUBLE) END"
    return (f"CASE WHEN {expr} IS NOT NULL AND {parsed} IS NULL THEN "
            f"CAST(RAISE_ERROR(CONCAT('malformed number in {label}: ', {_text(expr)})) AS DOUBLE) "
            f"ELSE {parsed} END")


def encode_label_sql(expr: str, positive: str = "Y") -> str:
    """1.0 when the value equals ``positive`` exactly, else 0.0 (NULL included)."""
    return f"CASE WHEN {expr} = '{positive}' THEN 1D ELSE 0D END"


# ---------------------------------------------------------------- Column forms

def safe_ratio(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")),
                      F.lit(0.0))


def percent_truncated(correct: Column, total: Column) -> Column:
    scaled = correct.cast("long") * F.lit(100)
    return F.when(total > 0, F.floor(scaled / total)).otherwise(F.lit(0)).cast("int")
