"""Strict conversion of text to numbers, and guards against NaN and infinities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

# Numeric formats accepted during loads. A plain cast would also accept "1.5d", "0x1p3" or "NaN".
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"^ *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"


def _finite_or_null_sql(value_sql: str) -> str:
    # NaN sorts above infinity in Spark, so one comparison excludes both.
    return f"IF(abs({value_sql}) < double('Infinity'), {value_sql}, NULL)"


def finite_or_null(column: str) -> Column:
    """Return the named column with NaN and infinite values set to null."""
    return expr(_finite_or_null_sql(f"`{column}`"))


def to_number(column: str, type_name: str) -> Column:
    """Parse the named string column as ``int``, ``bigint`` or ``double``. Invalid values become null."""
    cast_sql = f"try_cast(`{column}` AS {type_name})"
    if type_name == "double":
        return expr(
            f"IF(`{column}` RLIKE r'{DECIMAL_PATTERN}', {_finite_or_null_sql(cast_sql)}, NULL)"
        )
    return expr(f"IF(`{column}` RLIKE r'{INTEGER_PATTERN}', {cast_sql}, NULL)")


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows that match the condition, returning 0 if none match."""
    amount = col(amount) if isinstance(amount, str) else amount
    return sum_or_zero(when(condition, amount))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 rather than null when there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))
