"""Date and time expressions that do not depend on the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)
from pyspark.sql.types import TimestampType

MICROS_PER_SECOND = 10**6
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def period_index(epoch_micros: Column, period_micros: int) -> Column:
    """Return the index of the fixed-length period that contains a timestamp; negative before 1970."""
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, lit(period_micros)), lit(period_micros)
    )


def utc_date(df: DataFrame, col_name: str) -> Column:
    """Return the UTC date of a timestamp column. Values without a time zone are cast as stored."""
    if isinstance(df.schema[col_name].dataType, TimestampType):
        return date_from_unix_date(
            period_index(unix_micros(col_name), MICROS_PER_DAY).cast("int")
        )
    return col(col_name).cast("date")
