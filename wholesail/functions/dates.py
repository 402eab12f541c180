"""Date and timestamp parsing over mixed text formats, and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Date formats of the CRM feeds, tried in this order.
CRM_DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd/MM/yyyy")
# Date formats of the ERP master-data feeds, tried in this order.
ERP_DATE_FORMATS = ("yyyy-MM-dd", "dd-MM-yyyy", "dd/MM/yyyy")
# Every date format seen in the feeds, tried in this order. None is month-first.
ALL_DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd/MM/yyyy", "dd-MM-yyyy")
# Time of day that follows the date in event timestamps.
TIME_SUFFIX = " HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, formats: tuple[str, ...] = ALL_DATE_FORMATS) -> Column:
    """First format that parses the whole text, else NULL.

    The text is not trimmed: padded or single-digit forms give NULL, and an
    impossible date such as 31/02 gives NULL instead of an error.
    """
    return F.coalesce(*[F.try_to_date(_col(c), fmt) for fmt in formats])


def parse_timestamp(c: Column | str, formats: tuple[str, ...] = ALL_DATE_FORMATS) -> Column:
    """Each date format followed by ``HH:mm:ss``; first that parses, else NULL."""
    return F.coalesce(*[F.try_to_timestamp(_col(c), F.lit(fmt + TIME_SUFFIX)) for fmt in formats])


def calendar_features(df: DataFrame, date_col: str) -> DataFrame:
    """Year, month, day, quarter, ISO week, weekday with Sunday = 1 and a 0/1 weekend flag."""
    d = F.col(date_col)
    weekday = F.dayofweek(d)
    return df.select(
        "*",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.weekofyear(d).alias("week_of_year"),
        weekday.alias("weekday"),
        weekday.isin(1, 7).cast("int").alias("is_weekend"),
    )
