"""Calendar parts of a date, with Monday = 0 as the models were trained."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def season_type(month: Column) -> Column:
    """'rainy' for May to September, else 'dry'."""
    return F.when(month.between(5, 9), F.lit("rainy")).otherwise(F.lit("dry"))


def calendar_columns(date_col: str) -> dict[str, Column]:
    """month, dayofweek, year, day, weekday (both Monday = 0) and is_weekend."""
    d = F.col(date_col)
    weekday = F.weekday(d)
    return {
        "month": F.month(d),
        "dayofweek": weekday,
        "year": F.year(d),
        "day": F.dayofmonth(d),
        "weekday": weekday,
        "is_weekend": F.when(d.isNotNull(), (weekday >= 5).cast("int")),
    }
