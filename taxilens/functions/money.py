"""Rounding, truncation and rule-based fare columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x: Column) -> Column:
    """Round the shortest decimal text of a double half away from zero to 2 places.

    Spark rounds doubles through their decimal text, so 0.285 gives 0.29.
    """
    return F.round(x, 2)


def truncate2(x: Column) -> Column:
    """Truncate the shortest decimal text of a double toward zero to 2 places.

    22.555... gives 22.55 and 0.29 stays 0.29.
    """
    exact = x.cast("string").try_cast("decimal(38,18)")
    hundredths = (exact * 100).cast("long")
    return hundredths.cast("double") / 100


def truncate_amount(x: Column) -> Column:
    """Drop the cents of a dollar amount (toward zero); out-of-range values give null."""
    return x.try_cast("int")


def cap_outliers(x: Column, limit: float = 100.0, replacement: float = 80.0) -> Column:
    """Values above ``limit`` become ``replacement``; the rest are unchanged."""
    return F.when(x > limit, F.lit(replacement)).otherwise(x)


def estimate_fare(distance: Column, seconds: Column) -> Column:
    """Rule-based fare: short and quick 7.00, short 8.50, otherwise 15.00.

    A null distance or duration gives null.
    """
    return (F.when(distance.isNull() | seconds.isNull(), F.lit(None).cast("double"))
            .when(distance < 1, F.when(seconds < 350, F.lit(7.0)).otherwise(F.lit(8.5)))
            .otherwise(F.lit(15.0)))


# Upper bounds of the rating bands and their ratings: < 1 gives 30, then <= 5, 8, 9, 10.
RATING_BANDS = [(5.0, 40.0), (8.0, 50.0), (9.0, 65.0), (10.0, 75.0)]
RATING_BELOW_ONE = 30.0
RATING_TOP = 85.0


def prediction_band(prediction: Column) -> Column:
    """Rating band of a fare prediction; null stays null."""
    expr = F.when(prediction.isNull(), F.lit(None).cast("double")).when(
        prediction < 1, F.lit(RATING_BELOW_ONE))
    for bound, rating in RATING_BANDS:
        expr = expr.when(prediction <= bound, F.lit(rating))
    return expr.otherwise(F.lit(RATING_TOP))
