"""Ordered demographic bands and day-number calendar helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Income bands from lowest to highest, as stored in demographics.income_desc.
INCOME_BANDS: tuple[str, ...] = (
    "Under 15K", "15-24K", "25-34K", "35-49K", "50-74K", "75-99K",
    "100-124K", "125-149K", "150-174K", "175-199K", "200-249K", "250K+",
)

# Household sizes from smallest to largest, as stored in household_size_desc.
HOUSEHOLD_SIZES: tuple[str, ...] = ("1", "2", "3", "4", "5+")

# The six demographic attributes carried into the household export, in order.
DEMOGRAPHIC_ATTRIBUTES: tuple[str, ...] = (
    "income_desc",
    "household_size_desc",
    "age_desc",
    "marital_status_code",
    "hh_comp_desc",
    "kid_category_desc",
)

# Calendar date of day number 1.
DAY_ONE = dt.date(2022, 3, 7)


def day_to_date(day, origin: dt.date = DAY_ONE) -> Column:
    """Calendar date of a day number: day d falls on origin + d - 1 days."""
    c = F.col(day) if isinstance(day, str) else day
    return F.date_add(F.lit(origin), c - F.lit(1))
