"""Date and time column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-letter English month names in calendar order.
MONTHS: tuple[str, ...] = (
    "JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC",
)

# Formats accepted for dates in exported files.
DATE_FORMATS: tuple[str, ...] = ("yyyy-MM-dd", "MM/dd/yyyy")


def month_abbrev(c: str | Column) -> Column:
    """Upper-case English three-letter month (JAN..DEC); null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.date_format(col, "MMM"))


def parse_date(c: str | Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """First format that parses the whole text as a calendar date, else null."""
    col = F.col(c) if isinstance(c, str) else c
    pattern = {
        "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
        "MM/dd/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z",
    }
    parsed = [
        F.when(col.rlike(pattern[f]), F.try_to_timestamp(col, F.lit(f)))
        if f in pattern else F.try_to_timestamp(col, F.lit(f))
        for f in formats
    ]
    return F.to_date(F.coalesce(*parsed))


def year_range(c: str | Column, first: int, last: int) -> Column:
    """Arrivals in calendar years ``first..last``, written as a pushable range."""
    col = F.col(c) if isinstance(c, str) else c
    return (col >= F.lit(f"{first}-01-01").cast("timestamp_ntz")) & (
        col < F.lit(f"{last + 1}-01-01").cast("timestamp_ntz")
    )
