"""Column expressions shared by the jobs. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def col(name: str) -> Column:
    """A column reference that survives dots, spaces and Cyrillic in the name."""
    return F.col(f"`{name}`")


def day_of(c) -> Column:
    """Calendar day of a timestamp (the feed's clock, no zone shift)."""
    return F.to_date(c if isinstance(c, Column) else col(c))


def plus_only(cond: Column, value: Column) -> Column:
    """``value`` on qualifying lines, 0 on the others (NULL values stay NULL)."""
    return F.when(cond, value).otherwise(F.lit(0))


def clip_at_zero(c: Column) -> Column:
    """max(c, 0), keeping NULL as NULL (``greatest`` would turn NULL into 0)."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def sale_type(sale_id: Column) -> Column:
    """Line type by the first letter of its id, case ignored.

    s: sale, r: return, d: surcharge; anything else, the A and B reversals and NULL
    included, is 'other'.
    """
    first = F.lower(F.substring(sale_id, 1, 1))
    return (
        F.when(first == "s", "sale")
        .when(first == "r", "return")
        .when(first == "d", "surcharge")
        .otherwise("other")
    )


def text_day(c: Column) -> Column:
    """The date written in the first ten characters of a text value, or NULL."""
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")


def to_bool(c: Column) -> Column:
    """Flags as they arrive: true/false, 1/0 or their text forms; others give NULL."""
    s = F.lower(F.trim(c.cast("string")))
    return (
        F.when(s.isin("true", "1"), F.lit(True))
        .when(s.isin("false", "0"), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )
