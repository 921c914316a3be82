"""The RUN check character (modulo 11), as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights applied to the RUN digits from the right, repeating: 2, 3, 4, 5, 6, 7, 2, 3, ...
WEIGHT_CYCLE = 6
FIRST_WEIGHT = 2


def expected_check(number: Column) -> Column:
    """Expected check character of a RUN number: '0'-'9' or 'K'; NULL for a NULL or negative number."""
    reversed_digits = F.split(F.reverse(number.cast("bigint").cast("string")), "")
    weighted = F.transform(
        reversed_digits,
        lambda d, i: d.cast("int") * (F.lit(FIRST_WEIGHT) + F.pmod(i, F.lit(WEIGHT_CYCLE))),
    )
    total = F.aggregate(weighted, F.lit(0), lambda acc, x: acc + x)
    v = F.lit(11) - F.pmod(total, F.lit(11))
    check = F.when(v == 11, F.lit("0")).when(v == 10, F.lit("K")).otherwise(v.cast("string"))
    return F.when(number.isNotNull() & (number >= 0), check)


def stored_check(col: Column) -> Column:
    """A stored check character, compared after trimming spaces and upper-casing; empty is NULL."""
    return F.nullif(F.upper(F.trim(col)), F.lit(""))


def check_is_wrong(number: Column, stored: Column) -> Column:
    expected = expected_check(number)
    return ~F.coalesce(stored_check(stored) == expected, F.lit(False))
