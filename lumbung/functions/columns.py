"""Text and label expressions used by the extracts and the mart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column, last: Column) -> Column:
    """first, a space, last; a NULL part counts as empty, so no name gives ' '."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def normalize_code(code: Column) -> Column:
    """Upper-case and strip leading and trailing spaces; tabs are kept."""
    return F.trim(F.upper(code))


def six_significant(value: Column) -> Column:
    """A double as text with at most six significant digits, like C's ``%g``.

    Trailing zeros and a trailing point are left out. Sizes below 0.0001 or from
    a million on are written with an exponent.
    """
    size = F.abs(value)
    # A pattern for each power of ten keeps the expression small enough for Spark to compile it with the rest of its stage.
    patterns = F.array(*(F.lit("0." + "#" * decimals if decimals else "0") for decimals in range(10, -1, -1)))
    place = sum(((size >= 10.0**power).cast("int") for power in range(-4, 6)), F.lit(1))
    plain = F.call_function("format_number", value, F.element_at(patterns, place))
    exponent = F.regexp_replace(F.format_string("%.5e", value), r"\.?0+e", "e")
    return F.when((size == 0) | ((size >= 1e-4) & (size < 999999.5)), plain).otherwise(exponent)


def point_to_text(point: Column) -> Column:
    """'x, y' with each coordinate to at most six significant digits.

    NULL when the point or either coordinate is NULL.
    """
    x, y = point.getField("x"), point.getField("y")
    return F.when(x.isNotNull() & y.isNotNull(), F.concat(six_significant(x), F.lit(", "), six_significant(y)))


def label_by_rules(value: Column, rules) -> Column:
    """First label whose value list holds ``value``; NULL when none does.

    ``rules`` is a sequence of (label, values). Works for ids and exact names.
    """
    expr = None
    for label, values in rules:
        cond = value.isin(list(values))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))
