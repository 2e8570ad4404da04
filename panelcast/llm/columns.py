"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    transform,
    zeroifnull,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Coerce text to valid UTF-8 and replace null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return transform(array(value), lambda x: func(x))[0]


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond the 53-bit precision of a double."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, rounding up."""
    return int_div(dividend + divisor - 1, divisor)


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's cumulative sums in O(n log n) with a Hillis-Steele scan."""

    def add_shifted(acc: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return transform(acc, lambda x, i: x + zeroifnull(get(acc, i - offset)))

    def scan(values: Column) -> Column:
        max_exponent = log2(greatest(size(values), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_exponent), values, add_shifted)

    return bind_once(numbers, scan)
