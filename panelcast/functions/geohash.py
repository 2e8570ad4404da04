"""Column expressions for the geohash hierarchy, where each prefix identifies a parent cell."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, instr, lit, substring, when

# The geohash base32 alphabet, ordered by digit value.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
CELL_LENGTH = 6


def is_well_formed(geohash: Column) -> Column:
    """Check that the value consists of exactly six valid geohash characters."""
    return geohash.rlike(rf"\A[{ALPHABET}]{{{CELL_LENGTH}}}\z")


def prefix(geohash: Column, length: int) -> Column:
    """Return the first ``length`` characters, or the whole geohash if it is shorter."""
    return substring(geohash, 1, length)


def character(geohash: Column, position: int) -> Column:
    """Return the character at a 1-based position, or null if the geohash is too short."""
    return when(F.length(geohash) >= position, substring(geohash, position, 1))


def digit_value(geohash: Column, position: int) -> Column:
    """Return the base32 value (0-31) at a 1-based position, or 0 if missing or invalid."""
    return greatest(instr(lit(ALPHABET), character(geohash, position)) - 1, lit(0))
