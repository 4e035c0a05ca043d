"""Column expressions for coordinates and geohash cells."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base-32 alphabets used by `conv` and by geohash encoding.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_GEOHASH_DIGITS = "0123456789bcdefghjkmnpqrstuvwxyz"

CELL_PRECISION = 8
CELLS_PER_AXIS = 2**20


@dataclass(frozen=True)
class BoundingBox:
    """A latitude/longitude bounding box with exclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def contains(self, latitude: Column, longitude: Column) -> Column:
        """Check whether the point is inside the box. Null and NaN coordinates never match."""
        return (
            (latitude > self.south)
            & (latitude < self.north)
            & (longitude > self.west)
            & (longitude < self.east)
        )


SERVICE_AREA = BoundingBox(south=3, north=54, west=73, east=136)


def geohash(
    latitude: Column, longitude: Column, precision: int = CELL_PRECISION
) -> Column:
    """Encode a valid point as a standard geohash. Cells include their southern and western edges."""
    if not 1 <= precision <= 12:
        raise ValueError(f"a geohash has 1 to 12 characters, not {precision}")
    num_bits = 5 * precision
    lon_bits = _spread_bits(_grid_index(longitude, 360, (num_bits + 1) // 2))
    lat_bits = _spread_bits(_grid_index(latitude, 180, num_bits // 2))
    morton_code = lon_bits + lat_bits * 2 if num_bits % 2 else lon_bits * 2 + lat_bits
    digits = F.lpad(F.conv(morton_code.cast("string"), 10, 32), precision, "0")
    return F.translate(digits, _BASE32_DIGITS, _GEOHASH_DIGITS)


def is_cell(text: Column) -> Column:
    """Check whether the string is a geohash of `CELL_PRECISION` characters."""
    return text.rlike(rf"^[{_GEOHASH_DIGITS}]{{{CELL_PRECISION}}}\z")


def cell_indexes(cell: Column) -> tuple[Column, Column]:
    """Decode a valid cell into (column, row) indexes from the southwest, each below `CELLS_PER_AXIS`."""
    bits = F.lpad(
        F.conv(F.translate(cell, _GEOHASH_DIGITS, _BASE32_DIGITS), 32, 2),
        5 * CELL_PRECISION,
        "0",
    )
    column, row = (
        F.conv(F.regexp_replace(bits, "(.)(.)", backref), 2, 10)
        for backref in ("$1", "$2")
    )
    return column.cast("long"), row.cast("long")


def _grid_index(degrees: Column, span: int, num_bits: int) -> Column:
    # Scaling by a power of two is exact, so a point just below a cell boundary is never rounded up to it.
    num_cells = 2**num_bits
    index = F.floor(F.floor(degrees * num_cells) / span) + num_cells // 2
    return F.when(degrees >= span / 2, num_cells - 1).otherwise(index)


def _spread_bits(number: Column) -> Column:
    # Parsing the binary digits as base 4 inserts a zero between adjacent bits.
    return F.conv(F.bin(number), 4, 10).cast("long")
