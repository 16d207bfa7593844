"""Expressions that map 2D points to colours."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset of each channel on the HSV colour wheel, in 60-degree sectors.
CHANNEL_OFFSETS = {"red": 5, "green": 3, "blue": 1}


def polar_to_hue(x: Column, y: Column) -> Column:
    """Convert the polar angle of the point ``(x, y)`` to a hue between 0 and 1."""
    return F.pmod(F.atan2(-x, -y) + math.pi / 2, math.tau) / math.tau


def hue_to_rgb(hue: Column, brightness: Column) -> dict[str, Column]:
    """Convert a fully saturated ``hue`` to RGB channels, scaled by ``brightness`` and capped at 1."""

    def compute_channel(offset: int) -> Column:
        sector = F.pmod(hue * 6 + offset, 6)
        intensity = 1 - F.greatest(F.lit(0.0), F.least(sector, 4 - sector, F.lit(1.0)))
        return F.least(intensity * brightness, F.lit(1.0))

    return {name: compute_channel(offset) for name, offset in CHANNEL_OFFSETS.items()}
