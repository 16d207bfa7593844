"""Expressions over time series stored as array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions import arrays


def fractional_change(samples: Column | str, baseline: Column) -> Column:
    """Normalize each sample to ``(value - baseline) / baseline``. The whole array is null if the baseline is 0."""
    return F.when(
        baseline != 0, F.transform(samples, lambda value: (value - baseline) / baseline)
    )


def sum_by_phase(samples: Column | str, period: int) -> Column:
    """Sum the samples by index modulo ``period``, returning one sum per phase."""

    def sum_phase(phase: Column) -> Column:
        indices = F.sequence(phase, F.size(samples) - 1, F.lit(period))
        return F.aggregate(indices, F.lit(0.0), lambda acc, i: acc + F.get(samples, i))

    return F.transform(F.sequence(F.lit(0), F.lit(period - 1)), sum_phase)


def sum_by_block(samples: Column | str, block_size: int) -> Column:
    """Sum each consecutive block of ``block_size`` samples."""
    starts = F.sequence(F.lit(1), F.size(samples), F.lit(block_size))
    return F.transform(
        starts, lambda start: arrays.total(F.slice(samples, start, block_size))
    )
