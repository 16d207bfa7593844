"""Per-row loss functions and probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Margins are clipped to +/-MAX_MARGIN. Probabilities of exactly 0 or 1 become EPSILON or 1 - EPSILON.
MAX_MARGIN = 20.0
EPSILON = 1e-11


def squared_error(label: Column, prediction: Column) -> Column:
    return F.pow(label - prediction, 2)


def probability(margin: Column) -> Column:
    """Apply the sigmoid to a linear score, clipping the score so that the log loss stays finite."""
    return 1.0 / (
        1.0 + F.exp(-F.greatest(F.lit(-MAX_MARGIN), F.least(F.lit(MAX_MARGIN), margin)))
    )


def log_loss(label: Column, prob: Column) -> Column:
    """Return ``-ln(prob)`` for label 1 and ``-ln(1 - prob)`` for label 0."""
    clipped = F.when(prob == 0, EPSILON).when(prob == 1, 1 - EPSILON).otherwise(prob)
    return -F.log(F.when(label == 1, clipped).otherwise(1 - clipped))
