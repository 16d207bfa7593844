"""Input format and partitioning settings. They are Spark configs, so they can be tuned per cluster."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark config key and its default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table, or set of weight vectors, to broadcast.
BROADCAST_BYTES = IntSetting("spark.tallyforge.broadcastBytes", 64 * 2**20)

# Maximum number of pairs that one key of a many-to-many join may produce before it is split into tiles.
PAIRS_PER_TILE = IntSetting("spark.tallyforge.pairsPerTile", 250_000)

# Number of ratings that one block of a matrix factorization model holds in memory.
RATINGS_PER_BLOCK = IntSetting("spark.tallyforge.ratingsPerBlock", 500_000)

# Overrides format detection for all inputs with "text" or "parquet". May be needed for a stream that starts empty.
INPUT_FORMAT_KEY = "spark.tallyforge.inputFormat"
