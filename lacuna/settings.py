"""Size thresholds for choosing a physical plan. Each can be overridden in the Spark configuration."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark configuration option with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A matrix with at most this many non-empty columns is decomposed directly from its Gram matrix.
NARROW_COLUMNS = Setting("spark.lacuna.narrowColumns", 512)

# Maximum size of a table or block of vectors to broadcast or hold on the driver. Larger ones are shuffled.
BROADCAST_BYTES = Setting("spark.lacuna.broadcastBytes", 128 * 2**20)

# Maximum number of vectors from each side in one group of a nearest-neighbour search.
SEARCH_GROUP_SIZE = Setting("spark.lacuna.searchGroup", 2**17)
