"""Performance settings. Each can be overridden in the Spark configuration; none affects results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Broadcast threshold for the smaller side of a join, based on its measured, uncompressed size.
BROADCAST_BYTES = Setting("spark.wardwatch.broadcastBytes", 32 * 1024**2)

# Skew threshold: a join key with more rows than this is split into slices of about this size.
ROWS_PER_SLICE = Setting("spark.wardwatch.rowsPerSlice", 50_000)

# Number of target table rows that each task updates and writes in a large merge.
ROWS_PER_FILE = Setting("spark.wardwatch.rowsPerFile", 500_000)

# Maximum distinct points for a grid cell to be searched with a regular join.
POINTS_PER_CELL = Setting("spark.wardwatch.pointsPerCell", 256)

# Maximum distinct points for a dense cell to be searched as one array. Denser cells are subdivided.
POINTS_PER_TILE = Setting("spark.wardwatch.pointsPerTile", 8192)

# Number of edges per task when computing connected components of grid cells.
EDGES_PER_TASK = Setting("spark.wardwatch.edgesPerTask", 250_000)
