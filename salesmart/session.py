"""Session settings for running the jobs on a large cluster.

The library never changes a session on its own; a job's entry point may call
``tune_for_input`` once, before planning, with the size of the data it is about to read.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Target bytes per shuffle partition and per file split: large enough to amortise task
# start-up, small enough that a partition's hash map or sort buffer fits in an
# executor's memory share without spilling much. The partition count is capped so the
# map-output bookkeeping (maps x reducers) stays manageable; beyond the cap partitions
# grow instead.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024
MIN_SHUFFLE_PARTITIONS = 8
MAX_SHUFFLE_PARTITIONS = 200_000


def shuffle_partitions_for(input_bytes: int, target: int = TARGET_PARTITION_BYTES) -> int:
    """Shuffle partitions so that the largest shuffle (about the input size) lands at
    ``target`` bytes per partition; adaptive execution coalesces smaller shuffles."""
    wanted = math.ceil(max(input_bytes, 1) / target)
    return max(MIN_SHUFFLE_PARTITIONS, min(MAX_SHUFFLE_PARTITIONS, wanted))


def tuning_for_input(input_bytes: int) -> dict[str, str]:
    """Runtime SQL settings for a job reading about ``input_bytes`` of Parquet."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions_for(input_bytes)),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
    }


def tune_for_input(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Apply ``tuning_for_input`` to the session and return what was set."""
    settings = tuning_for_input(input_bytes)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
