"""Session settings sized to the input.

The jobs leave physical choices to Spark; these settings give Spark room to
make them well at any size: adaptive execution coalesces small shuffle
partitions, splits skewed ones in joins, and switches joins to broadcast once
a side's real size is known to be small.  The initial shuffle partition
count is sized so that the largest shuffle (deduplication moves every
delivered row) lands near ``target_partition_bytes`` per partition.
"""

from __future__ import annotations

import math

MB = 1024 * 1024


def scale_settings(
    input_bytes: int,
    target_partition_bytes: int = 256 * MB,
    shuffle_expansion: float = 2.5,
    min_partitions: int = 200,
    broadcast_bytes: int = 64 * MB,
) -> dict[str, str]:
    """Settings for a run over ``input_bytes`` of compressed Parquet input.

    ``shuffle_expansion`` is how much larger rows are in a shuffle than in
    compressed Parquet.  The broadcast threshold bounds what adaptive
    execution may broadcast, so no broadcast grows with the data.
    """
    shuffle_bytes = input_bytes * shuffle_expansion
    partitions = max(min_partitions, math.ceil(shuffle_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.sources.partitionOverwriteMode": "static",
    }
