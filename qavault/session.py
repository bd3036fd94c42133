"""Session settings the jobs are designed for.

``configure`` applies them to a ``SparkSession.Builder``; keyword overrides
win over the defaults. Adaptive execution re-plans joins and partition counts from
runtime sizes and splits skewed shuffle partitions; the RocksDB state store
keeps streaming state off the JVM heap, which matters when a running
aggregate holds one row per post.
"""

from __future__ import annotations

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(builder, shuffle_partitions: int | None = None, **overrides):
    """Set the recommended settings on ``builder`` and return it.

    ``shuffle_partitions`` sizes ``spark.sql.shuffle.partitions``; pick about
    the shuffled data size divided by 128 MB (adaptive execution coalesces
    small partitions after each stage).
    """
    settings = dict(RECOMMENDED)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k.replace("__", "."): str(v) for k, v in overrides.items()})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder
