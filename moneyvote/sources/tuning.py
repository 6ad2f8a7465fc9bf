"""Session settings sized to the input, for large runs.

The jobs never change session settings on their own. A deployment that wants
partition counts sized to its data calls :func:`apply_scale_settings` once
before running jobs; the command line does so.

Sizing rules:

* shuffle partitions: input bytes / ``target_partition_bytes``, between one and a
  few times the cluster's default parallelism; adaptive execution then coalesces
  small partitions and splits skewed ones;
* ``spark.sql.files.maxPartitionBytes``: the same target, so a scan task reads
  about one chunk of a large Parquet or CSV file;
* adaptive execution, partition coalescing and skew-join splitting on.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

DEFAULT_TARGET_BYTES = 256 * 1024 * 1024
WAVES = 4


def input_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Total size of the files under ``paths`` (file system metadata only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        if fs.exists(hpath):
            total += int(fs.getContentSummary(hpath).getLength())
    return total


def shuffle_partitions_for(total_bytes: int, parallelism: int,
                           target_partition_bytes: int = DEFAULT_TARGET_BYTES) -> int:
    """Reducers for a job: by input size for small inputs, by the cluster's cores for large ones.

    Jobs shuffle partial sums, not raw rows, so a few waves of tasks are enough; more
    partitions would only multiply the blocks that the driver must track.
    """
    by_size = -(-total_bytes // max(1, target_partition_bytes))
    return max(parallelism, min(by_size, WAVES * parallelism), 1)


def apply_scale_settings(spark: SparkSession, paths: Iterable[str],
                         target_partition_bytes: int = DEFAULT_TARGET_BYTES) -> dict[str, str]:
    """Size shuffle and scan partitions to the inputs; returns the settings applied."""
    total = input_bytes(spark, paths)
    parallelism = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions_for(total, parallelism,
                                                                   target_partition_bytes)),
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
