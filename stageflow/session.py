"""Session settings for the jobs, and what they ask of file systems."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: UTC instants, adaptive execution with
# runtime skew splitting, and Arrow for the few driver-side conversions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "stageflow", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with RECOMMENDED_CONF applied; `conf` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def hadoop_path(spark: SparkSession, path: str):
    """The file system of a path, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, found = hadoop_path(spark, path)
    return bool(fs.exists(found))


# Target bytes per shuffle partition and per file split: large enough to keep
# task counts manageable at tens of terabytes, small enough that a partition
# of wide lead rows sorts and hashes in executor memory.
PARTITION_BYTES = 256 * 1024 * 1024
MIN_SHUFFLE_PARTITIONS = 200


def table_bytes(spark: SparkSession, *locations: str) -> int:
    """Bytes on storage under the given table paths (metadata only)."""
    total = 0
    for location in locations:
        fs, found = hadoop_path(spark, location)
        if fs.exists(found):
            total += int(fs.getContentSummary(found).getLength())
    return total


def sizing_conf(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Shuffle and split settings for a job reading `input_bytes`.

    The initial shuffle partition count is the input volume over
    `partition_bytes`, 200 at least; adaptive execution then merges
    small partitions toward the same advisory size and splits skewed ones.
    """
    partitions = max(MIN_SHUFFLE_PARTITIONS, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
    }


def size_for_tables(spark: SparkSession, *locations: str) -> dict[str, str]:
    """Apply `sizing_conf` for the given table paths to the session; returns it.
    Catalog names are skipped (their size comes from the catalog statistics)."""
    paths = [loc for loc in locations if "/" in loc or ":" in loc]
    conf = sizing_conf(table_bytes(spark, *paths))
    for key, value in conf.items():
        spark.conf.set(key, value)
    return conf
