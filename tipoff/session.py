"""Session helpers: building a session and locating the shared work folder.

Jobs that write tables (clean games, features, training sets, forecasts) and
jobs that cut lineage put their files under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be on shared storage so that a lost
executor or a restarted job finds the same files.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_SUBDIR = "tipoff"

# Target size of a shuffle partition and of a written file.
ADVISORY_PARTITION_BYTES = 128 * 1024 * 1024


def build_session(app_name: str = "tipoff", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  rocksdb_state: bool | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """A session with AQE on, UTC time and the UI off.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data (AQE coalesces small partitions at run time). ``rocksdb_state``
    (the default off local mode) keeps the state of streams that have any in
    RocksDB, off the JVM heap and checkpointed incrementally, instead of in
    executor memory.
    ``driver_memory`` (for example ``"8g"``) sizes the driver heap; it only
    takes effect when this call starts the JVM, which in local mode is also
    the heap of every task.
    """
    if rocksdb_state is None:
        rocksdb_state = not (master or "").startswith("local")
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # AQE's target partition size: coalescing, skew splits and rebalanced
        # writes aim at it, so written files come out near this size.
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(ADVISORY_PARTITION_BYTES))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if rocksdb_state:
        builder = builder.config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    sc = spark.sparkContext
    value = sc.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds a unique child folder; the shared root is its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    return None


def work_root(spark: SparkSession) -> str:
    """The shared folder for this library's tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh folder of its own (and the setting is then applied so
    that ``DataFrame.checkpoint`` works too); on a cluster the setting is
    required, because a machine-local folder is not visible to other nodes.
    """
    root = _configured_checkpoint_dir(spark)
    if root is None:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an HDFS or object-store folder) before running jobs")
        root = tempfile.mkdtemp(prefix="tipoff-work-")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Where the table ``name`` is written: ``out_dir`` if given, else a fresh folder,
    so that a later run leaves this one's result readable."""
    if out_dir:
        return out_dir.rstrip("/")
    return scratch_path(spark, name)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work folder for one run's intermediate table."""
    return f"{work_root(spark)}/{WORK_SUBDIR}/_runs/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, name: str = "rows", partition_by: list[str] | None = None) -> DataFrame:
    """Materialise ``df`` as a Parquet table in a fresh folder of the shared work folder.

    Used before loops that reuse one input many times (the fold fits), so that a
    lost executor recomputes nothing upstream and each pass reads the saved rows
    with column pruning and, with ``partition_by``, partition pruning.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    if partition_by:
        # a few full files per partition value rather than one per writing task
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _listed_path(spark: SparkSession, file: str):
    """A file that ``DataFrame.inputFiles`` names, whose special characters are encoded, as Hadoop's path."""
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))


def plain_path(spark: SparkSession, file: str) -> str:
    """A file that ``DataFrame.inputFiles`` names as a path for Spark's readers, no character a pattern."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", _listed_path(spark, file).toString())


def first_line(spark: SparkSession, file: str) -> str | None:
    """The first line of a text file, packed or not, that ``DataFrame.inputFiles`` names; None if it is empty."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hpath = _listed_path(spark, file)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(hpath)
    stream = hpath.getFileSystem(conf).open(hpath)
    try:
        text = codec.createInputStream(stream) if codec else stream
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine()
    finally:
        stream.close()


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size on storage of the files under ``paths`` (missing paths count 0)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        if fs.exists(hpath):
            total += int(fs.getContentSummary(hpath).getLength())
    return total


def planned_bytes(rows: DataFrame) -> int:
    """Spark's own estimate of the size of ``rows``, near the size of their files; 0 where it has none.

    A micro-batch of a stream doesn't name its files, but it knows this.
    """
    size = int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return size if size < int(rows.sparkSession.conf.get("spark.sql.defaultSizeInBytes", str(2 ** 63 - 1))) else 0


def size_shuffle_partitions(spark: SparkSession, paths: list[str],
                            bytes_per_partition: int = ADVISORY_PARTITION_BYTES,
                            floor: int | None = None) -> int:
    """Set ``spark.sql.shuffle.partitions`` to about one per ``bytes_per_partition``
    of input and return it.

    The count is sized to the largest stage (the shuffle of the full game
    tables); AQE then coalesces the partitions of smaller stages at run time
    and splits skewed ones, so sizing for the largest stage costs little
    elsewhere. The setting never drops below ``floor`` (default: its current
    value).
    """
    current = int(spark.conf.get("spark.sql.shuffle.partitions"))
    floor = current if floor is None else floor
    wanted = -(-input_bytes(spark, paths) // bytes_per_partition)
    value = max(floor, wanted)
    spark.conf.set("spark.sql.shuffle.partitions", str(value))
    return value
