"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "surveyspark",
    driver_memory: str | None = None,
) -> SparkSession:
    """Create or get a SparkSession with the settings the operators expect.

    AQE stays on so that small aggregated sides are broadcast at run time and
    skewed shuffle partitions are split; timestamps are kept in UTC.
    """
    builder = SparkSession.builder
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Small files are split by row group across all cores instead of being
        # packed two or three to a task; large files split as usual.
        .config("spark.sql.files.openCostInBytes", str(1 << 20))
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


# A megabyte of long, well compressed tables holds some hundred thousand rows, so Spark's usual sizes of scan and
# shuffle partitions would fill a task's memory with the keys of many million rows.
LONG_TABLE_SIZES = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
# Shuffles start with a partition for so many bytes of the table's files; adaptive execution merges small ones.
BYTES_PER_PARTITION = 4 << 20
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def size_tasks(spark: SparkSession, table: str | None = None) -> None:
    """Make this session's tasks small enough for long tables; smaller sizes that the session has set itself stay.

    With the path of a table, shuffles also get more partitions the larger its files are, so that a task's share
    doesn't grow with the table.
    """
    own = spark.conf.getAll
    for name, size in LONG_TABLE_SIZES.items():
        if name not in own or in_bytes(spark, own[name]) > in_bytes(spark, size):
            spark.conf.set(name, size)
    if table:
        path, fs = _file_system(spark, table)
        wanted = fs.getContentSummary(path).getLength() // BYTES_PER_PARTITION
        if wanted > int(spark.conf.get(FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
            spark.conf.set(FIRST_PARTITIONS, str(wanted))


def in_bytes(spark: SparkSession, size: str) -> int:
    """A size as Spark's settings have it, such as 16m, in bytes."""
    return spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Reads the SparkContext checkpoint folder or `spark.checkpoint.dir`. A
    single-machine (local master) session without one gets a fresh folder of
    its own; on a cluster an unset folder is an error, so no job falls back
    to a machine-local folder there.
    """
    sc = spark.sparkContext
    sc_dir = sc.getCheckpointDir()
    if sc_dir:
        return sc_dir
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints and outputs")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/surveyspark/{name}-{uuid.uuid4().hex[:12]}"


def lasting_folder(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder of one job over one data folder, the same in every run and session.

    Its tables are replaced by each run, and jobs that resume, merge or stream find their earlier state in it.
    """
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    key = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{(named or checkpoint_root(spark)).rstrip('/')}/surveyspark/{name}-{key}"


def _file_system(spark: SparkSession, path: str):
    """A path as the cluster's file system knows it, and that file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    path, fs = _file_system(spark, folder)
    return [entry.getPath().getName() for entry in fs.listStatus(path)] if fs.exists(path) else []


def put_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file that appears whole; fails if there is one of that name."""
    target, fs = _file_system(spark, path)
    draft, _ = _file_system(spark, f"{target.getParent()}/.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise FileExistsError(f"another run has written {path}")


def read_text_file(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    found, fs = _file_system(spark, path)
    stream = fs.open(found)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def materialize(df):
    """Compute a DataFrame once and cut its lineage for several consumers.

    Uses a reliable checkpoint in the shared checkpoint folder, so a lost
    executor does not force recomputation from the raw tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
