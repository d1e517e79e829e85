"""Where the lake lives and how layers are written and read back.

All storage sits under the shared folder named by the session's ``spark.checkpoint.dir``,
which on a cluster is a distributed file system every executor can reach. Each run gets its
own sub-folder, so a lazily read result never sees a later run's overwrite.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_lake.config import NAMESPACES
from transit_lake.schema import BRONZE_COLUMNS, LOAD_TIME


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/transit_lake/{label}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path itself, as objects of the session's JVM."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    files, target = _file_system(spark, path)
    return files.exists(target)


def sub_folders(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the folders in ``path``, in order; none if it doesn't exist."""
    files, target = _file_system(spark, path)
    if not files.exists(target):
        return []
    return sorted(s.getPath().toString() for s in files.listStatus(target) if s.isDirectory())


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, or leave it as it is."""
    files, target = _file_system(spark, path)
    files.create(target, True).close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run has made itself."""
    files, target = _file_system(spark, path)
    files.delete(target, True)


def ensure_namespaces(spark: SparkSession, root: str, names=NAMESPACES) -> None:
    """Create every namespace of the lake if absent, before any layer is written."""
    for name in names:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION '{root}/{name}.db'")


def publish_table(
    df: DataFrame,
    name: str,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Create or fully replace the catalog table ``name`` stored at ``path``.

    The explicit path keeps the data with the run and avoids clashes with leftover warehouse
    folders. Returns the table read back by name.
    """
    writer = df.write.mode("overwrite").format(fmt).option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    sep: str = ";",
    header: bool = True,
    encoding: str = "UTF-8",
    strict_headers: bool = False,
) -> DataFrame:
    """Delimited text files as all-text columns named by the header; types are never inferred.

    Columns are matched by position against the first file's header. ``strict_headers``
    makes Spark compare every file's header with it and fail on a mismatch (reordered or
    renamed columns); it is off by default because it also rejects a valid header that ends
    in a separator. For folders whose files disagree on their headers, read them line by line
    with :func:`transit_lake.sources.landing.read_landed_lines`, which maps each file by its
    own header.
    """
    reader = (
        spark.read.option("sep", sep)
        .option("header", header)
        .option("encoding", encoding)
        .option("inferSchema", False)
        .option("enforceSchema", not strict_headers)
    )
    return reader.csv(paths)


def append_parquet(df: DataFrame, path: str) -> None:
    """Add a batch to a Parquet folder, keeping every earlier batch."""
    df.write.mode("append").parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """The whole bronze history, reduced to its 20 standard columns."""
    return spark.read.parquet(path).select(*BRONZE_COLUMNS)


def stamp_ingestion(df: DataFrame, load_ts: F.Column | None = None) -> DataFrame:
    """Every row of a batch stamped with one load time: ``load_ts``, or the query's current
    time, which Spark fixes once per query."""
    return df.withColumn(LOAD_TIME, load_ts if load_ts is not None else F.current_timestamp())


def load_time(epoch_seconds: int | None = None):
    """The load time stamped on a batch: a fixed instant, or the query's current time."""
    if epoch_seconds is None:
        return F.current_timestamp()
    return F.timestamp_seconds(F.lit(int(epoch_seconds)))
