"""Typed table reads and writes.

A table is a set of Parquet paths read with its declared schema. The first
version of each table is ``<root>/<name>.parquet``; jobs that change a table
write the change to a new folder and hand back a catalog whose entry lists the
old paths plus the new one, so no job ever overwrites what it reads.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from herald.session import ensure_shared_folder
from herald.sources.schemas import TABLES


class Catalog:
    """Where each table's current version lives.

    ``root`` holds the first version of every table as ``<name>.parquet``.
    ``versions`` maps a table name to the full list of paths that make up a
    later version (for example the original file plus appended parts).
    ``fmt`` and ``options`` choose another file format and pass reader options
    through; Parquet is the default.
    """

    def __init__(self, spark: SparkSession, root: str, versions: Mapping[str, list[str]] | None = None,
                 fmt: str = "parquet", options: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root
        self.versions = dict(versions or {})
        self.fmt = fmt
        self.options = dict(options or {})

    def paths(self, name: str) -> list[str]:
        if name in self.versions:
            return list(self.versions[name])
        return [os.path.join(self.root, f"{name}.{self.fmt}")]

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        return read_typed(self.spark, self.paths(name), schema or TABLES[name], self.fmt, self.options)

    def with_version(self, name: str, paths: Iterable[str]) -> "Catalog":
        versions = dict(self.versions)
        versions[name] = list(paths)
        return Catalog(self.spark, self.root, versions, self.fmt, self.options)

    def appended(self, name: str, path: str) -> "Catalog":
        return self.with_version(name, self.paths(name) + [path])


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that match a glob pattern, on any file system that Spark reads."""
    p, fs = _hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(p) or []]


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_stream_typed(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None):
    """A streaming read of Parquet files with an explicit schema.

    A folder is watched for new files. A single file is read through its
    folder with a name filter, so that one-file tables can be replayed as a
    stream too.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)


def read_typed(spark: SparkSession, paths: list[str] | str, schema: StructType, fmt: str = "parquet",
               options: Mapping[str, str] | None = None) -> DataFrame:
    """Read files with an explicit schema; a stored type that disagrees fails the read."""
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.schema(schema).format(fmt).options(**dict(options or {})).load(paths)


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate results, which ``spark.checkpoint.dir`` names."""
    ensure_shared_folder(spark)
    return spark.conf.get("spark.checkpoint.dir")


def work_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` so that every executor can
    reach it. A run never reuses another run's folder.
    """
    base = shared_folder(spark)
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return os.path.join(base, "herald", f"{job}-{stamp}-{uuid.uuid4().hex[:8]}")


def pin(df: DataFrame, job: str = "pinned") -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and continue from the written copy.

    Used where later steps must all see one fixed result of a plan with
    non-deterministic parts (sampled range boundaries, arrival order). Parquet
    keeps the copy columnar, so a later step that needs a few columns reads
    only those, and a lost executor re-reads the files instead of recomputing.
    """
    return write_and_read(df, work_folder(df.sparkSession, job))


def output_folder(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir if out_dir else work_folder(spark, job)


def write_parquet(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new folder (Parquet unless ``fmt`` says otherwise); refuses to replace one."""
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def write_all(outputs: Mapping[str, DataFrame], concurrent: int = 4) -> None:
    """Write several independent DataFrames to their paths, submitting up to ``concurrent`` jobs at once."""
    with ThreadPoolExecutor(max_workers=max(1, concurrent)) as pool:
        list(pool.map(lambda item: write_parquet(item[1], item[0]), outputs.items()))


def write_and_read(df: DataFrame, path: str, schema: StructType | None = None) -> DataFrame:
    """Materialise ``df`` at ``path`` and continue from the written copy.

    Reading back cuts the lineage: a lost executor re-reads the written files
    instead of recomputing (and repeating the side effects of) the plan.
    """
    write_parquet(df, path)
    reader = df.sparkSession.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def check_types(spark: SparkSession, paths: list[str], schema: StructType) -> None:
    """Fail unless the files hold every declared column with exactly its declared type."""
    stored = {f.name: f.dataType for f in spark.read.parquet(*paths).schema}
    wrong = [f"{f.name}: {stored[f.name].simpleString() if f.name in stored else 'missing'}, not {f.dataType.simpleString()}"
             for f in schema if stored.get(f.name) != f.dataType]
    if wrong:
        raise TypeError(f"{paths[0]} differs from its declared types: {'; '.join(wrong)}")


def typed_table_load(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                     concurrent_tables: int = 4) -> DataFrame:
    """Read every source table with its declared schema and copy it to ``out_dir``.

    Returns one row per table with the number of rows read, which equals the
    number written. A column that is missing, or whose stored type is not the
    declared one, fails the job. The eleven copies are independent Spark jobs, so up
    to ``concurrent_tables`` of them are submitted at once.
    """
    target = output_folder(spark, "typed_table_load", out_dir)
    catalog = Catalog(spark, source_dir)

    def copy(name: str) -> tuple[str, int]:
        check_types(spark, catalog.paths(name), TABLES[name])
        written = write_and_read(catalog.table(name), os.path.join(target, name), TABLES[name])
        # Counting the written copy reads Parquet footers only.
        return name, written.count()

    with ThreadPoolExecutor(max_workers=max(1, concurrent_tables)) as pool:
        counts = list(pool.map(copy, TABLES))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
