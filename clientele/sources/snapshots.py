"""Tables as they were at one moment, without copying them.

A snapshot is a folder with a manifest for each table: the files that held it, with their sizes and times.  Jobs that are
given the folder read just these files, so a delivery that arrives meanwhile adds nothing to their input.  Files that were
replaced or deleted meanwhile can't be read as they were; ``changed_files`` finds them.
"""

from __future__ import annotations

from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.session import find_paths


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _manifest(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.manifest"


def _files(spark: SparkSession, path: str) -> DataFrame:
    about = [F.col(f"_metadata.{c}").alias(c) for c in ("file_path", "file_size", "file_modification_time")]
    return spark.read.parquet(path).select(*about, F.lit(path).alias("table_path")).distinct()


@lru_cache(maxsize=64)
def _listed(spark: SparkSession, manifest: str) -> tuple[str, list[str]]:
    """The table and its files; a manifest never changes.  Spark's driver holds the names of a table's files anyway."""
    rows = spark.read.parquet(manifest).select("table_path", "file_path").collect()
    return (rows[0][0] if rows else ""), [unquote(r[1]) for r in rows]


def list_files(spark: SparkSession, name: str, path: str, out: str) -> str:
    """Write the manifest of the table at ``path`` to the folder ``out``, under the name ``name``, and return the folder."""
    _files(spark, path).coalesce(1).write.parquet(_manifest(out, name))
    return out


def take_snapshot(spark: SparkSession, data_dir: str, names: list[str], out: str) -> str:
    """Write the manifests of some tables to the new folder ``out`` and return it."""
    for name in names:
        list_files(spark, name, table_path(data_dir, name), out)
    return out


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a folder or of a snapshot."""
    manifest = _manifest(data_dir, name)
    if not find_paths(spark, manifest):
        return spark.read.parquet(table_path(data_dir, name))
    path, files = _listed(spark, manifest)
    if not files:
        raise ValueError(f"the table {name} was empty when the snapshot {data_dir} was taken")
    is_file = path.rsplit("/", 1)[-1] == files[0].rsplit("/", 1)[-1]
    return (spark.read if is_file else spark.read.option("basePath", path)).parquet(*files)


def changed_files(spark: SparkSession, snapshot: str, name: str) -> DataFrame:
    """Files of a snapshot's table that are no longer as they were."""
    then = spark.read.parquet(_manifest(snapshot, name))
    path, _ = _listed(spark, _manifest(snapshot, name))
    return then.join(_files(spark, path), ["file_path", "file_size", "file_modification_time"], "leftanti") if path else then
