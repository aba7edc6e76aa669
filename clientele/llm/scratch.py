"""Intermediate tables on the shared storage that ``spark.checkpoint.dir`` names.

A step whose rows are read more than once is written as Parquet and read back:
the plan behind it runs once, and a lost executor costs no recomputation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clientele.session import checkpoint_root


class Scratch:
    """Tables of one run, in a folder that no other run uses."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._root = f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"
        self._paths: dict[str, str] = {}

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        """Write the rows and return them read back."""
        path = f"{self._root}/{len(self._paths)}-{name}"
        rows.write.option("compression", "zstd").parquet(path)
        self._paths[name] = path
        return self._spark.read.schema(rows.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables of this run that nothing reads any more."""
        for name in names:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
