"""Tables that grow run by run, each run appearing as a whole or not at all.

A run writes into a new folder, ``path/run_no=N/attempt=...``.  Spark adds a
``_SUCCESS`` file there once everything is written, and only folders with that
file are ever read.  An interrupted run therefore leaves nothing that counts,
and repeating it writes another attempt.  Earlier runs are never touched.

One run at a time may write; two that end with the same number are reported.
Folders of interrupted attempts stay until their owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def completed_runs(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder of every completed run, by number."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/run_no=*/attempt=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    runs: dict[int, str] = {}
    for status in found or []:
        folder = status.getPath().getParent()
        number = int(folder.getParent().getName().partition("=")[2])
        if number in runs:
            raise RuntimeError(f"run {number} under {path} was written twice; two runs overlapped")
        runs[number] = folder.toString()
    return dict(sorted(runs.items()))


def attempt_path(path: str, number: int) -> str:
    """A new folder for one attempt at run ``number``."""
    return f"{path}/run_no={number}/attempt={uuid.uuid4().hex}"


def beside(attempt: str, name: str) -> str:
    """A folder for further output ``name`` of the same attempt, which no reader of the table sees."""
    folder, _, mark = attempt.rpartition("/attempt=")
    return f"{folder}/{name}={mark}"


def read_runs(spark: SparkSession, path: str, schema: str, numbers: list[int] | None = None) -> DataFrame:
    """Rows of the completed runs (or of some of them) with their ``run_no``.

    ``schema`` lists the stored columns, partition columns included.
    """
    runs = completed_runs(spark, path)
    folders = [folder for number, folder in runs.items() if numbers is None or number in numbers]
    full = f"{schema}, run_no int, attempt string"
    if not folders:
        return spark.createDataFrame([], full).drop("attempt")
    return spark.read.schema(full).option("basePath", path).parquet(*folders).drop("attempt")
