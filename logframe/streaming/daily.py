"""Sums kept per UTC day and added to by micro-batches.

A day's sums are written whole beside the earlier ones and appear in one step, as
``day=<day>/version=<batch>-<id>``; readers take the newest version. A replayed
batch starts from the versions before it, so nothing is counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logframe.sources.fs import Files


def _batch_of(version: str) -> int:
    return int(version.removeprefix("version=").split("-")[0])


def newest(files: Files, path: str, days: list[str] | None = None, before: int | None = None) -> list[str]:
    """The newest version's folder of each day, of those from batches ``before`` one."""
    found = []
    for day in days if days is not None else files.list_dirs(path):
        versions = [v for v in files.list_dirs(f"{path}/{day}") if v.startswith("version=")]
        if before is not None:
            versions = [v for v in versions if _batch_of(v) < before]
        if versions:
            found.append(f"{path}/{day}/{max(versions, key=lambda v: (_batch_of(v), v))}")
    return found


def read(spark: SparkSession, path: str, schema: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def publish(df: DataFrame, path: str, batch_id: int) -> list[str]:
    """Write a new version of every day in ``df``: few files for each day, small
    days joined in one task, large ones split. Returns the new folders."""
    files, name, folders = Files(df.sparkSession), f"{batch_id}-{uuid.uuid4().hex[:8]}", []
    stage = f"{path}/_staging/{name}"
    df.drop("version").hint("rebalance", "day").write.partitionBy("day").parquet(stage)
    for day in files.list_dirs(stage):
        if day.startswith("day="):
            folders.append(f"{path}/{day}/version={name}")
            files.rename(f"{stage}/{day}", folders[-1])
    files.delete(stage)
    return folders


def forget(files: Files, written: dict[str, list[str]] | None, folders: list[str]) -> None:
    """Remove versions written by this run that two newer ones have replaced."""
    for folder in folders if written is not None else []:
        versions = written.setdefault(folder.rpartition("/")[0], [])
        versions.append(folder)
        while len(versions) > 2:
            files.delete(versions.pop(0))


def add(part: DataFrame, path: str, schema: str, sums: list[str], batch_id: int) -> tuple[list[str], list[str]]:
    """Add a batch's sums (``part``, with a ``day``) to those of its days. All
    columns but ``sums`` are keys. Returns the days and the folders written."""
    spark = part.sparkSession
    days = [f"day={r[0]}" for r in part.select(F.col("day").cast("string")).distinct().collect()]
    earlier = read(spark, path, schema, newest(Files(spark), path, days, batch_id)).drop("version")
    keys = [c for c in part.columns if c not in sums]
    return days, publish(part.unionByName(earlier).groupBy(*keys).agg(*[F.sum(n).alias(n) for n in sums]), path, batch_id)
