"""Session settings and shared storage locations.

Every job that parses JSON relies on common object semantics, where a
repeated member keeps its last value. Spark's JSON-to-variant parser refuses
duplicate keys unless ``spark.sql.variant.allowDuplicateKeys`` is on, so
:func:`prepare` turns it on. Attribute lists follow the same rule, so maps keep
a repeated key's last value too. Request bodies can be large, and a batch of rows
for a Python worker has no limit but their number, so its bytes are limited as
well. Nothing else about the session is changed.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20),
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the decoders need; returns the same session."""
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. Only a local-mode
    session without the setting gets a fresh folder of its own, as tests do.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    root = tempfile.mkdtemp(prefix="logframe-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster's cores when the input comes in
    fewer partitions than that.

    Decoding request bodies and messages costs far more per row than moving
    them, and a few large input files (or a small micro-batch) would
    otherwise leave most cores idle. Inputs that already have enough
    partitions, as any large table has, are left as they are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
