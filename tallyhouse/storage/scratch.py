"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage.folders import Folder


def create_scratch_folder(spark: SparkSession) -> Folder:
    """A new folder below ``spark.checkpoint.dir`` that lasts as long as the application.

    Only a single-machine session may leave the setting out.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    return Folder(spark, base_dir).temporary_child("tallyhouse")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing to Parquet and reading back.

    Unlike an RDD checkpoint, the result has size statistics and supports column pruning.
    """
    path = (create_scratch_folder(rows.sparkSession) / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
