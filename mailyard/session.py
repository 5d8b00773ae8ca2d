"""Where jobs write their intermediate and published tables.

Jobs write to the shared folder that the cluster names in
``spark.checkpoint.dir``, so every executor sees the files and a lost
executor never takes written results with it. Each run gets its own
sub-folder; nothing is ever deleted here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/mailyard/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, with the writer's ``options``, and read it back.

    Cuts the lineage, so later stages reuse the written rows instead of
    recomputing the parse, and a lost executor costs a re-read, not a
    re-parse.
    """
    df.write.mode("overwrite").options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)
