"""Session settings and the shared folder where jobs write their tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on; applied only where the session leaves them unset.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(app_name: str = "revue", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and the web UI off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, the warehouse folder is used and registered
    as the checkpoint folder, so ``DataFrame.checkpoint`` works as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_revue_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/revue/{job}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and start a new lineage from it.

    The reliable checkpoint survives the loss of executors, unlike cached
    or locally checkpointed data.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, job: str = "rows") -> DataFrame:
    """``df`` written to a fresh folder of compressed Parquet files and read back.

    Like :func:`cut_lineage`, for tables of whole reviews: the files take a fraction of a
    checkpoint's space, and later steps read only the columns that they use.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
