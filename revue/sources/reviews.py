"""Scan the review feed under a declared schema and persist stage tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revue.schema import FLOAT_COLUMNS, RESOURCE_SCHEMAS, REVIEW_SCHEMA
from revue.session import table_path


def nan_to_null(c: Column) -> Column:
    """A floating NaN becomes NULL; every other value is kept."""
    return F.when(~F.isnan(c), c)


def scan_reviews(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None, keep_nan: bool = False) -> DataFrame:
    """Read the review feed with the declared schema; NaN in the float columns becomes NULL unless ``keep_nan``.

    The schema is declared, never inferred, so a file with extra or reordered
    columns still yields the fixed review columns, and the scan prunes every
    column a later step does not use.
    """
    reader = spark.read.schema(REVIEW_SCHEMA).format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.load(path)
    return df if keep_nan else df.withColumns({c: nan_to_null(F.col(c)) for c in FLOAT_COLUMNS})


def scan_reviews_dir(spark: SparkSession, data_dir: str, keep_nan: bool = False) -> DataFrame:
    """The ``product_reviews`` table of a data folder."""
    return scan_reviews(spark, table_path(data_dir, "product_reviews"), keep_nan=keep_nan)


def read_resource(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A language resource table under its declared schema."""
    return spark.read.schema(RESOURCE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_stage(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> str:
    """Write a stage table; ``mode`` is ``overwrite`` or ``append``."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be overwrite or append, not {mode!r}")
    df.write.mode(mode).format(fmt).save(path)
    return path


def read_stage(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stage table written by :func:`write_stage`."""
    return spark.read.format(fmt).load(path)
