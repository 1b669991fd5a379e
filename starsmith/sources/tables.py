"""Reading the pipeline's tables with declared schemas.

Tables are Parquet.  Columns are bound by name: extra columns are ignored and a
missing one is an error.  Only the requested columns reach the scan, so Parquet
reads no more than the query needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsmith.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: StructType, columns: Sequence[str] | None = None) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema, binding columns by name.

    The file's own column list comes from the Parquet footer; a declared column
    that the file lacks raises instead of reading as null.
    """
    wanted = list(columns) if columns is not None else schema.fieldNames()
    present = set(spark.read.parquet(path).columns)
    missing = [c for c in wanted if c not in present]
    if missing:
        raise ValueError(f"{path} lacks required columns {missing}")
    by_name = {f.name: f for f in schema.fields}
    declared = StructType([by_name[c] for c in wanted])
    return spark.read.schema(declared).parquet(path)


def load(spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One of the pipeline's tables, optionally pruned to ``columns``."""
    return read_declared(spark, table_path(tables_dir, name), schemas.TABLES[name], columns)


def require_not_null(col: str, what: str) -> Column:
    """The column unchanged, failing the job on a null value."""
    return F.when(F.col(col).isNull(), F.raise_error(F.lit(f"{what}: {col} is null"))).otherwise(
        F.col(col)
    ).alias(col)


def _scan(spark: SparkSession, path: str, schema: StructType, what: str) -> DataFrame:
    df = read_declared(spark, path, schema)
    return df.select(
        *[require_not_null(c, what) if c == "player_id" else F.col(c) for c in schema.fieldNames()]
    )


def scan_football(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the football source, with ``src_ord``; a null player_id fails."""
    return _scan(spark, path, schemas.FOOTBALL, "football source")


def scan_medical(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the medical source; ``date_of_death`` and other extras are dropped."""
    return _scan(spark, path, schemas.MEDICAL, "medical source")


def scan_social(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the social source; a null player_id fails."""
    return _scan(spark, path, schemas.SOCIAL, "social source")
