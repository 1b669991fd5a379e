"""JSON Lines documents: writing stage outputs and reading them back.

Outputs are folders of UTF-8 JSON Lines files, one object per row, written by
the executors in parallel.  Null fields are written as ``null`` rather than left
out, so a reader sees every key.  Reading uses a declared schema and fails on a
malformed line instead of guessing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from starsmith.sources.schemas import FEATURE_NAMES


def write_json(df: DataFrame, path: str) -> str:
    """Write ``df`` as JSON Lines under ``path``, replacing earlier output."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path)
    return path


def read_json(spark: SparkSession, path: str, schema: StructType, multiline: bool = False) -> DataFrame:
    """Read JSON documents with a declared schema; a malformed document fails the job."""
    return spark.read.schema(schema).option("mode", "FAILFAST").option("multiLine", multiline).json(path)


def read_json_arrays(spark: SparkSession, path: str, element: StructType) -> DataFrame:
    """Read JSON documents that each hold one array, one row per element, in order.

    Each file is read whole and parsed with the declared element schema; a
    document that is not an array of such objects fails the job.  ``file`` and
    ``position`` (0-based within the array) keep the document order, which
    plain JSON reading would lose.
    """
    docs = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.from_json(F.col("value"), ArrayType(element), {"mode": "FAILFAST"}).alias("_items"),
    )
    return docs.select("file", F.posexplode("_items").alias("position", "_item")).select(
        "file", F.col("position").cast("bigint").alias("position"), "_item.*"
    )


def session_documents(history: DataFrame) -> DataFrame:
    """History rows shaped as exported documents: ids and a ``features`` object."""
    return history.select(
        "seq", "session_id", "player_id", F.struct(*[F.col(c) for c in FEATURE_NAMES]).alias("features")
    )
