"""Reading the pipeline's tables as streams.

A table is either a folder of Parquet files or one Parquet file.  A folder is
streamed as it is, picking up files as they land.  A single file is streamed
from its parent folder with a file-name filter, because a file stream source
must watch a folder.  Schemas are declared, never inferred.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from starsmith.sources import schemas, tables


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` of ``tables_dir`` as a streaming frame of its declared schema.

    ``max_files_per_trigger`` and ``max_bytes_per_trigger`` bound the size of a
    micro-batch.
    """
    path = tables.table_path(tables_dir, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, file_name = posixpath.split(path)
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def stream_folder(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files holding rows of table ``name``, as a stream."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
