"""Reading the three player sources from headed CSV files.

Cells are read as text and cast by column name, never by position, so reordered
or extra columns do no harm.  The usual missing-value tokens read as null, and
integers written as ``28.0`` read as 28; any other text in a number column fails
the job.  Row order in the file is kept as ``src_ord`` so that a later row of a
player can win over an earlier one.

``read_source_csv`` reads files from a folder, ``parse_source_csv`` a table that
holds the text of one file per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, LongType, StringType, StructType
from pyspark.sql.window import Window

from starsmith.sources import schemas
from starsmith.sources.tables import require_not_null

# Cell texts that mean "no value" (the defaults of the common CSV readers).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Header names that differ from the record's field names.
SOCIAL_HEADER = {"id_player": "player_id", "numberOfLikes": "number_of_likes",
                 "numberOfFollowers": "number_of_followers"}


NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# A quote opens a cell only at its start; doubled quotes inside are one, and text after the closing quote still belongs to it.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+(?:"|\z)'
RECORD = rf'(?=[^\n])(?:{QUOTED})?+[^,\n]*+(?:,(?:{QUOTED})?+[^,\n]*+)*+'
CELL = rf',((?:{QUOTED})?+[^,]*+)'
# File number and record number share src_ord.
RECORD_BITS = 32


def _cell(text: Column, name: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType):
        value = text
    else:
        wrong = F.raise_error(F.concat(name, F.lit(" is no number: "), text)).cast(kind)
        value = text.try_cast("double")
        if isinstance(kind, LongType):
            value = F.coalesce(text.try_cast("bigint"), F.when(value == F.floor(value), value.cast("bigint")))
        value = F.when(text.rlike(NUMBER) & value.isNotNull(), value).otherwise(wrong)
    return F.when(text.isNull() | text.isin(*MISSING_TOKENS), F.lit(None).cast(kind)).otherwise(value)


def _typed(rows: DataFrame, schema: StructType) -> DataFrame:
    """``rows`` of text cells and ``src_ord`` as ``schema``; a missing player_id fails."""
    cells = rows.select(*[F.col("src_ord") if f.name == "src_ord" else _cell(F.col(f.name), F.lit(f.name), f.dataType).alias(f.name)
                          for f in schema.fields])
    return cells.select(*[require_not_null(c, "CSV source") if c == "player_id" else F.col(c) for c in cells.columns])


def _cells(record: Column) -> Column:
    """The cells of one record, unquoted."""
    record = F.when(record.endswith("\r"), record.substr(F.lit(1), F.length(record) - 1)).otherwise(record)

    def unquoted(cell: Column) -> Column:
        quoted = F.regexp_extract(cell, QUOTED, 0)
        inner = F.regexp_replace(quoted.substr(F.lit(2), F.length(quoted)), r'(?<!")((?:"")*)"\z', "$1")
        after = cell.substr(F.length(quoted) + 1, F.length(cell))
        return F.concat(F.replace(inner, F.lit('""'), F.lit('"')), after)

    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL), F.lit(1))
    cut = F.transform(found, lambda c: F.when(c.startswith('"'), unquoted(c)).otherwise(c))
    return F.when(record.contains('"'), cut).otherwise(F.split(record, ","))


def _records(files: DataFrame, kinds: dict[str, StructType], rename: dict[str, dict[str, str]]) -> DataFrame:
    """Every record of ``files`` whose ``source`` is in ``kinds``: ``source``, ``src_ord`` and its cells.

    ``string`` holds the cells in the order of the source's fields, ``bigint`` and ``double`` the
    values of its integer and double fields; ``_fields`` picks from them.

    A task may read very many files at once, so it only passes their texts on.  They are
    cut in other tasks, file by file, and no record's row carries its file's text or header.
    """
    def by_source(column: Callable[[str, StructType], Column | None], kind: str) -> Column:
        result = F.lit(None).cast(kind)
        for source, record in kinds.items():
            if (own := column(source, record)) is not None:
                result = F.when(F.col("source") == source, own).otherwise(result)
        return result

    def headers(source: str, record: StructType) -> Column:
        old = {new: old for old, new in rename.get(source, {}).items()}
        return F.array(*[F.lit(old.get(name, name)) for name in record.fieldNames()])

    names = by_source(headers, "array<string>")
    texts = files.where(F.col("source").isin(*kinds)).select("file_id", "source", "content").repartition("file_id")
    headed = texts.select("*", names.alias("names"), _cells(F.regexp_extract("content", RECORD, 0)).alias("header"))
    placed = headed.select("file_id", "source", "content", F.size("header").alias("width"),
                           F.transform("names", lambda name: F.array_position("header", name).cast("int")).alias("places"))
    records = placed.select("file_id", "source", "width", "places",
                            F.posexplode(F.regexp_extract_all("content", F.lit(RECORD), F.lit(0))))
    rows = records.where("pos > 0").withColumn("found", _cells(F.col("col")))
    lacking = F.get(names, (F.array_position("places", 0) - 1).cast("int"))
    cells = (F.when(F.size("found") > F.col("width"), F.raise_error(F.lit("a CSV record has more cells than its header")).cast("array<string>"))
             .when(lacking.isNotNull(), F.raise_error(F.concat(F.lit("a CSV file lacks the column "), lacking)).cast("array<string>"))
             .otherwise(F.transform("places", lambda place: F.get("found", place - 1))))
    rows = rows.select("source", (F.shiftleft("file_id", RECORD_BITS) + F.col("pos")).alias("src_ord"), cells.alias("string"))

    def numbers(record: StructType, kind: DataType) -> Column | None:
        own = [(i, f.name) for i, f in enumerate(record) if f.dataType == kind]
        called = F.array(*[F.lit(name) for _, name in own])
        found = F.array(*[F.get("string", F.lit(i)) for i, _ in own])
        return F.transform(found, lambda text, i: _cell(text, F.get(called, i), kind)) if own else None

    return rows.select("*", *[by_source(lambda _, record, kind=kind: numbers(record, kind), ArrayType(kind).simpleString()).alias(kind.simpleString())
                              for kind in (LongType(), DoubleType())])


def _fields(record: StructType) -> list[Column]:
    """The fields of ``record`` from a row of ``_records``."""
    columns = []
    for i, field in enumerate(record):
        if isinstance(field.dataType, StringType):
            column = _cell(F.get("string", F.lit(i)), F.lit(field.name), field.dataType)
        else:
            column = F.get(field.dataType.simpleString(), F.lit(sum(f.dataType == field.dataType for f in record[:i])))
        columns.append(column.alias(field.name))
    return columns


def parse_source_csv(files: DataFrame, schema: StructType, rename: dict[str, str] | None = None) -> DataFrame:
    """The records of ``files`` (``file_id`` and ``content``, a headed CSV file each) in ``schema``.

    ``src_ord`` grows with ``file_id``, then with the record's place in its file.
    Every file's own header names its cells, and cells missing at a record's end are
    null.  A record with more cells than its header, or a header without a needed
    column, fails the job.
    """
    record = StructType([f for f in schema if f.name != "src_ord"])
    rows = _records(files.withColumn("source", F.lit("any")), {"any": record}, {"any": rename or {}}).select("src_ord", *_fields(record))
    return rows.select(*[require_not_null(c, "CSV source") if c == "player_id" else F.col(c) for c in schema.fieldNames()])


def parse_player_rows(files: DataFrame) -> DataFrame:
    """The records of delivered files of all sources in the shape of the player table, one source filled per row.

    The rows equal those that ``merge.player_rows`` makes of ``parse_sources``, but every
    file is read once, not once per source.
    """
    kinds = {"football": schemas.FOOTBALL_RECORD, "medical": schemas.MEDICAL_RECORD, "social": schemas.SOCIAL_RECORD}
    # Every record starts with its player_id.
    columns = [F.get("bigint", F.lit(0)).alias("player_id")]
    for source, record in kinds.items():
        own = F.col("source") == source
        columns += [F.when(own, F.col("src_ord")).alias(f"{source}_src_ord"), F.when(own, F.struct(*_fields(record))).alias(source)]
    rows = _records(files, kinds, {"social": SOCIAL_HEADER}).select(*columns)
    return rows.select(require_not_null("player_id", "CSV source"), *rows.columns[1:])


def file_positions(rows: DataFrame) -> DataFrame:
    """``rows`` with ``src_ord``, the 0-based position of each row in file order.

    ``rows`` carries ``_file``, ``_block`` (the split's start) and ``_row``
    (``monotonically_increasing_id``, consecutive inside a split).  Only one row
    per file split is ordered as a whole: its row count becomes an offset by a
    prefix sum over the splits, and each row adds its place inside the split.
    The split table grows with the number of input splits, not with rows.
    """
    per_split = rows.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first")
    )
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select(
        "_file", "_block", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    return rows.join(offsets, ["_file", "_block"]).withColumn(
        "src_ord", (F.col("_before") + F.col("_row") - F.col("_first")).cast("bigint")
    )


def read_source_csv(spark: SparkSession, path: str, schema: StructType, rename: dict[str, str] | None = None) -> DataFrame:
    """Read a headed CSV source into ``schema`` by column name, adding ``src_ord``.

    ``src_ord`` orders rows as they appear in the input: file path, then the
    split's start, then the row's id within the split.  As quoted cells may hold
    line breaks, each file is read by one task, record by record.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).option(
        "escape", '"').option("multiLine", True).csv(path)
    rename = rename or {}
    for old, new in rename.items():
        if old in raw.columns:
            raw = raw.withColumnRenamed(old, new)
    fields = [f for f in schema.fields if f.name != "src_ord"]
    missing = [f.name for f in fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks required columns {missing}")
    ordered = raw.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        *[F.col(f"`{f.name}`") for f in fields],
    )
    return _typed(file_positions(ordered), schema)


def read_football_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_source_csv(spark, path, schemas.FOOTBALL)


def read_medical_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_source_csv(spark, path, schemas.MEDICAL)


def read_social_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_source_csv(spark, path, schemas.SOCIAL, SOCIAL_HEADER)


def record_count(content: str) -> Column:
    """The number of records in the text of a headed CSV file."""
    return F.greatest(F.size(F.regexp_extract_all(content, F.lit(RECORD), F.lit(0))) - 1, F.lit(0)).cast("bigint")


def parse_sources(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The football, medical and social records of delivered files (``source_files`` rows)."""
    return (parse_source_csv(files.where("source = 'football'"), schemas.FOOTBALL),
            parse_source_csv(files.where("source = 'medical'"), schemas.MEDICAL),
            parse_source_csv(files.where("source = 'social'"), schemas.SOCIAL, SOCIAL_HEADER))
