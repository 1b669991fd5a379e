"""From crawled documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those
that go on, with the same columns; the last returns the packed pieces.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/out/packed")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.llm import decontamination, language, packing, secrets, simhash
from starsmith.llm.common import staged
from starsmith.sources.tables import table_path

# A text is in no learned language if fewer of its letter groups occurred in the texts that were learned.
MIN_KNOWN_SHARE = 0.75


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters or in none of the labelled languages; without labelled rows none can be judged."""
    model = language.fit_model(docs)
    if not model.languages:
        return docs
    found = language.predict_languages(docs.withColumn("whole", F.struct("*")).select("whole", "text"), model)
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("known") >= MIN_KNOWN_SHARE)).select("whole.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat ten consecutive words of a benchmark item."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark")).select("item_id", "text")
    return decontamination.drop_contaminated(docs, benchmark)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in the texts by their kind; every document stays."""
    masked = secrets.redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scan", mask_secrets),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read by the next."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
