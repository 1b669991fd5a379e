"""The text operators run over a folder of tables.

Each function takes a session and the folder that holds ``documents`` (and, where
named, ``benchmark``) and returns one row per document unless it says otherwise.
Those at the end take a table itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.llm import (chat, decontamination, language, lengths, licenses, minhash, negatives, packing, periods, ppm, secrets,
                           simhash)
from starsmith.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _remainder(n: int) -> Column:
    """The checksum of the document id's text, modulo ``n``; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % n


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the three base kinds, and all spans as ``kind:start:end``."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents", "doc_id", "text"))
    base = [rule.kind for rule in secrets.BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    of_base = F.filter("secrets", lambda s: s["kind"].isin(base))
    return found.select("doc_id", *[count(kind) for kind in base], _sha256(listed(of_base)).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named in every document: places of exact phrases, and labels of phrases and notices."""
    found = licenses.find_licenses(_table(spark, tables_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_words", F.col("places").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrases", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item, and the items."""
    found = decontamination.find_contamination(_table(spark, tables_dir, "documents", "doc_id", "text"),
                                               _table(spark, tables_dir, "benchmark", "item_id", "text"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        _sha256(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MinHash fingerprints of every document and of an edited copy, with their likeness."""
    return minhash.edited_likeness(_table(spark, tables_dir, "documents", "doc_id", "text"))


def corpus_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probabilities of every document under models trained on six sevenths of the documents."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    held_out = _remainder(7) == 2
    scores = ppm.score_documents(docs, in_training=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents", "doc_id", "text"))


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document length in tokens, with the corpus totals for that context length."""
    return lengths.length_histogram(_table(spark, tables_dir, "documents", "text"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of the documents."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    held_out = _remainder(5) == 0
    model = language.fit_model(docs.where(~held_out))
    found = language.predict_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted for training and read back: its turns, what is under the loss mask, and its length.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed per turn),
    ``loss_chars``, ``loss_sha256`` and ``formatted_chars``.  Turns pass by one at a time in order.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, rows = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["index"] == 0:
                    open_ = {"conv_id": row["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                    turns, learned = hashlib.sha256(), hashlib.sha256()
                text = row["formatted"]
                for role, said in chat.read_turns(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    open_["n_turns"] += 1
                for part in row["generated"]:
                    said = chat.unescape(text[part["start"]:part["end"]])
                    learned.update(said.encode())
                    open_["loss_chars"] += len(said)
                open_["formatted_chars"] += len(text)
                if row["index"] == row["length"] - 1:
                    rows.append(open_ | {"turns_sha256": turns.hexdigest(), "loss_sha256": learned.hexdigest()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("conv_id", batch.schema.field("conv_id").type), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))
            rows = []

    formatted = chat.format_conversations(conversations)
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "index").mapInArrow(digest, (
        f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"))


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every vector whose id is divisible by 100, among all vectors."""
    return negatives.mine_negatives(embeddings.select("vec_id", "label", "embedding"), F.col("vec_id") % 100 == 0)


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """The runs of every document, the longest in full, and digests of all runs and of the text without repeats."""
    found = periods.find_repeats(documents.select("doc_id", "text"))
    runs = F.col("repeats.runs")
    # The greatest struct has the greatest length, then the smallest start and period.
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select("doc_id", F.size(runs).cast("bigint").alias("n_runs"), longest.alias("longest"), listed.alias("listed"), "repeats.collapsed").select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        _sha256(F.col("listed")).alias("runs_sha256"), _sha256(F.col("collapsed")).alias("collapsed_sha256"))
