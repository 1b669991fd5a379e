"""Column helpers and the shared staging folder used by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.session import run_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words are runs of letters, digits and anything beyond ASCII.
CASED_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def staged(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back from there."""
    folder, schema = f"{run_folder(df.sparkSession, job)}/table", df.schema
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(schema).parquet(folder)


def set_aside(docs: DataFrame, text: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with its columns renamed to ``col_0``, ``col_1``, ... and ``text``, and the new name of each.

    Working columns then clash with no column of the input.
    """
    names = {c: "text" if c == text else f"col_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter as it is."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words_of(text: Column) -> Column:
    """The words of ``text`` with A-Z in lower case, in order."""
    return F.array_remove(F.split(ascii_lower(text), BETWEEN_WORDS, -1), "")


def gram_hashes(words: Column, k: int) -> Column:
    """One 64-bit hash for the ``k`` words that start at each word.

    The last ``k - 1`` hashes cover the fewer words left.
    ``words`` must be a column of a frame, not an expression, so that it is computed once.
    """
    return F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + j) for j in range(1, k)]))


def attach(rows: DataFrame, found: DataFrame, how: str = "left") -> DataFrame:
    """``rows`` joined with what was ``found`` for the same ``doc_id`` and ``text_hash``; null ids match null ids."""
    found = found.withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return rows.join(found, same, how).drop("found_id", "found_hash")
