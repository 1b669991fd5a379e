"""The corpus pipeline over a few documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

PASSAGE = "which of these eleven words in a row belongs to the exam"


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(6)
    spell = {"en": ["the", "ing", "tion", "and", "er"], "de": ["sch", "ung", "ein", "ich", "zu"]}
    rows = [(i, " ".join("".join(rng.choices(spell[lang], k=3)) for _ in range(60)), lang)
            for i, lang in enumerate(["en", "de"] * 8)]
    clean = rows[5][1]
    rows += [(20, clean, "de"), (21, "12345 !!", "en"), (22, None, None), (23, f"{rows[0][1][:200]} {PASSAGE} end", "en"),
             (24, f'{" ".join(rows[2][1].split()[::-1])} token = "abcdefghijklmnop"', None),
             # Every second letter of a text, and a text in another language: neither language was learned.
             (25, rows[2][1][::2], None), (26, "όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι " * 9, None)]
    docs = spark.createDataFrame([(*r, "web", len(r[1] or "")) for r in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q1", PASSAGE)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, scratch), "test")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r["doc_id"] for r in docs.collect()})
    known = set(range(16)) | {20, 23, 24}
    assert kept == [known, known - {20}, known - {20, 23}, known - {20, 23}]
    masked = docs.where("doc_id = 24").first()
    assert masked["text"].endswith("[assign]\"") and masked["n_chars"] == len(masked["text"])
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()} == kept[-1]
