"""Packing, token counts, language identification, PPM scores and crawl revisits."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starsmith.llm import language, lengths, packing, ppm, revisits
from starsmith.llm.tokens import Encoder, tokenizer_folder


def test_ids_equal_the_tokenizer(odd):
    from tokenizers import Tokenizer

    folder = tokenizer_folder()
    tokenizer, encoder = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), Encoder(folder)
    texts = [r["text"] or "" for r in odd.collect()] + ["a  b\n\n c", "x<|endoftext|>y", "don't  \t stop"]
    assert [encoder.encode(t) for t in texts] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_very_long_white_space():
    from tokenizers import Tokenizer

    folder = tokenizer_folder()
    text = "a" + " " * 5_000_000 + "b\n" + "\n" * 1_200_000
    assert Encoder(folder).encode(text) == Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids


def test_plan_uses_every_piece_once_and_fills_well():
    rng = random.Random(5)
    counts = Counter(min(100, int(rng.expovariate(1 / 30)) + 1) for _ in range(5000))
    plan = packing.plan_sequences(dict(counts), 100)
    used = Counter()
    for held, times in plan:
        assert sum(length * n for length, n in held.items()) <= 100
        used.update({length: n * times for length, n in held.items()})
    assert used == counts
    assert sum(times for _, times in plan) <= 1.01 * sum(length * n for length, n in counts.items()) / 100 + 1


def test_packed_pieces_tile_texts_and_sequences(odd):
    encoder, size = Encoder(tokenizer_folder()), 64
    rows = packing.pack_documents(odd, size=size).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= size
    for r in odd.where("doc_id <> 6").collect():
        ids = np.array(encoder.encode(r["text"] or "") + [0], "<u4")
        own = sorted((x for x in rows if x["doc_id"] == r["doc_id"]), key=lambda x: x["piece"])
        assert sum(x["length"] for x in own) == len(ids) and all(x["length"] == size for x in own[1:])
        assert all(zlib.crc32(ids[x["start"]:x["start"] + x["length"]].tobytes()) == x["ids_crc32"] for x in own)
    assert packing.pack_documents(odd.limit(0)).count() == 0


def test_length_histogram(odd, documents):
    texts = ["a", "b", "a b c", "", None, "x " * 3000]
    docs, encoder = documents(list(enumerate(texts))), Encoder(tokenizer_folder())
    sizes = [len(encoder.encode(t or "")) for t in texts]
    histogram = lengths.length_histogram(docs)
    for r in histogram.collect():
        n = r["n_tokens"]
        assert (r["n_docs"], r["docs_from"]) == (sizes.count(n), sum(s >= n for s in sizes))
        assert r["tokens_cut"] == sum(min(s, n) for s in sizes) and r["share_within"] == sum(s <= n for s in sizes) / 6
    limits = [0, 2, 500, 10 ** 6]
    assert {r[0]: r[1] for r in lengths.totals_at(histogram, limits).collect()} == {
        n: sum(min(s, n) for s in sizes) for n in limits}
    assert [r["n_tokens"] for r in lengths.length_quantiles(histogram, [0.5, 1.0]).collect()] == [1, max(sizes)]
    assert lengths.length_histogram(docs.limit(0)).count() == 0 and lengths.length_histogram(odd).count() > 0


def test_languages_within_one_text():
    rng = random.Random(2)
    spell = {"aa": ["ka", "mo", "ti"], "bb": ["sch", "ung", "er"]}
    text = {k: [" ".join("".join(rng.choices(v, k=3)) for _ in range(40)) for _ in range(30)] for k, v in spell.items()}
    model = language.fit(text["aa"][:25] + text["bb"][:25], ["aa"] * 25 + ["bb"] * 25)
    counts, _ = model.label([text["aa"][26], text["bb"][26], text["aa"][27] + " " + text["bb"][27] + " " + text["bb"][28]])
    assert counts.argmax(1).tolist() == [0, 1, 1]
    assert abs(counts[2, 0] - 40) < 4 and abs(counts[2, 1] - 80) < 4


def test_labels_do_not_depend_on_where_chains_are_cut(monkeypatch):
    rng = random.Random(3)
    words = {"aa": ["kamo", "tika", "moti", "kaka"], "bb": ["schung", "erung", "unger", "kamo"], "cc": ["zyx", "xyz", "tika"]}
    texts = [" ".join(rng.choices(w, k=30)) for w in words.values() for _ in range(20)]
    model = language.fit(texts, [name for name in words for _ in range(20)])
    mixed = [" ".join(rng.choices(sum(words.values(), []), k=k)) for k in (1, 5, 64, 65, 200, 333)] + texts[::7]
    found = []
    for size in (1000, 64, 7):
        monkeypatch.setattr(language, "CHAIN_WORDS", size)
        found.append(model.label(mixed)[0])
    assert np.allclose(found[0], found[1]) and np.allclose(found[0], found[2])


# Openings of the Universal Declaration of Human Rights.
SCRIPTS = {
    "ar": "يولد جميع الناس أحرارا متساوين في الكرامة والحقوق وقد وهبوا عقلا وضميرا وعليهم أن يعامل بعضهم بعضا بروح الإخاء",
    "zh": "人人生而自由，在尊严和权利上一律平等。他们赋有理性和良心，并应以兄弟关系的精神相对待。",
    "hi": "सभी मनुष्यों को गौरव और अधिकारों के मामले में जन्मजात स्वतन्त्रता और समानता प्राप्त है",
    "en": "all human beings are born free and equal in dignity and rights they are endowed with reason and conscience",
    "de": "alle menschen sind frei und gleich an würde und rechten geboren sie sind mit vernunft und gewissen begabt",
    "el": "όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα"}


def test_scripts_without_capitals_and_unlearned_languages():
    rng = random.Random(1)

    def variants(name, n):
        parts = list(SCRIPTS[name]) if name == "zh" else SCRIPTS[name].split()
        return [("" if name == "zh" else " ").join(parts[start:] + parts[:start]) for start in rng.choices(range(len(parts)), k=n)]

    for n in range(2, 7):
        learned = list(SCRIPTS)[:n]
        model = language.fit([text for name in learned for text in variants(name, 20)], [name for name in learned for _ in range(20)])
        for name in SCRIPTS:
            counts, known = model.label(variants(name, 5))
            if name in learned:
                assert {model.languages[i] for i in counts.argmax(1)} == {name} and known.min() > 0.9
            else:
                assert known.max() < 0.5


def test_languages_of_odd_texts(odd, documents):
    model = language.fit(["the cat and the dog", "le chat et le chien"] * 5, ["en", "fr"] * 5)
    rows = language.predict_languages(odd, model).collect()
    assert len(rows) == 11 and {r["doc_id"] for r in rows if r["lang_pred"] == "und"} == {1, 2, 3, 4}
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert language.fit_model(odd).languages == []
    assert {r["lang_pred"] for r in language.predict_languages(odd, language.fit_model(odd)).collect()} == {"und"}


def test_rows_without_an_id_are_sampled_too(documents, monkeypatch):
    monkeypatch.setattr(language, "fit", lambda texts, languages: texts)
    docs = documents([(None, f"text {i}") for i in range(1000)]).withColumn("lang", F.lit("en"))
    assert 20 < len(language.fit_model(docs, sample_rows=50)) < 100


def _learn(texts):
    """How often each byte follows each context of the texts, in a plain dictionary."""
    counts = {}
    for text in texts:
        text = ppm.BEFORE_TEXT + b" ".join(text.split()) + ppm.AFTER_TEXT
        for i in range(ppm.DEPTH, len(text)):
            for size in range(ppm.DEPTH + 1):
                counts.setdefault(text[i - size:i], Counter())[text[i]] += 1
    return counts


def _chance(counts, text):
    """The log10 probability of a text, byte by byte."""
    text, total = ppm.BEFORE_TEXT + b" ".join(text.split()) + ppm.AFTER_TEXT, 0.0
    for i in range(ppm.DEPTH, len(text)):
        excluded = set()
        for size in range(ppm.DEPTH, -1, -1):
            after = counts.get(text[i - size:i], {})
            left = sum(n for s, n in after.items() if s not in excluded)
            new = sum(s not in excluded for s in after) / 2
            if text[i] in after:
                total += np.log10((after[text[i]] - 0.5) / left)
                break
            total += np.log10(new / left) if new else 0
            excluded |= set(after)
        else:
            total -= np.log10(256 - len(counts.get(b"", {})))
    return total


def test_ppm_equals_a_plain_model(documents, monkeypatch):
    monkeypatch.setattr(ppm, "PLACES_AT_ONCE", 7)
    monkeypatch.setattr(ppm, "PART_BYTES", 12)
    texts = {1: "the theme of  the thesis", 2: "then there", 3: None, 4: "them zebra the"}
    counts = _learn((texts[i] or "").encode() for i in (1, 2, 3))
    rows = {r["doc_id"]: r for r in ppm.score_documents(documents(list(texts.items())), F.col("doc_id") < 4).collect()}
    assert {r["train_tokens"] for r in rows.values()} == {7 + 3}
    assert (rows[4]["n_tokens"], rows[4]["n_known"]) == (4, 2) and rows[3]["n_tokens"] == 1
    for doc_id, text in texts.items():
        assert abs(rows[doc_id]["score"] - _chance(counts, (text or "").encode())) < 1e-9
    grams = np.concatenate([gram for gram, _ in ppm._grams([b"the theme", b"", b"of"])])
    assert len(grams) == 10 + 1 + 3


def test_contexts_seen_once_count_in_a_large_corpus(documents):
    texts = {1: "ab " * 1_500_000, 2: "quartz vex", 3: "quartz vex"}
    rows = {r["doc_id"]: r["score"] for r in ppm.score_documents(documents(list(texts.items())), F.col("doc_id") < 3).collect()}
    # One of two texts starts with q; each of the ten bytes after it has half of its context's only count.
    assert abs(rows[3] - np.log10(0.5 / 2) - 10 * np.log10(0.5)) < 1e-9


def test_score_depends_on_the_order_of_words(documents):
    prose = "the cat sat on the mat and the dog lay by the door"
    salad = " ".join(sorted(prose.split()))
    docs = documents([(1, prose), (2, prose), (3, salad)])
    rows = {r["doc_id"]: r["score"] for r in ppm.score_documents(docs, F.col("doc_id") == 1).collect()}
    assert rows[2] > rows[3] + 5


def test_scores_of_odd_and_empty_tables(odd):
    rows = ppm.score_documents(odd, F.col("doc_id") > 0).collect()
    # Two rows share an id and one has none; each keeps its own result.
    assert len(rows) == 11 and len({r["score"] for r in rows if r["doc_id"] == 6}) == 1
    assert ppm.score_documents(odd, F.lit(False)).count() == 11
    assert ppm.score_documents(odd.limit(0), F.lit(True)).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    full = {"ETag": '"1"', "Content-Length": "9", "X": "old"}
    rows = [
        (1, "http://www.Site.org:80/a/", 10, 200, full), (2, "https://site.org/a?utm_source=x#top", 20, 304, {"etag": 'W/"1"', "x": "new"}),
        (3, "https://site.org/a", 30, 200, {"ETag": '"2"'}), (4, "https://site.org/a", 30, 304, {"etag": '"1"', "Content-Length": "0"}),
        (5, "https://site.org/a", 40, 304, {"etag": '"1"'}), (6, "https://site.org/b", 50, 304, None), (7, None, 60, 304, {}),
        (8, "https://site.org/a", 5, 304, {}), (9, "https://site.org/a", 35, 404, {}), (10, "https://site.org/a", None, 304, {})]
    records = spark.createDataFrame(rows, "record_id bigint, url string, captured_at bigint, status int, headers map<string,string>")
    got = {r["record_id"]: r for r in revisits.resolve_revisits(records).collect()}
    assert {k: (r["resolution"], r["response_id"]) for k, r in got.items()} == {
        2: ("resolved", 1), 4: ("resolved", 1), 5: ("changed", None), 6: ("missing", None), 7: ("missing", None),
        8: ("missing", None), 10: ("missing", None)}
    assert got[2]["headers"] == {"etag": 'W/"1"', "content-length": "9", "x": "new"}
    assert got[4]["headers"]["content-length"] == "9"
    assert revisits.resolve_revisits(records.limit(0)).count() == 0


def test_responses_reach_revisits_in_later_partitions(spark):
    rows = [(i, "http://site.org/hot", i, 200 if i % 400 == 0 else 304, {}) for i in range(2000)]
    records = spark.createDataFrame(rows, "record_id bigint, url string, captured_at bigint, status int, headers map<string,string>")
    found = revisits.resolve_revisits(records.repartition(8)).collect()
    assert len(found) == 1995 and all(r["response_id"] == r["record_id"] // 400 * 400 for r in found)
