"""Secret, license and benchmark scans against plain searches of the same texts."""

from __future__ import annotations

import re

from starsmith.llm import decontamination, licenses, secrets

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_trigram_query_finds_mandatory_trigrams():
    assert secrets.trigram_query("ab+cdef|xyz") == []
    assert secrets.trigram_query("(?i:TOKEN|pass_?key)=") == [
        ["_ke", "ass", "ey=", "key", "pas", "s_k", "ss_"], ["ass", "ey=", "key", "pas", "ske", "ssk"],
        ["en=", "ken", "oke", "tok"]]
    assert secrets.trigram_query("[0-9a-f]{16,}") == []


def test_secrets_of_odd_texts_have_exact_spans(odd):
    found = secrets.find_secrets(odd).collect()
    assert len(found) == 11 and found[0].asDict().keys() >= {"doc_id", "text", "n_words", "secrets"}
    spans = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in found}
    assert spans.pop(9) == [("assign", 2, 27)]
    assert not any(spans.values())


def test_many_secrets_in_one_text(documents):
    # Made-up tokens, more of them than one block of running sums holds.
    text = "é ".join(f"token={i:016d}" for i in range(700))
    got = [(s["kind"], s["start"], s["end"]) for s in secrets.find_secrets(documents([(1, text)])).first()["secrets"]]
    want = [("assign", m.start(), m.end()) for m in re.finditer(r"token=\d{16}", text)]
    want += [("hex", m.start(), m.end()) for m in re.finditer(r"\d{16}", text)]
    assert got == sorted(want, key=lambda s: (s[1], s[0]))


def test_short_value_uses_up_its_keyword(documents):
    # The first match takes in "secret", so no second one starts there.
    found = secrets.find_secrets(documents([(1, "token: secret: abcdefghijklmnop")])).first()
    assert found["secrets"] == []


def test_redaction_replaces_only_secrets(documents, odd):
    docs = documents([(1, 'a token = "abcdefghijklmnop" b'), (2, "plain"), (3, None)])
    texts = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs).collect()}
    assert texts == {1: 'a [assign]" b', 2: "plain", 3: None}
    assert secrets.redact_secrets(odd).columns == odd.columns


def test_license_phrases_and_notices(documents, odd):
    notice = ("Permission is hereby granted, free of charge, to any person who gets a copy of this software and "
              "associated documentation files, to deal in the Software without restriction")
    docs = documents([(1, "x Under the MIT License, cc by-nc! under the mit license"), (2, notice), (3, "mit license")])
    rows = {r["doc_id"]: r for r in licenses.find_licenses(docs).collect()}
    assert (rows[1]["places"], rows[1]["first_word"], rows[1]["last_word"]) == (3, 1, 8)
    assert rows[1]["phrases"] == ["cc-by-nc", "mit"] and rows[1]["score"] == 1.0
    assert rows[2]["phrases"] == [] and rows[2]["labels"] == ["mit"] and 0.6 <= rows[2]["score"] < 1
    assert rows[3]["labels"] == [] and rows[3]["score"] == 0
    assert sorted(r["n_words"] for r in licenses.find_licenses(odd).collect()) == [0, 0, 0, 0, 1, 4, 15, 15, 15, 15, 30_000]


def test_licenses_are_told_apart_by_their_words(documents):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
    texts = {
        "cc-by-sa": "licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License",
        "cc-by": "This work is licensed under a Creative Commons Attribution 3.0 License",
        "cc-by-nc": "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "cc-by-nc-nd": "under the Creative Commons Attribution-Non-Commercial-NoDerivs 2.5 License",
        "gpl": "This program is free software: " + gnu.format("General Public License"),
        "lgpl": "This library is free software; " + gnu.format("Lesser General Public License"),
        "agpl": "licensed under the GNU Affero General Public License, version 3",
        "": "Licensed under the Educational Community License, Version 2.0 (the \"License\"); you may not use this file except in "
            "compliance with the License. You may obtain a copy of the License at"}
    rows = {r["doc_id"]: r for r in licenses.find_licenses(documents(list(enumerate(texts.values())))).collect()}
    assert [",".join(rows[i]["labels"]) for i in range(len(texts))] == list(texts)
    assert all(r["places"] == 0 and r["phrases"] == [] for r in rows.values())


def test_contamination_equals_brute_force(spark, documents):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    items = [("a", item), ("b", "tiny item here"), ("c", None), ("d", "!!"), (None, "no id but words " * 4), ("e", item[6:])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    texts = {1: f"x {item.upper()} y", 2: item[:40], 3: "a tiny item, here it is", 4: None, 5: "x " + item[11:] + " " + item,
             6: "no id but words " * 9, 7: "clean text of words"}
    windows = {}
    for name, text in items:
        w = words(text)
        for i in range(max(0, len(w) - min(10, len(w)) + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(name)
    got = {r["doc_id"]: r for r in decontamination.find_contamination(documents(list(texts.items())), benchmark).collect()}
    for doc_id, text in texts.items():
        w, hit, names = words(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= owners
        assert (got[doc_id]["n_words"], got[doc_id]["n_hit"], got[doc_id]["items"]) == (len(w), len(hit), sorted(names - {None}))
    kept = decontamination.drop_contaminated(documents(list(texts.items())), benchmark)
    assert {r["doc_id"] for r in kept.collect()} == {2, 4, 7}


def test_contamination_of_odd_and_empty_tables(spark, odd):
    benchmark = spark.createDataFrame([], "item_id string, text string")
    found = decontamination.find_contamination(odd, benchmark)
    assert found.count() == 11 and found.where("n_hit > 0").count() == 0
    assert decontamination.find_contamination(odd.limit(0), benchmark).count() == 0
