"""Language identification with a linear-chain conditional random field.

Each word gets a score per language from its letter n-grams, whose first and
last ones are its affixes, and from the word itself as a lexicon entry.
Learned transitions say how likely the language changes between words.
Forward-backward turns both into the chance of each language for every word, so
text that switches languages is labelled word by word.  A document has the
language with the most expected words.  How many of its letter groups occurred in
training tells whether it is in any of the learned languages at all.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsmith.llm.hashing import mixed

# Labelled rows per language that the model is fitted on, on average.
SAMPLE_ROWS = 500
UNKNOWN = "und"
SLOTS = 1 << 18
LONGEST_GRAM = 4
# Bits that record which of the longest n-grams occurred in training.
KNOWN_BITS = 1 << 23
# Words labelled in step; the sums of longer texts carry over from one chain to the next.
CHAIN_WORDS = 64
EPOCHS = 3
CHAINS_PER_STEP = 128
RATE = 0.2
# Characters of text labelled at a time.
TEXT_AT_ONCE = 1 << 21
LETTER, DIGIT = re.compile(r"[^\W\d_]"), re.compile(r"\d")


def _features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of all words and the place of each word's first one; the hashes of its longest n-grams and their words."""
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint64)
    spaces = np.flatnonzero(data == 32)
    at = np.arange(len(data) - 1)
    word = np.searchsorted(spaces, at, side="right") - 1
    # An n-gram may take in the spaces around its word but nothing beyond.
    room = spaces[word + 1] - at + 1
    grams, owner, gram = [], [], np.zeros(len(at), np.uint64)
    for n in range(1, LONGEST_GRAM + 1):
        gram = gram << np.uint64(8) | data[np.minimum(at + n - 1, len(data) - 1)]
        fits = room >= n
        grams.append(mixed(gram[fits] + np.uint64(n << 40)))
        owner.append(word[fits])
    longest = (grams[-1] >> np.uint64(32)).astype(np.intp) & KNOWN_BITS - 1, owner[-1]
    grams.append(mixed(np.array([hash_word(w) for w in words], np.uint64)))
    owner.append(np.arange(len(words)))
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    slots = (np.concatenate(grams)[order] & np.uint64(SLOTS - 1)).astype(np.intp)
    return slots, np.searchsorted(owner[order], np.arange(len(words))), *longest


def _with_letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Which words have letters of any script, and which of those have no digits."""
    found = np.zeros((2, len(words)), bool)
    for i, word in enumerate(words):
        text = word.decode("utf-8", "replace")
        found[0, i] = LETTER.search(text) is not None
        found[1, i] = found[0, i] and not DIGIT.search(text)
    return found[0], found[1]


def hash_word(word: bytes) -> int:
    """A number for a whole word, the same in every process."""
    return zlib.crc32(word) << 8 | len(word) & 255


@dataclass
class Chains:
    """Words of several texts laid out as chains: ``word[step, chain]`` is an index, -1 past a chain's end."""

    distinct: list[bytes]
    word: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Chains":
        index: dict[bytes, int] = {}
        found = [t.lower().encode("utf-8", "replace").split() for t in texts]
        ids = np.fromiter((index.setdefault(w, len(index)) for words in found for w in words), np.int64)
        sizes = np.array([len(words) for words in found], np.int64)
        place = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        chains = -(-sizes // CHAIN_WORDS)
        chain = np.repeat(np.cumsum(chains) - chains, sizes) + place // CHAIN_WORDS
        word = np.full((CHAIN_WORDS, int(chains.sum())), -1)
        word[place % CHAIN_WORDS, chain] = ids
        return cls(list(index), word, np.repeat(np.arange(len(texts)), chains))


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    known: np.ndarray

    def emissions(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The score of each language for each word, and each word's longest n-grams: all, and those that occurred in training.

        Words without letters say nothing, and the n-grams of words with digits are not counted.
        """
        if not words:
            return np.zeros((0, len(self.languages))), np.zeros((0, 2))
        slots, first, grams, owner = _features(words)
        lettered, counted = _with_letters(words)
        seen = (self.known[grams >> 3] >> (grams & 7).astype(np.uint8) & 1).astype(bool)
        groups = np.stack([np.bincount(owner, minlength=len(words)), np.bincount(owner[seen], minlength=len(words))], 1)
        return np.add.reduceat(self.weights[slots], first) * lettered[:, None], groups * counted[:, None]

    def marginals(self, emissions: np.ndarray, inside: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: the chance of each language per step and chain, and the expected changes within chains.

        Neighbouring chains with the same ``text`` are one sequence.
        """
        seen = np.exp(emissions - emissions.max(-1, keepdims=True))
        change = np.exp(self.transitions)
        before, after_last = self._carried(seen, inside, text, change)
        forward, backward = np.empty_like(seen), np.ones_like(seen)
        for t in range(len(seen)):
            forward[t] = seen[t] * (forward[t - 1] @ change if t else before)
            forward[t] /= forward[t].sum(-1, keepdims=True)
        backward[-1] = after_last
        pairs = np.zeros_like(change)
        for t in range(len(seen) - 2, -1, -1):
            after = seen[t + 1] * backward[t + 1]
            back = after @ change.T
            live = inside[t + 1][:, None]
            backward[t] = np.where(live, back / back.sum(-1, keepdims=True), backward[t + 1])
            weight = live / np.maximum((forward[t] * back).sum(-1, keepdims=True), 1e-300)
            pairs += (forward[t] * weight).T @ after * change
        chance = forward * backward
        return chance / chance.sum(-1, keepdims=True) * inside[..., None], pairs

    def _carried(self, seen: np.ndarray, inside: np.ndarray, text: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each chain, what the words of its text before it and after it say about its first and last word."""
        n, size = len(text), len(change)
        before, after = np.ones((n, size)), np.ones((n, size))
        place = np.arange(n) - np.searchsorted(text, text)
        if not place.any():
            return before, after
        # What each whole chain does to the sums that enter it.  The first word of a text follows no other.
        passed = np.where((place == 0)[:, None, None], np.eye(size), change) * seen[0][:, None, :]
        for t in range(1, len(seen)):
            moved = passed @ change * seen[t][:, None, :]
            passed = np.where(inside[t][:, None, None], moved / moved.max((1, 2), keepdims=True), passed)
        order = np.argsort(place, kind="stable")
        later_ones = np.split(order, np.searchsorted(place[order], np.arange(1, place.max() + 1)))[1:]
        reached = np.ones((n, size))
        for later in later_ones:
            sums = np.einsum("ij,ijk->ik", reached[later - 1], passed[later - 1])
            reached[later] = sums / sums.sum(-1, keepdims=True)
            before[later] = reached[later] @ change
        for later in reversed(later_ones):
            sums = np.einsum("ijk,ik->ij", passed[later], after[later])
            after[later - 1] = sums / sums.sum(-1, keepdims=True)
        return before, after

    def label(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The expected number of words of each language in each text, and the share of its letter groups that training had."""
        chains = Chains.of(texts)
        counts, groups = np.zeros((len(texts), len(self.languages))), np.zeros((len(texts), 2))
        if chains.word.size:
            inside = chains.word >= 0
            emissions, per_word = self.emissions(chains.distinct)
            chance, _ = self.marginals(emissions[chains.word], inside, chains.text)
            np.add.at(counts, chains.text, chance.sum(0))
            np.add.at(groups, chains.text, (per_word[chains.word] * inside[..., None]).sum(0))
        return counts, np.where(groups[:, 0] > 0, groups[:, 1] / np.maximum(groups[:, 0], 1), 1.0)


def fit(texts: list[str], languages: list[str]) -> Model:
    """A model fitted by stochastic gradient ascent on the likelihood of the texts' languages."""
    names = sorted(set(languages))
    model = Model(names, np.zeros((SLOTS, len(names)), np.float32), np.zeros((len(names), len(names))), np.zeros(KNOWN_BITS // 8, np.uint8))
    chains = Chains.of(texts)
    if not chains.distinct:
        return model
    lettered, _ = _with_letters(chains.distinct)
    truth = np.array([names.index(language) for language in languages], int)[chains.text]
    squares, random = np.full(model.weights.shape, 1e-2, np.float32), np.random.default_rng(0)
    for epoch in range(EPOCHS):
        order = random.permutation(chains.word.shape[1])
        for start in range(0, len(order), CHAINS_PER_STEP):
            some = order[start:start + CHAINS_PER_STEP]
            used, word = np.unique(chains.word[:, some], return_inverse=True)
            word, inside = word.reshape(CHAIN_WORDS, -1), chains.word[:, some] >= 0
            slots, first, grams, _ = _features([chains.distinct[i] for i in used])
            if epoch == 0:
                np.bitwise_or.at(model.known, grams >> 3, np.uint8(1) << (grams & 7).astype(np.uint8))
            emissions = np.add.reduceat(model.weights[slots], first) * lettered[used, None]
            # Chains are learned one by one, in any order.
            chance, pairs = model.marginals(emissions[word], inside, np.arange(len(some)))
            gold = np.eye(len(names))[truth[some]] * inside[..., None]
            per_word = np.zeros((len(used), len(names)))
            np.add.at(per_word, word, gold - chance)
            per_word *= lettered[used, None]
            gradient, each = np.zeros_like(model.weights), np.repeat(per_word, np.diff(np.append(first, len(slots))), axis=0)
            for k in range(len(names)):
                gradient[:, k] = np.bincount(slots, each[:, k], minlength=SLOTS)
            squares += gradient ** 2
            model.weights += RATE * gradient / np.sqrt(squares)
            stays = np.diag(np.bincount(truth[some], inside[1:].sum(0), minlength=len(names)))
            # Texts of one language never change it; the pull to zero keeps changes possible.
            model.transitions += RATE * ((stays - pairs) / max(1, inside[1:].sum()) - 0.01 * model.transitions)
    return model


def fit_model(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """A model fitted on about ``sample_rows`` rows of each language in ``docs`` (``doc_id``, ``text``, ``lang``).

    Rows are chosen by the hash of their id and text, so rows without an id are drawn like others.  Rows without a text or language are left out.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = labelled.groupBy("lang").count().withColumnRenamed("lang", "sampled_lang")
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.join(F.broadcast(counts), F.col("lang") == F.col("sampled_lang")).where(
        draw * F.col("count") < sample_rows).select("doc_id", "text", "lang").collect()
    sample.sort(key=lambda r: (str(r["doc_id"]), r["text"]))
    return fit([r["text"] for r in sample], [r["lang"] for r in sample])


def predict_languages(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score``, the language's share of the words, and ``known``, each share 0 to 1.

    ``known`` is the share of the text's letter groups that occurred in training.  It is low for a
    text in a language that was not learned, however many were.  A text that is null or
    has no letter is ``und`` with both at 0, and so is every text if no language was
    learned.  Columns of those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def labelled(texts: list[str | None]) -> Iterator[dict]:
        languages = shared.value.languages
        known = [bool(languages and t) and any(map(str.isalpha, t)) for t in texts]
        found = zip(*shared.value.label([t for t, k in zip(texts, known) if k]))
        for k in known:
            words, groups = next(found) if k else (None, 0.0)
            yield {"lang_pred": languages[int(words.argmax())] if k else UNKNOWN,
                   "score": float(words.max() / words.sum()) if k else 0.0, "known": float(groups)}

    @F.arrow_udf("struct<lang_pred:string,score:double,known:double>")
    def of(texts: pa.Array) -> pa.Array:
        rows, part, size = [], [], 0
        for t in texts.to_pylist():
            part.append(t)
            size += len(t or "")
            if size >= TEXT_AT_ONCE:
                rows.extend(labelled(part))
                part, size = [], 0
        rows.extend(labelled(part))
        return pa.array(rows, pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("known", pa.float64())]))

    found = docs.withColumn("lang_pred", of(F.col(text)))
    return found.withColumns({name: F.col(f"lang_pred.{name}") for name in ("score", "known", "lang_pred")})
