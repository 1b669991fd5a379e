"""Secret scanning with a trigram inverted index.

A text can only match a rule such as ``token = "..."`` if it holds certain
trigrams (``tok``, ``oke``, ``ken``).  ``trigram_query`` derives those trigrams
from the rule's pattern, the index lists the documents of each trigram, and
intersecting the lists leaves few candidates whose texts are then searched.
Rules without mandatory trigrams search every text.  Everything runs in column
expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.llm.common import set_aside

# Documents per index segment: the longest posting list.
SEGMENT_ROWS = 1024
NO_SPANS = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


BASE_RULES = (
    Rule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Credentials with a fixed shape that need no keyword beside them.
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("url_login", r"://[A-Za-z0-9._~%-]+:[A-Za-z0-9._~%!$&*+=-]+@"),
)
RULES = BASE_RULES + MORE_RULES


def _strings(item: tuple, limit: int = 8) -> set[str] | None:
    """Every text that a part of a pattern matches, in lower case; None if there are many."""
    name, value = str(item[0]), item[1]
    if name == "LITERAL":
        return {chr(value).lower()}
    if name == "IN":
        if any(str(part) != "LITERAL" for part, _ in value):
            return None
        found = {chr(code).lower() for _, code in value}
    elif name == "SUBPATTERN":
        found = _sequence(value[-1])
    elif name == "BRANCH":
        options = [_sequence(option) for option in value[1]]
        found = None if None in options else set().union(*options)
    elif name == "MAX_REPEAT" and value[1] == 1:
        once = _sequence(value[2])
        found = once if value[0] or once is None else once | {""}
    else:
        return None
    return found if found is not None and len(found) <= limit else None


def _sequence(items) -> set[str] | None:
    found = {""}
    for item in items:
        options = _strings(item)
        if options is None:
            return None
        found = {a + b for a in found for b in options}
    return found


def trigram_query(pattern: str) -> list[list[str]]:
    """The trigrams a match of ``pattern`` must hold, as alternatives of trigrams needed together.

    Trigrams are in lower case.  An empty list means that some match holds no
    particular trigram, so every text must be searched.
    """
    clauses, runs = {frozenset()}, {""}

    def closed() -> set[frozenset[str]]:
        needed = {frozenset(run[i:i + 3] for i in range(len(run) - 2)) for run in runs}
        both = {a | b for a in clauses for b in needed}
        return {c for c in both if not any(other < c for other in both)}

    for item in _parser.parse(pattern):
        options = _strings(item)
        if options is None:
            clauses, runs = closed(), {""}
        else:
            runs = {a + b for a in runs for b in options}
    return [] if frozenset() in closed() else sorted(sorted(c) for c in closed())


def trigram_index(docs: DataFrame, trigrams: list[str], segments: int) -> DataFrame:
    """Postings: for each segment of the documents and trigram, the keys of the texts that hold it.

    ``docs`` has ``doc_key`` and ``text``.  Only trigrams that some rule asks for are indexed.
    """
    folded = docs.select("doc_key", F.lower("text").alias("folded"))
    held = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams]))
    # A plain explode would add a filter on the array, which repeats the search for trigrams.
    return (
        folded.select("doc_key", F.explode_outer(held).alias("trigram")).where(F.col("trigram").isNotNull())
        .groupBy(F.pmod("doc_key", F.lit(segments)).alias("segment"), "trigram")
        .agg(F.collect_set("doc_key").alias("postings"))
    )


def candidates(index: DataFrame, queries: dict[str, list[list[str]]]) -> DataFrame:
    """``doc_key`` and the kinds whose trigram query the document's postings satisfy."""
    lists = index.groupBy("segment").agg(
        F.map_from_entries(F.collect_list(F.struct("trigram", "postings"))).alias("lists"))
    none = F.array().cast("array<bigint>")

    def satisfied(clauses: list[list[str]]) -> Column:
        each = [reduce(F.array_intersect, [F.coalesce(F.try_element_at("lists", F.lit(t)), none) for t in clause])
                for clause in clauses]
        return reduce(F.array_union, each)

    per_kind = F.array(*[F.struct(F.lit(kind).alias("kind"), satisfied(clauses).alias("keys"))
                         for kind, clauses in queries.items()])
    return (
        lists.select(F.explode(per_kind).alias("found"))
        .select("found.kind", F.explode("found.keys").alias("doc_key"))
        .groupBy("doc_key").agg(F.collect_set("kind").alias("kinds"))
    )


def running_sum(numbers: Column, block: int = 256) -> Column:
    """The sums of an array's first 1, 2, ... elements, block by block so that long arrays stay cheap."""
    def scan(values: Column, start: Column) -> Column:
        empty = F.struct(start.cast("bigint").alias("total"), F.array().cast("array<bigint>").alias("sums"))
        return F.aggregate(values, empty, lambda acc, x: F.struct(
            (acc["total"] + x).alias("total"), F.concat(acc["sums"], F.array(acc["total"] + x)).alias("sums")),
            lambda acc: acc["sums"])

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / block).cast("int")),
                         lambda b: F.slice(numbers, b * block + 1, F.lit(block)))
    sums = F.transform(blocks, lambda values: scan(values, F.lit(0)))
    before = F.concat(F.array(F.lit(0).cast("bigint")),
                      scan(F.transform(sums, lambda s: F.element_at(s, -1)), F.lit(0)))
    return F.flatten(F.zip_with(sums, F.slice(before, 1, F.size(sums)), lambda s, start: F.transform(s, lambda x: x + start)))


def _searched(rows: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``rows`` with a column of matches for each rule, null where the index rules them out."""
    # Keys that clash or repeat only add candidates, and every candidate's text is searched.
    rows = rows.withColumn("doc_key", F.xxhash64(*rows.columns))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: clauses for kind, clauses in queries.items() if clauses}
    kinds = F.array().cast("array<string>")
    if indexed:
        trigrams = sorted({t for clauses in indexed.values() for clause in clauses for t in clause})
        segments = rows.count() // SEGMENT_ROWS + 1
        found = candidates(trigram_index(rows, trigrams, segments), indexed)
        rows, kinds = rows.join(found, "doc_key", "left"), F.coalesce("kinds", kinds)
    for i, rule in enumerate(rules):
        searched = F.array_contains(kinds, rule.kind) if rule.kind in indexed else F.lit(True)
        matched = F.when(searched, F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)))
        rows = rows.withColumn(f"match_{i}", matched)
    return rows


def _kept(rule: Rule, match: Column) -> Column:
    """For each match of a rule, whether its value is long enough."""
    values = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)) if rule.group else match
    return F.transform(values, lambda value: F.length(value) >= rule.min_length)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: the spans of all secrets, by start and then by the rules' order.

    A span has ``kind``, ``start`` and ``end`` in code points, end exclusive.
    Matches of one rule do not overlap; those of two rules may.  A null text is
    empty.  Repeated rows and rows with null columns each keep their own result,
    and a ``secrets`` column of the input is replaced.
    """
    rows, names = set_aside(docs, text)
    rows = _searched(rows, rules)
    spans = []
    for i, rule in enumerate(rules):
        match = F.col(f"match_{i}")
        gaps = F.transform(F.split("text", rule.pattern, -1), lambda gap: F.length(gap))
        lengths = F.transform(match, lambda m: F.length(m))
        # A match starts after all earlier gaps and matches.
        steps = F.zip_with(F.slice(gaps, 1, F.size(match)), F.concat(F.array(F.lit(0)), lengths),
                           lambda gap, length: F.coalesce(gap, F.lit(0)) + F.coalesce(length, F.lit(0)))
        starts = F.slice(running_sum(F.col(f"steps_{i}")), 1, F.size(match))
        rows = rows.withColumn(f"steps_{i}", F.when(F.size(match) > 0, steps))
        ends = F.zip_with(starts, lengths, lambda start, length: F.struct(
            start.alias("start"), F.lit(i).alias("rank"), F.lit(rule.kind).alias("kind"), (start + length).alias("end")))
        flagged = F.zip_with(ends, _kept(rule, match), lambda span, keep: F.when(keep, span))
        spans.append(F.when(F.size(match) > 0, F.array_compact(flagged)).otherwise(F.array().cast(NO_SPANS)))
    others = [F.col(name).alias(c) for c, name in names.items() if c != "secrets"]
    found = F.transform(F.array_sort(F.concat(*spans)), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return rows.select(*others, found.alias("secrets"))


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by its kind in brackets; other columns stay.

    Rules apply in order, each to what the earlier ones left.  A null text stays null.
    """
    rows, names = set_aside(docs, text)
    rows = _searched(rows, rules)
    for i, rule in enumerate(rules):
        match = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
        marked = F.zip_with(match, _kept(rule, match), lambda m, keep: F.when(keep, F.lit(f"[{rule.kind}]")).otherwise(m))
        pieces = F.zip_with(F.split("text", rule.pattern, -1), marked,
                            lambda gap, m: F.concat(gap, F.coalesce(m, F.lit(""))))
        rows = rows.withColumn("text", F.when(F.size(f"match_{i}") > 0, F.array_join(pieces, "")).otherwise(F.col("text")))
    return rows.select(*[F.col(name).alias(c) for c, name in names.items()])
