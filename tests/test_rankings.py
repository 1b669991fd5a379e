"""Unbeaten players, changes of deliveries and messages during errors against plain searches."""

from __future__ import annotations

import csv
import io
import math
import random
import re

import pytest

from starsmith.operators import deliveries, incidents, merge, rankings
from starsmith.plans import queries as q
from starsmith.sources import csv as source_csv
from starsmith.sources import schemas, tables


@pytest.mark.parametrize("levels", [3, 12, 1000])
def test_unbeaten_against_all_pairs(spark, monkeypatch, levels):
    monkeypatch.setattr(rankings, "FIRST_RIVALS", 5)
    rng = random.Random(levels)
    rows = [(i, *[rng.choice([None, float("nan"), *map(float, range(levels))]) if rng.random() < 0.1 else float(rng.randrange(levels))
                  for _ in range(3)]) for i in range(300)]
    rows += rows[:3]
    clean = [(row[0], *[0.0 if x is None or math.isnan(x) else x for x in row[1:]]) for row in rows]
    want = sorted(row for row in clean if not any(all(o > x for o, x in zip(other[1:], row[1:])) for other in clean))
    frame = spark.createDataFrame(rows, "player_id bigint, a double, b double, c double")
    assert sorted(tuple(r) for r in rankings.unbeaten(frame, ("a", "b", "c")).collect()) == want


def test_names_ignore_case_and_unicode_space(spark):
    rows = [(1, " Liga 　", 5.0, 1.0), (2, "LIGA", 5.0, 2.0), (3, "liga\t", 4.0, 9.0), (4, " ", 9.0, 9.0), (5, None, 9.0, 9.0)]
    frame = spark.createDataFrame(rows, "player_id bigint, league string, predicted_overall_score double, skill_overall double")
    best = rankings.best_by_league(frame, 2).orderBy("league_rank").collect()
    assert [(r["league_name"], r["league_rank"], r["player_id"]) for r in best] == [("liga", 1, 2), ("liga", 2, 1)]


def test_short_slots_find_the_same_messages(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    buffer, messages = tables.load(spark, path, "label_buffer"), tables.load(spark, path, "player_messages")
    found = [sorted(tuple(r) for r in incidents.messages_during_errors(buffer, messages, minutes).collect()) for minutes in (7, 60, 5000)]
    assert found[0] == found[1] == found[2] and found[0]


def plain_records(files, source: str) -> dict[int, dict]:
    """The last record of each player in a source's files, read with Python's csv module."""
    last = {}
    for file in sorted((f for f in files if f["source"] == source), key=lambda f: f["file_id"]):
        for record in csv.DictReader(io.StringIO(file["content"], newline="")):
            record = {source_csv.SOCIAL_HEADER.get(k, k): v for k, v in record.items()}
            last[int(float(record["player_id"]))] = record
    return last


def test_delivery_changes_against_plain_python(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    files = tables.load(spark, path, "source_files").collect()
    stored_names = {"football": "football_players", "medical": "medical_records", "social": "social_stats"}
    kinds = {"football": schemas.FOOTBALL, "medical": schemas.MEDICAL, "social": schemas.SOCIAL}
    want = {}
    for source, table in stored_names.items():
        stored = {}
        for row in sorted(tables.load(spark, path, table).collect(), key=lambda r: r["src_ord"]):
            stored[row["player_id"]] = row
        for player, record in plain_records(files, source).items():
            old, differ = stored.get(player), []
            for field in kinds[source].fields:
                if old is None or field.name in ("player_id", "src_ord"):
                    continue
                new = None if record[field.name] in source_csv.MISSING_TOKENS else record[field.name]
                held = old[field.name]
                if field.dataType.typeName() != "string":
                    new = None if new is None else float(new)
                    held = None if held is None or math.isnan(held) else float(held)
                if new != held:
                    differ.append(field.name)
            want[source, player] = ("new" if old is None else "changed" if differ else "unchanged", sorted(differ))
    found = {(r["source"], r["player_id"]): (r["change"], r["changed_columns"]) for r in q.delivery_changes(spark, path).collect()}
    assert found == want and "changed" in {change for change, _ in want.values()}
    delivered = dict(zip(stored_names, source_csv.parse_sources(tables.load(spark, path, "source_files"))))
    nothing = {source: rows.limit(0) for source, rows in delivered.items()}
    for stored, change in ((delivered, "unchanged"), (nothing, "new")):
        rows = deliveries.delivery_changes(delivered, stored).select("change", "changed_columns").distinct().collect()
        assert [tuple(r) for r in rows] == [(change, [])]


def test_csv_quotes_are_read_as_python_reads_them(spark):
    rng = random.Random(8)
    pieces = ["a", "b", '"', '""', " ", '"x"', "6'2\" tall", '"q,""r""\ns"', ",", "\n"]
    header = "player_id,short_name,number_of_likes,number_of_followers"
    contents = [header + "\n7,6'2\" tall,1,2\n8,\"Ann, \"\"A\"\"\",3,4\n"]
    for _ in range(400):
        name = "".join(rng.choices(pieces[:8], k=rng.randint(0, 5)))
        contents.append(f"{header}\n1,{name},5,6\n2,b,5,6\n")
    want = []
    for i, content in enumerate(contents):
        records = [r for r in csv.reader(io.StringIO(content, newline="")) if r][1:]
        # Names that swallow the numbers behind them are no valid records.
        if all(len(r) == 4 and r[3].isdigit() for r in records):
            want += [(i, int(r[0]), None if r[1] in source_csv.MISSING_TOKENS else r[1]) for r in records]
    valid = {i for i, _, _ in want}
    files = spark.createDataFrame([(i, "social", content) for i, content in enumerate(contents) if i in valid], schemas.SOURCE_FILES)
    rows = source_csv.parse_source_csv(files, schemas.SOCIAL).collect()
    assert sorted((r["src_ord"] >> source_csv.RECORD_BITS, r["player_id"], r["short_name"] or "") for r in rows) == sorted(
        (i, player, name or "") for i, player, name in want) and len(valid) > 100


def test_changes_of_a_long_delivered_file(spark):
    # Made-up rows; every third player is new, and every other stored one got more likes.
    n = 40_000
    text = "id_player,short_name,numberOfLikes,numberOfFollowers\n" + "".join(f"{i},n{i},{i % 2},7\n" for i in range(n))
    files = spark.createDataFrame([(1, "social", text)], "file_id bigint, source string, content string")
    empty = [spark.createDataFrame([], kind) for kind in (schemas.FOOTBALL, schemas.MEDICAL)]
    social = spark.range(n).where("id % 3 > 0").selectExpr(
        "id AS player_id", "id AS src_ord", "concat('n', id) AS short_name", "0L AS number_of_likes", "7L AS number_of_followers")
    found = deliveries.delivery_changes(dict(zip(merge.SOURCES, source_csv.parse_sources(files))), dict(zip(merge.SOURCES, (*empty, social))))
    counts = {r["change"]: r["count"] for r in found.groupBy("change").count().collect()}
    assert counts == {"new": len(range(0, n, 3)), "changed": sum(i % 3 > 0 and i % 2 for i in range(n)),
                      "unchanged": sum(i % 3 > 0 and not i % 2 for i in range(n))}


def test_delivered_files_are_read_once_for_all_sources(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    files = tables.load(spark, path, "source_files")
    rows = source_csv.parse_player_rows(files)
    one_by_one = merge.player_rows(*source_csv.parse_sources(files))
    assert rows.columns == one_by_one.columns and rows.count() == one_by_one.count() > 0
    assert rows.exceptAll(one_by_one).isEmpty()
    plan = q.delivery_changes(spark, path)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[[^]]*content#", plan)) == 1
