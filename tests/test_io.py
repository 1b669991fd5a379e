"""CSV sources and JSON Lines documents: names, missing cells, order and nulls."""

from __future__ import annotations

import json
import os

import pytest

from starsmith.sources import csv, json_io


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_social_csv_binds_by_name_and_keeps_order(spark, scratch):
    # Made-up social rows with reordered and extra columns, NA tokens and 28.0 integers.
    text = "numberOfFollowers,extra,id_player,numberOfLikes,short_name\n"
    rows = [f"{10 * i}.0,x,{i % 3},{i},  Name {i} " for i in range(50)]
    rows[5] = "NA,x,2,,Ñame"
    _write(f"{scratch}/social.csv", text + "\n".join(rows) + "\n")
    df = csv.read_social_csv(spark, f"{scratch}/social.csv")
    got = sorted(df.collect(), key=lambda r: r["src_ord"])
    assert [r["src_ord"] for r in got] == list(range(50))
    assert got[0]["number_of_followers"] == 0 and got[3]["number_of_followers"] == 30
    assert got[5]["number_of_followers"] is None and got[5]["number_of_likes"] is None
    assert got[5]["short_name"] == "Ñame" and got[7]["short_name"] == "  Name 7 "
    assert [r["player_id"] for r in got[:4]] == [0, 1, 2, 0]


def test_csv_positions_follow_file_order_across_splits(spark, scratch):
    folder = f"{scratch}/many"
    os.makedirs(folder)
    for part in range(3):
        lines = [f"{part * 1000 + i},{i}.0,{i},n{i}" for i in range(400)]
        _write(f"{folder}/part-{part}.csv", "id_player,numberOfLikes,numberOfFollowers,short_name\n" + "\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = csv.read_social_csv(spark, folder)
        got = [r["player_id"] for r in df.orderBy("src_ord").collect()]
        ords = sorted(r["src_ord"] for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [p * 1000 + i for p in range(3) for i in range(400)]
    assert ords == list(range(1200))


def test_csv_missing_column_fails(spark, scratch):
    _write(f"{scratch}/bad.csv", "id_player,numberOfLikes\n1,2\n")
    with pytest.raises(ValueError, match="number_of_followers"):
        csv.read_social_csv(spark, f"{scratch}/bad.csv")


def test_json_lines_write_nulls_and_replace(spark, scratch):
    rows = [(1, "a", 7, 1.5, None, 2.0), (2, None, 8, None, None, None)]
    df = spark.createDataFrame(rows, "seq bigint, session_id string, player_id bigint, skill_overall double, "
                                     "social_influence_score double, injuries_impact_score double")
    path = f"{scratch}/out"
    json_io.write_json(json_io.session_documents(df), path)
    json_io.write_json(json_io.session_documents(df.limit(1)), path)
    lines = [json.loads(line) for f in sorted(os.listdir(path)) if f.endswith(".json")
             for line in open(f"{path}/{f}", encoding="utf-8")]
    assert len(lines) == 1
    assert lines[0] == {"seq": 1, "session_id": "a", "player_id": 7,
                        "features": {"skill_overall": 1.5, "social_influence_score": None,
                                     "injuries_impact_score": 2.0}}


def test_json_array_documents_keep_element_order(spark, scratch):
    from starsmith.sources import schemas
    # Made-up stored sessions as one indented array document.
    docs = [{"seq": i, "session_id": f"raw-session-{i}-20240101000000", "player_id": i, "skill_overall": None,
             "social_influence_score": 1.0, "injuries_impact_score": 2.0, "stored_at": None} for i in (5, 3, 9)]
    with open(f"{scratch}/store.json", "w", encoding="utf-8") as fh:
        json.dump(docs, fh, indent=4)
    got = json_io.read_json_arrays(spark, f"{scratch}/store.json", schemas.SESSION_STORE).orderBy("position").collect()
    assert [(r["position"], r["seq"]) for r in got] == [(0, 5), (1, 3), (2, 9)]
    assert got[0]["skill_overall"] is None


def test_cleared_buffer_starts_a_new_window(spark, scratch):
    from pyspark.sql import functions as F
    from starsmith.sources import history, schemas
    path = f"{scratch}/buffer"
    rows = spark.createDataFrame([(1, "a", 3, 3), (2, "b", 4, 5)], "player_id bigint, session_id string, "
                                 "expert_label int, classifier_label int")
    history.append(spark, path, schemas.LABEL_BUFFER, rows, ["player_id"], "buffered_at")
    assert history.clear(spark, path, schemas.LABEL_BUFFER) == 1
    assert history.read_window(spark, path, schemas.LABEL_BUFFER).count() == 0
    history.append(spark, path, schemas.LABEL_BUFFER, rows.limit(1), ["player_id"],
                   "buffered_at")
    window = history.read_window(spark, path, schemas.LABEL_BUFFER).collect()
    assert [(r["seq"], r["session_id"]) for r in window] == [(2, "a")]
    assert history.read_history(spark, path, schemas.LABEL_BUFFER).count() == 3


def test_football_and_medical_csv(spark, scratch):
    # Made-up rows; the medical file carries date_of_death in sixth place, which is not read.
    _write(f"{scratch}/football.csv",
           "player_id,short_name,long_name,age,height_cm,weight_kg,club_name,league_name,nationality_name,"
           "preferred_foot,overall,potential,shooting,passing,dribbling,defending,physic,extra\n"
           "7,A. B, Ana Bé ,28.0,180,,Club,Liga,X,right,70,75,60,NA,65,40,\n")
    row = csv.read_football_csv(spark, f"{scratch}/football.csv").first()
    assert (row["player_id"], row["src_ord"], row["age"], row["long_name"]) == (7, 0, 28, " Ana Bé ")
    assert row["weight_kg"] is None and row["passing"] is None and row["shooting"] == 60.0
    _write(f"{scratch}/medical.csv",
           "player_id,player_name,position,main_position,current_club_name,date_of_death,days_missed,"
           "games_missed,injury_reason,season_name\n"
           "9,P,Attack,Centre-Forward,Club,2020-01-01,120.0,14,knee|ankle,20/21|21/22\n")
    med = csv.read_medical_csv(spark, f"{scratch}/medical.csv")
    assert "date_of_death" not in med.columns
    row = med.first()
    assert (row["days_missed"], row["games_missed"], row["injury_reason"]) == (120.0, 14.0, "knee|ankle")


def test_json_lines_read_back_with_declared_schema(spark, scratch):
    from starsmith.sources import schemas
    rows = [(1, "a", 7, None, 2.5, 3.0, None)]
    df = spark.createDataFrame(rows, schemas.SESSION_STORE)
    json_io.write_json(df, f"{scratch}/docs")
    back = json_io.read_json(spark, f"{scratch}/docs", schemas.SESSION_STORE).collect()
    assert [tuple(r) for r in back] == rows
    _write(f"{scratch}/docs/bad.json", '{"seq": 1, "session_id": \n')
    with pytest.raises(Exception):
        json_io.read_json(spark, f"{scratch}/docs", schemas.SESSION_STORE).collect()


def test_scans_bind_by_name_and_reject_gaps(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from starsmith.sources import tables
    # Made-up social rows: columns reordered, one extra column, one null player_id.
    folder = f"{scratch}/tables"
    os.makedirs(folder)
    good = pa.table({"number_of_followers": pa.array([5, 6], pa.int64()), "extra": ["x", "y"],
                     "short_name": [" A ", "B"], "src_ord": pa.array([0, 1], pa.int64()),
                     "number_of_likes": pa.array([1, None], pa.int64()), "player_id": pa.array([7, 8], pa.int64())})
    pq.write_table(good, f"{folder}/social_stats.parquet")
    rows = tables.scan_social(spark, f"{folder}/social_stats.parquet").orderBy("src_ord").collect()
    assert [tuple(r) for r in rows] == [(7, 0, " A ", 1, 5), (8, 1, "B", None, 6)]
    pq.write_table(good.drop(["number_of_likes"]), f"{folder}/missing.parquet")
    with pytest.raises(ValueError, match="number_of_likes"):
        tables.scan_social(spark, f"{folder}/missing.parquet")
    bad = good.set_column(5, "player_id", pa.array([7, None], pa.int64()))
    pq.write_table(bad, f"{folder}/null_key.parquet")
    with pytest.raises(Exception, match="player_id is null"):
        tables.scan_social(spark, f"{folder}/null_key.parquet").collect()


def test_csv_cells_with_quotes_commas_and_line_breaks(spark, scratch):
    # Made-up rows; the same text is read as a file and as a table of file contents.
    text = ('short_name,id_player,numberOfLikes,numberOfFollowers,extra\n"He ""Ace"" X, jr",1,5,28.0,\n'
            '"two\nlines",2,NA,"7",x\n,3,,"nan",\n')
    want = [(1, 'He "Ace" X, jr', 5, 28), (2, "two\nlines", None, 7), (3, None, None, None)]
    _write(f"{scratch}/quoted.csv", text)
    files = spark.createDataFrame([(4, "social", text)], "file_id bigint, source string, content string")
    for df in (csv.read_social_csv(spark, f"{scratch}/quoted.csv"), csv.parse_sources(files)[2]):
        assert [tuple(r[c] for c in ("player_id", "short_name", "number_of_likes", "number_of_followers"))
                for r in df.orderBy("src_ord").collect()] == want


@pytest.mark.parametrize("row", ["n,1,abc,2", "n,1,1.7,2", "n,NA,1,2", "n,1,2,3,4"])
def test_csv_rows_that_fail_the_job(spark, row):
    # Made-up rows: a word and a fraction in a count, a missing id, a cell too many.
    text = f"short_name,id_player,numberOfLikes,numberOfFollowers\n{row}\n"
    files = spark.createDataFrame([(1, "social", text)], "file_id bigint, source string, content string")
    with pytest.raises(Exception, match="is no number|player_id is null|more cells"):
        csv.parse_sources(files)[2].collect()


def test_delivered_files_equal_a_plain_csv_reader(spark, data_dir):
    import csv as plain
    import io

    from starsmith.sources import tables
    files = tables.load(spark, f"{data_dir}/sf0.001", "source_files")
    got = [(r["player_id"], r["long_name"], r["overall"]) for r in csv.parse_sources(files)[0].orderBy("src_ord").collect()]
    want = []
    for row in files.where("source = 'football'").orderBy("file_id").collect():
        for r in plain.DictReader(io.StringIO(row["content"], newline="")):
            name, overall = (None if r[c] in csv.MISSING_TOKENS else r[c] for c in ("long_name", "overall"))
            want.append((int(float(r["player_id"])), name, None if overall is None else float(overall)))
    assert got == want and len(got) > 50


def test_a_file_of_many_records_fits_in_memory(spark):
    # Made-up rows; if each record carried the whole file, these would take over 40 GB.
    n = 40_000
    text = "short_name,id_player,numberOfLikes,numberOfFollowers\n" + "".join(f"n{i},{i},{2 * i},7\n" for i in range(n))
    files = spark.createDataFrame([(3, "social", text)], "file_id bigint, source string, content string")
    got = csv.parse_sources(files)[2].selectExpr(
        "count(*)", "sum(number_of_likes)", "count_if(short_name = concat('n', player_id))",
        f"count_if(src_ord = shiftleft(3L, {csv.RECORD_BITS}) + player_id + 1)").first()
    assert tuple(got) == (n, n * (n - 1), n, n)
