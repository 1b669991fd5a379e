"""Message checks, de-duplication and raw sessions on bodies built here.

All message bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from starsmith.operators import messages

T0 = dt.datetime(2024, 5, 6, 7, 8, 9)
FULL = '{"player_id": 7, "football": {"shooting": 50}, "medical": null, "social": null}'

BODIES = [
    (1, FULL, True, None, None),
    (2, "", False, "malformed", "malformed"),
    (3, "null", False, "malformed", "malformed"),
    (4, "[]", False, "malformed", "malformed"),
    (5, '{"player_id": 7, "football": {', False, "malformed", "malformed"),
    (6, FULL + "}", False, "malformed", "malformed"),
    (7, "{}", False, "missing_key", "missing_key"),
    (8, '{"player_id": 7, "football": null, "medical": null}', False, "missing_key", "missing_key"),
    (9, '{"Player_id": 7, "football": null, "medical": null, "social": null}', False, "missing_key", "missing_key"),
    (10, '{"player_id": null, "football": null, "medical": null, "social": null}', True, None, "null_player_id"),
    (11, '{"player_id": "7", "football": null, "medical": null, "social": null}', True, None, "null_player_id"),
    (12, '{"player_id": 28.0, "football": null, "medical": null, "social": null, "extra": 1}', True, None, None),
    (13, '{"social": null, "medical": null, "football": null, "player_id": 7.5}', True, None, "null_player_id"),
    (14, ' {"player_id": 3, "football": null, "medical": null, "social": null} ', True, None, None),
    (15, '{"player_id": 3, "football": null, "medical": null, "social": null} {}', False, "malformed", "malformed"),
    (16, '{"player_id": 4, "football": {"shooting": NaN, "passing": 10, "long_name": "a:NaN,"}, "medical": null, '
         '"social": null}', True, None, None),
    (17, '{"player_id": NaN, "football": null, "medical": null, "social": null}', True, None, "null_player_id"),
]


@pytest.fixture()
def table(spark):
    rows = [(mid, None, body, T0, T0) for mid, body, *_ in BODIES]
    # A re-delivery of message 1.
    rows.append((1, None, FULL, T0, T0))
    return spark.createDataFrame(rows, "msg_id bigint, player_key bigint, body string, sent_at timestamp_ntz, "
                                       "received_at timestamp_ntz")


def test_validate_messages(table):
    got = {r["msg_id"]: (r["valid"], r["reason"]) for r in messages.validate_messages(table).collect()}
    assert got == {mid: (valid, reason) for mid, _, valid, reason, _ in BODIES}
    assert messages.validate_messages(table).count() == len(BODIES) + 1


def test_quarantine_reasons(table):
    got = {r["msg_id"]: r["reason"] for r in messages.quarantine_messages(table).collect()}
    assert got == {mid: q for mid, _, _, _, q in BODIES if q is not None}


def test_quarantine_keeps_body_byte_for_byte(table):
    got = {r["msg_id"]: r["body"] for r in messages.quarantine_messages(table).collect()}
    assert got[15] == dict((m, b) for m, b, *_ in BODIES)[15]
    assert got[2] == ""


def test_dedupe_counts_deliveries(table):
    got = {r["msg_id"]: r["deliveries"] for r in messages.dedupe_messages(table).collect()}
    assert got[1] == 2 and got[2] == 1 and len(got) == len(BODIES)


def test_raw_sessions_and_features(table):
    raw = messages.ingest_messages(table)
    got = {r["msg_id"]: r for r in raw.collect()}
    assert sorted(got) == [1, 12, 14, 16]
    assert got[12]["player_id"] == 28
    assert got[1]["session_id"] == "raw-session-7-20240506070809"
    assert got[1]["created_at"] == T0
    assert len(got[1]["records"]) == 1
    prepared = {r["msg_id"]: r for r in messages.prepare_sessions(raw).collect()}
    assert prepared[1]["skill_overall"] == 10.0
    assert prepared[12]["skill_overall"] == 0.0 and prepared[12]["injuries_impact_score"] == 0.0
    # A bare NaN rating counts as 0.
    assert prepared[16]["skill_overall"] == 2.0
    assert got[16]["records"][0]["football"]["long_name"] == "a:NaN,"


def test_ingest_stage_writes_both_outcomes_once(spark, table, scratch):
    from compare import rows_of_spark
    from starsmith.plans import stages
    raw = stages.ingest(spark, table, scratch)
    assert rows_of_spark(raw.drop("records")) == rows_of_spark(messages.ingest_messages(table).drop("records"))
    assert rows_of_spark(stages.read_quarantine(spark, scratch)) == rows_of_spark(messages.quarantine_messages(table))


def test_ingest_rerun_replaces_both_outcomes(spark, table, scratch):
    from starsmith.plans import stages
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        stages.ingest(spark, table, scratch)
        # A second run over accepted messages only must not keep the first run's rejects.
        accepted_only = table.where("msg_id in (1, 12, 14, 16)")
        stages.ingest(spark, accepted_only, scratch)
        assert stages.read_quarantine(spark, scratch).count() == 0
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_acceptance_and_inputs_of_unusual_json(spark):
    # Made-up bodies: what strict JSON allows is accepted, the rest is malformed.
    rest = '"football": {"shooting": "50"}, "medical": null, "social": {"number_of_likes": 10.5}'
    bodies = {
        1: ('{"player_id": 5, %s}' % rest, None, 5),
        2: ("{'player_id': 5, %s}" % rest, "malformed", None),
        3: ('{"player_id": 5, "note": "a\nb", %s}' % rest, "malformed", None),
        4: ('{"player_id": 4, "player_id": 7, %s}' % rest, None, 7),
        5: ('{"player_id": 8, "x": {"a": 1, "a": 2}, %s}' % rest, None, 8),
        6: ('{"player_id": 9007199254740993, %s}' % rest, None, 9007199254740993),
        7: ('{"player_id": 5, %s} x' % rest, "malformed", None),
        8: ('{"player_id": "5", %s}' % rest, "null_player_id", None),
        9: ('{"player_id": 28.0, %s}' % rest, None, 28),
        10: ('{"player_id": NaN, %s}' % rest, "null_player_id", None),
    }
    rows = [(i, body) for i, (body, _, _) in bodies.items()]
    messages_df = spark.createDataFrame(rows, "msg_id bigint, body string").selectExpr(
        "msg_id", "0L AS player_key", "body", "timestamp_ntz'2024-01-01' AS sent_at", "timestamp_ntz'2024-01-01' AS received_at")
    checked = {r["msg_id"]: (r["reason"], r["body_player_id"]) for r in messages.checked(messages_df).collect()}
    assert checked == {i: (reason, player) for i, (_, reason, player) in bodies.items()}
    inputs = messages.extract_inputs(messages.ingest_messages(messages_df)).collect()
    assert {r["msg_id"] for r in inputs} == {i for i, (_, reason, _) in bodies.items() if reason is None}
    assert all(r["shooting"] == 50.0 and r["number_of_likes"] == 10.5 and r["days_missed"] == 0 for r in inputs)
