"""Reference SQL of the table-folder jobs, for checking them in a second engine.

Each constant is one query over the pipeline's tables registered as views under
their table names.  The text is plain SQL as DuckDB reads it (``QUALIFY``,
``printf``, ``json_*`` functions); it states what a job returns, row for row, and
the tests compare each job's output with it.  Rounding to two places is
``printf('%.2f', x)``, which rounds the exact binary value with ties to even, as
the jobs do.
"""

from __future__ import annotations


def _r2(x: str) -> str:
    return f"(CASE WHEN isfinite({x}) THEN printf('%.2f', {x})::DOUBLE ELSE {x} END)"


def _band(x: str) -> str:
    return f"(CASE WHEN {x} < 20 THEN 1 WHEN {x} < 40 THEN 2 WHEN {x} < 60 THEN 3 WHEN {x} < 80 THEN 4 ELSE 5 END)"


def _is_nan(x: str) -> str:
    # Any NaN bit pattern: neither finite nor infinite.
    return f"(NOT isfinite({x}) AND NOT isinf({x}))"


def _zf(x: str) -> str:
    return f"coalesce(CASE WHEN {_is_nan(f'({x})::DOUBLE')} THEN 0.0::DOUBLE ELSE ({x})::DOUBLE END, 0.0::DOUBLE)"


def _skill(p: str = "") -> str:
    return "(" + " + ".join(_zf(f"{p}{c}") for c in ("shooting", "passing", "dribbling", "defending", "physic")) + ") / 5.0::DOUBLE"


def _social(likes: str, followers: str) -> str:
    return f"(0.7::DOUBLE * {_zf(followers)} + 0.3::DOUBLE * {_zf(likes)})"


def _injuries(days: str, games: str) -> str:
    return f"(0.7::DOUBLE * {_zf(games)} + 0.3::DOUBLE * {_zf(days)})"


def _clamped(s: str = "skill_overall", so: str = "social_influence_score", inj: str = "injuries_impact_score") -> str:
    raw = (f"(0.6::DOUBLE * coalesce({s}, 0.0) + 0.3::DOUBLE * coalesce({so}, 0.0) / 1000::DOUBLE"
           f" - 0.1::DOUBLE * coalesce({inj}, 0.0) / 100::DOUBLE)")
    return f"(CASE WHEN {_is_nan(raw)} THEN 0.0 WHEN {raw} < 0 THEN 0.0 WHEN {raw} > 100 THEN 100.0 ELSE {raw} END)"


def _latest(table: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY src_ord DESC) = 1)"


_ERR = "(NOT (expert_label IS NOT DISTINCT FROM classifier_label))"

_MERGED = f"""merged AS (
  SELECT coalesce(f.player_id, m.player_id, s.player_id) AS player_id,
         {_r2(_skill('f.'))} AS skill_overall,
         {_r2(_social('s.number_of_likes', 's.number_of_followers'))} AS social_influence_score,
         {_r2(_injuries('m.days_missed', 'm.games_missed'))} AS injuries_impact_score
  FROM {_latest('football_players')} f
  FULL JOIN {_latest('medical_records')} m ON f.player_id = m.player_id
  FULL JOIN {_latest('social_stats')} s ON coalesce(f.player_id, m.player_id) = s.player_id)"""

_ACCEPTED = """msgs AS (SELECT * FROM player_messages QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY received_at) = 1),
chk AS (
  SELECT *,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS wf
  FROM msgs),
chk2 AS (
  SELECT *,
         CASE WHEN wf THEN list_has_all(json_keys(body), ['player_id', 'football', 'medical', 'social']) ELSE false END AS valid,
         CASE WHEN wf THEN json_type(body, '$.player_id') END AS pid_type
  FROM chk),
chk3 AS (
  SELECT *,
         CASE WHEN valid AND pid_type IN ('BIGINT', 'UBIGINT') THEN json_extract_string(body, '$.player_id')::BIGINT
              WHEN valid AND pid_type = 'DOUBLE'
                   AND json_extract_string(body, '$.player_id')::DOUBLE = floor(json_extract_string(body, '$.player_id')::DOUBLE)
                THEN json_extract_string(body, '$.player_id')::DOUBLE::BIGINT END AS pid
  FROM chk2),
accepted AS (
  SELECT msg_id, pid AS player_id, received_at, body,
         'raw-session-' || pid::VARCHAR || '-' || strftime(received_at, '%Y%m%d%H%M%S') AS session_id
  FROM chk3 WHERE valid AND pid IS NOT NULL)"""


def _num(path: str) -> str:
    return f"TRY_CAST(json_extract_string(body, '{path}') AS DOUBLE)"


_INPUTS = """inputs AS (
  SELECT msg_id, session_id, player_id, received_at, """ + ",\n         ".join(
    f"{_zf(_num('$.' + src + '.' + c))} AS {c}"
    for src, cols in (("football", ("shooting", "passing", "dribbling", "defending", "physic")),
                      ("social", ("number_of_likes", "number_of_followers")),
                      ("medical", ("days_missed", "games_missed")))
    for c in cols) + "\n  FROM accepted)"

_PREPARED = f"""prepared AS (
  SELECT msg_id, session_id, player_id, received_at,
         {_r2(_skill())} AS skill_overall,
         {_r2(_social('number_of_likes', 'number_of_followers'))} AS social_influence_score,
         {_r2(_injuries('days_missed', 'games_missed'))} AS injuries_impact_score
  FROM inputs)"""

_SELECTED = """selected AS (
  SELECT model_name FROM candidate_runs
  ORDER BY run_id DESC, validation_error, candidate_ord LIMIT 1)"""

_SPLIT = """ordered AS (
  SELECT *, row_number() OVER (ORDER BY seq) - 1 AS position, count(*) OVER () AS n FROM session_store),
split AS (
  SELECT *, CASE WHEN position < floor(n * 0.7::DOUBLE) THEN 'training'
                 WHEN position < floor(n * 0.85::DOUBLE) THEN 'validation' ELSE 'test' END AS split
  FROM ordered)"""

_LABELS = """labels AS (
  SELECT session_id, expert_label FROM expert_labels WHERE expert_label IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY labeled_at DESC, label_id DESC) = 1)"""

_PAIRS = f"""pairs AS (
  SELECT h.seq, h.player_id, h.session_id, l.expert_label::INTEGER AS expert_label,
         {_band(_clamped('h.skill_overall', 'h.social_influence_score', 'h.injuries_impact_score'))}::INTEGER AS classifier_label
  FROM session_store h JOIN labels l ON h.session_id = l.session_id)"""


def _runs(source: str, order: str) -> str:
    return f"""flagged AS (SELECT *, {_ERR} AS err FROM {source}),
grouped AS (
  SELECT *, sum(CASE WHEN err THEN 0 ELSE 1 END) OVER (ORDER BY {order} ROWS UNBOUNDED PRECEDING) AS grp FROM flagged),
runs AS (SELECT grp, count(*) AS run_length FROM grouped WHERE err GROUP BY grp)"""


def _report(source: str, order: str, max_total: int = 5, max_streak: int = 3, ctes: str = "") -> str:
    return f"""WITH {ctes}{_runs(source, order)},
totals AS (SELECT count(*) AS num_sessions, count(*) FILTER (WHERE err) AS total_errors FROM flagged),
best AS (SELECT coalesce(max(run_length), 0) AS max_consecutive_errors FROM runs)
SELECT num_sessions, total_errors, max_consecutive_errors,
       {max_total}::INTEGER AS max_total_errors_threshold, {max_streak}::INTEGER AS max_consecutive_errors_threshold,
       total_errors <= {max_total} AND max_consecutive_errors <= {max_streak} AS accepted
FROM totals, best"""


SCAN_FOOTBALL = """SELECT player_id, src_ord, short_name, long_name, age, height_cm, weight_kg, club_name, league_name,
       nationality_name, preferred_foot, overall, potential, shooting, passing, dribbling, defending, physic
FROM football_players"""

SCAN_MEDICAL = """SELECT player_id, src_ord, player_name, position, main_position, current_club_name, days_missed,
       games_missed, injury_reason, season_name
FROM medical_records"""

SCAN_SOCIAL = "SELECT player_id, src_ord, short_name, number_of_likes, number_of_followers FROM social_stats"

LATEST_PER_PLAYER = """SELECT 'football' AS source, player_id, max(src_ord) AS src_ord, count(*) AS rows_seen FROM football_players GROUP BY player_id
UNION ALL SELECT 'medical', player_id, max(src_ord), count(*) FROM medical_records GROUP BY player_id
UNION ALL SELECT 'social', player_id, max(src_ord), count(*) FROM social_stats GROUP BY player_id"""

PLAYER_KEY_UNION = """WITH k AS (
  SELECT player_id, true AS f, false AS m, false AS s FROM football_players
  UNION ALL SELECT player_id, false, true, false FROM medical_records
  UNION ALL SELECT player_id, false, false, true FROM social_stats)
SELECT player_id, bool_or(f) AS in_football, bool_or(m) AS in_medical, bool_or(s) AS in_social
FROM k GROUP BY player_id"""

SOURCE_OVERLAP_SUMMARY = f"""SELECT in_football, in_medical, in_social, count(*) AS players
FROM ({PLAYER_KEY_UNION}) GROUP BY ALL"""

SKILL_OVERALL = f"SELECT player_id, {_skill()} AS skill_overall FROM {_latest('football_players')}"

SOCIAL_INFLUENCE_SCORE = (f"SELECT player_id, {_social('number_of_likes', 'number_of_followers')} AS social_influence_score "
                          f"FROM {_latest('social_stats')}")

INJURIES_IMPACT_SCORE = (f"SELECT player_id, {_injuries('days_missed', 'games_missed')} AS injuries_impact_score "
                         f"FROM {_latest('medical_records')}")

PLAYER_FEATURES = f"WITH {_MERGED}\nSELECT * FROM merged"

RATE_ALL_PLAYERS = f"""WITH {_MERGED}
SELECT player_id, 'raw-session-' || player_id::VARCHAR || '-20240101000000' AS session_id,
       skill_overall, social_influence_score, injuries_impact_score,
       {_r2(_clamped())} AS predicted_overall_score, {_band(_clamped())}::INTEGER AS predicted_stars
FROM merged"""

PREDICTED_STAR_DISTRIBUTION = f"""WITH {_MERGED},
stars AS (SELECT {_band(_clamped())} AS s FROM merged)
SELECT g.s::INTEGER AS predicted_stars, count(stars.s) AS players
FROM range(1, 6) g(s) LEFT JOIN stars ON stars.s = g.s GROUP BY g.s"""

LEAGUE_STAR_SUMMARY = f"""WITH {_MERGED},
lg AS (SELECT player_id, upper(trim(league_name)) AS league FROM {_latest('football_players')}),
rated AS (SELECT lg.league, {_r2(_clamped())} AS score, {_band(_clamped())} AS stars
          FROM merged LEFT JOIN lg ON lg.player_id = merged.player_id)
SELECT league, count(*) AS players, avg(score) AS avg_predicted_score,
       count(*) FILTER (WHERE stars = 1) AS star_1, count(*) FILTER (WHERE stars = 2) AS star_2,
       count(*) FILTER (WHERE stars = 3) AS star_3, count(*) FILTER (WHERE stars = 4) AS star_4,
       count(*) FILTER (WHERE stars = 5) AS star_5
FROM rated GROUP BY league"""

SAMPLE_PLAYERS = """WITH pop AS (
  SELECT player_id FROM football_players UNION SELECT player_id FROM medical_records UNION SELECT player_id FROM social_stats)
SELECT player_id, row_number() OVER (ORDER BY md5('0:' || player_id::VARCHAR), player_id)::INTEGER AS sample_rank
FROM pop ORDER BY md5('0:' || player_id::VARCHAR), player_id LIMIT 1"""

VALIDATE_MESSAGES = """WITH chk AS (
  SELECT msg_id, body, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS wf FROM player_messages),
chk2 AS (
  SELECT msg_id, wf,
         CASE WHEN wf THEN list_has_all(json_keys(body), ['player_id', 'football', 'medical', 'social']) ELSE false END AS valid
  FROM chk)
SELECT msg_id, valid, CASE WHEN NOT wf THEN 'malformed' WHEN NOT valid THEN 'missing_key' END AS reason FROM chk2"""

DEDUPE_MESSAGES = """SELECT msg_id, any_value(player_key) AS player_key, any_value(body) AS body, any_value(sent_at) AS sent_at,
       any_value(received_at) AS received_at, count(*) AS deliveries
FROM player_messages GROUP BY msg_id"""

QUARANTINE_MESSAGES = f"""WITH {_ACCEPTED}
SELECT msg_id, CASE WHEN NOT wf THEN 'malformed' WHEN NOT valid THEN 'missing_key' ELSE 'null_player_id' END AS reason,
       body, received_at
FROM chk3 WHERE NOT valid OR pid IS NULL"""

INGEST_MESSAGES = f"""WITH {_ACCEPTED}
SELECT msg_id, session_id, player_id, received_at AS created_at FROM accepted"""

EXTRACT_INPUTS = f"""WITH {_ACCEPTED}, {_INPUTS}
SELECT msg_id, shooting, passing, dribbling, defending, physic, number_of_likes, number_of_followers, days_missed,
       games_missed
FROM inputs"""

PREPARE_SESSIONS = f"""WITH {_ACCEPTED}, {_INPUTS}, {_PREPARED}
SELECT msg_id, session_id, player_id, skill_overall, social_influence_score, injuries_impact_score FROM prepared"""

LATEST_SESSION_PER_PLAYER = """SELECT player_id, seq, session_id, skill_overall, social_influence_score, injuries_impact_score, stored_at
FROM session_store QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY seq DESC) = 1"""

HISTORY_DUPLICATES = """SELECT session_id, player_id, skill_overall, social_influence_score, injuries_impact_score,
       count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM session_store GROUP BY ALL HAVING count(*) > 1"""

SESSION_ID_COLLISIONS = """WITH v AS (
  SELECT session_id, count(*) AS n FROM session_store
  GROUP BY session_id, player_id, skill_overall, social_influence_score, injuries_impact_score)
SELECT session_id, count(*) AS versions, sum(n)::BIGINT AS rows FROM v GROUP BY session_id HAVING count(*) > 1"""

WRITE_JSON = """SELECT seq, session_id, player_id,
       {'skill_overall': skill_overall, 'social_influence_score': social_influence_score,
        'injuries_impact_score': injuries_impact_score} AS features
FROM session_store"""

ASSIGN_LABEL = f"SELECT seq, {_band('skill_overall')}::VARCHAR || '_star' AS label FROM session_store"

CLASS_DISTRIBUTION = f"""WITH l AS (SELECT {_band('skill_overall')} AS b FROM session_store)
SELECT g.b::VARCHAR || '_star' AS label, count(l.b) AS sessions
FROM range(1, 6) g(b) LEFT JOIN l ON l.b = g.b GROUP BY g.b"""

FEATURE_COVERAGE = """SELECT 'skill_overall' AS feature,
       coalesce(count(DISTINCT skill_overall) > 1 AND min(skill_overall) <> max(skill_overall), false) AS covered,
       min(skill_overall) AS min, max(skill_overall) AS max, count(DISTINCT skill_overall) AS unique_values
FROM session_store"""

_STARS = ", ".join(f"count(*) FILTER (WHERE b = {i}) AS s{i}" for i in range(1, 6))
_WITHIN = " AND ".join(f"abs(s{i} - avg) <= avg * 0.05::DOUBLE" for i in range(1, 6))

CLASS_BALANCE = f"""WITH c AS (SELECT {_STARS} FROM (SELECT {_band('skill_overall')} AS b FROM session_store)),
t AS (SELECT *, s1 + s2 + s3 + s4 + s5 AS total, (s1 + s2 + s3 + s4 + s5) / 5.0::DOUBLE AS avg FROM c)
SELECT (total > 0 AND {_WITHIN}) AS balanced, 0.05::DOUBLE AS tolerance,
       MAP(['1_star', '2_star', '3_star', '4_star', '5_star'], [s1, s2, s3, s4, s5]) AS distribution,
       CASE WHEN total > 0 THEN avg ELSE 0.0::DOUBLE END AS average,
       CASE WHEN total = 0 THEN 'No data available' END AS details
FROM t"""

_FEATURES = ("skill_overall", "social_influence_score", "injuries_impact_score")
_STATS = ", ".join(f"min({f}) AS {f}_lo, max({f}) AS {f}_hi, count(DISTINCT {f}) AS {f}_n" for f in _FEATURES)


def _covered(f: str) -> str:
    return f"coalesce({f}_n > 1 AND {f}_lo <> {f}_hi, false)"


COVERAGE_REPORT = f"""WITH s AS (SELECT {_STATS} FROM session_store)
SELECT ({' AND '.join(_covered(f) for f in _FEATURES)}) AS all_features_covered,
       MAP([{', '.join(f"'{f}'" for f in _FEATURES)}],
           [{', '.join(f"{{'covered': {_covered(f)}, 'min': {f}_lo, 'max': {f}_hi, 'unique_values': {f}_n}}" for f in _FEATURES)}])
           AS features
FROM s"""

SPLIT_LEARNING_SETS = f"WITH {_SPLIT}\nSELECT seq, split, position FROM split"

LABELED_LEARNING_SETS = f"""WITH {_SPLIT}
SELECT seq, split, player_id, skill_overall, social_influence_score, injuries_impact_score,
       {_band('skill_overall')}::INTEGER AS stars
FROM split"""

LEARNING_SET_SIZES = f"""WITH {_SPLIT}
SELECT count(*) FILTER (WHERE split = 'training') AS training, count(*) FILTER (WHERE split = 'validation') AS validation,
       count(*) FILTER (WHERE split = 'test') AS test
FROM split"""

CLASS_BALANCE_BY_SPLIT = f"""WITH {_SPLIT},
c AS (
  SELECT g.split, """ + ", ".join(
    f"count(*) FILTER (WHERE {_band('s.skill_overall')} = {i} AND s.seq IS NOT NULL) AS star_{i}" for i in range(1, 6)) + """
  FROM (VALUES ('training'), ('validation'), ('test')) g(split) LEFT JOIN split s ON s.split = g.split GROUP BY g.split)
SELECT split, star_1, star_2, star_3, star_4, star_5, (star_1 + star_2 + star_3 + star_4 + star_5) / 5.0::DOUBLE AS average,
       (star_1 + star_2 + star_3 + star_4 + star_5) > 0 AND """ + " AND ".join(
    f"abs(star_{i} - (star_1 + star_2 + star_3 + star_4 + star_5) / 5.0::DOUBLE) <= "
    f"(star_1 + star_2 + star_3 + star_4 + star_5) / 5.0::DOUBLE * 0.05::DOUBLE" for i in range(1, 6)) + """ AS balanced
FROM c"""

COVERAGE_BY_SPLIT = f"""WITH {_SPLIT},
long AS (
  SELECT split, 'skill_overall' AS feature, skill_overall AS v FROM split
  UNION ALL SELECT split, 'social_influence_score', social_influence_score FROM split
  UNION ALL SELECT split, 'injuries_impact_score', injuries_impact_score FROM split),
grid AS (
  SELECT s.split, f.feature FROM (VALUES ('training'), ('validation'), ('test')) s(split),
       (VALUES ('skill_overall'), ('social_influence_score'), ('injuries_impact_score')) f(feature))
SELECT g.split, g.feature,
       coalesce(count(DISTINCT l.v) > 1 AND min(l.v) <> max(l.v), false) AS covered,
       min(l.v) AS min, max(l.v) AS max, count(DISTINCT l.v) AS unique_values
FROM grid g LEFT JOIN long l ON l.split = g.split AND l.feature = g.feature GROUP BY g.split, g.feature"""

SEGREGATE_SESSIONS = f"WITH {_SPLIT}\nSELECT seq, split FROM split"

SELECT_BEST_MODEL = """SELECT run_id, candidate_ord, model_name, validation_error FROM candidate_runs
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY validation_error, candidate_ord) = 1"""

ATTACH_MODEL = f"WITH {_SELECTED}\nSELECT h.seq, s.model_name FROM session_store h, selected s"

PREDICT_SCORE = f"SELECT seq, {_r2(_clamped())} AS predicted_overall_score FROM session_store"

PREDICT_STARS = (f"SELECT seq, {_r2(_clamped())} AS predicted_overall_score, {_band(_clamped())}::INTEGER AS predicted_stars "
                 f"FROM session_store")

SCORE_SESSIONS = f"""WITH {_SELECTED}
SELECT h.seq, h.player_id, h.session_id, s.model_name, {_r2(_clamped())} AS predicted_overall_score,
       {_band(_clamped())}::INTEGER AS predicted_stars
FROM session_store h, selected s"""

LABEL_VS_PREDICTION = f"""SELECT {_band('skill_overall')}::INTEGER AS label_stars, {_band(_clamped())}::INTEGER AS predicted_stars,
       count(*) AS sessions
FROM session_store GROUP BY ALL"""

BUILD_LABEL_PAIRS = f"WITH {_LABELS}, {_PAIRS}\nSELECT * FROM pairs"

EXPERT_LABEL_CONFLICTS = """SELECT session_id, list_sort(list_distinct(list(expert_label))) AS labels, count(*) AS label_rows
FROM expert_labels GROUP BY session_id HAVING count(DISTINCT expert_label) >= 2"""

ERROR_TOTALS = f"SELECT count(*) AS num_sessions, count(*) FILTER (WHERE {_ERR}) AS total_errors FROM label_buffer"

ERROR_RUNS = f"""WITH {_runs('label_buffer', 'seq')}
SELECT min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS run_length FROM grouped WHERE err GROUP BY grp"""

MAX_CONSECUTIVE_ERRORS = f"""WITH {_runs('label_buffer', 'seq')}
SELECT coalesce(max(run_length), 0) AS max_consecutive_errors FROM runs"""

ACCEPTANCE_REPORT = _report("label_buffer", "seq")

EVALUATION_TRAJECTORY = f"""WITH {_runs('label_buffer', 'seq')},
streaks AS (
  SELECT seq, err,
         row_number() OVER (ORDER BY seq) AS num_sessions,
         sum(err::INTEGER) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS total_errors,
         CASE WHEN err THEN row_number() OVER (PARTITION BY grp ORDER BY seq) - CASE WHEN grp > 0 THEN 1 ELSE 0 END
              ELSE 0 END AS current_streak
  FROM grouped)
SELECT seq, num_sessions, total_errors::BIGINT AS total_errors, current_streak::BIGINT AS current_streak,
       max(current_streak) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS max_consecutive_errors,
       total_errors <= 5 AND max(current_streak) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) <= 3 AS accepted
FROM streaks"""

CONFUSION_MATRIX = "SELECT expert_label, classifier_label, count(*) AS pairs FROM label_buffer GROUP BY ALL"

ERRORS_BY_PLAYER = f"""SELECT player_id, count(*) AS pairs, count(*) FILTER (WHERE {_ERR}) AS errors,
       (count(*) FILTER (WHERE {_ERR}))::DOUBLE / count(*)::DOUBLE AS error_rate
FROM label_buffer GROUP BY player_id"""

ERRORS_BY_EXPERT = f"""WITH labels AS (
  SELECT session_id, expert_label, expert_id FROM expert_labels WHERE expert_label IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY labeled_at DESC, label_id DESC) = 1),
pairs AS (
  SELECT l.expert_id, l.expert_label <> {_band(_clamped('h.skill_overall', 'h.social_influence_score', 'h.injuries_impact_score'))} AS err
  FROM session_store h JOIN labels l ON h.session_id = l.session_id)
SELECT expert_id, count(*) AS pairs, count(*) FILTER (WHERE err) AS errors,
       (count(*) FILTER (WHERE err))::DOUBLE / count(*)::DOUBLE AS error_rate
FROM pairs GROUP BY expert_id"""

# New pairs follow every buffer row, in history order.
EVALUATE_PREDICTIONS = _report("buffer", "part, ord", ctes=f"""{_LABELS}, {_PAIRS},
buffer AS (
  SELECT 0 AS part, seq AS ord, expert_label, classifier_label FROM label_buffer
  UNION ALL SELECT 1, seq, expert_label, classifier_label FROM pairs),
""")

UPSERT_PLAYER_RECORDS = """WITH f AS (SELECT player_id, max(src_ord) AS o FROM football_players GROUP BY player_id),
m AS (SELECT player_id, max(src_ord) AS o FROM medical_records GROUP BY player_id),
s AS (SELECT player_id, max(src_ord) AS o FROM social_stats GROUP BY player_id)
SELECT coalesce(f.player_id, m.player_id, s.player_id) AS player_id, f.o AS football_src_ord, m.o AS medical_src_ord,
       s.o AS social_src_ord
FROM f FULL JOIN m ON f.player_id = m.player_id FULL JOIN s ON coalesce(f.player_id, m.player_id) = s.player_id"""

STREAM_PREDICTIONS = f"""WITH {_ACCEPTED}, {_INPUTS}, {_PREPARED}, {_SELECTED}
SELECT p.msg_id, p.player_id, p.session_id, s.model_name, {_r2(_clamped())} AS predicted_overall_score,
       {_band(_clamped())}::INTEGER AS predicted_stars
FROM prepared p, selected s"""

EVALUATE_PLAYER_RATINGS = f"""
with rated as ({RATE_ALL_PLAYERS}),
latest as (
    select player_id, arg_max(expert_label, (labeled_at, label_id)) as expert_label
    from expert_labels where expert_label is not null group by player_id
)
select player_id, expert_label, predicted_stars as classifier_label, expert_label <> predicted_stars as is_error
from rated join latest using (player_id)
"""

MESSAGES_DURING_ERRORS = f"""WITH {_runs('label_buffer', 'seq')},
timed AS (
  SELECT min(seq) AS first_seq, count(*) AS run_length, min(buffered_at) AS started, max(buffered_at) AS ended
  FROM grouped WHERE err GROUP BY grp)
SELECT first_seq, run_length, msg_id, received_at
FROM timed JOIN (SELECT DISTINCT msg_id, received_at FROM player_messages) ON received_at BETWEEN started AND ended"""

MESSAGES_PER_HOUR = f"""WITH {_ACCEPTED}
SELECT date_trunc('hour', sent_at) AS sent_hour, count(*) FILTER (WHERE valid AND pid IS NOT NULL) AS accepted,
       count(*) FILTER (WHERE NOT (valid AND pid IS NOT NULL)) AS rejected
FROM chk3 GROUP BY ALL"""

MESSAGE_BURSTS = f"""WITH {_ACCEPTED},
timed AS (SELECT pid AS player_id, coalesce(sent_at, received_at) AS moment FROM chk3 WHERE valid AND pid IS NOT NULL),
opened AS (
  SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY player_id ORDER BY moment) >= INTERVAL 1 HOUR, true) AS opens FROM timed),
numbered AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY player_id ORDER BY moment RANGE UNBOUNDED PRECEDING) AS burst FROM opened)
SELECT player_id, min(moment) AS first_at, max(moment) AS last_at, count(*) AS messages FROM numbered GROUP BY player_id, burst"""

ERROR_STREAK_ALERTS = f"""WITH flagged AS (SELECT *, {_ERR} AS err FROM label_buffer),
grouped AS (
  SELECT *, count(*) FILTER (WHERE NOT err) OVER (PARTITION BY player_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS grp FROM flagged),
placed AS (
  SELECT *, row_number() OVER w AS place, first_value(seq) OVER w AS first_seq FROM grouped WHERE err
  WINDOW w AS (PARTITION BY player_id, grp ORDER BY seq))
SELECT seq AS alert_seq, player_id, session_id, first_seq FROM placed WHERE place = 4"""

_SPACE = "[\\s\\x0B\\x{85}\\p{Z}]+"


def _name(x: str) -> str:
    return f"lower(regexp_replace({x}, '^{_SPACE}|{_SPACE}$', '', 'g'))"


_RATED = f"""{_MERGED},
rated AS (
  SELECT f.player_id, {_name('league_name')} AS league_name, {_name('nationality_name')} AS nationality_name,
         {_name('preferred_foot')} AS preferred_foot, {_r2(_clamped())} AS predicted_overall_score, skill_overall
  FROM merged JOIN {_latest('football_players')} f USING (player_id))"""

BEST_PLAYERS_BY_LEAGUE = f"""WITH {_RATED}
SELECT league_name, (row_number() OVER w)::INTEGER AS league_rank, player_id, predicted_overall_score, skill_overall
FROM rated WHERE league_name <> ''
WINDOW w AS (PARTITION BY league_name ORDER BY predicted_overall_score DESC, skill_overall DESC, player_id)
QUALIFY league_rank <= 10"""

SCORE_CUBE = f"""WITH {_RATED}
SELECT league_name, nationality_name, preferred_foot, grouping(league_name) = 1 AS all_leagues,
       grouping(nationality_name) = 1 AS all_nations, grouping(preferred_foot) = 1 AS all_feet,
       count(*) AS players, avg(predicted_overall_score) AS average_score
FROM rated GROUP BY CUBE (league_name, nationality_name, preferred_foot)"""

_RATINGS = ("shooting", "passing", "dribbling", "defending", "physic")

UNBEATEN_PLAYERS = f"""WITH players AS (SELECT player_id, {', '.join(f'{_zf(c)} AS {c}' for c in _RATINGS)} FROM {_latest('football_players')})
SELECT * FROM players p WHERE NOT EXISTS (SELECT 1 FROM players o WHERE {' AND '.join(f'o.{c} > p.{c}' for c in _RATINGS)})"""

SIMILAR_PLAYERS = f"""WITH players AS (
  SELECT player_id, {', '.join(f'{c}::DOUBLE AS {c}' for c in _RATINGS)} FROM {_latest('football_players')}
  WHERE {' AND '.join(f'isfinite({c}::DOUBLE)' for c in _RATINGS)}),
pairs AS (
  SELECT p.player_id, o.player_id AS similar_player_id, sqrt({' + '.join(f'(p.{c} - o.{c}) * (p.{c} - o.{c})' for c in _RATINGS)}) AS distance
  FROM players p JOIN players o ON p.player_id <> o.player_id)
SELECT player_id, (row_number() OVER w)::INTEGER AS similarity_rank, similar_player_id, distance FROM pairs
WINDOW w AS (PARTITION BY player_id ORDER BY distance, similar_player_id) QUALIFY similarity_rank <= 10"""

_FEATURES = ("skill_overall", "social_influence_score", "injuries_impact_score")

FEATURE_DRIFT = f"""WITH {_SPLIT}, {_ACCEPTED}, {_INPUTS}, {_PREPARED},
both_sides AS (
  SELECT {', '.join(_FEATURES)}, 1 AS old FROM split WHERE split = 'training'
  UNION ALL SELECT {', '.join(_FEATURES)}, 0 FROM prepared),
valued AS ({' UNION ALL '.join(f"SELECT '{f}' AS feature, {f} AS value, old FROM both_sides" for f in _FEATURES)}),
shares AS (
  SELECT feature, sum(old) OVER w AS old_upto, sum(1 - old) OVER w AS new_upto,
         sum(old) OVER (PARTITION BY feature) AS old_rows, sum(1 - old) OVER (PARTITION BY feature) AS new_rows
  FROM valued WINDOW w AS (PARTITION BY feature ORDER BY value RANGE UNBOUNDED PRECEDING))
SELECT feature, max(old_rows)::BIGINT AS baseline_rows, max(new_rows)::BIGINT AS new_rows,
       max(abs(old_upto::DOUBLE / old_rows - new_upto::DOUBLE / new_rows)) AS drift
FROM shares GROUP BY feature"""
