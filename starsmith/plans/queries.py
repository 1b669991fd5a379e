"""Ready-made jobs over a folder of the pipeline's tables.

Each function takes a session and the folder holding the tables (one Parquet
dataset per table, named as in ``schemas.TABLES``) and returns the job's
result as a DataFrame.  Jobs that write outputs put them in a new folder under
the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.operators import (deliveries, drift, evaluation, features, history, incidents, merge, messages, quality,
                                 rankings, scoring, similarity, splits, training)
from starsmith.plans import pipeline, stages
from starsmith.session import run_folder
from starsmith.sources import history as hist
from starsmith.sources import csv, json_io, schemas, streams, tables
from starsmith.streaming import activity, alerts, overlap
from starsmith.streaming import jobs as sj

FOOTBALL_INPUTS = ("player_id", "src_ord", *features.SKILL_INPUTS)


def _sources(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        tables.scan_football(spark, tables.table_path(d, "football_players")),
        tables.scan_medical(spark, tables.table_path(d, "medical_records")),
        tables.scan_social(spark, tables.table_path(d, "social_stats")),
    )


def _keys(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(tables.load(spark, d, t, ["player_id", "src_ord"])
                 for t in ("football_players", "medical_records", "social_stats"))


def _merged(spark: SparkSession, d: str, fields=None) -> DataFrame:
    return merge.merge_players(*_sources(spark, d), fields=fields)


def _merged_inputs(spark: SparkSession, d: str) -> DataFrame:
    """The merged players with only the record fields the features read."""
    return _merged(spark, d, features.FEATURE_FIELDS)


def _history(spark: SparkSession, d: str) -> DataFrame:
    return tables.load(spark, d, "session_store")


def _messages(spark: SparkSession, d: str) -> DataFrame:
    return tables.load(spark, d, "player_messages")


def _buffer(spark: SparkSession, d: str) -> DataFrame:
    return tables.load(spark, d, "label_buffer")


# Sources and merge.

def scan_football(spark: SparkSession, d: str) -> DataFrame:
    """Every football row with its declared types and file position; a null player_id fails."""
    return _sources(spark, d)[0]


def scan_medical(spark: SparkSession, d: str) -> DataFrame:
    """Every medical row with its declared types, date_of_death dropped; a null player_id fails."""
    return _sources(spark, d)[1]


def scan_social(spark: SparkSession, d: str) -> DataFrame:
    """Every social row with its declared types and file position; a null player_id fails."""
    return _sources(spark, d)[2]


def scan_football_csv(spark: SparkSession, d: str) -> DataFrame:
    """Every football record of the delivered CSV files, in file order."""
    return csv.parse_sources(tables.load(spark, d, "source_files"))[0]


def latest_per_player(spark: SparkSession, d: str) -> DataFrame:
    """Per source and player: the winning (greatest) src_ord and the rows seen."""
    return merge.latest_per_player(*_keys(spark, d))


def player_key_union(spark: SparkSession, d: str) -> DataFrame:
    """Every player known to any source, with a flag per source that knows it."""
    return merge.player_key_union(*_keys(spark, d))


def source_overlap_summary(spark: SparkSession, d: str) -> DataFrame:
    """Players per combination of the sources that know them."""
    return merge.source_overlap_summary(*_keys(spark, d))


def sample_players(spark: SparkSession, d: str, n: int = 1, seed: str = "0") -> DataFrame:
    """The n players with the smallest MD5 of seed:player_id, ranked from 1."""
    keys = _keys(spark, d)
    population = keys[0].select("player_id").unionByName(keys[1].select("player_id")).unionByName(
        keys[2].select("player_id"))
    return merge.sample_players(population, n, seed)


def build_messages(spark: SparkSession, d: str) -> DataFrame:
    """Writes each merged player as the JSON document that ingestion receives; returns the documents read back."""
    return stages.write_messages(_merged(spark, d), f"{run_folder(spark, 'build_messages')}/messages")


def _latest_record(df: DataFrame, fields) -> DataFrame:
    latest = merge.latest_rows(df, fields)
    return latest.select("player_id", *[F.col(f"record.{f}").alias(f) for f in fields])


def skill_overall(spark: SparkSession, d: str) -> DataFrame:
    """Each player's unrounded skill from the latest football row."""
    rows = _latest_record(tables.load(spark, d, "football_players", FOOTBALL_INPUTS), features.SKILL_INPUTS)
    return rows.select("player_id", features.skill_overall(*[F.col(c) for c in features.SKILL_INPUTS]).alias("skill_overall"))


def social_influence_score(spark: SparkSession, d: str) -> DataFrame:
    """Each player's unrounded social influence from the latest social row."""
    rows = _latest_record(
        tables.load(spark, d, "social_stats", ["player_id", "src_ord", *features.SOCIAL_INPUTS]), features.SOCIAL_INPUTS)
    return rows.select("player_id", features.social_influence_score(
        F.col("number_of_likes"), F.col("number_of_followers")).alias("social_influence_score"))


def injuries_impact_score(spark: SparkSession, d: str) -> DataFrame:
    """Each player's unrounded injury impact from the latest medical row."""
    rows = _latest_record(
        tables.load(spark, d, "medical_records", ["player_id", "src_ord", *features.INJURY_INPUTS]), features.INJURY_INPUTS)
    return rows.select("player_id", features.injuries_impact_score(
        F.col("days_missed"), F.col("games_missed")).alias("injuries_impact_score"))


def player_features(spark: SparkSession, d: str) -> DataFrame:
    """The three rounded features of every merged player."""
    return features.player_features(_merged_inputs(spark, d))


def rate_all_players(spark: SparkSession, d: str) -> DataFrame:
    """Session id, rounded features, reported score and stars of every merged player."""
    return pipeline.rate_players(_merged_inputs(spark, d))


def predicted_star_distribution(spark: SparkSession, d: str) -> DataFrame:
    """Merged players per predicted star class, all five classes shown."""
    return scoring.star_distribution(pipeline.rate_players(_merged_inputs(spark, d)), spark)


def league_star_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per league: players, average reported score and players per star class."""
    fields = {**features.FEATURE_FIELDS, "football": (*features.SKILL_INPUTS, "league_name")}
    merged = _merged(spark, d, fields)
    rated = pipeline.rate_players(merged.withColumn("league", scoring.league_key(F.col("football.league_name"))),
                                  keep=("league",))
    return scoring.league_star_summary(rated)


def _rated_footballers(spark: SparkSession, d: str, *names: str) -> DataFrame:
    """Every player with a football row, rated, with ``names`` from that row."""
    merged = _merged(spark, d, {**features.FEATURE_FIELDS, "football": (*features.SKILL_INPUTS, *names)})
    merged = merged.where(F.col("football").isNotNull()).withColumns({name: F.col(f"football.{name}") for name in names})
    return pipeline.rate_players(merged, keep=names)


def best_players_by_league(spark: SparkSession, d: str, n: int = 10) -> DataFrame:
    """The n best-rated players of each league, ranked."""
    return rankings.best_by_league(_rated_footballers(spark, d, "league_name").withColumnRenamed("league_name", "league"), n)


def score_cube(spark: SparkSession, d: str) -> DataFrame:
    """Players and average score by league, nation and preferred foot, with all subtotals."""
    return rankings.score_cube(_rated_footballers(spark, d, "league_name", "nationality_name", "preferred_foot"))


def unbeaten_players(spark: SparkSession, d: str) -> DataFrame:
    """The players whom nobody beats in all five ratings at once."""
    return rankings.unbeaten(_latest_record(tables.load(spark, d, "football_players", FOOTBALL_INPUTS), features.SKILL_INPUTS))


def similar_players(spark: SparkSession, d: str, n: int = 10) -> DataFrame:
    """For every player the n others whose ratings are most alike."""
    latest = _latest_record(tables.load(spark, d, "football_players", FOOTBALL_INPUTS), features.SKILL_INPUTS)
    return similarity.similar_players(latest, n)


def delivery_changes(spark: SparkSession, d: str) -> DataFrame:
    """What the delivered CSV files would change in the stored sources, per source and player."""
    delivered = csv.parse_player_rows(tables.load(spark, d, "source_files"))
    return deliveries.player_changes(delivered, merge.player_rows(*_sources(spark, d)))


# Messages and ingestion.

def validate_messages(spark: SparkSession, d: str) -> DataFrame:
    """Per delivered message: whether the body has the four required keys, and why not."""
    return messages.validate_messages(_messages(spark, d).select("msg_id", "body"))


def dedupe_messages(spark: SparkSession, d: str) -> DataFrame:
    """One row per message id with its columns and the number of deliveries."""
    return messages.dedupe_messages(_messages(spark, d))


def quarantine_messages(spark: SparkSession, d: str) -> DataFrame:
    """Distinct messages ingestion rejects, with the reason and the body as received."""
    return messages.quarantine_messages(_messages(spark, d))


def ingest_messages(spark: SparkSession, d: str) -> DataFrame:
    """Ingests the messages (raw sessions and quarantine written); returns the raw session ids."""
    raw = stages.ingest(spark, _messages(spark, d), run_folder(spark, "ingest_messages"))
    return raw.select("msg_id", "session_id", "player_id", "created_at")


def extract_inputs(spark: SparkSession, d: str) -> DataFrame:
    """The nine zero-filled numeric inputs of each accepted message."""
    return messages.accepted_inputs(_messages(spark, d)).drop("player_id", "received_at")


def prepare_sessions(spark: SparkSession, d: str) -> DataFrame:
    """The prepared session (ids and rounded features) of each accepted message."""
    return messages.prepared_from_inputs(messages.accepted_inputs(_messages(spark, d)))


def append_sessions(spark: SparkSession, d: str) -> DataFrame:
    """The history after appending the prepared sessions of all accepted messages."""
    prepared = messages.prepared_from_inputs(messages.accepted_inputs(_messages(spark, d)), keep=("received_at",))
    folder = run_folder(spark, "append_sessions")
    return stages.append_sessions(spark, f"{folder}/history", prepared, base_history=_history(spark, d))


# History reports.

def latest_session_per_player(spark: SparkSession, d: str) -> DataFrame:
    """Each player's most recently stored session."""
    return history.latest_session_per_player(_history(spark, d))


def history_duplicates(spark: SparkSession, d: str) -> DataFrame:
    """Sessions stored more than once, with copies and first and last seq."""
    return history.history_duplicates(_history(spark, d))


def session_id_collisions(spark: SparkSession, d: str) -> DataFrame:
    """Session ids that name more than one different session."""
    return history.session_id_collisions(_history(spark, d))


def write_json(spark: SparkSession, d: str) -> DataFrame:
    """Exports the history as JSON Lines documents and returns them read back."""
    path = f"{run_folder(spark, 'write_json')}/sessions"
    json_io.write_json(json_io.session_documents(_history(spark, d)), path)
    schema = "seq bigint, session_id string, player_id bigint, features struct<skill_overall:double," \
             "social_influence_score:double,injuries_impact_score:double>"
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


# Segregation.

def assign_label(spark: SparkSession, d: str) -> DataFrame:
    """The star class label of every stored session."""
    return quality.assign_label(_history(spark, d))


def class_distribution(spark: SparkSession, d: str) -> DataFrame:
    """Stored sessions per star label, all five labels shown."""
    return quality.class_distribution(_history(spark, d))


def class_balance(spark: SparkSession, d: str) -> DataFrame:
    """The balance report of the history's star classes."""
    return quality.class_balance(_history(spark, d))


def feature_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Range, exact distinct count and coverage verdict of one feature."""
    return quality.feature_coverage(_history(spark, d))


def coverage_report(spark: SparkSession, d: str) -> DataFrame:
    """Coverage of the three features in one report."""
    return quality.coverage_report(_history(spark, d))


def approx_feature_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Coverage of the three features with an approximate distinct count."""
    return quality.approx_feature_coverage(_history(spark, d))


def split_learning_sets(spark: SparkSession, d: str) -> DataFrame:
    """Learning set and position of every history row, cut 70/15/15 in seq order."""
    return splits.split_learning_sets(_history(spark, d))


def labeled_learning_sets(spark: SparkSession, d: str) -> DataFrame:
    """Every history row with its learning set, features and star class."""
    return splits.labeled_learning_sets(_history(spark, d))


def learning_set_sizes(spark: SparkSession, d: str) -> DataFrame:
    """Row counts of the training, validation and test sets."""
    return splits.sizes_of(_history(spark, d))


def class_balance_by_split(spark: SparkSession, d: str) -> DataFrame:
    """Star-class balance inside each learning set."""
    return quality.class_balance_by_split(spark, splits.labeled_learning_sets(_history(spark, d)))


def coverage_by_split(spark: SparkSession, d: str) -> DataFrame:
    """Feature coverage inside each learning set."""
    return quality.coverage_by_split(spark, splits.labeled_learning_sets(_history(spark, d)))


def feature_drift(spark: SparkSession, d: str) -> DataFrame:
    """How far the features of newly prepared sessions have drifted from those of the training set."""
    training_set = splits.with_split(_history(spark, d)).where(F.col("split") == "training")
    return drift.feature_drift(training_set, prepare_sessions(spark, d))


def segregate_sessions(spark: SparkSession, d: str) -> DataFrame:
    """Runs the segregation stage (reports and learning sets written); returns the split."""
    sets = stages.segregate(spark, _history(spark, d), run_folder(spark, "segregate_sessions"))
    return sets.select("seq", "split")


# Development.

def _learning_sets(spark: SparkSession, d: str, folder: str) -> DataFrame:
    """The labelled learning sets of the history, written under ``folder`` and read back."""
    return stages.write_learning_sets(splits.labeled_learning_sets(_history(spark, d)), f"{folder}/learning_sets")


def train_classifier(spark: SparkSession, d: str) -> DataFrame:
    """Fits a classifier on the training set (model saved); returns the training report."""
    folder = run_folder(spark, "train_classifier")
    sets = _learning_sets(spark, d, folder)
    report, model = training.train_classifier(spark, sets)
    training.save_model(model, f"{folder}/model")
    return report


def validate_candidates(spark: SparkSession, d: str) -> DataFrame:
    """Fits and measures both candidates (report with the best one written); returns one row per candidate."""
    folder = run_folder(spark, "validate_candidates")
    sets = _learning_sets(spark, d, folder)
    candidates, _ = training.validate_candidates(spark, sets)
    json_io.write_json(training.validation_report(sets, candidates), f"{folder}/validation_report")
    return candidates.drop("candidate_ord")


def select_best_model(spark: SparkSession, d: str) -> DataFrame:
    """Per recorded validation run, the candidate with the lowest validation error."""
    return scoring.select_best_model(tables.load(spark, d, "candidate_runs"))


def test_model(spark: SparkSession, d: str) -> DataFrame:
    """Measures the selected candidate on the test set (report written)."""
    folder = run_folder(spark, "test_model")
    sets = _learning_sets(spark, d, folder)
    candidates, models = training.validate_candidates(spark, sets)
    best = training.best_candidate(candidates)
    report = training.test_model(spark, sets, models[best.first()["model_name"]], best)
    return stages.write_table(report, f"{folder}/testing_report")


def develop_models(spark: SparkSession, d: str) -> DataFrame:
    """Runs the development stage (three reports and the model written); returns its summary."""
    folder = run_folder(spark, "develop_models")
    sets = stages.segregate(spark, _history(spark, d), f"{folder}/segregation")
    return stages.develop(spark, sets, f"{folder}/development").summary


def classify_with_model(spark: SparkSession, d: str) -> DataFrame:
    """The class the selected fitted model predicts for every stored session."""
    folder = run_folder(spark, "classify_with_model")
    sets = stages.segregate(spark, _history(spark, d), f"{folder}/segregation")
    dev = stages.develop(spark, sets, f"{folder}/development")
    model = training.load_model(dev.model_path)
    rows = training.model_input(sets)
    return training.predicted_class(model, rows).select("seq", "predicted_class")


# Production.

def _model(spark: SparkSession, d: str) -> DataFrame:
    return scoring.selected_model(tables.load(spark, d, "candidate_runs"))


def attach_model(spark: SparkSession, d: str) -> DataFrame:
    """Every stored session with the selected model's name."""
    return scoring.attach_model(_history(spark, d).select("seq"), _model(spark, d))


def predict_score(spark: SparkSession, d: str) -> DataFrame:
    """The reported score of every stored session."""
    return scoring.predict_score(_history(spark, d))


def predict_stars(spark: SparkSession, d: str) -> DataFrame:
    """The reported score and stars of every stored session."""
    return scoring.predict_stars(_history(spark, d))


def score_sessions(spark: SparkSession, d: str) -> DataFrame:
    """Runs the production stage (predictions written); returns the predictions."""
    return stages.score(spark, _history(spark, d), _model(spark, d), run_folder(spark, "score_sessions"))


def label_vs_prediction(spark: SparkSession, d: str) -> DataFrame:
    """Stored sessions per pair of skill label and predicted stars."""
    return scoring.label_vs_prediction(_history(spark, d))


# Evaluation.

def _labels(spark: SparkSession, d: str) -> DataFrame:
    return tables.load(spark, d, "expert_labels")


def build_label_pairs(spark: SparkSession, d: str) -> DataFrame:
    """Each stored session with an expert label, paired with its predicted stars."""
    return stages.label_pairs(_history(spark, d), _labels(spark, d), f"{run_folder(spark, 'build_label_pairs')}/session_labels")


def append_label_pairs(spark: SparkSession, d: str) -> DataFrame:
    """The evaluation buffer after appending the new label pairs."""
    path = f"{run_folder(spark, 'append_label_pairs')}/buffer"
    pairs = build_label_pairs(spark, d).withColumnRenamed("seq", "_history_seq")
    return hist.append(spark, path, schemas.LABEL_BUFFER, pairs, ["_history_seq"], stamp_column="buffered_at",
                       base=_buffer(spark, d))


def expert_label_conflicts(spark: SparkSession, d: str) -> DataFrame:
    """Sessions that experts labelled with more than one star value."""
    return evaluation.expert_label_conflicts(_labels(spark, d))


def error_totals(spark: SparkSession, d: str) -> DataFrame:
    """Label pairs and errors in the evaluation buffer."""
    return evaluation.error_totals(_buffer(spark, d))


def max_consecutive_errors(spark: SparkSession, d: str) -> DataFrame:
    """The longest run of consecutive errors in arrival order."""
    return evaluation.max_consecutive_errors(_buffer(spark, d))


def error_runs(spark: SparkSession, d: str) -> DataFrame:
    """Every maximal run of consecutive errors in arrival order."""
    return evaluation.error_runs(_buffer(spark, d))


def messages_during_errors(spark: SparkSession, d: str) -> DataFrame:
    """The messages received while each run of consecutive errors lasted."""
    return incidents.messages_during_errors(_buffer(spark, d), _messages(spark, d))


def acceptance_report(spark: SparkSession, d: str) -> DataFrame:
    """The acceptance report over the whole evaluation buffer."""
    return evaluation.acceptance_report(_buffer(spark, d))


def evaluation_trajectory(spark: SparkSession, d: str) -> DataFrame:
    """The report as it stood after each arriving label pair."""
    return evaluation.evaluation_trajectory(_buffer(spark, d))


def confusion_matrix(spark: SparkSession, d: str) -> DataFrame:
    """Label pairs per expert label and classifier label."""
    return evaluation.confusion_matrix(_buffer(spark, d))


def errors_by_player(spark: SparkSession, d: str) -> DataFrame:
    """Label pairs, errors and error rate of each player."""
    return evaluation.errors_by_player(_buffer(spark, d))


def errors_by_expert(spark: SparkSession, d: str) -> DataFrame:
    """Label pairs, errors and error rate of each expert who gave a session's deciding label."""
    return evaluation.errors_by_expert(_history(spark, d), _labels(spark, d))


def evaluate_predictions(spark: SparkSession, d: str) -> DataFrame:
    """Runs the evaluation stage (pairs appended, report written); returns the report."""
    folder = run_folder(spark, "evaluate_predictions")
    return stages.evaluate(spark, f"{folder}/buffer", _history(spark, d), _labels(spark, d), folder,
                           base_buffer=_buffer(spark, d))


def evaluate_player_ratings(spark: SparkSession, d: str) -> DataFrame:
    """Every player's rating against the latest expert label (pairs and report written); returns the pairs."""
    folder = run_folder(spark, "evaluate_player_ratings")
    rated = pipeline.rate_players(_merged_inputs(spark, d))
    pairs = stages.write_table(evaluation.rate_against_experts(rated, _labels(spark, d)), f"{folder}/label_pairs")
    report = evaluation.error_totals(pairs).withColumn(
        "error_rate", F.try_divide(F.col("total_errors").cast("double"), F.col("num_sessions"))).withColumnRenamed(
        "num_sessions", "num_players")
    json_io.write_json(report, f"{folder}/evaluation_report")
    return pairs


def learn_expert_labels(spark: SparkSession, d: str) -> DataFrame:
    """Learns the experts' labels from session features (model saved); returns the errors it is measured by."""
    folder = run_folder(spark, "learn_expert_labels")
    labels = evaluation.expert_label_per_session(_labels(spark, d))
    examples = _history(spark, d).join(labels, "session_id").select(
        "seq", *schemas.FEATURE_NAMES, "expert_label", scoring.predicted_stars().alias("classifier_label"))
    examples = stages.write_table(examples, f"{folder}/examples")
    report, model = training.learn_expert_labels(splits.with_split(examples))
    training.save_model(model, f"{folder}/model")
    return report


def run_all_stages(spark: SparkSession, d: str) -> DataFrame:
    """Runs all seven stages over all players as one batch job; returns the predictions."""
    return pipeline.run_all_stages(
        spark, *_sources(spark, d), _history(spark, d), _labels(spark, d), _buffer(spark, d),
        run_folder(spark, "run_all_stages"),
    )


# Streaming jobs: each reads its table as a stream, runs until everything
# available is processed and returns the job's output read back.

# Bytes of files that one micro-batch takes; later batches take the rest.
BATCH_BYTES = 100 << 30


def _stream(spark: SparkSession, d: str, table: str) -> DataFrame:
    return streams.stream_table(spark, d, table, max_bytes_per_trigger=BATCH_BYTES)


def _stream_run(spark: SparkSession, job: str) -> tuple[str, str]:
    folder = run_folder(spark, job)
    return f"{folder}/out", f"{folder}/checkpoint"


def stream_ingest_messages(spark: SparkSession, d: str) -> DataFrame:
    """Ingests the message table as a stream; returns the raw session ids written."""
    out, ckpt = _stream_run(spark, "stream_ingest_messages")
    sj.ingest_stream(spark, _stream(spark, d, "player_messages"), out, ckpt)
    return sj.read_raw_sessions(spark, out).select("msg_id", "session_id", "player_id", "created_at")


def stream_prepare_sessions(spark: SparkSession, d: str) -> DataFrame:
    """Prepares sessions from the message stream and appends them to a history."""
    out, ckpt = _stream_run(spark, "stream_prepare_sessions")
    sj.prepare_stream(spark, _stream(spark, d, "player_messages"), out, ckpt)
    return sj.read_prepared(spark, out)


def stream_predictions(spark: SparkSession, d: str) -> DataFrame:
    """Scores every accepted message of the message stream."""
    out, ckpt = _stream_run(spark, "stream_predictions")
    sj.predict_stream(spark, _stream(spark, d, "player_messages"), _model(spark, d), out, ckpt)
    return sj.read_predictions(spark, out)


def stream_segregation(spark: SparkSession, d: str) -> DataFrame:
    """Segregates the history read as a stream; returns the final split."""
    out, ckpt = _stream_run(spark, "stream_segregation")
    sj.segregation_stream(spark, _stream(spark, d, "session_store"), out, ckpt)
    return sj.read_learning_sets(spark, out).select("seq", "split")


def stream_evaluation(spark: SparkSession, d: str) -> DataFrame:
    """Evaluates the buffer read as a stream; returns the final report."""
    out, ckpt = _stream_run(spark, "stream_evaluation")
    sj.evaluation_stream(spark, _stream(spark, d, "label_buffer"), out, ckpt)
    return sj.read_evaluation_report(spark, out)


def stream_label_pairs(spark: SparkSession, d: str) -> DataFrame:
    """Pairs the history read as a stream with expert labels."""
    out, ckpt = _stream_run(spark, "stream_label_pairs")
    sj.label_pairs_stream(spark, _stream(spark, d, "session_store"), _labels(spark, d), out, ckpt)
    return sj.read_label_pairs(spark, out)


def upsert_player_records(spark: SparkSession, d: str) -> DataFrame:
    """Upserts the three sources into the player table as a stream; returns its src_ords."""
    out, ckpt = _stream_run(spark, "upsert_player_records")
    sj.upsert_stream(
        spark, *[_stream(spark, d, t) for t in ("football_players", "medical_records", "social_stats")],
        out, ckpt,
    )
    return sj.read_players(spark, out).select("player_id", "football_src_ord", "medical_src_ord", "social_src_ord")


def shared_players_sketch(spark: SparkSession, d: str) -> DataFrame:
    """About how many players each two sources share, from sketches kept while the sources arrive."""
    out, ckpt = _stream_run(spark, "shared_players_sketch")
    overlap.shared_players_stream(
        spark, *[_stream(spark, d, t) for t in ("football_players", "medical_records", "social_stats")], out, ckpt)
    return overlap.read_shared_players(spark, out)


def stream_upsert_latency(spark: SparkSession, d: str) -> DataFrame:
    """Upserts delivered CSV files as a stream; returns how far behind each file left the player table."""
    out, ckpt = _stream_run(spark, "stream_upsert_latency")
    sj.upsert_files_stream(spark, _stream(spark, d, "source_files"), out, ckpt)
    return sj.upsert_latency(tables.load(spark, d, "source_files"), sj.read_players(spark, out))


def messages_per_hour(spark: SparkSession, d: str) -> DataFrame:
    """Accepted and rejected messages by the hour in which they were sent, late ones included."""
    out, ckpt = _stream_run(spark, "messages_per_hour")
    activity.messages_per_hour_stream(_stream(spark, d, "player_messages"), out, ckpt)
    return activity.read_messages_per_hour(spark, out)


def message_bursts(spark: SparkSession, d: str, gap: int = activity.HOUR) -> DataFrame:
    """Each player's bursts of messages, at least gap seconds apart."""
    out, ckpt = _stream_run(spark, "message_bursts")
    activity.message_bursts_stream(_stream(spark, d, "player_messages"), out, ckpt, gap)
    return activity.read_message_bursts(spark, out, gap)


def error_streak_alerts(spark: SparkSession, d: str) -> DataFrame:
    """An alert for each streak of errors on one player that is longer than acceptance allows."""
    out, ckpt = _stream_run(spark, "error_streak_alerts")
    alerts.error_streak_stream(spark, _stream(spark, d, "label_buffer"), out, ckpt)
    return alerts.read_alerts(spark, out)
