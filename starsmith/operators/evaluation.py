"""Evaluation of the classifier against expert labels.

A label pair is an *error* when the expert and classifier labels differ; a
null on one side only is an error and two nulls match.  Error streaks are runs
of consecutive errors in arrival order (ascending ``seq``) over all players.

Totals and streaks are computed in slices, ranges of ``SLICE`` consecutive
``seq`` values.  As ``seq`` is unique, no slice holds more rows than that.  A
small table with one row per slice then joins the streaks that cross slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsmith.functions.errors import is_error
from starsmith.operators.scoring import predicted_stars

MAX_TOTAL_ERRORS = 5
MAX_CONSECUTIVE_ERRORS = 3
# Values of seq in one slice of the buffer.
SLICE = 1 << 20


def expert_label_per_session(expert_labels: DataFrame) -> DataFrame:
    """Each session's current expert label: the latest non-null one, by time then id."""
    return expert_labels.where(F.col("expert_label").isNotNull()).groupBy("session_id").agg(
        F.max_by("expert_label", F.struct("labeled_at", "label_id")).alias("expert_label")
    )


def build_label_pairs(sessions: DataFrame, expert_labels: DataFrame) -> DataFrame:
    """Each stored session with an expert label, paired with its predicted stars."""
    return pair_with_labels(sessions, expert_label_per_session(expert_labels))


def pair_with_labels(sessions: DataFrame, labels: DataFrame) -> DataFrame:
    """Sessions joined with one expert label per ``session_id`` (``expert_label_per_session``)."""
    return sessions.join(labels, "session_id", "inner").select(
        "seq", "player_id", "session_id", F.col("expert_label").cast("int"),
        predicted_stars().alias("classifier_label"),
    )


def rate_against_experts(rated: DataFrame, expert_labels: DataFrame) -> DataFrame:
    """Each rated player with an expert label: the latest one for any session, the predicted stars and whether they differ."""
    latest = expert_labels.where(F.col("expert_label").isNotNull()).groupBy("player_id").agg(
        F.max_by("expert_label", F.struct("labeled_at", "label_id")).alias("expert_label"))
    return rated.select("player_id", F.col("predicted_stars").alias("classifier_label")).join(latest, "player_id").select(
        "player_id", F.col("expert_label").cast("int"), "classifier_label", is_error().alias("is_error"))


def expert_label_conflicts(expert_labels: DataFrame) -> DataFrame:
    """Sessions given at least two different star labels, with all label rows counted.

    ``collect_set`` holds at most the five star values per session.
    """
    return (
        expert_labels.groupBy("session_id")
        .agg(
            F.sort_array(F.collect_set("expert_label")).alias("labels"),
            F.count(F.lit(1)).alias("label_rows"),
        )
        .where(F.size("labels") >= 2)
    )


def error_totals(pairs: DataFrame) -> DataFrame:
    """One row: number of pairs and number of errors."""
    return pairs.agg(
        F.count(F.lit(1)).alias("num_sessions"), F.count_if(is_error()).alias("total_errors")
    )


def slice_start(width: int = SLICE) -> Column:
    """The first ``seq`` value of the row's slice, which names the slice."""
    return F.col("seq") - F.pmod(F.col("seq"), F.lit(width))


def _within_slices(pairs: DataFrame, width: int, keys: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """Per pair, what its slice holds up to it, each value of ``keys`` for itself; columns in ``keep`` stay.

    ``n`` and ``errors`` count pairs and errors, ``prefix`` the errors before the first
    correct pair, ``suffix`` those after the last one, and ``best`` is the longest streak.
    """
    upto = Window.partitionBy(*keys, "slice").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    correct = F.when(~F.col("error"), F.col("n"))
    return (
        pairs.select(*keys, *keep, "seq", slice_start(width).alias("slice"), is_error().alias("error"))
        .withColumn("n", F.count(F.lit(1)).over(upto))
        .withColumns({
            "errors": F.count_if("error").over(upto),
            "prefix": F.coalesce(F.min(correct).over(upto) - 1, F.col("n")),
            "suffix": F.col("n") - F.coalesce(F.max(correct).over(upto), F.lit(0)),
        })
        .withColumn("best", F.max("suffix").over(upto))
    )


def slice_summaries(pairs: DataFrame, width: int = SLICE, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per slice: ``slice``, ``n``, ``errors``, ``prefix``, ``suffix`` and ``best`` at its end."""
    return _within_slices(pairs, width, keys).groupBy(*keys, "slice").agg(
        F.max("n").alias("n"), F.max("errors").alias("errors"), F.max("prefix").alias("prefix"),
        F.max_by("suffix", "n").alias("suffix"), F.max("best").alias("best"),
    )


def _before_slices(summaries: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The summaries with the counts, the open streak and the longest streak before each slice."""
    order = Window.partitionBy(*keys).orderBy("slice")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    # A streak runs on through slices that hold errors only.
    since_correct = Window.partitionBy(*keys, "_stretch").orderBy("slice")
    only_errors = F.col("errors") == F.col("n")
    return (
        summaries.withColumn("_stretch", F.count_if(~only_errors).over(order))
        .withColumn("_open", F.sum("suffix").over(since_correct))
        .withColumn("open_before", F.lag("_open", 1, 0).over(order))
        .withColumn("longest", F.greatest("best", F.col("open_before") + F.col("prefix")))
        .withColumns({
            "n_before": F.coalesce(F.sum("n").over(earlier), F.lit(0)),
            "errors_before": F.coalesce(F.sum("errors").over(earlier), F.lit(0)),
            "longest_before": F.coalesce(F.max("longest").over(earlier), F.lit(0)),
        })
        .drop("_stretch", "_open")
    )


def summary_of(summaries: DataFrame) -> DataFrame:
    """One row from the slices' summaries: ``num_sessions``, ``total_errors`` and ``max_consecutive_errors``."""
    return _before_slices(summaries).agg(*[
        F.coalesce(value, F.lit(0)).cast("bigint").alias(name)
        for name, value in (("num_sessions", F.sum("n")), ("total_errors", F.sum("errors")),
                            ("max_consecutive_errors", F.max("longest")))
    ])


def max_consecutive_errors(pairs: DataFrame) -> DataFrame:
    """One row: the longest run of consecutive errors, 0 when there is none."""
    return summary_of(slice_summaries(pairs)).select("max_consecutive_errors")


def verdict(total: Column, streak: Column, max_total: int, max_streak: int) -> Column:
    return (total <= F.lit(max_total)) & (streak <= F.lit(max_streak))


def acceptance_report(pairs: DataFrame, max_total_errors_threshold: int = MAX_TOTAL_ERRORS,
                      max_consecutive_errors_threshold: int = MAX_CONSECUTIVE_ERRORS) -> DataFrame:
    """One row: totals, longest streak, both thresholds and whether the classifier is accepted."""
    return report_from_summary(summary_of(slice_summaries(pairs)), max_total_errors_threshold,
                               max_consecutive_errors_threshold)


def report_from_summary(summary: DataFrame, max_total_errors_threshold: int = MAX_TOTAL_ERRORS,
                        max_consecutive_errors_threshold: int = MAX_CONSECUTIVE_ERRORS) -> DataFrame:
    """The acceptance report from a row of ``num_sessions``, ``total_errors``, ``max_consecutive_errors``."""
    return summary.select(
        F.col("num_sessions").cast("bigint"),
        F.col("total_errors").cast("bigint"),
        F.col("max_consecutive_errors").cast("bigint"),
        F.lit(int(max_total_errors_threshold)).alias("max_total_errors_threshold"),
        F.lit(int(max_consecutive_errors_threshold)).alias("max_consecutive_errors_threshold"),
        verdict(F.col("total_errors"), F.col("max_consecutive_errors"),
                max_total_errors_threshold, max_consecutive_errors_threshold).alias("accepted"),
    )


def _with_earlier(pairs: DataFrame, width: int, keys: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """Per pair, what its slice holds up to it and what all earlier slices hold."""
    before = _before_slices(slice_summaries(pairs, width, keys), keys).select(
        *keys, "slice", "n_before", "errors_before", "open_before", "longest_before")
    return _within_slices(pairs, width, keys, keep).join(before, [*keys, "slice"])


def _errors_in_runs(pairs: DataFrame, width: int, keys: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """The errors, each with ``run``, the number of correct pairs before it, which its run shares."""
    correct = F.col("n_before") - F.col("errors_before") + F.col("n") - F.col("errors")
    return _with_earlier(pairs, width, keys, keep).where("error").withColumn("run", correct)


def error_runs(pairs: DataFrame, width: int = SLICE) -> DataFrame:
    """Every maximal run of consecutive errors: first and last ``seq`` and its length."""
    return _errors_in_runs(pairs, width).groupBy("run").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("run_length")
    ).drop("run")


def timed_error_runs(pairs: DataFrame, width: int = SLICE) -> DataFrame:
    """Every run of consecutive errors: first ``seq``, length, and when its first and last pairs were buffered."""
    return _errors_in_runs(pairs, width, keep=("buffered_at",)).groupBy("run").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("run_length"),
        F.min("buffered_at").alias("started_at"), F.max("buffered_at").alias("ended_at"),
    ).drop("run")


def player_error_runs(pairs: DataFrame, first: int, width: int = SLICE) -> DataFrame:
    """Every run of consecutive errors among one player's pairs.

    ``run`` is the number of the player's correct pairs before it.  ``first_errors`` lists
    its first ``first`` errors with their ``place`` in the run, from 1.
    """
    only_errors = F.col("errors") == F.col("n")
    place = F.col("suffix") + F.when(only_errors, F.col("open_before")).otherwise(0)
    errors = _errors_in_runs(pairs, width, ("player_id",), ("session_id",)).withColumn("place", place)
    return errors.groupBy("player_id", "run").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("run_length"),
        F.collect_list(F.when(F.col("place") <= first, F.struct("place", "seq", "session_id"))).alias("first_errors"))


def evaluation_trajectory(pairs: DataFrame, max_total_errors_threshold: int = MAX_TOTAL_ERRORS,
                          max_consecutive_errors_threshold: int = MAX_CONSECUTIVE_ERRORS, width: int = SLICE) -> DataFrame:
    """The report as it stood after each arriving pair, one row per buffer row."""
    only_errors = F.col("errors") == F.col("n")
    total = F.col("errors_before") + F.col("errors")
    longest = F.greatest("longest_before", "best", F.col("open_before") + F.col("prefix"))
    return _with_earlier(pairs, width).select(
        "seq",
        (F.col("n_before") + F.col("n")).alias("num_sessions"),
        total.alias("total_errors"),
        (F.col("suffix") + F.when(only_errors, F.col("open_before")).otherwise(0)).alias("current_streak"),
        longest.alias("max_consecutive_errors"),
        verdict(total, longest, max_total_errors_threshold, max_consecutive_errors_threshold).alias("accepted"),
    )


def confusion_matrix(pairs: DataFrame) -> DataFrame:
    """Number of pairs per (expert label, classifier label), nulls grouped."""
    return pairs.groupBy("expert_label", "classifier_label").agg(F.count(F.lit(1)).alias("pairs"))


def errors_by_player(pairs: DataFrame) -> DataFrame:
    """Pairs, errors and error rate of each player."""
    return pairs.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(is_error()).alias("errors")
    ).withColumn("error_rate", F.col("errors").cast("double") / F.col("pairs").cast("double"))


def errors_by_expert(sessions: DataFrame, expert_labels: DataFrame) -> DataFrame:
    """Pairs, errors and error rate per expert, over sessions whose latest label is theirs."""
    deciding = expert_labels.where(F.col("expert_label").isNotNull()).groupBy("session_id").agg(
        F.max_by(F.struct("expert_label", "expert_id"), F.struct("labeled_at", "label_id")).alias("deciding")
    ).select("session_id", "deciding.*")
    pairs = sessions.join(deciding, "session_id").select(
        "expert_id", "expert_label", predicted_stars().alias("classifier_label"))
    return pairs.groupBy("expert_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(is_error()).alias("errors")
    ).withColumn("error_rate", F.col("errors").cast("double") / F.col("pairs").cast("double"))
