"""Model development with MLlib: train, validate candidates, select and test.

The task is to predict a session's star class, ``band(skill_overall)``, from
its three features.  Each candidate is a pipeline of ``VectorAssembler``,
``StandardScaler`` (fitted on training rows only) and a
``MultilayerPerceptronClassifier`` with ``layers`` hidden layers of
``neurons`` units.  Fitting runs distributed L-BFGS over the training set;
errors are measured with one aggregate over each set's predictions.

A candidate's error is the share of rows predicted in the wrong class; ``mse``
is the mean squared difference in stars.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.functions.numeric import zero_fill
from starsmith.operators.splits import SPLITS
from starsmith.sources.schemas import FEATURE_NAMES

DEFAULT_EPOCHS = 10
DEFAULT_SEED = 42
CLASSES = 5


@dataclass(frozen=True)
class Candidate:
    """A model shape: ``layers`` hidden layers of ``neurons`` units each."""

    model_name: str
    layers: int
    neurons: int

    @property
    def complexity(self) -> int:
        return self.layers * self.neurons

    def layer_sizes(self) -> list[int]:
        return [len(FEATURE_NAMES), *([self.neurons] * self.layers), CLASSES]


# The two candidate shapes compared by the validation stage.
CANDIDATES = (Candidate("model_1", 2, 16), Candidate("model_2", 3, 32))


def model_input(learning_sets: DataFrame) -> DataFrame:
    """Rows ready for MLlib: zero-filled features and ``label`` = stars - 1."""
    return learning_sets.select(
        *[c for c in learning_sets.columns if c not in FEATURE_NAMES],
        *[zero_fill(c).alias(c) for c in FEATURE_NAMES],
        (F.col("stars") - 1).cast("double").alias("label"),
    )


def _pipeline(candidate: Candidate, epochs: int, seed: int) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURE_NAMES), outputCol="_raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="_raw_features", outputCol="_features", withMean=True, withStd=True),
            MultilayerPerceptronClassifier(
                featuresCol="_features", labelCol="label", predictionCol="prediction",
                layers=candidate.layer_sizes(), maxIter=epochs, seed=seed,
            ),
        ]
    )


def _require_rows(df: DataFrame, what: str) -> None:
    if df.limit(1).count() == 0:
        raise ValueError(f"the {what} set is empty: a model cannot be {'fitted' if what == 'training' else 'validated'}")


def fit(training: DataFrame, candidate: Candidate, epochs: int = DEFAULT_EPOCHS, seed: int = DEFAULT_SEED) -> PipelineModel:
    """Fit one candidate on the training rows (``model_input`` form)."""
    _require_rows(training, "training")
    return _pipeline(candidate, epochs, seed).fit(training)


def training_loss(model: PipelineModel) -> list[float]:
    """The measured loss curve of a fitted candidate (cross-entropy per iteration)."""
    return [float(x) for x in model.stages[-1].summary().objectiveHistory]


def predicted_class(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``predicted_class``, the star class 1..5 the model predicts."""
    out = model.transform(rows)
    return out.withColumn("predicted_class", (F.col("prediction") + 1).cast("int")).drop(
        "_raw_features", "_features", "rawPrediction", "probability", "prediction"
    )


def errors(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """One row: misclassification rate and mean squared star difference over ``rows``."""
    pred = predicted_class(model, rows)
    wrong = (F.col("predicted_class") != F.col("stars")).cast("double")
    diff = (F.col("predicted_class") - F.col("stars")).cast("double")
    return pred.agg(
        F.coalesce(F.avg(wrong), F.lit(0.0)).alias("error"),
        F.coalesce(F.avg(diff * diff), F.lit(0.0)).alias("mse"),
    )


def train_classifier(spark: SparkSession, learning_sets: DataFrame, epochs: int = DEFAULT_EPOCHS,
                     seed: int = DEFAULT_SEED, candidate: Candidate = CANDIDATES[0]) -> tuple[DataFrame, PipelineModel]:
    """Fit a classifier on the training set; returns the training report and the model."""
    training = model_input(learning_sets).where(F.col("split") == "training")
    model = fit(training, candidate, epochs, seed)
    return training_report(spark, model, training.count(), epochs), model


def training_report(spark: SparkSession, model: PipelineModel, num_training_samples: int, epochs: int) -> DataFrame:
    """One-row training report of a fitted candidate: sample count, epochs, loss curve, status."""
    return spark.createDataFrame(
        [(int(num_training_samples), int(epochs), training_loss(model), "training_completed")],
        "num_training_samples bigint, epochs int, training_loss array<double>, status string",
    )


def validate_candidates(spark: SparkSession, learning_sets: DataFrame, candidates=CANDIDATES,
                        epochs: int = DEFAULT_EPOCHS, seed: int = DEFAULT_SEED) -> tuple[DataFrame, dict[str, PipelineModel]]:
    """Fit every candidate on training and measure it; returns one row per candidate and the models."""
    rows = model_input(learning_sets)
    training = rows.where(F.col("split") == "training")
    validation = rows.where(F.col("split") == "validation")
    _require_rows(validation, "validation")
    results, models = [], {}
    for cand in candidates:
        model = fit(training, cand, epochs, seed)
        tr = errors(model, training).first()
        va = errors(model, validation).first()
        results.append((cand.model_name, cand.layers, cand.neurons, float(tr["error"]), float(va["error"]),
                        float(va["mse"]), cand.complexity, len(results) + 1))
        models[cand.model_name] = model
    report = spark.createDataFrame(
        results,
        "model_name string, layers int, neurons int, training_error double, validation_error double, "
        "mse double, complexity int, candidate_ord int",
    )
    return report, models


def best_candidate(candidates: DataFrame) -> DataFrame:
    """One row: the candidate with the lowest validation error, the first listed on a tie."""
    cols = [c for c in candidates.columns if c != "candidate_ord"]
    return candidates.agg(
        F.min_by(F.struct(*cols), F.struct("validation_error", "candidate_ord")).alias("_b")
    ).select("_b.*")


def validation_report(learning_sets: DataFrame, candidates: DataFrame) -> DataFrame:
    """One row: validation samples, all candidates in listed order, the best one and the status."""
    best = best_candidate(candidates)
    rows = learning_sets.where(F.col("split") == "validation").count()
    measured = F.struct("candidate_ord", *[c for c in candidates.columns if c != "candidate_ord"])
    return candidates.agg(
        F.lit(rows).cast("bigint").alias("num_validation_samples"), F.sort_array(F.collect_list(measured)).alias("top_models"),
    ).crossJoin(best.select(F.struct(*best.columns).alias("best_model"))).withColumn("status", F.lit("validation_completed"))


def test_model(spark: SparkSession, learning_sets: DataFrame, model: PipelineModel, best: DataFrame) -> DataFrame:
    """Testing report: test count, model name, validation and test error and their gap."""
    test = model_input(learning_sets).where(F.col("split") == "test")
    measured = errors(model, test).select(F.col("error").alias("test_error"))
    n = test.count()
    return best.crossJoin(measured).select(
        F.lit(n).cast("bigint").alias("num_test_samples"),
        "model_name",
        "validation_error",
        "test_error",
        F.abs(F.col("validation_error") - F.col("test_error")).alias("generalization_gap"),
        F.lit("testing_completed").alias("status"),
    )


# Tree depths compared when learning the experts' labels.
DEPTHS = (4, 8)


def learn_expert_labels(examples: DataFrame, seed: int = DEFAULT_SEED) -> tuple[DataFrame, PipelineModel]:
    """Fit a forest that predicts ``expert_label`` from the features; returns a one-row report and the model.

    ``examples`` has ``split``, the features, ``expert_label`` and ``classifier_label``.
    The depth with the lowest validation error wins.  The report compares the test
    errors of the rating formula, of always giving the most frequent training label,
    and of the model.
    """
    rows = examples.select("split", "expert_label", "classifier_label", *[zero_fill(c).alias(c) for c in FEATURE_NAMES])
    training, validation, test = (rows.where(F.col("split") == s) for s in SPLITS)
    _require_rows(training, "training")
    _require_rows(test, "test")

    def error(label: Column) -> Column:
        return F.coalesce(F.avg((label != F.col("expert_label")).cast("double")), F.lit(0.0))

    tried = []
    for depth in DEPTHS:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=list(FEATURE_NAMES), outputCol="_features"),
            RandomForestClassifier(featuresCol="_features", labelCol="expert_label", maxDepth=depth, seed=seed),
        ]).fit(training)
        tried.append((model.transform(validation).agg(error(F.col("prediction"))).first()[0], depth, model))
    model = min(tried, key=lambda t: t[:2])[2]
    most = training.groupBy("expert_label").count().orderBy(F.desc("count"), "expert_label").first()["expert_label"]
    sizes = rows.agg(*[F.count_if(F.col("split") == s).alias(f"num_{s}_samples") for s in SPLITS])
    errors_of = model.transform(test).agg(
        error(F.col("classifier_label")).alias("formula_error"), error(F.lit(most)).alias("majority_error"),
        error(F.col("prediction")).alias("model_error"))
    return sizes.crossJoin(errors_of), model


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
