"""Classifiers for first-payment default, trained with Spark MLlib.

Every model shares the same fitted preparation (``preprocessing``) and the
same stratified split; each fit is distributed by MLlib.  A trained model is
saved as one ``PipelineModel`` (preparation + classifier) so scoring new
rows replays the exact fitted choices.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouplend.operators import preprocessing as prep
from grouplend.operators.boosted_trees import fit_boosted_trees
from grouplend.operators.deep_trees import fit_deep_trees
from grouplend.operators.evaluation import log_loss
from grouplend.operators.sampling import stratified_split

MODEL_NAMES = ["logistic", "decision_tree", "random_forest", "boosted_trees", "neural_net"]
SEED = 42
HIDDEN_LAYERS = [64, 32, 16]
VALIDATION_SHARE = 0.2
ROWS_PER_PARTITION = 200_000
# Fewer rows than this aren't worth a task in each of a fit's many short jobs; a row of the network takes
# some 30 times as long as one of the regression.
FEWEST_ROWS_PER_PARTITION = {"logistic": 50_000, "neural_net": 1_500}

# A branch of a deep tree is finished in one task once it has no more rows than this; a forest has
# branches enough for all cores even when they are larger.
BRANCH_ROWS = {"decision_tree": 20_000, "random_forest": 100_000}

# Boosting with shared columns reads less, but each of its passes takes longer to start than MLlib's: it pays from so many rows on.
MANY_ROWS = 300_000


@dataclass
class ModelSettings:
    """Training settings; defaults follow the documented configuration."""

    logistic_max_iter: int = 1000
    tree_max_depth: int = 30          # MLlib's deepest tree: "grown deep"
    forest_trees: int = 100
    forest_max_depth: int = 30
    boosting_rounds: int = 200
    boosting_rate: float = 0.1
    boosting_depth: int = 5
    boosting_row_share: float = 0.8
    boosting_feature_share: str = "0.8"
    network_max_iter: int = 200
    network_block_size: int = 32
    max_bins: int = 32
    seed: int = SEED


def _label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col("fpd").cast("double"))


def make_estimator(name: str, settings: ModelSettings, n_train: int, n_inputs: int, features_col: str = "features"):
    s = settings
    if name == "logistic":
        # An L2 penalty of strength 1 on the summed log loss is regParam = 1 / n on MLlib's mean loss.
        return LogisticRegression(featuresCol=features_col, maxIter=s.logistic_max_iter,
                                  regParam=1.0 / max(n_train, 1), elasticNetParam=0.0, standardization=False)
    if name == "decision_tree":
        return DecisionTreeClassifier(featuresCol=features_col, impurity="gini", maxDepth=s.tree_max_depth,
                                      maxBins=s.max_bins, seed=s.seed)
    if name == "random_forest":
        return RandomForestClassifier(featuresCol=features_col, numTrees=s.forest_trees, impurity="gini",
                                      featureSubsetStrategy="sqrt", bootstrap=True, maxDepth=s.forest_max_depth,
                                      maxBins=s.max_bins, seed=s.seed)
    if name == "boosted_trees":
        return GBTClassifier(featuresCol=features_col, lossType="logistic", maxIter=s.boosting_rounds,
                             stepSize=s.boosting_rate, maxDepth=s.boosting_depth,
                             subsamplingRate=s.boosting_row_share, featureSubsetStrategy=s.boosting_feature_share,
                             maxBins=s.max_bins, seed=s.seed)
    if name == "neural_net":
        return MultilayerPerceptronClassifier(featuresCol=features_col, layers=[n_inputs, *HIDDEN_LAYERS, 2],
                                              maxIter=s.network_max_iter, blockSize=s.network_block_size,
                                              seed=s.seed)
    raise ValueError(f"unknown model {name!r}")


@dataclass
class PreparedSplit:
    """Training rows, test rows and the fitted preparation shared by all models."""

    train: DataFrame
    test: DataFrame
    plan: prep.PrepPlan
    prep_model: PipelineModel
    n_train: int

    @property
    def inputs(self) -> list[str]:
        return self.plan.slot_names()


def prepare_split(split_matrix: DataFrame) -> PreparedSplit:
    """Fit the preparation on the 'train' rows of a split matrix and apply it to both sides."""
    split_matrix = split_matrix.persist(StorageLevel.MEMORY_AND_DISK)
    split_matrix = _merged(split_matrix, _partitions(split_matrix, split_matrix.count()))
    train_raw = split_matrix.filter(F.col("split") == "train").drop("split")
    test_raw = split_matrix.filter(F.col("split") == "test").drop("split")
    plan = prep.fit_plan(train_raw)
    prep_model = prep.build_prep_model(train_raw, plan)
    train = _label(prep_model.transform(train_raw)).select("installment_id", "label", "features")
    test = _label(prep_model.transform(test_raw)).select("installment_id", "label", "features")
    n_train = train.count()
    train = train.repartition(_partitions(train, n_train)).persist()  # evenly: each iteration waits for the largest
    test = test.repartition(_partitions(test, n_train // 4)).persist()
    return PreparedSplit(train, test, plan, prep_model, n_train)


def _partitions(df: DataFrame, rows: int) -> int:
    """One partition per core for small inputs, a multiple of that once partitions would
    exceed ``ROWS_PER_PARTITION`` rows: each MLlib iteration is a job over every
    partition, so many tiny partitions only add scheduling cost, while too few, or
    a last round of tasks for only some cores, leave cores idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores * max(1, -(-rows // (cores * ROWS_PER_PARTITION)))


def _merged(df: DataFrame, wanted: int) -> DataFrame:
    return df.coalesce(wanted) if df.rdd.getNumPartitions() > wanted else df


def fit_model(name: str, data: PreparedSplit, settings: ModelSettings | None = None, train: DataFrame | None = None):
    """Fit one model; the network gets the training-row standardisation first.

    Returns the classifier stages (standardiser + model for the network)."""
    settings = settings or ModelSettings()
    rows = train if train is not None else data.train
    if name in FEWEST_ROWS_PER_PARTITION:
        rows = _merged(rows, max(1, -(-data.n_train // FEWEST_ROWS_PER_PARTITION[name])))
    n_inputs = len(data.inputs)
    if name == "neural_net":
        scaler = prep.fit_standardizer(rows)
        est = make_estimator(name, settings, data.n_train, n_inputs, features_col="scaled")
        model = est.fit(scaler.transform(rows))
        return [scaler, model]
    est = make_estimator(name, settings, data.n_train, n_inputs)
    if name in BRANCH_ROWS:
        return [fit_deep_trees(rows, est, data.n_train, n_inputs, BRANCH_ROWS[name])]
    if name == "boosted_trees" and data.n_train >= MANY_ROWS:
        return [fit_boosted_trees(rows, est, data.n_train, n_inputs, data.plan.dummy_slots())]
    return [est.fit(rows)]


def score(stages: list, rows: DataFrame, name: str) -> DataFrame:
    """Class-1 probability and prediction per row: the network predicts 1 at p >= 0.5,
    the others take the likelier class."""
    out = PipelineModel(stages).transform(rows)
    p1 = vector_to_array(F.col("probability"))[1]
    prediction = (
        F.when(p1 >= 0.5, F.lit(1)).otherwise(F.lit(0)) if name == "neural_net" else F.col("prediction").cast("int")
    )
    label = F.col("label") if "label" in out.columns else F.col("fpd")
    return out.select(
        F.lit(name).alias("model"), "installment_id", label.cast("int").alias("label"),
        p1.alias("probability"), prediction.alias("prediction"),
    )


def train_and_score(name: str, data: PreparedSplit, settings: ModelSettings | None = None):
    stages = fit_model(name, data, settings)
    return stages, score(stages, data.test, name)


def full_pipeline(data: PreparedSplit, stages: list) -> PipelineModel:
    """Preparation and classifier as one saveable model."""
    return PipelineModel([*data.prep_model.stages, *stages])


def validation_metrics(data: PreparedSplit, settings: ModelSettings | None = None,
                       share: float = VALIDATION_SHARE) -> DataFrame:
    """Network log loss and accuracy on its training rows and on a held-out share of them.

    The held-out rows are an exact share of each class, chosen by a seeded hash of the installment id."""
    settings = settings or ModelSettings()
    marked = stratified_split(data.train, "label", "installment_id", share, settings.seed + 1)
    marked = marked.withColumn("_holdout", F.col("split") == "test").drop("split")
    marked = marked.repartition(_partitions(marked, data.n_train)).persist(StorageLevel.MEMORY_AND_DISK)
    fit_rows = marked.filter(~F.col("_holdout")).drop("_holdout")
    stages = fit_model("neural_net", data, settings, train=fit_rows)
    scored = score(stages, marked, "neural_net").join(
        marked.select("installment_id", "_holdout"), "installment_id"
    )
    return scored.groupBy(F.when(F.col("_holdout"), "validation").otherwise("train").alias("split")).agg(
        F.count(F.lit(1)).alias("rows"),
        log_loss(scored).alias("log_loss"),
        F.avg(F.when(F.col("prediction") == F.col("label"), 1.0).otherwise(0.0)).alias("accuracy"),
    )


def feature_importances(model_stage, names: list[str], k: int = 20) -> list[tuple[str, float, int]]:
    """Top-k impurity importances of a tree ensemble as (feature, importance, rank)."""
    values = model_stage.featureImportances.toArray()
    ranked = sorted(zip(names, values), key=lambda p: (-p[1], p[0]))[:k]
    return [(n, float(v), i + 1) for i, (n, v) in enumerate(ranked)]
