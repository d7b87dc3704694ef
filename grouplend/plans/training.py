"""End-to-end training, scoring and the preparation reports built on the matrix.

The training run writes every intermediate as a table under the shared job
folder and reads it back, so each later stage starts from stored data (a
lost executor recomputes from the table, not from the raw sources), and the
fitted pipelines are saved next to them for later scoring.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from grouplend.operators import evaluation as ev
from grouplend.operators import labels as label_ops
from grouplend.operators import models as mdl
from grouplend.operators import preprocessing as prep
from grouplend.operators import profiling as prof
from grouplend.operators.sampling import stratified_split
from grouplend.plans.feature_matrix import feature_matrix
from grouplend.plans.workspace import as_of_tag, job_path
from grouplend.sources.tables import Tables, write_table

TEST_SHARE = 0.2


def split_matrix(matrix: DataFrame, test_size: float = TEST_SHARE, seed: int = mdl.SEED) -> DataFrame:
    return stratified_split(matrix, "fpd", "installment_id", test_size, seed)


def materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and continue from the stored copy (cuts lineage)."""
    write_table(df, path)
    return spark.read.parquet(path)


def prepared_split(t: Tables, as_of, seed: int = mdl.SEED, test_size: float = TEST_SHARE) -> mdl.PreparedSplit:
    return mdl.prepare_split(split_matrix(feature_matrix(t, as_of), test_size, seed))


def train_one(t: Tables, as_of, name: str, settings: mdl.ModelSettings | None = None,
              output_dir: str | None = None) -> DataFrame:
    """Fit one model on the training rows, save it, and score the test rows."""
    data = prepared_split(t, as_of)
    stages, scores = mdl.train_and_score(name, data, settings)
    path = job_path(t.spark, "models", as_of_tag(as_of), name, output_dir=output_dir)
    mdl.full_pipeline(data, stages).write().overwrite().save(path)
    return scores.select("installment_id", "label", "probability", "prediction")


def score_all(data: mdl.PreparedSplit, settings: mdl.ModelSettings | None = None, names=mdl.MODEL_NAMES):
    """Fit every model; return the fitted stages by name and the long score table.

    The forest keeps all cores busy and is fitted first.  The others are long rows of short
    jobs that leave cores idle, so they are fitted side by side."""
    fit = lambda name: mdl.train_and_score(name, data, settings)
    results = {name: fit(name) for name in names if name == "random_forest"}
    others = [name for name in names if name not in results]
    with ThreadPool(max(1, len(others))) as pool:
        in_session = inheritable_thread_target(data.train.sparkSession)
        running = {name: pool.apply_async(in_session(fit), (name,)) for name in others}
        results |= {name: result.get() for name, result in running.items()}
    fitted = {name: results[name][0] for name in names}
    return fitted, reduce(DataFrame.unionByName, [results[name][1] for name in names])


def fpd_model_training_run(t: Tables, as_of, settings: mdl.ModelSettings | None = None,
                           output_dir: str | None = None, grace_days: int = label_ops.DEFAULT_GRACE_DAYS) -> DataFrame:
    """Label, build the matrix, prepare, split, train five models, score and rank them.

    Writes the label spine, the feature matrix, each fitted pipeline, the
    model input names, the long score table, each model's classification report
    and confusion matrix, the best model's confusion matrix, and the leaderboard under
    ``<root>/grouplend/run/<as_of>``; returns the leaderboard.
    """
    spark = t.spark
    root = run_root(spark, as_of, output_dir)
    labels = materialise(spark, label_ops.loan_spine(
        label_ops.fpd_label(t["loan_installments"], as_of, grace_days), t["loan_accounts"]), f"{root}/labels")
    matrix = materialise(spark, feature_matrix(t, as_of, grace_days, labels=labels), f"{root}/feature_matrix")
    data = mdl.prepare_split(split_matrix(matrix))
    fitted, scores = score_all(data, settings)
    scores = materialise(spark, scores, f"{root}/scores")
    for name, stages in fitted.items():
        mdl.full_pipeline(data, stages).write().overwrite().save(f"{root}/models/{name}")
    inputs = spark.createDataFrame(list(enumerate(data.inputs)), "slot int, feature string")
    write_table(inputs.coalesce(1), f"{root}/model_inputs")
    write_table(ev.classification_report(scores), f"{root}/classification_report")
    write_table(ev.confusion_matrix(scores), f"{root}/confusion_matrix")
    board = materialise(spark, ev.model_summary(scores), f"{root}/leaderboard")
    best = scores.join(board.filter("is_best").select("model"), "model", "left_semi")
    write_table(ev.confusion_matrix(best), f"{root}/best_confusion_matrix")
    data.train.unpersist()
    data.test.unpersist()
    return board.select("model", "auc", "somers_d", "accuracy", "rank", "is_best")


def run_root(spark: SparkSession, as_of, output_dir: str | None = None) -> str:
    return job_path(spark, "run", as_of_tag(as_of), output_dir=output_dir)


def stored_run(t: Tables, as_of, settings: mdl.ModelSettings | None = None, output_dir: str | None = None) -> str:
    """The folder of the training run at ``as_of``; the run is made first when none is stored."""
    root = run_root(t.spark, as_of, output_dir)
    try:
        t.spark.read.parquet(f"{root}/leaderboard").first()
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        fpd_model_training_run(t, as_of, settings, output_dir)
    return root


def best_model(spark: SparkSession, root: str) -> str:
    return spark.read.parquet(f"{root}/leaderboard").filter(F.col("is_best")).select("model").first()["model"]


def score_models(t: Tables, as_of, settings: mdl.ModelSettings | None = None,
                 output_dir: str | None = None) -> DataFrame:
    """Fit all models and return their scores of the test rows."""
    fpd_model_training_run(t, as_of, settings, output_dir)
    return t.spark.read.parquet(f"{run_root(t.spark, as_of, output_dir)}/scores")


def trained_model_reports(t: Tables, as_of, settings: mdl.ModelSettings | None = None,
                          output_dir: str | None = None) -> DataFrame:
    """Fit all models and return their stored classification report."""
    fpd_model_training_run(t, as_of, settings, output_dir)
    return t.spark.read.parquet(f"{run_root(t.spark, as_of, output_dir)}/classification_report")


def score_new_loans(t: Tables, as_of, output_dir: str | None = None, training_as_of=None,
                    settings: mdl.ModelSettings | None = None) -> DataFrame:
    """Score the matrix rows with the saved best pipeline; write and return the scores.

    The pipeline comes from the training run at ``training_as_of`` (default:
    the same as-of); when no run is stored there yet, it is trained first.
    """
    spark = t.spark
    root = stored_run(t, training_as_of or as_of, settings, output_dir)
    name = best_model(spark, root)
    pipeline = PipelineModel.load(f"{root}/models/{name}")
    scored = mdl.score(pipeline.stages, feature_matrix(t, as_of), name)
    out = scored.select(
        "installment_id", "model", "probability",
        F.when(F.col("probability") >= 0.5, F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
    )
    target = job_path(spark, "scores", as_of_tag(as_of), output_dir=output_dir)
    return materialise(spark, out, target)


def feature_importance(t: Tables, as_of, settings: mdl.ModelSettings | None = None, k: int = 20,
                       output_dir: str | None = None) -> DataFrame:
    """Fit all models; top-k impurity importances of the best one when it is a tree
    ensemble, no rows otherwise."""
    spark = t.spark
    schema = "feature string, importance double, rank int"
    fpd_model_training_run(t, as_of, settings, output_dir)
    root = run_root(spark, as_of, output_dir)
    name = best_model(spark, root)
    if name not in ("random_forest", "boosted_trees"):
        return spark.createDataFrame([], schema)
    model = PipelineModel.load(f"{root}/models/{name}").stages[-1]
    names = [r["feature"] for r in spark.read.parquet(f"{root}/model_inputs").orderBy("slot").collect()]
    return spark.createDataFrame(mdl.feature_importances(model, names, k), schema)


def matrix_after_pruning(matrix: DataFrame, threshold: float = prep.LOG_THRESHOLD):
    """The matrix with constant numeric features dropped and high-variance ones logged."""
    numeric = prof.numeric_features(matrix)
    spread = prof.column_spread(matrix, numeric).collect()
    dropped = prep.constant_features(spread)
    logged = prep.logged_features(spread, dropped, threshold)
    kept = [c for c in matrix.columns if c not in dropped and c not in logged]
    pruned = matrix.select(*kept, *[prep.log_expression(F.col(c)).alias(f"{c}_log") for c in logged])
    return pruned, dropped, logged


def drop_low_variance(matrix: DataFrame) -> DataFrame:
    spread = prof.column_spread(matrix, prof.numeric_features(matrix)).collect()
    names = prep.constant_features(spread)
    return matrix.sparkSession.createDataFrame([(n,) for n in names], "feature string")


def log_high_variance(matrix: DataFrame, threshold: float = prep.LOG_THRESHOLD) -> DataFrame:
    spread = prof.column_spread(matrix, prof.numeric_features(matrix)).collect()
    logged = prep.logged_features(spread, prep.constant_features(spread), threshold)
    if not logged:
        return matrix.sparkSession.createDataFrame([], "installment_id bigint, feature string, log_column string, value double")
    pairs = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(f"{c}_log").alias("log_column"),
                 prep.log_expression(F.col(c)).alias("value"))
        for c in logged
    ])
    return matrix.select("installment_id", F.explode(pairs).alias("_p")).select(
        "installment_id", "_p.feature", "_p.log_column", "_p.value"
    )


def drop_all_null(matrix: DataFrame) -> DataFrame:
    pruned, _, _ = matrix_after_pruning(matrix)
    names = [c for c in pruned.columns if c not in ("installment_id", "fpd")]
    present = pruned.agg(*[F.count(F.col(c)).alias(c) for c in names]).first()
    return matrix.sparkSession.createDataFrame([(c,) for c in names if not present[c]], "feature string")


def one_hot_encode(matrix: DataFrame) -> DataFrame:
    pruned, _, _ = matrix_after_pruning(matrix)
    texts = prof.text_features(pruned)
    present = pruned.agg(*[F.count(F.col(c)).alias(c) for c in texts]).first() if texts else {}
    texts = [c for c in texts if present[c]]
    if not texts:
        return matrix.sparkSession.createDataFrame([], "feature string, level string, column_name string")
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("level")) for c in texts])
    levels = (
        pruned.select(F.explode(pairs).alias("_p")).select("_p.feature", "_p.level")
        .filter(F.col("level").isNotNull()).distinct()
    )
    first = levels.groupBy("feature").agg(F.min("level").alias("_first"))
    return levels.join(first, "feature").filter(F.col("level") != F.col("_first")).select(
        "feature", "level", F.concat(F.col("feature"), F.lit("_"), F.col("level")).alias("column_name")
    )


def fill_zero(matrix: DataFrame) -> DataFrame:
    return matrix.select(
        "installment_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in prep.ZERO_FILL_COLUMNS]
    )


def impute_median(matrix: DataFrame) -> DataFrame:
    numeric = prof.numeric_features(matrix)
    texts = prof.text_features(matrix)
    cols = numeric + texts
    nulls = matrix.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    numeric_nulls = [c for c in numeric if nulls[c] > 0]
    medians = prep.exact_medians(matrix, numeric_nulls)
    rows = [(c, "numeric", medians.get(c), None) for c in numeric_nulls]
    rows += [(c, "text", None, prep.TEXT_FILL) for c in texts if nulls[c] > 0]
    return matrix.sparkSession.createDataFrame(rows, "feature string, kind string, numeric_fill double, text_fill string")


def std_summary(matrix: DataFrame) -> DataFrame:
    pruned, _, _ = matrix_after_pruning(matrix)
    names = prof.numeric_features(pruned)
    spread = prof.column_spread(pruned, names)
    n_columns = len([c for c in pruned.columns if c != "installment_id"])
    stats = spread.agg(F.min("std").alias("min_std"), F.max("std").alias("max_std"), F.avg("std").alias("mean_std"))
    rows = pruned.agg(F.count(F.lit(1)).alias("n_rows"))
    one = F.lit(1).alias("_one")
    return rows.select("*", one).join(stats.select("*", one), "_one").select(
        "n_rows", F.lit(n_columns).cast("long").alias("n_columns"), "min_std", "max_std", "mean_std"
    )


def standardize(t: Tables, as_of) -> DataFrame:
    """Training-row mean and population-deviation scale per model input."""
    data = prepared_split(t, as_of)
    scaler = prep.fit_standardizer(data.train)
    rows = list(zip(data.inputs, scaler.getOrDefault(scaler.mean), scaler.getOrDefault(scaler.scale)))
    return t.spark.createDataFrame([(n, float(m), float(s)) for n, m, s in rows], "feature string, mean double, scale double")
