"""Pruning, transforming, encoding and filling the feature matrix for models.

The choices -- which columns are constant, which are logged, which levels
each text column has, which fill values apply -- are fitted on training
rows only and frozen into a ``PipelineModel``:

* a ``SQLTransformer`` that drops, logs, flags and fills scalar columns;
* a ``StringIndexerModel`` built from the fitted, code-point-sorted levels
  and a ``OneHotEncoderModel`` producing sparse dummies (no dense column per
  level, so high-cardinality text does not blow up the schema);
* a ``VectorAssembler`` and a ``VectorSlicer`` that removes each text
  column's first level and its slot for null / unseen values (those encode
  as all zeros).

The saved pipeline replays the same choices on new rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grouplend.operators.profiling import boolean_features, column_spread, numeric_features, text_features

LOG_THRESHOLD = 10000.0
# Ageing maxima whose absence means "never overdue": filled with 0.
ZERO_FILL_COLUMNS = ["max_overdue_0_30", "max_overdue_31_60", "max_par30_amount", "max_par90_amount"]
TEXT_FILL = "Unknown"
PASSTHROUGH = ["installment_id", "fpd"]


def _sql_string(text: str) -> str:
    """A Spark SQL string literal for arbitrary text (every non-alphanumeric char escaped)."""
    return "'" + "".join(ch if ch.isascii() and ch.isalnum() else "".join(
        f"\\u{unit:04x}" for unit in _utf16_units(ch)) for ch in text) + "'"


def _utf16_units(ch: str) -> list[int]:
    data = ch.encode("utf-16-be")
    return [int.from_bytes(data[i:i + 2], "big") for i in range(0, len(data), 2)]


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def constant_features(spread_rows: list) -> list[str]:
    """Numeric features with no value, or whose non-null values are all equal."""
    return [r["feature"] for r in spread_rows if r["n"] == 0 or r["min"] == r["max"]]


def logged_features(spread_rows: list, dropped: list[str], threshold: float = LOG_THRESHOLD) -> list[str]:
    return [r["feature"] for r in spread_rows
            if r["feature"] not in dropped and r["std"] is not None and r["std"] > threshold]


def log_expression(c: F.Column) -> F.Column:
    """ln(1 + x) with negatives set to 0; null stays null."""
    return F.log1p(F.when(c < 0, F.lit(0.0)).otherwise(c.cast("double")))


def exact_medians(df: DataFrame, names: list[str], accuracy: int = 10000) -> dict[str, float | None]:
    """Exact medians of several columns without gathering any column in one place.

    An approximate quantile pair brackets the median (rank error at most
    n / accuracy each side); one aggregate counts values below and inside
    the bracket, and only the distinct bracketed values are ranked, with their
    counts, so a value that fills most of a column is one row.  The middle value, or the mean of the two
    middle values, is returned.
    """
    if not names:
        return {}
    eps = 2.0 / accuracy
    bounds = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy)
          .alias(f"q__{c}") for c in names],
        *[F.count(F.col(c)).alias(f"n__{c}") for c in names],
        *[F.min(F.col(c).cast("double")).alias(f"lo__{c}") for c in names],
        *[F.max(F.col(c).cast("double")).alias(f"hi__{c}") for c in names],
    ).first()
    ranges = {}
    for c in names:
        n = bounds[f"n__{c}"]
        if not n:
            continue
        lo, hi = bounds[f"q__{c}"]
        ranges[c] = (lo, hi, n)

    def counts_for(rng):
        return df.agg(*[
            agg for c, (lo, hi, _) in rng.items() for agg in (
                F.count_if(F.col(c).cast("double") < F.lit(lo)).alias(f"below__{c}"),
                F.count_if(F.col(c).cast("double").between(F.lit(lo), F.lit(hi))).alias(f"within__{c}"),
            )
        ]).first()

    result: dict[str, float | None] = {c: None for c in names}
    pending = dict(ranges)
    for attempt in range(2):
        if not pending:
            break
        counts = counts_for(pending)
        targets = {}
        retry = {}
        for c, (lo, hi, n) in pending.items():
            below, within = counts[f"below__{c}"], counts[f"within__{c}"]
            k1, k2 = (n - 1) // 2, n // 2
            if below <= k1 and k2 < below + within:
                targets[c] = (lo, hi, k1 - below + 1, k2 - below + 1)
            else:
                retry[c] = (bounds[f"lo__{c}"], bounds[f"hi__{c}"], n)
        if targets:
            pairs = F.array(*[
                F.when(F.col(c).cast("double").between(F.lit(lo), F.lit(hi)),
                       F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")))
                for c, (lo, hi, _, _) in targets.items()
            ])
            ranked = (
                df.select(F.explode(F.filter(pairs, lambda x: x.isNotNull())).alias("_p"))
                .groupBy("_p.feature", "_p.value").agg(F.count(F.lit(1)).alias("_n"))
                .withColumn("_r", F.sum("_n").over(Window.partitionBy("feature").orderBy("value")))
            )
            wanted = F.create_map(*[x for c, (_, _, r1, r2) in targets.items()
                                    for x in (F.lit(c), F.array(F.lit(r1), F.lit(r2)))])
            hit = F.filter(F.element_at(wanted, F.col("feature")), lambda r: (r <= F.col("_r")) & (r > F.col("_r") - F.col("_n")))
            picked = ranked.select("feature", "value", F.explode(hit))
            for row in picked.groupBy("feature").agg(F.avg("value").alias("m")).collect():
                result[row["feature"]] = row["m"]
        pending = retry
    return result


LEVEL_PREFIX = "="


@dataclass
class PrepPlan:
    """The fitted choices, kept as plain data for reports and tests."""

    numeric: list[str]
    logged: list[str]
    booleans: list[str]
    text_levels: dict[str, list[str]]
    dropped_constant: list[str]
    dropped_null: list[str]
    zero_fill: list[str]
    medians: dict[str, float | None]
    spread: dict[str, float | None] = field(default_factory=dict)

    def numeric_outputs(self) -> list[str]:
        return [f"{c}_log" if c in self.logged else c for c in self.numeric if c not in self.logged] + [
            f"{c}_log" for c in self.numeric if c in self.logged
        ]

    def slot_names(self) -> list[str]:
        names = self.numeric_outputs() + list(self.booleans)
        for feature, levels in self.text_levels.items():
            names += [f"{feature}_{level}" for level in levels[1:]]
        return names

    def dummy_slots(self) -> list[range]:
        """The slots of each text column's dummies, of which at most one is 1 in a row."""
        ends = [len(self.numeric_outputs()) + len(self.booleans)]
        for levels in self.text_levels.values():
            ends.append(ends[-1] + len(levels) - 1)
        return [range(a, b) for a, b in zip(ends, ends[1:])]

    def select_statement(self, passthrough: list[str]) -> str:
        exprs = [_ident(c) for c in passthrough]
        zero = set(self.zero_fill)
        for c in self.numeric:
            if c in self.logged:
                continue
            exprs.append(self._filled(f"CAST({_ident(c)} AS DOUBLE)", c, zero) + f" AS {_ident(c)}")
        for c in self.logged:
            raw = f"LN(1 + CASE WHEN {_ident(c)} < 0 THEN 0D ELSE CAST({_ident(c)} AS DOUBLE) END)"
            exprs.append(self._filled(raw, f"{c}_log", zero) + f" AS {_ident(c + '_log')}")
        for c in self.booleans:
            exprs.append(f"CASE WHEN {_ident(c)} THEN 1D ELSE 0D END AS {_ident(c)}")
        for c in self.text_levels:  # the prefix keeps an empty text from being an empty label
            exprs.append(f"CONCAT('{LEVEL_PREFIX}', {_ident(c)}) AS {_ident(c)}")
        return "SELECT " + ", ".join(exprs) + " FROM __THIS__"

    def _filled(self, expr: str, out_name: str, zero: set) -> str:
        if out_name in zero:
            return f"COALESCE({expr}, 0D)"
        median = self.medians.get(out_name)
        if median is not None:
            return f"COALESCE({expr}, {float(median)!r}D)"
        return f"COALESCE({expr}, 0D)"


def fit_plan(train: DataFrame, log_threshold: float = LOG_THRESHOLD) -> PrepPlan:
    """Fit every pruning, log, encoding and fill choice on ``train``."""
    numeric = numeric_features(train)
    spread_rows = column_spread(train, numeric).collect()
    dropped_constant = constant_features(spread_rows)
    logged = logged_features(spread_rows, dropped_constant, log_threshold)
    kept_numeric = [c for c in numeric if c not in dropped_constant]
    others = text_features(train) + boolean_features(train)
    present = train.agg(*[F.count(F.col(c)).alias(c) for c in others]).first() if others else {}
    dropped_null = [c for c in others if not present[c]]
    booleans = [c for c in boolean_features(train) if c not in dropped_null]
    texts = [c for c in text_features(train) if c not in dropped_null]
    text_levels = fit_levels(train, texts)
    outputs = [f"{c}_log" if c in logged else c for c in kept_numeric]
    zero_fill = [o for o in outputs if o.removesuffix("_log") in ZERO_FILL_COLUMNS]
    transformed = train.select(*[
        (log_expression(F.col(c)) if c in logged else F.col(c).cast("double")).alias(o)
        for c, o in zip(kept_numeric, outputs)
    ])
    null_counts = transformed.agg(*[F.count_if(F.col(o).isNull()).alias(o) for o in outputs]).first() if outputs else {}
    needs_median = [o for o in outputs if o not in zero_fill and null_counts[o] > 0]
    medians = exact_medians(transformed, needs_median)
    return PrepPlan(
        numeric=kept_numeric, logged=logged, booleans=booleans,
        text_levels={c: lv for c, lv in text_levels.items() if len(lv) >= 2},
        dropped_constant=dropped_constant, dropped_null=dropped_null, zero_fill=zero_fill, medians=medians,
        spread={r["feature"]: r["std"] for r in spread_rows},
    )


def fit_levels(df: DataFrame, texts: list[str]) -> dict[str, list[str]]:
    """Distinct non-null values per text column, sorted by code point (Spark's string order)."""
    if not texts:
        return {}
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("level")) for c in texts])
    rows = (
        df.select(F.explode(pairs).alias("_p")).select("_p.feature", "_p.level")
        .filter(F.col("level").isNotNull()).distinct()
        .orderBy("feature", "level").collect()
    )
    levels: dict[str, list[str]] = {c: [] for c in texts}
    for r in rows:
        levels[r["feature"]].append(r["level"])
    return levels


def build_prep_model(train: DataFrame, plan: PrepPlan, passthrough: list[str] | None = None,
                     features_col: str = "features") -> PipelineModel:
    """The fitted preparation stages as one saveable ``PipelineModel``."""
    passthrough = [c for c in (passthrough or PASSTHROUGH) if c in train.columns]
    sql = SQLTransformer(statement=plan.select_statement(passthrough))
    stages = [sql]
    texts = list(plan.text_levels)
    inputs = plan.numeric_outputs() + list(plan.booleans)
    keep: list[int] = list(range(len(inputs)))
    if texts:
        # One indexer per column: the multi-column form pads shorter label lists with nulls.
        for c in texts:
            stages.append(StringIndexerModel.from_labels(
                [LEVEL_PREFIX + level for level in plan.text_levels[c]], inputCol=c, outputCol=f"{c}__index", handleInvalid="keep"
            ))
        staged = PipelineModel(list(stages)).transform(train.limit(0))
        encoder = OneHotEncoder(inputCols=[f"{c}__index" for c in texts], outputCols=[f"{c}__onehot" for c in texts],
                                dropLast=False, handleInvalid="error").fit(staged)
        stages.append(encoder)
        offset = len(inputs)
        for c in texts:
            k = len(plan.text_levels[c])
            keep += list(range(offset + 1, offset + k))  # skip the first level and the unknown slot
            offset += k + 1
        inputs = inputs + [f"{c}__onehot" for c in texts]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="_assembled", handleInvalid="keep"))
    stages.append(VectorSlicer(inputCol="_assembled", outputCol=features_col, indices=keep))
    return PipelineModel(stages)


class Standardizer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / scale per vector slot, with the fitted means and scales as parameters."""

    mean = Param(Params._dummy(), "mean", "per-slot means", typeConverter=TypeConverters.toListFloat)
    scale = Param(Params._dummy(), "scale", "per-slot scales", typeConverter=TypeConverters.toListFloat)

    def __init__(self, inputCol: str = "features", outputCol: str = "scaled", mean=None, scale=None):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, mean=list(mean or []), scale=list(scale or []))

    def _transform(self, df: DataFrame) -> DataFrame:
        values = vector_to_array(F.col(self.getInputCol()))
        means = F.array(*[F.lit(float(m)) for m in self.getOrDefault(self.mean)])
        scales = F.array(*[F.lit(float(s)) for s in self.getOrDefault(self.scale)])
        centred = F.zip_with(values, means, lambda x, m: x - m)
        scaled = F.zip_with(centred, scales, lambda x, s: x / s)
        return df.withColumn(self.getOutputCol(), array_to_vector(scaled))


def fit_standardizer(train_features: DataFrame, input_col: str = "features", output_col: str = "scaled") -> Standardizer:
    """Training-row means and population deviations per slot (a zero deviation scales by 1)."""
    from pyspark.ml.stat import Summarizer

    row = train_features.select(
        Summarizer.metrics("mean", "variance", "count").summary(F.col(input_col)).alias("s")
    ).first()["s"]
    n = row["count"]
    means = list(row["mean"].toArray())
    pop_var = [v * (n - 1) / n if n > 0 else 0.0 for v in row["variance"].toArray()]
    scales = [math.sqrt(v) if v > 0 else 1.0 for v in pop_var]
    return Standardizer(inputCol=input_col, outputCol=output_col, mean=means, scale=scales)
