"""Gradient-boosted tree classifier for PII spans, trained with Spark ML and compiled to SQL."""

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.columns import sanitize_text
from candlemill.llm.pii_candidates import KINDS, find_candidates
from candlemill.llm.pii_examples import generate_synthetic_examples
from candlemill.plans.scratch import cached

_THRESHOLD_STEPS = 20
_TREE_LINE_RE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class PiiModel:
    """A SQL expression for a span's calibrated PII probability, with per-kind thresholds.

    The expression reads the `span.features` array.
    """

    probability_sql: str
    thresholds: Mapping[str, float]

    def threshold(self, kind: Column) -> Column:
        """Return the minimum probability at which a span of this kind is redacted."""
        kinds, values = zip(*self.thresholds.items())
        return F.map_from_arrays(F.lit(list(kinds)), F.lit(list(values)))[kind]


@cache
def starter_model(spark: SparkSession) -> PiiModel:
    """Fit the default model on synthetic data. Cached per session, as it is corpus-independent."""
    return fit_pii_model(generate_synthetic_examples(spark))


def fit_pii_model(
    examples: DataFrame,
    n_trees: int = 12,
    max_depth: int = 5,
    false_negative_cost: float = 2.0,
    sample_rows: int = 200_000,
) -> PiiModel:
    """Fit a model on up to roughly `sample_rows` of `examples` (`text` and ground-truth `spans`).

    Two thirds of the texts are used to train the trees. The rest are held out to calibrate scores
    with Platt scaling and to select the minimum-cost threshold for each kind, with
    `false_negative_cost` given relative to one false positive. Raises ValueError if either split
    has no candidate spans.
    """
    sample_df = examples.sample(
        min(1.0, sample_rows / max(examples.count(), 1)), seed=0
    )
    with cached(_label_candidates(sample_df)) as df:
        if df.select("calibrates").distinct().count() < 2:
            raise ValueError(
                "too few examples with candidate spans to fit and calibrate a model"
            )
        train_df = df.where(~F.col("calibrates"))
        calibration_df = df.where("calibrates")
        gbt = GBTClassifier(maxIter=n_trees, maxDepth=max_depth, stepSize=0.5, seed=0)
        features_df = train_df.select(
            "label", array_to_vector(F.col("span.features")).alias("features")
        )
        gbt_model = gbt.setCheckpointInterval(-1).fit(features_df)
        margin = _margin_sql(gbt_model)
        bucket = F.round(F.expr(margin), 2).alias("margin")
        histogram = sorted(
            calibration_df.groupBy("span.kind", bucket, "label").count().collect()
        )
    slope, intercept = _fit_platt_scaling(histogram)
    scored_rows = [(row, _sigmoid(slope * row.margin + intercept)) for row in histogram]
    return PiiModel(
        f"1 / (1 + exp(-({slope}D * ({margin}) + {intercept}D)))",
        {
            kind: _min_cost_threshold(scored_rows, kind, false_negative_cost)
            for kind in KINDS
        },
    )


def _label_candidates(examples: DataFrame) -> DataFrame:
    """Label candidates as positive if their offsets and kind match a ground-truth span.

    Candidates strictly contained in a ground-truth span are dropped.
    """
    span = F.col("span")

    def has_same_offsets(gold: Column) -> Column:
        return (gold["start"] == span["start"]) & (gold["end"] == span["end"])

    def contains_candidate(gold: Column) -> Column:
        return (gold["start"] <= span["start"]) & (gold["end"] >= span["end"])

    label = F.exists(
        "spans", lambda gold: has_same_offsets(gold) & (gold["kind"] == span["kind"])
    )
    return (
        examples.select(sanitize_text(), F.coalesce("spans", F.array()).alias("spans"))
        .withColumn("span", F.explode(find_candidates(F.col("text"))))
        .where(
            F.exists("spans", has_same_offsets) | ~F.exists("spans", contains_candidate)
        )
        .select(
            "span",
            label.cast("double").alias("label"),
            (F.xxhash64("text") % 3 == 0).alias("calibrates"),
        )
    )


def _margin_sql(model: GBTClassificationModel) -> str:
    """Build SQL for the trees' weighted sum from `toDebugString`, which lists nodes depth-first."""
    nodes = _TREE_LINE_RE.finditer(model.toDebugString)

    def parse_subtree() -> str:
        feature, threshold, prediction = next(nodes).groups()
        if prediction:
            return f"{prediction}D"
        return f"if(span.features[{feature}] <= {threshold}D, {parse_subtree()}, {parse_subtree()})"

    return " + ".join(f"{weight}D * {parse_subtree()}" for weight in model.treeWeights)


def _sigmoid(value: float) -> float:
    return 0.5 + 0.5 * math.tanh(value / 2)


def _fit_platt_scaling(histogram: list[Row]) -> tuple[float, float]:
    """Fit the log-odds slope and intercept with Newton's method. Soft targets keep them finite."""
    totals = [
        sum(row["count"] for row in histogram if row.label == label) for label in (0, 1)
    ]
    targets = 1 / (totals[0] + 2), (totals[1] + 1) / (totals[1] + 2)
    slope = intercept = 0.0
    for _ in range(50):
        gradient, hessian = [0.0, 0.0], [1e-3, 0.0, 1e-3]
        for row in histogram:
            prob = _sigmoid(slope * row.margin + intercept)
            error = prob - targets[int(row.label)]
            for power in range(2):
                gradient[power] += row["count"] * error * row.margin**power
            for power in range(3):
                hessian[power] += row["count"] * prob * (1 - prob) * row.margin**power
        determinant = hessian[0] * hessian[2] - hessian[1] ** 2
        slope -= (hessian[0] * gradient[1] - hessian[1] * gradient[0]) / determinant
        intercept -= (hessian[2] * gradient[0] - hessian[1] * gradient[1]) / determinant
    return slope, intercept


def _min_cost_threshold(
    scored_rows: list[tuple[Row, float]], kind: str, fn_cost: float
) -> float:
    """Return the minimum-cost threshold. Ties go to the one nearest the break-even probability."""

    def compute_cost(threshold: float) -> tuple[float, float]:
        kind_rows = [(row, prob) for row, prob in scored_rows if row.kind == kind]
        misclassified = [
            row for row, prob in kind_rows if (prob >= threshold) != row.label
        ]
        total_cost = sum(
            row["count"] * (fn_cost if row.label else 1) for row in misclassified
        )
        return total_cost, abs(threshold - 1 / (1 + fn_cost))

    return min(
        (step / _THRESHOLD_STEPS for step in range(1, _THRESHOLD_STEPS)),
        key=compute_cost,
    )
