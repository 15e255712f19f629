"""Document quality classifier using calibrated Gaussian kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate the kernel with an inner product, so each
partition only contributes its fixed-size normal equations, which are summed per fold. Holding out
each fold's sums in turn gives an out-of-fold score for every labelled row. Isotonic regression on
those scores then calibrates raw scores to probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import checkpoint_step, with_quality_labels
from tillhouse.llm.statistics import STATISTICS, share

# Inputs are ratios or logarithms. Floor the stddev so that scaling doesn't amplify near-constant features.
_MIN_STDDEV = 0.1
# Regression targets are 0 and 1. For calibration, scores are clipped to this range and binned in steps of 0.01.
_SCORE_RANGE = (-0.5, 1.5)


def _feature_columns() -> list[Column]:
    return [
        F.log1p("n_words"),
        F.log1p(share("word_chars", "n_words")),
        F.log1p(share("n_words", "n_lines")),
        F.log1p(share("n_symbols", "n_words")),
        share("n_dup_lines", "n_lines"),
        share("n_repeat_words", "n_words"),
        share("n_distinct_words", "n_words"),
        share("n_doubled_words", "n_words"),
        share("n_capitals", "word_chars"),
        share("n_digits", "word_chars"),
    ]


class FourierFeatures:
    """Random feature map z where dot(z(x), z(y)) approximates exp(-|x - y|^2 / (2 * bandwidth^2)) on standardised inputs."""

    def __init__(
        self,
        mean: np.ndarray,
        stddev: np.ndarray,
        size: int,
        bandwidth: float,
        seed: int,
    ):
        rng = np.random.default_rng(seed)
        self._centre = mean
        self._frequencies = rng.normal(size=(len(mean), size)) / (
            bandwidth * stddev[:, None]
        )
        self._phases = rng.uniform(0, 2 * np.pi, size)

    def __call__(self, inputs: pa.ListArray) -> np.ndarray:
        centred = (
            inputs.flatten().to_numpy().reshape(-1, len(self._centre)) - self._centre
        )
        return np.sqrt(2 / len(self._phases)) * np.cos(
            centred @ self._frequencies + self._phases
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted ridge model, ``prior + features(x) @ weights``, with its monotonic probability calibration curve."""

    features: FourierFeatures
    prior: float
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]


def fit_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    *,
    size: int = 256,
    bandwidth: float = 3.0,
    penalty: float = 0.01,
    folds: int = 5,
    seed: int = 0,
) -> QualityModel:
    """Fit a model that predicts ``labels.quality`` using only the text statistics of all labelled rows.

    ``stats_df`` is the output of ``statistics.add_text_statistics``. Rows are deduplicated, and null ids
    and labels are ignored. With a single class, every score is that label; with no labels, it is 0.5.
    """
    labelled = with_quality_labels(stats_df.select("doc_id", *STATISTICS), labels)
    # Duplicates have identical statistics and hash to the same fold, which prevents leakage across folds.
    fold = F.pmod(F.xxhash64(F.lit(seed), *STATISTICS), F.lit(folds))
    train_df = checkpoint_step(
        labelled.select(
            F.array(*_feature_columns()).alias("inputs"), "quality", fold.alias("fold")
        ),
        "examples",
    )

    columns = [F.col("inputs")[i] for i in range(len(_feature_columns()))]
    mean = F.array(*(F.zeroifnull(F.avg(column)) for column in columns))
    stddev = F.array(
        *(F.greatest(F.stddev_pop(column), F.lit(_MIN_STDDEV)) for column in columns)
    )
    prior, mean, stddev = train_df.agg(F.avg("quality"), mean, stddev).first()
    features = FourierFeatures(np.array(mean), np.array(stddev), size, bandwidth, seed)
    if prior is None:
        return QualityModel(
            features, 0.5, np.zeros(size), (np.array([0.5]), np.array([0.5]))
        )

    def solve_ridge(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            equations[:, :-1] + penalty * np.eye(size), equations[:, -1]
        )

    fold_equations = _normal_equations(train_df, features, prior, folds, size)
    total = fold_equations.sum(axis=0)
    out_of_fold_weights = np.stack(
        [solve_ridge(total - equations) for equations in fold_equations]
    )
    return QualityModel(
        features,
        prior,
        solve_ridge(total),
        _calibrate(train_df, features, prior, out_of_fold_weights),
    )


def score_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``score`` (probability of label 1) and ``predicted`` columns.

    ``predicted`` is 1 when the score is at least 0.5. Every row is scored independently, regardless
    of its id or text length. Null text gets the same score as empty text.
    """

    @F.arrow_udf("double")
    def predict_probability(inputs: pa.Array) -> pa.Array:
        return pa.array(
            np.interp(
                model.prior + model.features(inputs) @ model.weights, *model.curve
            ).clip(0, 1)
        )

    scored = stats_df.withColumn(
        "score", predict_probability(F.array(*_feature_columns()))
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _normal_equations(
    train_df: DataFrame, features: FourierFeatures, prior: float, folds: int, size: int
) -> np.ndarray:
    """Compute the augmented matrix [Z'Z | Z'y] for each fold, given features Z and centred labels y."""
    width = size + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((folds, size, width))
        for batch in batches:
            rows = np.column_stack(
                [features(batch["inputs"]), batch["quality"].to_numpy() - prior]
            )
            for fold in range(folds):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        values = pa.ListArray.from_arrays(
            np.arange(0, sums.size + 1, width), sums.ravel()
        )
        yield pa.record_batch({"equation": np.arange(folds * size), "values": values})

    partial_sums = train_df.mapInArrow(
        sum_partition, "equation bigint, values array<double>"
    )
    summed = partial_sums.groupBy("equation").agg(
        Summarizer.sum(array_to_vector(F.col("values")))
    )
    return np.array(
        [values.toArray() for _, values in sorted(summed.collect())]
    ).reshape(folds, size, width)


def _calibrate(
    train_df: DataFrame,
    features: FourierFeatures,
    prior: float,
    out_of_fold_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    @F.arrow_udf("double")
    def score_out_of_fold(inputs: pa.Array, fold: pa.Array) -> pa.Array:
        scores = prior + (features(inputs) * out_of_fold_weights[fold.to_numpy()]).sum(
            axis=1
        )
        return pa.array(scores.clip(*_SCORE_RANGE).round(2))

    score_bins = train_df.select(
        score_out_of_fold("inputs", "fold").alias("score"), "quality"
    ).groupBy("score")
    bin_stats = score_bins.agg(
        F.avg("quality").alias("label"), F.count("*").alias("weight")
    ).repartition(1)
    calibrator = IsotonicRegression(featuresCol="score", weightCol="weight").fit(
        bin_stats
    )
    return calibrator.boundaries.toArray(), calibrator.predictions.toArray()
