"""Score document quality with a kernel classifier over text statistics.

Random Fourier features (Rahimi and Recht, 2007) map the statistics to vectors whose dot products
approximate a Gaussian kernel, reducing kernel ridge regression to a fixed-size linear system.
Each partition computes partial sums of the normal equations, so training uses every labelled row.
Isotonic regression then calibrates scores to probabilities. To avoid in-sample bias, it is fitted
on leave-one-out scores, which have a closed form for ridge regression.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    stddev_pop,
)

from lintel.llm.tasks import to_matrix, matrix_to_list_array, map_texts
from lintel.llm.words import SYMBOLS, Words, character_counts, line_counts
from lintel.operators.lookup import Lookup
from lintel.workspace import checkpoint_with_metrics

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_word_share",
    "duplicate_line_share",
    "upper_case_word_share",
    "digit_share",
    "symbol_share",
    "exclamation_share",
    "punctuation_share",
)

_SHORT_WORD_CHARACTERS = 3

# Number of calibration histogram bins per unit of score. Scores are clipped to [-1, 2].
_CALIBRATION_STEPS = 200

# Maximum rows per batch when computing Fourier features.
_BATCH_ROWS = 2048
_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters for the quality model.

    ``bandwidth`` is the kernel width, in standard deviations of the statistics.
    """

    features: int = 512
    bandwidth: float = 3.0
    ridge: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class FourierMap:
    """Maps text statistics to random Fourier features with a leading intercept column."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, stddev: np.ndarray, settings: QualitySettings
    ) -> "FourierMap":
        """Sample a Gaussian kernel feature map for statistics scaled by ``stddev``."""
        rng = np.random.default_rng(settings.seed)
        directions = rng.standard_normal((len(centre), settings.features))
        length_scales = settings.bandwidth * np.where(stddev > 1e-9, stddev, 1.0)
        return cls(
            centre,
            directions / length_scales[:, None],
            rng.uniform(0, 2 * np.pi, settings.features),
        )

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        projections = (
            to_matrix(statistics, len(self.centre)) - self.centre
        ) @ self.frequencies
        features = np.cos(projections + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([np.ones(len(features)), features])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression model with isotonic calibration from ``knots`` to ``probabilities``."""

    expand: FourierMap
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 if ``score`` >= 0.5, else 0) columns.

        The score is the probability of good quality and depends only on the document's full
        ``text``. Null text is treated as empty, with all statistics equal to 0. Duplicate rows are
        preserved, empty input gives empty output, and existing ``score`` and ``predicted`` columns
        are overwritten.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            raw = [
                self.expand(batch) @ self.weights
                for batch in _split_batches([describe(texts)])
            ]
            return pa.array(
                np.interp(np.concatenate(raw), self.knots, self.probabilities).round(9)
            )

        scored = documents.withColumn(
            "score", map_texts(predict_proba, "text", "double")
        )
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit a model on all documents whose ``doc_id`` has a ``label`` (1 if good, else 0).

    Null ids and labels are ignored. Multiple labels for an id are averaged, and documents are not
    deduplicated. With no labelled documents, the model always scores 0.5 and predicts 1.
    """
    valid = labels.filter(col("label").between(0, 1))
    lookup = Lookup.of(
        valid.groupBy("doc_id").agg(avg("label").alias("label")), ["doc_id"]
    )
    labelled = lookup.attach(documents.select("doc_id", "text"), "inner")
    statistics = map_texts(describe, "text", "array<double>").alias("statistics")
    return fit_to_statistics(labelled.select(statistics, "label"), settings)


def fit_to_statistics(examples: DataFrame, settings: QualitySettings) -> QualityModel:
    """Fit a model on a DataFrame with ``statistics`` and ``label`` columns."""
    columns = [col("statistics")[index] for index in range(len(STATISTICS))]
    examples, metrics = checkpoint_with_metrics(
        examples,
        count=count("*"),
        centre=array(*[coalesce(avg(column), lit(0.0)) for column in columns]),
        spread=array(*[coalesce(stddev_pop(column), lit(0.0)) for column in columns]),
    )
    fourier = FourierMap.draw(
        np.array(metrics["centre"]), np.array(metrics["spread"]), settings
    )
    if not metrics["count"]:
        return QualityModel(
            fourier, np.zeros(settings.features + 1), np.zeros(1), np.full(1, 0.5)
        )

    # Each partition shuffles a full matrix, so coalesce to amortise that cost over many rows.
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    examples = examples.coalesce(max(parallelism, metrics["count"] // _ROWS_PER_TASK))
    gram, moments = _normal_equations(examples, fourier)
    # OpenBLAS's threaded LU, which a plain inverse uses, can deadlock once the JVM has been forked.
    inverse = np.linalg.pinv(gram + settings.ridge * np.eye(len(gram)), hermitian=True)
    weights = inverse @ moments
    histogram = _leave_one_out_histogram(examples, fourier, weights, inverse)
    return QualityModel(fourier, weights, *isotonic_knots(histogram))


def isotonic_knots(
    histogram: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression with the pool adjacent violators algorithm (PAVA).

    ``histogram`` holds ``(count, sum of scores, sum of labels)`` bins sorted by score.
    Returns the mean score and mean label of each pool; both arrays are non-decreasing.
    """
    pools: list[np.ndarray] = []
    for bin_totals in histogram:
        pool = np.array(bin_totals, float)
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool += pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools).T
    return score_sums / counts, label_sums / counts


def _normal_equations(
    examples: DataFrame, fourier: FourierMap
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z'Z`` and ``Z'y`` per partition, then merge the partial sums by matrix row."""
    dim = len(fourier.phases) + 1

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dim, dim + 1))
        for batch in _split_batches(batches):
            features = fourier(batch["statistics"])
            sums[:, :-1] += features.T @ features
            sums[:, -1] += np.asarray(batch["label"]) @ features
        if sums.any():
            yield pa.record_batch(
                {"equation": np.arange(dim), "sums": matrix_to_list_array(sums)}
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dim, dim + 1))
        for batch in batches:
            np.add.at(
                sums, np.asarray(batch["equation"]), to_matrix(batch["sums"], dim + 1)
            )
        row_ids = np.flatnonzero(sums.any(1))
        yield pa.record_batch(
            {"equation": row_ids, "sums": matrix_to_list_array(sums[row_ids])}
        )

    schema = "equation long, sums array<double>"
    df = (
        examples.mapInArrow(partial_sums, schema)
        .repartition("equation")
        .mapInArrow(merge, schema)
    )
    equations = to_matrix(df.toArrow().sort_by("equation")["sums"], dim + 1)
    return equations[:, :-1], equations[:, -1]


def _leave_one_out_histogram(
    examples: DataFrame, fourier: FourierMap, weights: np.ndarray, inverse: np.ndarray
) -> list[tuple[float, float, float]]:
    """Bin leave-one-out scores into ``(count, sum of scores, sum of labels)``, sorted by score."""

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            features = fourier(batch["statistics"])
            labels = np.asarray(batch["label"])
            leverage = np.einsum("ij,ij->i", features @ inverse, features)
            scores = (features @ weights - leverage * labels) / (1 - leverage)
            yield pa.record_batch({"score": scores.clip(-1, 2), "label": labels})

    histogram = (
        examples.mapInArrow(score_leave_one_out, "score double, label double")
        .groupBy(floor(col("score") * _CALIBRATION_STEPS))
        .agg(count("*"), F.sum("score"), F.sum("label"))
    )
    return [row[1:] for row in sorted(histogram.collect())]


def _split_batches[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Rows],
) -> Iterator[Rows]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield batch[start : start + _BATCH_ROWS]


def describe(texts: pa.Array) -> pa.Array:
    """Compute the :data:`STATISTICS` for each text."""
    words = Words(texts)
    lengths = words.lengths()
    word_ids = words.within_text
    num_words = words.count()
    num_chars = words.count(lengths)
    num_lines, num_duplicate_lines = line_counts(texts)

    term_frequencies = np.bincount(word_ids)
    text_indices = np.zeros(len(term_frequencies), np.int64)
    text_indices[word_ids] = words.owner
    max_term_frequency = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_frequency, text_indices, term_frequencies)
    is_upper = np.asarray(pc.utf8_is_upper(words.distinct))[words.index]

    def mean_per_word(counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(num_words, 1)

    def character_ratio(charset: str) -> np.ndarray:
        return character_counts(texts, charset) / np.maximum(num_chars, 1)

    columns = {
        "log_words": np.log1p(num_words),
        "log_word_length": np.log1p(mean_per_word(num_chars)),
        "log_words_per_line": np.log1p(num_words / np.maximum(num_lines, 1)),
        "short_word_share": mean_per_word(
            words.count(lengths <= _SHORT_WORD_CHARACTERS)
        ),
        "distinct_word_share": mean_per_word(
            np.bincount(text_indices, minlength=len(texts))
        ),
        "top_word_share": mean_per_word(max_term_frequency),
        "stutter_share": mean_per_word(words.count(np.diff(word_ids, prepend=-1) == 0)),
        "repeated_word_share": mean_per_word(words.count(words.repeated())),
        "duplicate_line_share": num_duplicate_lines / np.maximum(num_lines, 1),
        "upper_case_word_share": mean_per_word(words.count(is_upper)),
        "digit_share": character_ratio(string.digits),
        "symbol_share": character_ratio(SYMBOLS),
        "exclamation_share": character_ratio("!?"),
        "punctuation_share": character_ratio(string.punctuation),
    }
    return matrix_to_list_array(np.column_stack([columns[name] for name in STATISTICS]))
