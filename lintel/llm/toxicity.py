"""Score document toxicity using ordinal regression on term counts.

A term is a lowercase alphanumeric token or a short prefix of one, so that rare inflections can
share a weight. Spark counts the terms in the labelled examples and selects all those that are much
more frequent in toxic ones. Only the per-example counts of these terms are collected for training.
The model keeps the terms with nonzero weights, and scoring requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, xxhash64

from lintel.llm.ordinal import (
    SparseFeatures,
    exceedance_probabilities,
    fit_cumulative_link,
)
from lintel.llm.tables import restore_input_columns, nest_input_columns
from lintel.llm.tasks import (
    WorkerSingleton,
    to_list_array,
    or_empty,
    map_texts,
    slice_by_size,
)
from lintel.llm.words import Words
from lintel.workspace import checkpoint_with_metrics

STEM_LENGTHS = (3, 4, 5, 6, 7)
MAX_TERM_CHARACTERS = 40

# To be selected, a term must be at least this many times as frequent in toxic as in harmless texts.
_MIN_LIFT = 4


@dataclass(frozen=True)
class ToxicitySettings:
    """Training limits and regularization settings.

    ``max_examples`` caps the number of labelled training documents; larger sets are sampled by a
    hash of the document id. Binary (0/1) labels carry no severity information, so an initial fit
    ranks the positive examples by toxicity score, and they are binned into ``flag_grades``
    equal-frequency grades for the final fit.
    """

    max_examples: int = 50_000
    lasso: float = 0.2
    ridge: float = 0.01
    flag_grades: int = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights and the ascending score thresholds for grades 1 and above."""

    weights: dict[str, float]
    thresholds: Sequence[float]

    def score(self, documents: DataFrame) -> DataFrame:
        """Append ``severity``, ``grade``, ``toxic_probability`` and ``toxic`` for each ``text``.

        ``severity`` is the expected grade and ``grade`` is the median. A document is ``toxic`` if
        P(grade > 0) exceeds 0.5. Texts are not truncated, and harmless words never dilute the
        score. A null or empty text has the lowest severity. Identical texts get identical scores,
        empty input gives empty output, and existing columns with these four names are replaced.
        """
        terms = list(self.weights)
        weights = np.array(list(self.weights.values()))
        thresholds = np.array(self.thresholds)

        def score_texts(texts: pa.Array) -> pa.Array:
            features = _apply_sublinear_tf(
                _count_known_terms(texts, pa.array(terms, pa.string()))
            )
            exceedance_probs = exceedance_probabilities(
                features.scores(weights, len(texts)), thresholds
            )
            columns = [
                exceedance_probs.sum(1),
                (exceedance_probs > 0.5).sum(1, np.int32),
                exceedance_probs[:, 0],
            ]
            return pa.StructArray.from_arrays(
                columns, ["severity", "grade", "toxic_probability"]
            )

        scores_col = map_texts(
            score_texts, "text", "severity double, grade int, toxic_probability double"
        )
        scored_df = nest_input_columns(documents, graded=scores_col).select(
            "row", "graded.*"
        )
        flagged_df = scored_df.withColumn("toxic", col("grade") > 0)
        return restore_input_columns(
            flagged_df, "severity", "grade", "toxic_probability", "toxic"
        )


def fit_toxicity_model(
    documents: DataFrame,
    grades: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on ``documents`` whose ``doc_id`` has a ``grade`` (0 is harmless, 1+ is toxic).

    Null ids and null or negative grades are ignored. Texts are deduplicated, keeping the highest
    grade. If different texts share an id, the first in code point order is used. If either class
    has no examples, the lexicon is empty and the model flags nothing as toxic.
    """
    examples, class_counts = checkpoint_with_metrics(
        _sample_examples(documents, grades, settings.max_examples),
        toxic=count_if(col("grade") > 0),
        harmless=count_if(col("grade") == 0),
    )
    terms = _select_toxic_terms(
        examples, class_counts["toxic"], class_counts["harmless"]
    )
    if not terms:
        return ToxicityModel({}, [np.inf])
    counts, labels = _collect_training_data(examples, terms)

    def fit(targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return fit_cumulative_link(
            _apply_sublinear_tf(counts), targets, settings.lasso, settings.ridge
        )

    weights, thresholds = fit(labels)
    if labels.max() == 1 and settings.flag_grades > 1:
        scores = _apply_sublinear_tf(counts).scores(weights, len(labels))
        bin_edges = np.quantile(
            scores[labels > 0], np.linspace(0, 1, settings.flag_grades + 1)[1:-1]
        )
        weights, thresholds = fit(labels * (1 + bin_edges.searchsorted(scores)))
    lexicon = {
        term: weight
        for term, weight in zip(terms, weights.tolist(), strict=True)
        if weight
    }
    return ToxicityModel(lexicon, thresholds.tolist())


def _sample_examples(documents: DataFrame, grades: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct texts with their grades."""
    max_grade = F.max("grade").cast("int").alias("grade")
    sampled_grades_df = (
        grades.filter(col("grade") >= 0)
        .groupBy("doc_id")
        .agg(max_grade)
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return (
        documents.select("doc_id", or_empty("text").alias("text"))
        .join(broadcast(sampled_grades_df), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), max_grade)
        .groupBy("text")
        .agg(max_grade)
    )


def _select_toxic_terms(
    examples: DataFrame, num_toxic: int, num_harmless: int
) -> list[str]:
    """Return the sorted terms whose lift in toxic examples is at least ``_MIN_LIFT``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(pc.binary_length(batch["text"])):
                yield _count_document_frequencies(
                    batch["text"][row_slice], np.asarray(batch["grade"][row_slice]) > 0
                )

    if not num_toxic or not num_harmless:
        return []
    lift = (col("toxic") / num_toxic) / ((col("harmless") + 0.5) / num_harmless)
    toxic_terms_df = (
        examples.mapInArrow(count_partition, "term string, toxic int, harmless int")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless"))
        .filter(lift >= _MIN_LIFT)
    )
    return toxic_terms_df.select("term").toArrow()["term"].sort().to_pylist()


def _count_document_frequencies(
    texts: pa.Array, is_toxic: np.ndarray
) -> pa.RecordBatch:
    """Count the ``toxic`` and ``harmless`` texts that contain each ``term``."""
    words = Words(texts)
    word_indices, terms = _extract_terms(words.distinct)
    terms = terms.dictionary_encode()
    counts = _count_terms(
        words, word_indices, np.asarray(terms.indices), len(terms.dictionary)
    )
    toxic_counts, harmless_counts = (
        np.bincount(
            counts.columns[class_mask[counts.rows]], minlength=counts.width
        ).astype(np.int32)
        for class_mask in (is_toxic, ~is_toxic)
    )
    return pa.record_batch(
        {"term": terms.dictionary, "toxic": toxic_counts, "harmless": harmless_counts}
    )


def _collect_training_data(
    examples: DataFrame, terms: list[str]
) -> tuple[SparseFeatures, np.ndarray]:
    """Collect each example's term counts and grade to the driver in a deterministic order."""
    vocabulary = WorkerSingleton(examples.sparkSession, pa.array, terms, pa.string())

    def vectorize_texts(texts: pa.Array) -> pa.Array:
        counts = _count_known_terms(texts, vocabulary.get())
        pairs = np.column_stack([counts.columns, counts.values]).astype(np.int32)
        return to_list_array(
            pairs.ravel(), 2 * np.bincount(counts.rows, minlength=len(texts))
        )

    features_df = examples.select(
        xxhash64("text").alias("order"),
        "grade",
        map_texts(vectorize_texts, "text", "array<int>").alias("cells"),
    )
    features_table = features_df.toArrow().sort_by("order")
    pair_lists = features_table["cells"].combine_chunks()
    rows = np.asarray(pc.list_parent_indices(pair_lists))
    pairs = np.asarray(pair_lists.flatten(), np.int64)
    counts = SparseFeatures(
        rows[::2].copy(), pairs[::2].copy(), pairs[1::2].copy(), len(terms)
    )
    return counts, features_table["grade"].to_numpy()


def _extract_terms(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract terms from ``words``, returning parallel arrays of source word indices and terms."""
    token_lists = pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+")
    tokens = token_lists.flatten()
    parent_indices = np.asarray(pc.list_parent_indices(token_lists))
    lengths = np.asarray(pc.utf8_length(tokens))
    is_term = (lengths > 0) & (lengths <= MAX_TERM_CHARACTERS)
    word_indices = [parent_indices[is_term]]
    terms = [tokens.filter(is_term)]
    for stem_length in STEM_LENGTHS:
        word_indices.append(parent_indices[lengths >= stem_length])
        terms.append(
            pc.utf8_replace_slice(
                tokens.filter(lengths >= stem_length), stem_length, 2**31, "-"
            )
        )
    return np.concatenate(word_indices), pa.concat_arrays(terms)


def _count_known_terms(texts: pa.Array, vocabulary: pa.Array) -> SparseFeatures:
    words = Words(texts)
    word_indices, terms = _extract_terms(words.distinct)
    term_ids = np.asarray(pc.index_in(terms, vocabulary).fill_null(-1))
    return _count_terms(
        words, word_indices[term_ids >= 0], term_ids[term_ids >= 0], len(vocabulary)
    )


def _count_terms(
    words: Words, word_indices: np.ndarray, term_ids: np.ndarray, num_terms: int
) -> SparseFeatures:
    """Count terms per text, where distinct word ``word_indices[i]`` yields term ``term_ids[i]``."""
    terms_by_word = to_list_array(
        term_ids[word_indices.argsort()],
        np.bincount(word_indices, minlength=len(words.distinct)),
    )
    term_occurrences = terms_by_word.take(words.index)
    text_indices = np.repeat(words.owner, term_occurrences.value_lengths())
    packed_keys, counts = np.unique(
        text_indices << 32 | np.asarray(term_occurrences.flatten()), return_counts=True
    )
    return SparseFeatures(
        packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts, num_terms
    )


def _apply_sublinear_tf(counts: SparseFeatures) -> SparseFeatures:
    """Take the square root of term counts to dampen the effect of repeated terms."""
    return replace(counts, values=np.sqrt(counts.values))
