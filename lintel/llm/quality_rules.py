"""Filter out documents that are too short, too repetitive, or per-language perplexity outliers.

Garbled text has much higher perplexity than prose, while templates and spam have much lower, so
each language has a perplexity band with lower and upper bounds. Byte-level perplexity barely
changes when valid words are shuffled, so a word bigram model checks word order.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    greatest,
    lit,
    log,
    octet_length,
    regexp_replace,
    replace,
    struct,
    when,
    xxhash64,
)

from lintel.llm.language_model import LanguageModel, fit_language_model
from lintel.llm.tasks import or_empty, summarize_texts
from lintel.llm.word_model import compute_word_perplexities
from lintel.llm.words import SYMBOLS, Words, character_counts, line_counts
from lintel.operators.lookup import Lookup, lookup_join
from lintel.operators.quantiles import group_quantiles
from lintel.workspace import checkpoint

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and the perplexity bands.

    A band extends ``fence`` interquartile ranges, and at least ``min_margin``, beyond the quartiles
    of log perplexity, computed over the language's distinct texts that pass the base rules. Unlike
    fixed percentiles, this rejects nothing from a clean corpus. ``bands`` overrides the minimum and
    maximum perplexity for specific languages.

    A model trained on a corpus's markup and spam would score them as normal. If symbols exceed
    ``max_symbol_percent`` of a document's bytes, they are therefore stripped for training, but
    kept for scoring.

    A text is flagged as scrambled if the bigram model predicts its words worse than the unigram
    model by more than ``scramble_errors`` standard errors. This only applies to languages where
    bigrams do better on 75% of the passing texts; other languages have no word order baseline.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 2
    fence: float = 3.0
    min_margin: float = 0.4
    bands: Mapping[str | None, tuple[float, float]] = field(default_factory=dict)
    scramble_errors: float = 3.0


def apply_quality_rules(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    model: LanguageModel | None = None,
) -> DataFrame:
    """Return a verdict per ``doc_id, text, lang`` row, fitting a model on the corpus by default.

    The output contains ``doc_id`` and:

    * ``n_words`` and ``word_chars``: the number of words and of code points in those words;
    * ``n_symbols``: the number of characters that are in :data:`lintel.llm.words.SYMBOLS`;
    * ``n_dup_lines``: the number of lines that contain a word and duplicate an earlier line;
    * ``n_repeat_words``: the number of words covered by repeated word trigrams;
    * ``base_failed``: true if there are too few words or too many repeated words;
    * ``kept``: true if the base rules pass, ``perplexity`` is between ``min_perplexity`` and
      ``max_perplexity`` inclusive, and the text is not ``scrambled``;
    * ``word_perplexity`` and ``unordered_perplexity``: always from the corpus's own word bigrams.

    Texts are not truncated. Null or empty texts have all-zero counts and therefore fail. A null
    language gets its own band, and a language with no passing documents gets none. Every duplicate
    gets a verdict, but each text contributes only once to its language's model and band. Other
    columns are ignored, and empty input returns no rows.
    """
    documents = documents.select("doc_id", "lang", or_empty("text").alias("text"))
    documents = documents.withColumn("digest", xxhash64("lang", "text"))
    texts = _deduplicate_texts(documents)
    word_perplexities = compute_word_perplexities(texts)
    model = model or fit_language_model(texts.withColumn("text", _strip_markup(rules)))
    counts = summarize_texts(
        _count, "text", ", ".join(f"{name} long" for name in COUNTS)
    )
    n_words = col("n_words")
    perplexity = col("perplexity")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    scored = checkpoint(
        model.score(documents, counts=counts)
        .select(
            "doc_id",
            "digest",
            struct("lang").alias("language"),
            "counts.*",
            "perplexity",
        )
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .join(word_perplexities, "digest")
    )
    passed = ~col("base_failed")
    in_band = perplexity.between(col("min_perplexity"), col("max_perplexity"))
    is_disordered = _word_disorder_score() > rules.scramble_errors * col("error")
    is_scrambled = col("has_order").eqNullSafe(True) & is_disordered
    return lookup_join(
        scored, _compute_perplexity_bands(scored.filter(passed), rules), ["language"]
    ).select(
        "doc_id",
        *COUNTS,
        "base_failed",
        (passed & in_band & ~is_scrambled).alias("kept"),
        "perplexity",
        "min_perplexity",
        "max_perplexity",
        is_scrambled.alias("scrambled"),
        "word_perplexity",
        "unordered_perplexity",
    )


def _deduplicate_texts(documents: DataFrame) -> DataFrame:
    """Deduplicate on ``lang`` and ``text``. Texts with a unique digest can skip the shuffle."""
    texts = documents.select("digest", "lang", "text")
    duplicate_counts = texts.groupBy("digest").count().filter(col("count") > 1)
    duplicates = Lookup.of(duplicate_counts.select("digest"), ["digest"])
    if not duplicates.is_small:
        return texts.distinct()
    unique_texts, duplicate_texts = (
        texts.join(broadcast(duplicates.table), "digest", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_texts.unionByName(duplicate_texts.distinct())


def _strip_markup(rules: QualityRules) -> Column:
    text = col("text")
    stripped = reduce(replace, map(lit, SYMBOLS), text)
    symbol_bytes = octet_length(text) - octet_length(stripped)
    is_markup = symbol_bytes > rules.max_symbol_percent / 100 * octet_length(text)
    return when(is_markup, regexp_replace(text, f" ?[{SYMBOLS}]+", "")).otherwise(text)


def _word_disorder_score() -> Column:
    """Return the log ratio of bigram to unigram perplexity, which is negative for prose."""
    return log(col("word_perplexity") / col("unordered_perplexity"))


def _compute_perplexity_bands(passing: DataFrame, rules: QualityRules) -> DataFrame:
    quantile_specs = {"low": ("perplexity", 0.25), "high": ("perplexity", 0.75)}
    quantile_specs["disorder"] = ("disorder", 0.75)
    scores = passing.select(
        "language", "digest", "perplexity", _word_disorder_score().alias("disorder")
    )
    quartiles = group_quantiles(scores.distinct(), ["language"], quantile_specs)
    log_iqr = log(col("high") / col("low"))
    margin = exp(greatest(rules.fence * log_iqr, lit(rules.min_margin)))
    lower_bound = col("low") / margin
    upper_bound = col("high") * margin
    for language, (low, high) in rules.bands.items():
        matches_language = col("language.lang").eqNullSafe(language)
        lower_bound = when(matches_language, float(low)).otherwise(lower_bound)
        upper_bound = when(matches_language, float(high)).otherwise(upper_bound)
    return quartiles.select(
        "language",
        lower_bound.alias("min_perplexity"),
        upper_bound.alias("max_perplexity"),
        (col("disorder") < 0).alias("has_order"),
    )


def _count(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    columns = [
        words.count(),
        words.count(words.lengths()),
        character_counts(texts, SYMBOLS),
        line_counts(texts)[1],
        words.count(words.repeated()),
    ]
    return pa.StructArray.from_arrays(columns, COUNTS)
