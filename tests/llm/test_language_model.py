"""Test the persisted language model against a dict-based Kneser-Ney reference implementation."""

import math
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, xxhash64

from lintel.llm import kneser_ney, word_model
from lintel.llm.language_model import (
    HashArray,
    LanguageModel,
    ModelSettings,
    fit_language_model,
    hash_longs,
)
from lintel.llm.tasks import pack_numbers, unpack_numbers
from lintel.llm.word_model import compute_word_perplexities
from lintel.workspace import get_checkpoint_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, table, collect_column

NGRAM_ORDER = 4
ROWS = [
    *[(n, prose(n), "en", "web") for n in range(30)],
    *[(n, prose(n)[::-1], None, None) for n in range(10)] * 2,
    *[(None, text, "en", "web") for text in EDGE_CASE_TEXTS[:-1]],
]


def extract_ngrams(text):
    padded = b"\xfe" * (NGRAM_ORDER - 1) + (text or "").encode() + b"\xff"
    return [
        padded[end - NGRAM_ORDER : end] for end in range(NGRAM_ORDER, len(padded) + 1)
    ]


class ReferenceModel:
    def __init__(self, texts):
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
        self.following = defaultdict(dict)
        self.occurrences = Counter()
        for ngram, count in counts.items():
            self.occurrences.update(
                {ngram[start:]: count for start in range(NGRAM_ORDER)}
            )
        for length in range(NGRAM_ORDER, 0, -1):
            count_of_counts = Counter(counts.values())
            lower_order_counts = Counter()
            for ngram, count in counts.items():
                is_rare = self.occurrences[ngram] < 2
                discount = (
                    count if is_rare else self.discount(count_of_counts, min(count, 3))
                )
                self.following[ngram[:-1]][ngram[-1]] = count - discount, discount
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == b"\xfe" else 1
            counts = lower_order_counts

    @staticmethod
    def discount(count_of_counts, count):
        if not count_of_counts[1] or not count_of_counts[count]:
            return count / 2
        ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        estimate = (
            count
            - (count + 1) * ratio * count_of_counts[count + 1] / count_of_counts[count]
        )
        return estimate if 0 < estimate < count else count / 2

    def probability(self, ngram):
        backoff_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        if not (counts := self.following.get(ngram[:-1])):
            return backoff_prob
        discounted_total, backoff_mass = map(sum, zip(*counts.values(), strict=True))
        return (counts.get(ngram[-1], [0])[0] + backoff_mass * backoff_prob) / (
            discounted_total + backoff_mass
        )

    def perplexity(self, text):
        return math.exp(
            -np.mean(
                [math.log(self.probability(ngram)) for ngram in extract_ngrams(text)]
            )
        )


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(kneser_ney, "_MAX_HELD_GRAMS", 10)
        fit_language_model(
            documents(spark, ROWS), model_dir, ModelSettings(NGRAM_ORDER, 200, 700)
        )
    return LanguageModel.open(spark, model_dir)


def test_hash_longs_matches_spark_xxhash64(spark):
    pairs = np.random.default_rng(0).integers(-(2**63), 2**63, (2, 50))
    df = table(spark, "a long, b long", list(zip(*pairs, strict=True)))
    assert collect_column(df, xxhash64("a", "b")) == hash_longs(*pairs).tolist()


def test_hash_arrays_are_sorted_and_head_size_is_bounded(model):
    sizes = {}
    for entry in model.manifest["files"]:
        hashes = HashArray.read(model.folder, entry).hashes
        assert (hashes[1:] > hashes[:-1]).all()
        sizes[entry["name"]] = len(hashes)
    assert (
        0 < sizes.pop("head.bin") <= 200 and len(sizes) == model.manifest["shards"] > 2
    )


def test_perplexities_match_reference_for_seen_and_unseen_texts(spark, model):
    unseen = [(1, prose("new"), lang, "web") for lang in ("en", None, "fr")] + [
        (2, "Zq? ka", "en", None)
    ]
    corpus = with_conflicting_columns(
        documents(spark, ROWS + unseen), "cost", "number", "language", "Perplexity"
    )
    actual = model.score(corpus.withColumn("copy", col("text"))).collect()
    reference_models = {
        lang: ReferenceModel(row[1] for row in ROWS if row[2] == lang)
        for lang in ("en", None, "fr")
    }
    assert len(actual) == len(ROWS + unseen)
    for row in actual:
        assert row.perplexity == pytest.approx(
            reference_models[row.lang].perplexity(row["copy"]), rel=1e-5
        )
        assert_columns_unchanged(row, "cost", "number", "language")


def test_word_perplexities_use_leave_one_out_bigram_counts(spark):
    texts = [*map(prose, range(10)), *EDGE_CASE_TEXTS[:-1]]
    rows = [*[(n, None, text) for n, text in enumerate(texts)], (-1, "en", prose(0))]
    scored = compute_word_perplexities(
        table(spark, "digest long, lang string, text string", rows)
    )
    actual = {row.digest: row[1:] for row in scored.collect()}

    bigrams_by_doc = [list(pairwise(["", *split_words(text), ""])) for text in texts]
    counts = Counter(bigram for bigrams in bigrams_by_doc for bigram in bigrams)
    count_of_counts = Counter(counts.values())
    continuation_counts = Counter(word for _, word in counts)

    def compute_probabilities(context, word):
        unigram_prob = continuation_counts[word] / len(counts)
        remaining = Counter(
            {b: n for (a, b), n in counts.items() if a == context}
        ) - Counter([word])
        discounts = Counter(
            {
                b: ReferenceModel.discount(count_of_counts, min(n, 3))
                for b, n in remaining.items()
            }
        )
        mass = remaining[word] - discounts[word] + discounts.total() * unigram_prob
        return mass / remaining.total() if remaining else unigram_prob, unigram_prob

    for index, bigrams in enumerate(bigrams_by_doc):
        neg_log_probs = -np.log([compute_probabilities(*bigram) for bigram in bigrams])
        std_error = np.diff(neg_log_probs).std() / math.sqrt(len(bigrams))
        assert actual[index] == pytest.approx(
            (*np.exp(neg_log_probs.mean(0)), std_error)
        )


def test_word_perplexities_are_independent_of_partitioning_and_cell_size(
    spark, monkeypatch
):
    texts = [*map(prose, range(30)), *EDGE_CASE_TEXTS[:-1]]
    rows = [(n, "en" if n % 3 else None, text) for n, text in enumerate(texts)]
    corpus = table(spark, "digest long, lang string, text string", rows)
    expected = compute_word_perplexities(corpus.coalesce(1)).collect()
    monkeypatch.setattr(word_model, "CELL_PAIRS", 200)
    assert_same_rows(
        compute_word_perplexities(corpus.repartition(5)).collect(), expected
    )


def test_word_perplexity_checkpoints_are_much_smaller_than_input(spark):
    # Synthetic data: use random numbers as words so that nearly every bigram is unique.
    words = np.random.default_rng(0).integers(5000, size=(50, 2000)).astype(str)
    rows = [(n, "en", " ".join(doc_words)) for n, doc_words in enumerate(words)]
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    existing_paths = set(checkpoint_dir.rglob("*"))
    scored = compute_word_perplexities(
        table(spark, "digest long, lang string, text string", rows)
    )
    assert scored.count() == len(rows)
    checkpoint_bytes = sum(
        path.stat().st_size
        for path in set(checkpoint_dir.rglob("*")) - existing_paths
        if path.is_file()
    )
    assert checkpoint_bytes < sum(len(text) for *_, text in rows) / 10


def test_pack_numbers_round_trips():
    columns = [[0, 255, 256], [2**40, -1, 2**63 - 1]]
    for values in (columns, columns[:1], [[0]]):
        assert unpack_numbers(pack_numbers(*np.array(values))).tolist() == values


def test_next_byte_probabilities_sum_to_one(spark, model):
    contexts = (b"\xfe\xfe\xfe", b" ka", b"zka", b"\x01\x02\x03")
    packed = [
        int.from_bytes(b"\x01" + context + bytes([byte]))
        for context in contexts
        for byte in range(256)
    ]
    ngrams = table(spark, "gram long", packed).withColumn(
        "language", xxhash64(lit("en"))
    )
    total = F.sum(exp(-col("cost") * 2.0**-20)).alias("total")
    totals = (
        model.costs(ngrams).groupBy(kneser_ney.ngram_context(col("gram"))).agg(total)
    )
    assert collect_column(totals, "total") == pytest.approx([1] * 4, abs=1e-5)
