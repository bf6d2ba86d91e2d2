"""Predefined jobs that run each corpus operator on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    struct,
)

from lintel.llm import curriculum
from lintel.llm.bpe import BytePairCodec
from lintel.llm.encoders import load_hf_encoder
from lintel.llm.neighbours import find_nearest_neighbours
from lintel.llm.quality import fit_quality_model
from lintel.llm.quality_rules import apply_quality_rules
from lintel.llm.simhash import near_duplicate_groups
from lintel.llm.tables import ensure_parallelism, read_corpus_table
from lintel.llm.token_store import write_tokens
from lintel.llm.toxicity import fit_toxicity_model
from lintel.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from lintel.llm.warc import write_warc
from lintel.workspace import checkpoint

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT_ID = 1

URL_RULES = (
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
)

# Weight schedules, assigned to sources round-robin: one increases, one decays and one peaks at the
# midpoint. Their mean weights are 3, 1 and 2.
MIX_SCHEDULES = (
    ((0, 2), (1, 4)),
    ((0, 1.5), (1, 0.5)),
    ((0, 1), (0.5, 3), (1, 1)),
)
MIX_EPOCHS = 1.5
MIX_MAX_EPOCHS = 2

QUERY_ID_STRIDE = 50
NEIGHBOUR_COUNT = 5


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity ``grade`` of each labelled document."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.select("doc_id", col("toxic").alias("grade"))


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set for quality model evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality ``label`` of each labelled document, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out()).select("doc_id", col("quality").alias("label"))


def mix_targets(documents: DataFrame, size: Column) -> DataFrame:
    """Return each source's schedule and its share of a 1.5-epoch word budget."""
    schedules = [curriculum.schedule(*knots) for knots in MIX_SCHEDULES]
    sources = curriculum.assign_schedules_round_robin(
        curriculum.source_sizes(documents, size), schedules
    )
    return curriculum.allocate_budget(sources, MIX_EPOCHS, MIX_MAX_EPOCHS)


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents as entropy-coded token ids, then read back their offsets and checksums."""
    encoder = load_hf_encoder(
        spark, tokenizer_file(WORD_TOKENIZER_FILE, tokenizer_dir), by_word=True
    )
    store = write_tokens(
        _read_documents(spark, data_dir), encoder, END_OF_DOCUMENT_ID, output_dir
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return store.read(packed=True).select("doc_id", "start", "n_tokens", checksum)


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back each page's record."""
    archive = write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return archive.read().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for each page's URL and the matching rule from :data:`URL_RULES`."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    rules = array(*[struct(lit(pattern), lit(action)) for pattern, action in URL_RULES])
    return apply_url_rules(
        pages, spark.tvf.inline(rules).toDF("pattern", "action")
    ).drop("url")


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    codec = BytePairCodec.load(spark, tokenizer_file(BYTE_RANKS_FILE, tokenizer_dir))
    ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return codec.round_trip(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_tokens",
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labelled documents."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    model = fit_toxicity_model(documents, toxicity_labels(spark, data_dir))
    return model.score(documents).drop("text")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, in-corpus perplexity and quality rule verdict."""
    return apply_quality_rules(_read_documents(spark, data_dir))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in the training mix."""
    doc_sizes = checkpoint(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id",
            "source",
            curriculum.word_count("text").alias("size"),
            curriculum.shuffle_key().alias("draw"),
        )
    )
    size = col("size")
    plan = curriculum.plan_curriculum(
        doc_sizes, mix_targets(doc_sizes, size), size, col("draw")
    )
    ordered = curriculum.explode_in_training_order(plan, with_untaken=True)
    first_occurrences = ordered.filter(coalesce("epoch", lit(0)) == 0)
    return first_occurrences.select(
        "doc_id", "size", "source_size", "target", "taken", "position"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 5 nearest neighbours of those whose id is a multiple of 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    return find_nearest_neighbours(queries, embeddings, NEIGHBOUR_COUNT)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. Training excludes the holdout."""
    documents = _read_documents(spark, data_dir)
    model = fit_quality_model(documents, quality_labels(spark, data_dir))
    return model.score(documents).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_corpus_table(spark, data_dir, "documents"))
