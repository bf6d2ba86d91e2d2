"""Pipeline that turns raw documents into token ids in training order.

Each of the :data:`STAGES` takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the
previous stage and ``sf_dir`` is the directory containing the labels. Every stage except the last
preserves its input columns. See each operator for how it handles duplicate rows, nulls and empty
tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    struct,
)

from lintel.llm import curriculum, queries
from lintel.llm.bpe import BytePairCodec
from lintel.llm.quality import fit_quality_model
from lintel.llm.simhash import drop_near_duplicates
from lintel.llm.tables import (
    ensure_parallelism,
    read_corpus_table,
    restore_input_columns,
    nest_input_columns,
)
from lintel.llm.tasks import or_empty
from lintel.llm.toxicity import fit_toxicity_model
from lintel.workspace import resolve_output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model flags as toxic. Empty documents are kept."""
    docs = ensure_parallelism(docs)
    model = fit_toxicity_model(docs, queries.toxicity_labels(spark, sf_dir))
    return restore_input_columns(
        model.score(nest_input_columns(docs, text=col("text"))).filter(~col("toxic"))
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose predicted probability of being high quality is at least 0.5."""
    model = fit_quality_model(docs, queries.quality_labels(spark, sf_dir))
    return restore_input_columns(
        model.score(nest_input_columns(docs, text=col("text"))).filter(
            col("predicted") == 1
        )
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the curriculum and sort them into training order."""
    size = curriculum.word_count("text")
    targets = queries.mix_targets(docs, size)
    keyed = nest_input_columns(
        docs,
        doc_id=col("doc_id"),
        source=col("source"),
        size=size,
        draw=curriculum.shuffle_key(),
    )
    planned = curriculum.plan_curriculum(keyed, targets, col("size"), col("draw"))
    return restore_input_columns(curriculum.explode_in_training_order(planned))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, preserving the stored row order.

    ``round_trip`` is true if the ids decode to the original text. Null text is treated as empty.
    """
    # Restore the write order: Spark reads the largest files first, which breaks curriculum order.
    file_name = input_file_name()
    sort_key = struct(
        length(file_name),
        file_name,
        input_file_block_start(),
        monotonically_increasing_id(),
    )
    ordered = restore_input_columns(
        nest_input_columns(docs, place=sort_key).orderBy("place")
    )

    codec = BytePairCodec.load(spark, queries.tokenizer_file(queries.BYTE_RANKS_FILE))
    is_lossless = col("decoded") == or_empty("text").cast("binary")
    encoded = codec.round_trip(ordered)
    return encoded.withColumn("round_trip", is_lossless).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_duplicates),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each to a new Parquet table under ``output``."""
    output_dir = resolve_output_dir(spark, output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_no, (name, stage) in enumerate(STAGES, 1):
        path = f"{output_dir}/{stage_no}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
