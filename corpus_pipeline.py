"""Pipeline that turns raw documents into a shuffled, tokenised training mixture.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last return the ``documents`` table schema; any other input column is dropped. Nulls in columns that a
stage does not read pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.files import HadoopFileSystem
from creditloom.llm import pieces, queries
from creditloom.llm.quality import apply_quality_rules
from creditloom.llm.simhash import drop_near_duplicates
from creditloom.llm.substring_dedup import remove_repeated_passages
from creditloom.scratch import (
    delete_intermediates,
    materialise,
    recording_intermediates,
)

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail a quality rule, including those with null or empty text."""
    return apply_quality_rules(docs).filter("kept").select(DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, and deduplicate repeated rows."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and recompute ``n_chars``. Drop a document only if all its words were removed."""
    cleaned = remove_repeated_passages(
        docs.select(DOCUMENT_COLUMNS), queries.PASSAGE_WORDS
    )
    remaining = cleaned.filter("n_removed = 0 OR n_removed < n_words")
    return remaining.withColumn("n_chars", F.length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch using the configured source weights.

    Upsampled documents keep their id, and a null source is treated as a source of its own.
    """
    return queries.mix_by_source_weights(docs.select(DOCUMENT_COLUMNS)).select(
        DOCUMENT_COLUMNS
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and flag whether they round-trip. Null text has no tokens."""
    model = HadoopFileSystem(spark).read(queries.tokenizer_path(queries.PIECE_MODEL))
    return pieces.encode(docs, model, verify=True).selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "round_trips",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", balance_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output to shared storage.

    A stage's intermediates are deleted once the next stage is written, so at most two copies of the corpus exist.
    """
    docs = queries.read_documents(spark, sf_dir)
    previous_intermediates = []
    for _, stage in STAGES:
        with recording_intermediates() as stage_intermediates:
            docs = materialise(stage(spark, docs, sf_dir))
        delete_intermediates(spark, only=previous_intermediates)
        previous_intermediates = stage_intermediates
    return docs
