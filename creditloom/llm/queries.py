"""Queries that run each operator on a directory's full ``documents`` table, as ``query(spark, data_dir)``.

For operators that return texts or ids, the query reports digests so that runs can be compared.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.files import HadoopFileSystem
from creditloom.llm import pieces
from creditloom.llm.columns import normalise_whitespace
from creditloom.llm.divergence import audit_divergence
from creditloom.llm.language_id import identify_language, train_language_filters
from creditloom.llm.licences import scan_licences
from creditloom.llm.mixing import mix_sources, compute_sampling_rates
from creditloom.llm.quality import apply_quality_rules
from creditloom.llm.quality_classifier import score_quality, train_quality_network
from creditloom.llm.simhash import cluster_near_duplicates
from creditloom.llm.substring_dedup import remove_repeated_passages
from creditloom.llm.token_counts import TokenizerFile, count_tokens
from creditloom.scratch import scratch_folder
from creditloom.session import configure_session

PASSAGE_WORDS = 35
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
# Mixture weights: three sources are upweighted and two downweighted. All others default to 1.
SOURCE_WEIGHTS = {"src0": 4.0, "src1": 3.0, "src2": 2.0, "src18": 0.5, "src19": 0.25}
CONTEXT_TOKENS = 2048
QUALITY_THRESHOLD = 0.3
COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")
SOURCE_DIVERGENCE_SQL = Path(__file__).with_name("source_divergence.sql")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return configure_session(spark).read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the URI of a file in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``). Paths with no scheme are local."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "pass tokenizer_dir, or set TOKENIZER_DIR to the folder of tokenizer files"
        )
    return (
        f"{directory}/{name}"
        if "://" in directory
        else f"file://{Path(directory, name).absolute()}"
    )


def substring_dedup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate passages and a digest of the remaining text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    deduplicated = remove_repeated_passages(docs, PASSAGE_WORDS)
    text_digest = F.sha2(normalise_whitespace(F.col("text")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", text_digest)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on 75% of them and marking the rest ``held_out``."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", F.expr("crc32(string(doc_id)) % 4 <=> 2")
    )
    filters = train_language_filters(docs.filter("NOT held_out"))
    return identify_language(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it is too short or repetitive, and whether it is kept."""
    results = apply_quality_rules(read_documents(spark, data_dir), report=BASE_METRICS)
    base_failed = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed"
    return results.selectExpr("doc_id", *BASE_METRICS, base_failed, "kept")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences and terms, with the word positions of the three most common notices."""
    scanned = scan_licences(read_documents(spark, data_dir))
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    return scanned.withColumn("base", base_notices).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(licences, ',') AS labels",
        "score",
        "terms",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )


def mix_by_source_weights(docs: DataFrame) -> DataFrame:
    """Sample one shuffled epoch with source proportions set by :data:`SOURCE_WEIGHTS`."""
    return mix_sources(
        docs, compute_sampling_rates(docs, SOURCE_WEIGHTS, default_weight=1.0)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus by source weight. Each copy includes its source's ``target_share`` and ``rate``."""
    return mix_by_source_weights(read_documents(spark, data_dir))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context limit. Uses a new cache by default."""
    path = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    tokenizer = TokenizerFile.read(spark, path, word_by_word=True)
    counts = count_tokens(
        read_documents(spark, data_dir), tokenizer, cache_dir or scratch_folder(spark)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    model = HadoopFileSystem(spark).read(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    decoded = pieces.decode(
        pieces.encode(read_documents(spark, data_dir), model), model
    )
    ids = F.col("token_ids")
    return decoded.select(
        "doc_id",
        F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language and source, rank the other sources by divergence and list its ten most distinctive terms."""
    return audit_divergence(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, training on the ``labels`` of 80% and marking the rest ``held_out``."""
    docs = read_documents(spark, data_dir)
    held_out = F.expr("crc32(string(doc_id)) % 5 <=> 0")
    network = train_quality_network(
        docs, spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    )
    scored = score_quality(docs, network, threshold=QUALITY_THRESHOLD)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
