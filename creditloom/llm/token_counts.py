"""Token counting with a persistent cache, so that no text is encoded twice.

The cache is keyed by two digests: one of the normalised text, and one of every tokenizer property that could
affect a count. A run joins its digests against the cache, encodes one text per cache miss and appends the new
counts. A fully cached run shuffles digests instead of texts, and every run reads the cache once.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.files import HadoopFileSystem
from creditloom.llm.columns import map_chunks, named, normalise_whitespace, text_of
from creditloom.llm.memo import MemoCache
from creditloom.operators.relational import aggregate, join_lookup
from creditloom.scratch import materialise
from creditloom.session import configure_session
from creditloom.sinks.versions import Versions

WORD_CACHE_SIZE = 1_000_000

_WHITESPACE_PROBE = " One,  two\tit's\r\n\n3 (four) "


@dataclass(frozen=True)
class TokenizerFile:
    """A ``tokenizers`` definition or a SentencePiece model, serialised with the tasks that use it.

    ``word_by_word`` declares that the tokenizer splits on whitespace and discards it. Texts that differ
    only in whitespace then share a cache entry, and a task encodes each distinct word only once.
    """

    content: bytes = field(repr=False)
    is_sentencepiece: bool = False
    word_by_word: bool = False

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, *, word_by_word: bool = False
    ) -> "TokenizerFile":
        """Load a ``.json`` or ``.model`` file from any file system that Spark supports."""
        tokenizer = cls(
            HadoopFileSystem(spark).read(path), path.endswith(".model"), word_by_word
        )
        count_fn = _make_full_text_counter(tokenizer)
        if word_by_word and count_fn(_WHITESPACE_PROBE) != sum(
            map(count_fn, _WHITESPACE_PROBE.split())
        ):
            raise ValueError(
                f"{path} gives white space a meaning, so it cannot count word by word"
            )
        return tokenizer

    @cached_property
    def version(self) -> str:
        """A digest of the file contents, the library name and version, and the normalisation mode."""
        library = sentencepiece if self.is_sentencepiece else tokenizers
        settings = f"{library.__name__} {library.__version__} word_by_word={self.word_by_word}\n"
        return hashlib.sha256(settings.encode() + self.content).hexdigest()

    def normalised(self, text: Column) -> Column:
        """Normalise whitespace if it cannot affect the token count."""
        return normalise_whitespace(text) if self.word_by_word else text


class TokenCountCache:
    """Persisted token counts, with one directory per tokenizer version. Appends are atomic."""

    SCHEMA = "tokenizer string, digest binary, n_tokens bigint"

    def __init__(self, spark: SparkSession, root: str, tokenizer: TokenizerFile):
        self._spark = spark
        self._appends = Versions(spark, f"{root}/{tokenizer.version}")

    def read(self) -> DataFrame:
        """Read all entries. Concurrent runs may have written duplicates."""
        paths = [version.folder for version in self._appends.published()]
        return self._spark.read.schema(self.SCHEMA).parquet(*paths)

    def append(self, entries: DataFrame) -> DataFrame:
        """Append entries without modifying existing ones, and return them as read back from storage."""
        version = self._appends.begin()
        entries.write.parquet(version.folder)
        self._appends.commit(version, {})
        return self._spark.read.schema(self.SCHEMA).parquet(version.folder)


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return only ``doc_id``, ``n_bytes`` and ``n_tokens`` for each input row.

    Counts match the tokenizer library's, without added special tokens, truncation or padding. A null text
    is treated as empty. Counts depend only on the text, so ids may be null or repeat. Counts missing from
    ``cache_dir`` are written to it before this function returns.
    """
    cache = TokenCountCache(configure_session(docs.sparkSession), cache_dir, tokenizer)
    key_cols = ["tokenizer", "digest"]
    keyed = (
        docs.select(named(id_col).alias("doc_id"), text_of(text_col).alias("text"))
        .select(
            "doc_id",
            F.octet_length("text").cast("bigint"),
            tokenizer.normalised(F.col("text")),
        )
        .toDF("doc_id", "n_bytes", "content")
        .withColumn("tokenizer", F.lit(tokenizer.version))
        # Wrap the digest in a generator so that null checks pushed down from joins do not recompute it.
        .selectExpr("*", "stack(1, unhex(sha2(content, 256))) AS digest")
    )
    doc_keys = materialise(keyed.drop("content"))
    distinct_keys = doc_keys.select(key_cols).distinct()
    hits = cache.read().join(distinct_keys, key_cols, "left_semi")
    cached_counts = materialise(aggregate(hits, key_cols, n_tokens="min(n_tokens)"))
    misses = materialise(
        distinct_keys.join(cached_counts, key_cols, "left_anti").select("digest")
    )
    if not misses.isEmpty():
        uncached_texts = keyed.select("digest", "content").join(
            misses, "digest", "left_semi"
        )
        new_counts = uncached_texts.dropDuplicates(["digest"]).select(
            F.lit(tokenizer.version),
            "digest",
            _token_count_column(tokenizer, F.col("content")),
        )
        cached_counts = cached_counts.union(
            cache.append(new_counts.toDF(*key_cols, "n_tokens"))
        )
    return join_lookup(doc_keys, cached_counts, key_cols).drop(*key_cols)


def _token_count_column(tokenizer: TokenizerFile, content: Column) -> Column:
    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_get_token_counter(tokenizer), texts.cast(pa.binary()).to_pylist()),
            pa.int64(),
        )

    return map_chunks(count_batch, content, pa.int64())


@lru_cache(maxsize=1)
def _get_token_counter(tokenizer: TokenizerFile) -> Callable[[bytes], int]:
    """Return a function that counts the tokens in UTF-8 text, cached per Python worker across tasks."""
    count_fn = _make_full_text_counter(tokenizer)
    if not tokenizer.word_by_word:
        return lambda text: count_fn(text.decode())
    word_cache = MemoCache(lambda word: count_fn(word.decode()), WORD_CACHE_SIZE)
    return lambda text: sum(map(word_cache.__getitem__, text.split()))


def _make_full_text_counter(tokenizer: TokenizerFile) -> Callable[[str], int]:
    if tokenizer.is_sentencepiece:
        model = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content)
        return lambda text: len(model.encode(text))
    encoder = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    encoder.no_truncation()
    encoder.no_padding()
    return lambda text: len(encoder.encode(text, add_special_tokens=False))
