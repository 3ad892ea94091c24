"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "Two  Words",
    "12 345 ...",
    "nul\0byte and\x1fseparators\u00a0no\u2003break\u0085next",
    "İstanbul ΣΊΣΥΦΟΣ Straße e\u0301 日本語のテキスト 🙂🙂 ▁marked",
    "  padded\r\nline\r\nline\r\n\n\nend  ",
    "w" * 150_000,
]
# Names that collide with the operators' output or temporary columns.
CONFLICTING_COLUMN_NAMES = "block shard id key copy rate Score kept n_words fingerprint digest features a.b".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(
    seed: int, n_words: int, letters: str = "abcdefghijklmnoprstu"
) -> str:
    """Generate random text with twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def create_documents_df(
    spark: SparkSession, texts: list[str | None], **columns: list
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs start at 0 unless ``columns`` overrides them."""
    data = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
        "n_chars": [text and len(text) or None for text in texts],
    } | columns
    arrow_types = {"doc_id": pa.int64(), "n_chars": pa.int64()}
    arrays = {
        name: pa.array(values, arrow_types.get(name, pa.string()))
        for name, values in data.items()
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_other_columns_untouched(rows: list[dict], *replaced_columns: str) -> None:
    untouched_columns = [
        name
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in replaced_columns
    ]
    assert rows and all(
        row[name] == "mine" for row in rows for name in untouched_columns
    )
    assert all(row[name] != "mine" for row in rows for name in replaced_columns)


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list[dict]:
    table = df.toArrow()
    assert len({name.lower() for name in table.column_names}) == table.num_columns
    return table.sort_by(id_col).to_pylist()


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").sort_by("doc_id").to_pylist()
