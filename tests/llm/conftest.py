"""Fixtures for the tokenizer files and a corpus that includes edge cases."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, read_sample_rows


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("set TOKENIZER_DIR to the folder of tokenizer files", pytrace=False)
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpus_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the sample documents followed by two copies of each edge-case text, and return the directory."""
    edge_case_rows = [
        {"doc_id": 10**12 + i, "text": text}
        for i, text in enumerate(2 * EDGE_CASE_TEXTS)
    ]
    folder = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.Table.from_pylist(read_sample_rows(sample_dir) + edge_case_rows),
        folder / "documents.parquet",
    )
    return str(folder)
