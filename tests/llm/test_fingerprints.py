import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.fingerprints import diff_fingerprints, compute_fingerprint
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted_by_id,
    generate_text,
)


def reference_paragraphs(text: str | None) -> list[bytes]:
    lines = [line.strip() for line in (text or "").encode().split(b"\n")]
    return list(dict.fromkeys(line for line in lines if line))


def reference_similarity(old_text: str | None, new_text: str | None) -> float:
    old = set(reference_paragraphs(old_text))
    new = set(reference_paragraphs(new_text))
    return len(old & new) / len(old | new) if old | new else 1.0


def create_fingerprinted_versions(
    spark, pairs: list[tuple[str | None, str | None]]
) -> DataFrame:
    versions_df = create_documents_df(
        spark, [old for old, _ in pairs], edited=[new for _, new in pairs]
    )
    fingerprint_cols = [
        compute_fingerprint("text").alias("old"),
        compute_fingerprint("edited").alias("new"),
    ]
    return corpora.with_conflicting_columns(versions_df).select("*", *fingerprint_cols)


def collect_changes(versions_df: DataFrame) -> list[dict | None]:
    return [
        row["change"]
        for row in collect_sorted_by_id(
            versions_df.withColumn("change", diff_fingerprints("old", "new"))
        )
    ]


def test_diff_recovers_exact_added_and_removed_paragraphs(spark):
    rng = random.Random(1)
    lines = generate_text(1, 36_000).split("\n")
    sizes = [rng.randrange(40) for _ in range(300)] + [2_500]
    pairs = [
        tuple("\n".join(rng.choices(lines[: size + 1], k=size)) for _ in "ab")
        for size in sizes
    ]
    pairs += [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS[:-1]]
    pairs += [(f"{lines[0]}\n{lines[1]}\n{lines[1]} b", f"{lines[0]}\n{lines[1]} c")]
    rows = collect_sorted_by_id(
        create_fingerprinted_versions(spark, pairs).withColumn(
            "change", diff_fingerprints("old", "new")
        )
    )
    changes = [row["change"] for row in rows]
    for texts, row, change in zip(pairs, rows, changes, strict=True):
        old, new = (
            dict(
                zip(reference_paragraphs(text), row[version]["paragraphs"], strict=True)
            )
            for text, version in zip(texts, ("old", "new"))
        )
        assert change["removed"] == sorted(old[line] for line in old.keys() - new)
        assert change["added"] == sorted(new[line] for line in new.keys() - old)
        assert change["likeness"] == pytest.approx(reference_similarity(*texts))
    assert changes[-1]["likeness"] == 0.25
    corpora.assert_other_columns_untouched(rows)
    assert {18, 36} < {change["cells"] for change in changes}


def test_similarity_is_independent_of_edit_position_in_paragraph(spark):
    line = "According to the ministry, rice prices rose."
    edited_lines = [
        "According to the coach, we lost the final.",
        f"B{line[1:]}",
        f"{line[:-1]}!",
    ]
    changes = collect_changes(
        create_fingerprinted_versions(
            spark, [(f"Title\n{line}", f"Title\n{edited}") for edited in edited_lines]
        )
    )
    assert [change["likeness"] for change in changes] == 3 * [1 / 3]


def test_archived_sketch_resolves_small_edit_without_paragraph_hashes(spark):
    long_text = generate_text(1, 60_000)
    versions_df = create_fingerprinted_versions(
        spark,
        [
            (long_text, f"a new line\n{long_text}"),
            (long_text, generate_text(2, 600)),
            (long_text, long_text),
        ],
    )
    archived_col = F.col("old").withField(
        "paragraphs", F.lit(None).cast("array<bigint>")
    )
    small_edit, large_edit, missing_baseline = collect_changes(
        versions_df.withColumn("old", F.when(F.col("doc_id") < 2, archived_col))
    )
    assert (small_edit["cells"], small_edit["removed"], len(small_edit["added"])) == (
        18,
        [],
        1,
    )
    assert large_edit is None and missing_baseline is None


def test_sketches_ignore_order_duplicates_and_surrounding_whitespace(spark):
    rows = collect_sorted_by_id(
        create_fingerprinted_versions(
            spark, [("a\nb", " b\r\n\na\na"), (None, ""), ("a", "A")]
        )
    )
    assert [row["old"]["sketch"] == row["new"]["sketch"] for row in rows] == [
        True,
        True,
        False,
    ]
    assert rows[1]["old"]["sketch"] == bytes(18 * 16)


def test_empty_input_returns_no_rows(spark):
    assert collect_changes(create_fingerprinted_versions(spark, [])) == []
