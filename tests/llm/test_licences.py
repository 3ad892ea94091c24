import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from creditloom.llm import queries
from creditloom.llm.licence_terms import LicenceCategory, evaluate
from creditloom.llm.licences import scan_licences
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, collect_sorted_by_id, generate_text

BASE_LICENCE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Synthetic notices mapped to their expected licences and licence category.
NOTICE_CASES = {
    "Released UNDER the\nMIT-License.": (["mit"], "permissive"),
    "thunder the mit license; under the mit licenses; under the mit licenseé": (
        [],
        None,
    ),
    "cc by cc by nc, CC BY-NC 4.0. Apache License, Version 2.0": (
        ["apache-2", "cc-by-nc"],
        "restricted",
    ),
    "é // SPDX-License-Identifier: (GPL-2.0+ OR MIT) */ and so on": (
        ["gpl-2", "mit"],
        "permissive",
    ),
    "SPDX-License-Identifier: MIT OR GPL-3.0\nGNU General Public License v3": (
        ["gpl-3", "mit"],
        "permissive",
    ),
    "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: MPL-2.0.": (
        ["mit", "mpl-2"],
        "weak_copyleft",
    ),
    "SPDX-License-Identifier: MIT\nAll rights reserved.": (
        ["all-rights-reserved", "mit"],
        "reserved",
    ),
    "SPDX-License-Identifier: (MIT OR": (["unreadable-tag"], "unknown"),
    "SPDX-License-Identifier": (["unreadable-tag"], "unknown"),
    f"{generate_text(1, 100_000)} under the MIT license": (["mit"], "permissive"),
    "": ([], None),
    None: ([], None),
}
LICENCE_TERMS = {
    "MIT": LicenceCategory.PERMISSIVE,
    "GPL-3.0-only": LicenceCategory.COPYLEFT,
    "CC-BY-NC-4.0": LicenceCategory.RESTRICTED,
}


def reference_base_matches(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpora.lower_ascii(text))
    patterns = [
        (phrase.split(), label) for phrase, label in BASE_LICENCE_PHRASES.items()
    ]
    matches = [
        (i, label)
        for pattern, label in patterns
        for i in range(len(words))
        if words[i : i + len(pattern)] == pattern
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_query_matches_reference(spark, corpus_dir, tmp_path):
    texts = [row["text"] for row in corpora.read_sample_rows(corpus_dir)] + list(
        NOTICE_CASES
    )
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for row, text in zip(
        collect_sorted_by_id(queries.licence_notices(spark, str(tmp_path))),
        texts,
        strict=True,
    ):
        assert tuple(row.values())[1:6] == reference_base_matches(text)
        assert set(filter(None, row["base_labels"].split(","))) <= set(
            row["labels"].split(",")
        )
        assert 0 <= row["score"] <= 1 and bool(row["score"]) == bool(row["labels"])


def test_detects_licences_and_category_from_notices_and_spdx_tags(spark):
    actual = collect_sorted_by_id(
        scan_licences(
            corpora.with_conflicting_columns(
                create_documents_df(spark, list(NOTICE_CASES))
            )
        )
    )
    assert [(row["licences"], row["terms"]) for row in actual] == list(
        NOTICE_CASES.values()
    )
    assert [notice["word"] for notice in actual[2]["notices"]] == [2, 5, 10]
    corpora.assert_other_columns_untouched(actual, "n_words", "score")


@pytest.mark.parametrize(
    ("expression", "terms"),
    [
        ("MIT OR GPL-2.0 AND CC-BY-NC-4.0", LicenceCategory.PERMISSIVE),
        ("(MIT OR GPL-2.0) AND CC-BY-NC-4.0", LicenceCategory.RESTRICTED),
        ("CC-BY-NC-4.0 and GPL-2.0 or MPL-2.0", LicenceCategory.WEAK_COPYLEFT),
        (
            "MIT AND GPL-2.0-or-later WITH Classpath-exception-2.0",
            LicenceCategory.WEAK_COPYLEFT,
        ),
        ("GPL-2.0 WITH Unheard-of-exception", LicenceCategory.COPYLEFT),
        ("LicenseRef-Own", LicenceCategory.UNKNOWN),
        pytest.param(
            "(" * 5_000 + "CC0-1.0" + ")" * 5_000,
            LicenceCategory.PUBLIC_DOMAIN,
            id="deep",
        ),
    ],
)
def test_operator_precedence_and_licence_exceptions(expression, terms):
    assert evaluate(expression).terms == terms


@pytest.mark.parametrize(
    "expression",
    ["", "()", "MIT OR", "OR MIT", "(MIT", "(MIT OR ISC) WITH x", "MIT AND AND"],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        evaluate(expression)


def joined(
    left: tuple[str, LicenceCategory], operator: str, right: tuple[str, LicenceCategory]
) -> tuple[str, LicenceCategory]:
    return f"({left[0]} {operator} {right[0]})", {"OR": max, "AND": min}[operator](
        left[1], right[1]
    )


@given(
    st.recursive(
        st.sampled_from(list(LICENCE_TERMS.items())),
        lambda trees: st.builds(joined, trees, st.sampled_from(["OR", "AND"]), trees),
    )
)
def test_random_expression_trees_evaluate_to_expected_category(tree):
    assert evaluate(tree[0]).terms == tree[1]


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(create_documents_df(spark, [])).collect() == []
