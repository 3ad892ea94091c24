"""Scan texts for licence notices and SPDX identifier tags.

An Aho-Corasick automaton finds all phrases and tags in a single pass over a text's words, ignoring
case, punctuation and line breaks. The expression after each tag is then parsed and evaluated.
"""

import re
from collections.abc import Iterator, Mapping
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.llm.columns import map_chunks, text_of, with_struct_fields
from creditloom.llm.licence_terms import (
    ParsedLicence,
    LicenceCategory,
    evaluate,
    terms_of,
)

SPDX_TAG = "spdx license identifier"
UNREADABLE_TAG = "unreadable-tag"
# Confidence that a licence applies to a text, given an SPDX tag, only a notice phrase, or a malformed tag.
TAG_SCORE = 1.0
PHRASE_SCORE = 0.8
UNREADABLE_SCORE = 0.3

# Standard licence notice phrases, mapped to their licence labels.
NOTICE_PHRASES = {
    "all rights reserved": "all-rights-reserved",
    "under the mit license": "mit",
    "under the mit licence": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license version 2": "apache-2",
    "apache license 2 0": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "bsd 2 clause license": "bsd-2-clause",
    "bsd 3 clause license": "bsd-3-clause",
    "under the isc license": "isc",
    "mozilla public license version 2": "mpl-2",
    "mozilla public license v 2": "mpl-2",
    "eclipse public license": "epl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu general public license as published by": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license v2": "gpl-2",
    "gnu general public license v3": "gpl-3",
    "gnu free documentation license": "gfdl",
    "cc by 3 0": "cc-by-3",
    "cc by 4 0": "cc-by-4",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution 4 0": "cc-by-4",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc0 1 0 universal": "cc0-1",
    "released into the public domain": "public-domain",
}

_NOTICE_TYPE = pa.struct(
    {"word": pa.int64(), "phrase": pa.string(), "label": pa.string()}
)
_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(_NOTICE_TYPE),
        "licences": pa.list_(pa.string()),
        "terms": pa.string(),
        "score": pa.float64(),
    }
)
# Lower-cases A-Z and replaces non-alphanumeric ASCII with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_WORD_PATTERN = re.compile(rb"[^ ]+")


def scan_licences(
    docs: DataFrame,
    phrases: Mapping[str, str] = NOTICE_PHRASES,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Detect the licences declared in each text. ``phrases`` maps notice phrases to licence labels.

    A word is a run of ASCII letters, digits and non-ASCII characters. Adds these columns:

    - ``n_words``: the word count;
    - ``notices``: every match, including overlapping ones, as its first word's index, phrase and label;
    - ``licences``: the distinct labels, sorted;
    - ``terms``: the most restrictive category of all notices, as a lower-case :class:`LicenceCategory`
      name. A tag's expression takes precedence for the licences it names, so phrase matches for those
      licences do not override an OR in the tag;
    - ``score``: the confidence of the strongest match, from 0 to 1.

    A text with no notices, including a null or empty one, gets empty lists, null ``terms`` and score 0. A
    tag with a malformed expression gets the label ``unreadable-tag`` and the category ``unknown``.
    """
    matcher = ahocorasick.Automaton()
    for phrase, label in {**phrases, SPDX_TAG: None}.items():
        words = phrase.encode().translate(_NORMALISATION_TABLE).split()
        if not words:
            raise ValueError(f"the phrase {phrase!r} has no word")
        matcher.add_word(_pad_words(words), (len(words), phrase, label))
    matcher.make_automaton()

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_scan(text, matcher) for text in texts.cast(pa.binary()).to_pylist()],
            _RESULT_TYPE,
        )

    return with_struct_fields(
        docs, map_chunks(scan_batch, text_of(text_col), _RESULT_TYPE)
    )


def _pad_words(words: list[bytes]) -> str:
    """Join words with spaces and pad both ends, decoding as Latin-1 so that each byte is one character."""
    return f" {b' '.join(words).decode('latin-1')} "


def _scan(text: bytes, matcher: ahocorasick.Automaton) -> tuple:
    normalised = text.translate(_NORMALISATION_TABLE)
    words = normalised.split()
    padded, notices, tag_positions = _pad_words(words), [], []
    words_seen = prev_end = 0
    for end, (phrase_length, phrase, label) in matcher.iter(padded):
        words_seen = words_seen + padded.count(" ", prev_end, end)
        prev_end = end
        if label is None:
            tag_positions.append(words_seen - phrase_length)
        else:
            notices.append((words_seen - phrase_length, phrase, label))

    parsed_tags = list(_parse_spdx_tags(text, normalised, tag_positions))
    tag_labels = {label for tag in parsed_tags for label in tag.labels}
    phrase_labels = {label for _, _, label in notices}
    untagged_labels = [
        label
        for label in phrase_labels
        if not any(f"{tag_label}-".startswith(f"{label}-") for tag_label in tag_labels)
    ]
    category = min(
        [*(tag.terms for tag in parsed_tags), *map(terms_of, untagged_labels)],
        default=None,
    )
    tag_scores = [
        UNREADABLE_SCORE if label == UNREADABLE_TAG else TAG_SCORE
        for label in tag_labels
    ]
    score = max([*tag_scores, PHRASE_SCORE if phrase_labels else 0.0])
    notices += [
        (position, SPDX_TAG, label)
        for position, tag in zip(tag_positions, parsed_tags)
        for label in tag.labels
    ]
    category_name = None if category is None else category.name.lower()
    return (
        len(words),
        sorted(notices),
        sorted(tag_labels | phrase_labels),
        category_name,
        score,
    )


def _parse_spdx_tags(
    text: bytes, normalised: bytes, tag_positions: list[int]
) -> Iterator[ParsedLicence]:
    """Parse the expression after each tag, stopping at the next tag. ``tag_positions`` are word indices."""
    words = _WORD_PATTERN.finditer(normalised)
    words_seen = 0
    spans = []
    for position in tag_positions:
        tag_words = list(
            islice(
                words,
                position - words_seen,
                position - words_seen + len(SPDX_TAG.split()),
            )
        )
        words_seen = position + len(tag_words)
        spans.append((tag_words[0].start(), tag_words[-1].end()))
    for (_, start), (stop, _) in zip(spans, [*spans[1:], (len(text), None)]):
        try:
            yield evaluate(text[start:stop].decode().lstrip(":=\"' \t"))
        except ValueError:
            yield ParsedLicence(frozenset([UNREADABLE_TAG]), LicenceCategory.UNKNOWN)
