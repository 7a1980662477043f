"""The index finds every occurrence of a phrase, tolerates small edits to a notice, and requires key phrases."""

import random
import re
from collections import Counter

import pytest

from ambula.llm.licence_templates import NOTICE_TEMPLATES, LicenceTemplate
from ambula.llm.licences import scan_licences
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose

pytestmark = pytest.mark.background


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def detect_licence_labels(spark, texts):
    scanned = scan_licences(make_documents_df(spark, enumerate(texts))).collect()
    return [sorted({notice.label for notice in row.notices}) for row in sorted(scanned)]


def test_phrase_occurrences_match_brute_force_search(spark):
    rng = random.Random(1)
    phrases = ["cc by nc", "by by", "nc", "cc by cc by cc"]
    vocabulary = ["cc", "BY", "by", "nc", "Cc", "ncé", "4"]
    rows = [
        (
            doc_id,
            "".join(
                rng.choice(vocabulary) + rng.choice(" -_\n.")
                for _ in range(rng.randint(0, 60))
            ),
        )
        for doc_id in range(300)
    ]
    rows += [(400, "cc"), (401, "by"), (402, "nc"), *make_edge_case_rows(rng)]

    scanned = scan_licences(
        make_documents_df(spark, rows),
        [LicenceTemplate(phrase, phrase) for phrase in phrases],
    ).collect()

    def find_occurrences(words):
        starts = range(len(words))
        patterns = [(phrase, tokenize(phrase)) for phrase in phrases]
        return tuple(
            (i, phrase)
            for i in starts
            for phrase, pattern in patterns
            if words[i : i + len(pattern)] == pattern
        )

    actual = Counter(
        (*row[:2], tuple((notice.word, notice.label) for notice in row.notices))
        for row in scanned
    )
    assert actual == Counter(
        (doc_id, len(tokenize(text)), find_occurrences(tokenize(text)))
        for doc_id, text in rows
    )


def test_each_notice_template_gets_only_its_own_label(spark):
    rng = random.Random(2)
    texts = [
        f"{prose(rng, 30)}\n# {notice.text}.\n{prose(rng, 30)}"
        for notice in NOTICE_TEMPLATES
    ]

    assert detect_licence_labels(spark, texts) == [
        [notice.label] for notice in NOTICE_TEMPLATES
    ]


def test_fuzzy_matching_requires_exact_key_phrases(spark):
    # Notices altered for the test.
    labels_by_text = {
        "This Source Code Form is hereby subject to the terms of the Mozilla Public License, version 2.0": [
            "mpl-2"
        ],
        "Source Code Form is subject to terms of the Mozilla Public License v. 2.0": [
            "mpl-2"
        ],
        "This Source Code Form is subject to the terms of the Mozilla Private License, v. 2.0": [],
        "I once read the Mozilla Public License v. 2.0": [],
        "licensed under the GNU General Public License, version 4": [],
    }

    assert detect_licence_labels(spark, labels_by_text) == list(labels_by_text.values())


def test_empty_input_returns_no_rows(spark):
    assert detect_licence_labels(spark, []) == []
