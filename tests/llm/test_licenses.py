"""Test license notice detection, including wordings not seen during training."""

from collections import Counter
from random import Random

import pytest

from protkin.llm.licenses import fit_license_model, with_licenses
from protkin.llm.queries import license_scan
from protkin.llm.tables import read_corpus_table
from tests.llm.corpora import collect_by_doc_id, create_documents_df, prose
from tests.support import tuples

LICENSE_NOTICES = {
    "The code is made available under the MIT licence, so enjoy it.": "MIT",
    "# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this"
    ' software and associated documentation files (the "Software"), to deal\n# in the Software'
    " without restriction, including without limitation the rights": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "You may share it under version 3 of the GNU General Public License.": "GPL",
    "This module falls under the GNU Lesser General Public License 2.1.": "LGPL",
    "The server is covered by the GNU Affero General Public License.": "AGPL",
    "Photo by a reader, shared under CC BY-SA 3.0": "CC-BY-SA",
    "Figures are published under CC BY 4.0.": "CC-BY",
    "Content on this site: CC BY-NC 4.0": "CC-BY-NC",
    "© 2021 Example Press. ALL RIGHTS RESERVED.": "proprietary",
}
NON_LICENSE_TEXTS = [
    "He lost his fishing license, and the public was glad.",
    "The Apache people live in the south-west; mit der Zeit kam die Version 2.0.",
    "This work is licensed under the Imaginary Community License.",
    "Licensed under the SIL Open Font License.",
]
LICENSE_MARKERS = {
    "Apache License": "Apache",
    "CC BY-NC": "CC-BY-NC",
    "GNU General Public License": "GPL",
    "MIT License": "MIT",
    "All rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark, corpora):
    return fit_license_model(read_corpus_table(spark, corpora["given"], "documents"))


def test_detects_all_license_notices_without_false_positives(spark, corpus, documents):
    expected = [
        (
            row["doc_id"],
            ",".join(
                LICENSE_MARKERS[marker]
                for marker in LICENSE_MARKERS
                if marker in (row["text"] or "")
            ),
        )
        for row in documents
    ]
    assert Counter(
        tuples(license_scan(spark, corpus), "doc_id", "licenses")
    ) == Counter(expected)


def test_detects_unseen_wordings_and_ignores_unknown_licenses(spark, model):
    df = create_documents_df(spark, [*LICENSE_NOTICES, *NON_LICENSE_TEXTS]).selectExpr(
        "*", "1 AS notices"
    )
    expected = [[family] for family in LICENSE_NOTICES.values()] + [[]] * len(
        NON_LICENSE_TEXTS
    )
    assert collect_by_doc_id(with_licenses(df, model), "licenses") == expected


def test_locates_notices_anywhere_in_long_text(model):
    first = "All rights reserved."
    second = f"{prose(Random(1), 12)} Released under the MIT License."
    text = "\n".join(
        ["é🫠.", prose(Random(0), 20_000), first, prose(Random(2), 500), second]
    )
    actual = [
        (family, text[start:end], confirmed)
        for family, start, end, *_, confirmed in model.scan(text)
    ]
    assert actual == [
        ("proprietary", first, True),
        ("MIT", second.split("\n")[-1], True),
    ]


def test_classifies_plain_text_as_unknown_with_high_confidence(model):
    features = [model.ngrams.of(prose(Random(n), 5 * n)) for n in range(40)]
    assert model.probabilities(features)[:, 0].min() > 0.9
