"""Test the license classifier on wording that is not in its training data."""

import random
import re

import pytest

from sightline.llm.license_model import fit_license_model
from sightline.llm.license_notices import LICENSE_TEMPLATES
from sightline.llm.licenses import scan_licenses, train_license_model
from tests.llm.support import create_corpus, edge_case_rows, random_words
from tests.support import assert_rows, physical_plan, collect_rows

HELD_OUT_NOTICES = {
    "The code in this folder is available under the MIT licence.": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file otherwise.': "Apache",
    "This work is licensed under the GNU General Public License, version 2.": "GPL",
    "# Foo is distributed under the GNU Lesser General\n# Public License, version 2.1.": "LGPL",
    "OUR SERVER IS LICENSED UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE.": "AGPL",
    "Photo by A. Person, licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "These notes are licensed under CC BY-NC 3.0.": "CC-BY-NC",
    "Data licensed under a Creative Commons Attribution 4.0 International licence.": "CC-BY",
    "Copyright (c) 2031 Example Ltd. All Rights Reserved.": "proprietary",
    "It is released under the BSD 3-Clause license.": "BSD",
}

NON_LICENSE_TEXTS = [
    "The general public may use the software library free of charge on Sundays.",
    "He lost his driving license in the Apache mountains.",
    "Creative work is a source of joy, and the project was published in international journals.",
    "A table was reserved for the human rights lawyer from MIT.",
]


@pytest.fixture(scope="module")
def model():
    return fit_license_model()


def test_held_out_accuracy_exceeds_threshold(model):
    assert model.held_out_accuracy > 0.95


def test_classifies_templates_and_held_out_notices(spark, model):
    rng = random.Random(1)
    cases = HELD_OUT_NOTICES | {
        text: family for family, texts in LICENSE_TEMPLATES.items() for text in texts
    }
    rows = [
        (doc_id, f"{' '.join(random_words(rng, 50))}.\n{text}")
        for doc_id, text in enumerate(cases)
    ]
    actual = dict(
        collect_rows(
            scan_licenses(create_corpus(spark, rows), model).select(
                "doc_id", "families"
            )
        )
    )
    assert {text: actual[doc_id] for doc_id, text in enumerate(cases)} == {
        text: (family,) for text, family in cases.items()
    }


def test_prose_has_no_license_family_and_unknown_license_needs_review(spark, model):
    rows = [
        *enumerate(NON_LICENSE_TEXTS),
        (10, "Licensed under the Frobnicate Community License, version 7."),
    ]
    actual = {
        doc_id: rest
        for doc_id, *rest in collect_rows(
            scan_licenses(create_corpus(spark, rows), model)
        )
    }
    assert all(families == () for families, _, _ in actual.values())
    assert actual[10][1] and actual[10][2][0][1] == "unknown"


def test_classifies_paragraphs_independently_without_python_udfs(spark, model):
    text = "Intro\n\n\nAll rights reserved.\nSome prose.\r\nReleased under the MIT License."
    licenses_df = scan_licenses(
        create_corpus(spark, [(1, text), (1, text), *edge_case_rows()]), model
    )
    assert not re.search("Python|MapInArrow", physical_plan(licenses_df))
    expected = [(1, ("MIT", "proprietary"), False, (1, 3))] * 2 + [
        (doc_id, (), False, ()) for doc_id, _ in edge_case_rows()
    ]
    assert_rows(
        licenses_df.select(
            "doc_id", "families", "needs_review", "notices.paragraph_no"
        ),
        expected,
    )


def test_empty_corpus_returns_no_rows(spark):
    docs_df = create_corpus(spark, [])
    assert_rows(scan_licenses(docs_df, train_license_model(docs_df)), [])
