"""Test the classifiers on held-out texts. The toxic words and licence notices are synthetic."""

import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from registerkit.llm import licences, toxicity
from registerkit.llm.linear import SparseRows, fit_logistic, softmax
from tests.builders import make_df, collect_tuples
from tests.llm.corpus import DOCS_SCHEMA, documents, prose

LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


def make_labelled_texts(rng, ids):
    """Generate texts and labels. A text is toxic if it contains an insult or a threat."""
    rows, labels = [], []
    for doc_id in ids:
        insult = rng.random() < 0.2
        threat = rng.random() < 0.15
        toxic_words = rng.choices(["blorf", "snargle", "grubbit"], k=2 * insult)
        toxic_words += rng.choices(["zapyou", "bonkyou"], k=2 * threat)
        rows.append((doc_id, " ".join([prose(rng, rng.randint(5, 150)), *toxic_words])))
        labels.append((doc_id, int(insult), int(threat), int(insult or threat)))
    return rows, labels


def test_logistic_regression_recovers_class_probabilities():
    rng = np.random.default_rng(0)
    class_probs = np.array([[0.7, 0.2, 0.1], [0.1, 0.3, 0.6]])
    feature_ids = np.arange(6000) % 2
    labels = np.array(
        [rng.choice(3, p=class_probs[feature_id]) for feature_id in feature_ids]
    )
    rows = SparseRows(np.arange(6000), feature_ids, np.ones(6000), 6000)
    weights = fit_logistic(rows, labels, classes=3, columns=2, penalty=0.1)
    assert softmax(rows.scores(weights))[:2] == pytest.approx(class_probs, abs=0.03)


def test_chain_predicts_held_out_texts_and_uses_out_of_fold_probabilities(
    spark, monkeypatch
):
    rng = random.Random(0)
    fits = []
    fit_link = toxicity._fit_link

    def fit_link_spy(rows, previous_probs, targets, max_features):
        link = fit_link(rows, previous_probs, targets, max_features)
        fits.append((previous_probs, targets, link.predict(rows, previous_probs)))
        return link

    monkeypatch.setattr(toxicity, "_fit_link", fit_link_spy)
    rows, labels = make_labelled_texts(rng, range(700))
    rows += [rows[0], (800, None), (None, "blorf"), (801, prose(rng, 9))]
    labels += [
        labels[0],
        (800, 1, 1, 1),
        (None, 0, 0, 0),
        (801, 0, None, None),
        (802, 1, 1, 1),
    ]
    train_dfs = documents(spark, rows), make_df(spark, labels, LABELS_SCHEMA)
    chain = toxicity.train_chain(*train_dfs, CATEGORIES, most_examples=600, folds=3)

    assert 590 < len(fits[0][1]) <= 600 and min(chain.held_out_f1.values()) > 0.95
    oof_probs = fits[-1][0][:, 0]
    assert all(
        (oof_probs == predicted)[targets < 0].all()
        for _, targets, predicted in fits[:3]
    )
    assert (np.diff(chain.links["toxic"].weights, axis=0)[0, -3:-1] > 0).all()

    rows, labels = make_labelled_texts(rng, range(300))
    edge_cases = [
        (300, None),
        (301, ""),
        (302, "?!"),
        (303, prose(rng, 100_000)),
        (None, "kalomi"),
    ]
    scored_df = toxicity.score_toxicity(documents(spark, rows + edge_cases), chain)
    predictions = collect_tuples(
        scored_df, "doc_id", *(f"int(p_{name} >= 0.5)" for name in CATEGORIES)
    )
    assert sum(map(tuple.__eq__, predictions, labels)) >= 294
    assert predictions[300:] == [(doc_id, 0, 0, 0) for doc_id, _ in edge_cases]


def test_chain_matches_dense_reference_and_resolves_label_conflicts_as_positive(spark):
    rng = random.Random(3)
    rows, labels = make_labelled_texts(rng, range(300))
    labels += [(doc_id, 0, 0, 0) for doc_id, _ in rows]
    train_dfs = documents(spark, rows), make_df(spark, labels, LABELS_SCHEMA)
    chain = toxicity.train_chain(*train_dfs, CATEGORIES, folds=2, most_features=None)
    assert chain.predict(pa.array(["blorf snargle"]))[0, 0] > 0.5

    texts = pa.array([text for _, text in make_labelled_texts(rng, range(40))[0]])
    sparse = toxicity._extract_features(texts)
    for row, predicted in enumerate(chain.predict(texts)):
        row_mask, probs = sparse.row == row, []
        values = dict(zip(sparse.column[row_mask], sparse.value[row_mask]))
        for link in chain.links.values():
            dense = (
                np.array([values.get(feature, 0) for feature in link.features])
                * link.strengths
            )
            negative_logit, positive_logit = link.weights @ [*dense, *probs, 1]
            probs.append(1 / (1 + np.exp(negative_logit - positive_logit)))
        assert predicted == pytest.approx(probs, abs=1e-5)


def test_chain_trained_on_empty_input_predicts_zero_toxicity(spark):
    chain = toxicity.train_chain(
        make_df(spark, [], DOCS_SCHEMA), make_df(spark, [], LABELS_SCHEMA), CATEGORIES
    )
    assert (
        toxicity.score_toxicity(make_df(spark, [(1, "blorf")], DOCS_SCHEMA), chain)
        .first()
        .p_toxic
        == 0
    )
    assert (
        toxicity.score_toxicity(make_df(spark, [], DOCS_SCHEMA), chain).collect() == []
    )


# Held-out examples: none of these appear in the training data.
LICENSE_NOTICES = {
    "This library is made available under the MIT license, see the file LICENSE.": "MIT",
    "Copyright 2031 Acme. Licensed under the Apache License, Version 2.0.": "Apache",
    "THIS WORK IS LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 3.": "GPL",
    "The package comes under the GNU Lesser General Public License v2.1": "LGPL",
    "Our server is distributed under the GNU Affero General Public License.": "AGPL",
    "The photo is licensed under CC BY-NC 2.0": "CC-BY-NC",
    "Content is licensed under CC BY-SA 3.0 unless noted.": "CC-BY-SA",
    "© 2031 Acme Inc. All Rights Reserved": "proprietary",
    "Licensed under the Frobnitz Public License, Version 1.1.": "unknown",
    "This tool is released under the Wibble license.": "unknown",
    "I studied at MIT for two years.": "prose",
    "Our table was reserved, and all was well.": "prose",
    "The general public was not told.": "prose",
    "": "prose",
}


@pytest.fixture(scope="module")
def licence_model(spark):
    rng = random.Random(1)
    rows = [(doc_id, f"{prose(rng, 20)}\n{prose(rng, 40)}") for doc_id in range(200)]
    rows += [(None, None), (1, ""), *[(2, "Released under the MIT License.")] * 50]
    return licences.train_licence_model(documents(spark, rows))


def test_classifies_held_out_notices_and_marks_unrecognised_licences_unknown(
    licence_model,
):
    families, _ = licence_model.classify(pa.array(list(LICENSE_NOTICES)))
    assert dict(zip(LICENSE_NOTICES, families)) == LICENSE_NOTICES


def test_recognises_unseen_paraphrases_and_calibrates_on_held_out_templates(
    licence_model,
):
    rng = random.Random(9)
    lines = [prose(rng, 30) for _ in range(200)]
    texts, classes, _ = zip(
        *licences._generate_examples(licences.TEMPLATES, lines, rng)
    )
    predicted_indices = licence_model.probabilities(pa.array(texts)).argmax(axis=1)
    assert np.mean(np.array(licence_model.classes)[predicted_indices] == classes) > 0.97
    assert (
        0.5 < licence_model.held_out_accuracy < 0.9
        and licence_model.least_confidence > 0.5
    )


def test_sparse_scores_match_dense_ngram_product(licence_model):
    vocabulary = licence_model.grams.to_pylist()
    for text, actual in zip(
        LICENSE_NOTICES, licence_model.probabilities(pa.array(list(LICENSE_NOTICES)))
    ):
        words = re.findall(r"[^\W_]+", text.lower())
        ngrams = {
            " ".join(words[i : i + n]) for i in range(len(words)) for n in (1, 2, 3)
        }
        hashes = {
            int(licences._hash_ngrams(pa.array([ngram]))[1][-1]) for ngram in ngrams
        }
        scores = np.exp(
            licence_model.weights @ [*(ngram in hashes for ngram in vocabulary), 1]
        )
        assert actual == pytest.approx(scores / scores.sum())


@pytest.mark.parametrize(
    "name",
    ["Apache-2.0", "BSD", "CC0-1.0", "GPL-1", "GPL-2", "GPL-3"]
    + ["LGPL-2", "LGPL-2.1", "LGPL-3", "MPL-1.1", "MPL-2.0"],
)
def test_scan_confirms_family_of_real_line_wrapped_licence(spark, licence_model, name):
    if not (path := Path("/usr/share/common-licenses", name)).exists():
        pytest.skip("this system does not have the text")
    notices_df = licences.scan_licences(
        make_df(spark, [(1, path.read_text())], DOCS_SCHEMA), licence_model
    )
    family = name.partition("-")[0].replace("CC0", "public-domain")
    assert (family, True) in collect_tuples(notices_df, "family", "confirmed")


def test_scan_ignores_negated_licences_and_reports_each_alternative(
    spark, licence_model
):
    expected = {
        "This code is not licensed under the MIT License.": [],
        "It isn't released under the GPL, but licensed under the MIT License.": ["MIT"],
        "MIT OR Apache-2.0": ["Apache", "MIT"],
        "TEA OR COFFEE": [],
        "// SPDX-License-Identifier: GPL-2.0-or-later OR BSD-3-Clause": ["BSD", "GPL"],
        "Licensed under the MIT License or the Apache License, Version 2.0.": [
            "Apache",
            "MIT",
        ],
        "Copyright Acme. All rights reserved. Released under the MIT License.": [
            "MIT",
            "proprietary",
        ],
    }
    notices_df = licences.scan_licences(
        make_df(spark, enumerate(expected), DOCS_SCHEMA), licence_model
    )
    assert collect_tuples(notices_df, "notice", "family", "confirmed") == sorted(
        (text, family, True)
        for text, families in expected.items()
        for family in families
    )


def test_scan_reports_each_notice_and_confirms_template_matches(spark, licence_model):
    filler = prose(random.Random(2), 50_000)
    rows = [
        (1, f"{filler}\n\nReleased under the MIT License.\nAll rights reserved."),
        (2, f"{filler} Licensed under CC BY-NC 4.0. {filler}"),
        (3, "This tool is released under the Wibble license."),
        (4, "See the GNU Lesser General Public License"),
        *[(None, "All rights reserved.")] * 2,
        *[(5, None), (6, ""), (7, filler)],
    ]
    notices_df = licences.scan_licences(documents(spark, rows), licence_model)
    assert collect_tuples(
        notices_df, "doc_id", "first_line", "family", "confirmed"
    ) == [
        (1, 2, "MIT", True),
        (1, 3, "proprietary", True),
        (2, 0, "CC-BY-NC", True),
        (3, 0, "unknown", False),
        (4, 0, "LGPL", False),
        *[(None, 0, "proprietary", True)] * 2,
    ]
    wrapped_df = make_df(
        spark,
        [(1, "Title\n\nLicensed under the Apache\nLicense, Version 2.0")],
        DOCS_SCHEMA,
    )
    notices_df = licences.scan_licences(wrapped_df, licence_model)
    assert collect_tuples(notices_df, "first_line", "family", "confirmed") == [
        (2, "Apache", True)
    ]


def test_licence_training_and_scan_handle_empty_input(spark):
    empty_df = make_df(spark, [], DOCS_SCHEMA)
    assert (
        licences.scan_licences(
            empty_df, licences.train_licence_model(empty_df)
        ).collect()
        == []
    )
