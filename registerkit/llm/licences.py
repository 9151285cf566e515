"""Licence detection using a trained paragraph classifier.

A logistic regression over word n-grams classifies each paragraph as a licence family, ``unknown``
(it grants a licence the model does not recognise) or plain prose. Held-out templates are used to
calibrate the probabilities and to choose the confidence threshold below which a family is reported
as unknown. Each prediction is then marked as confirmed or unconfirmed based on its overlap with
the family's templates.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.llm import arrays, tasks
from registerkit.llm.licence_texts import (
    GRANT_TEMPLATES,
    HARD_NEGATIVES,
    LICENCE_NAMES,
    TEMPLATES,
)
from registerkit.llm.linear import SparseRows, fit_logistic, log_loss, softmax
from registerkit.llm.paragraphs import MAX_WRAP_WIDTH, split_paragraphs
from registerkit.llm.sampling import hash_sample
from registerkit.llm.words import split_terms

PROSE, UNKNOWN = "prose", "unknown"
MAX_PARAGRAPHS = 3000
# Minimum fraction of a template's word bigrams that must match to confirm a prediction.
MIN_TEMPLATE_OVERLAP = 0.75
_TARGET_PRECISION = 0.95
_NUM_FOLDS = 3
_NUM_VARIANTS = 24
_MAX_NGRAM_SIZE = 3
_L2_PENALTY = 0.3

_SENTENCE_END = re.compile(r"(?<=[.!?])\s+(?=[A-Z])")
# Matches a negated grant, e.g. "is not licensed under the MIT License".
_NEGATION = re.compile(
    r"(?:\b(?:not|never|no\s+longer)|n't)\s+(?:\w+\s+)?"
    r"(?:licen[cs]ed|released|distributed|available|covered|governed|dedicated|subject)"
    r"\s+(?:under|by|to|into)\b.*?(?=[.;](?:\s|\Z)|\bbut\b|\Z)",
    re.I | re.S,
)
# Patterns for multi-licence expressions, e.g. "MIT OR Apache-2.0".
_NAME_ALTERNATION = "|".join(
    sorted(
        (n for names in LICENCE_NAMES.values() for n in names), key=len, reverse=True
    )
)
_LICENCE_NAME_PATTERN = (
    rf"\b(?:{_NAME_ALTERNATION.replace(' ', '[ -]')})\b(?:[-.]\w+| v?\d)*\+?"
)
_MULTI_LICENCE = re.compile(
    rf"{_LICENCE_NAME_PATTERN}(?:(?i:(?:\s+licen[cs]e)?(?:,?\s+(?:or|and)\s+|\s*[,/]\s*)(?:the\s+)?){_LICENCE_NAME_PATTERN})+"
)
_SPDX_EXPRESSION = r"^\s*\S+ (OR|AND) "

_NOTICES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "first_line": pa.int32(),
        "family": pa.string(),
        "probability": pa.float64(),
        "template_share": pa.float64(),
        "confirmed": pa.bool_(),
        "notice": pa.string(),
    }
)


@dataclass
class LicenceModel:
    """An n-gram licence classifier with its cross-validated confidence threshold and accuracy."""

    classes: list[str]
    templates: dict[str, list[set[tuple[str, str]]]]
    grams: pa.Array
    weights: np.ndarray
    least_confidence: float = 0.5
    held_out_accuracy: float = 0.0

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return the class probabilities for each paragraph."""
        return softmax(_extract_features(paragraphs, self.grams).scores(self.weights))

    def classify(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted class and its probability for each paragraph.

        For ``unknown``, this is the total probability of all licence classes. If the most likely
        family is below the confidence threshold, it is still returned when a template confirms it.
        """
        probs = self.probabilities(paragraphs)
        prose_prob = probs[:, 0]
        top_class = 1 + probs[:, 1:].argmax(axis=1)
        confidence = probs[:, 1:].max(axis=1)
        is_known = (top_class > 1) & (confidence >= self.least_confidence)
        for row in np.flatnonzero((prose_prob < 0.5) & (top_class > 1) & ~is_known):
            overlap = self.template_share(
                paragraphs[row].as_py(), self.classes[top_class[row]]
            )
            is_known[row] = overlap >= MIN_TEMPLATE_OVERLAP
        conditions = [prose_prob >= 0.5, is_known]
        predictions = np.array(self.classes)[np.select(conditions, [0, top_class], 1)]
        return predictions, np.select(
            conditions, [prose_prob, confidence], 1 - prose_prob
        )

    def template_share(self, paragraph: str, family: str) -> float:
        """Return the highest fraction of any ``family`` template's bigrams found in a paragraph."""
        return _max_template_overlap(
            _word_bigrams(paragraph), self.templates.get(family, ())
        )

    def licences_in(self, paragraph: str) -> dict[str, tuple[float, float]]:
        """Map each licence family a paragraph grants to its probability and template overlap.

        Negated grants are removed, and multi-licence expressions are classified once per licence.
        Families detected only in individual sentences are included if a template confirms them.
        """
        grant_text = _NEGATION.sub("", paragraph)
        if _MULTI_LICENCE.fullmatch(grant_text.strip()):
            grant_text = f"SPDX-License-Identifier: {grant_text}"
        paragraph_variants = _expand_licence_choices(grant_text)
        sentences = _SENTENCE_END.split(grant_text)
        sentence_variants = (
            [v for s in sentences for v in _expand_licence_choices(s)]
            if sentences[1:]
            else []
        )
        variants = paragraph_variants + sentence_variants
        licences = {}
        for variant, family, prob in zip(variants, *self.classify(pa.array(variants))):
            overlap = 0.0 if family == PROSE else self.template_share(variant, family)
            if family != PROSE and (
                overlap >= MIN_TEMPLATE_OVERLAP or variant in paragraph_variants
            ):
                licences.setdefault(str(family), (prob, overlap))
        return licences


def train_licence_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_paragraphs: int = MAX_PARAGRAPHS,
) -> LicenceModel:
    """Run :func:`fit_licence_model` with up to ``max_paragraphs`` lines of ``docs`` as negatives.

    One line is taken from each document, and those lines are sampled by hash. Null, empty and
    duplicate texts add no examples. If there is no text, only the built-in negatives are used.
    """
    lines = docs.select(F.split(tasks.sanitize_utf8(), "\n").alias("lines"))
    candidates = lines.selectExpr("lines[pmod(xxhash64(lines), size(lines))] AS line")
    sample = hash_sample(candidates, "line", max_paragraphs)
    return fit_licence_model(sorted({row.line for row in sample.collect()}), templates)


def fit_licence_model(
    prose: Sequence[str], templates: Mapping[str, Sequence[str]] = TEMPLATES
) -> LicenceModel:
    """Train on augmented templates and ``prose`` negatives, and calibrate by cross-validation.

    Each fold holds out entire licence and grant templates with all their variants, so the
    calibration and ``held_out_accuracy`` reflect performance on unseen wording.
    """
    notices = {
        family: [
            *texts,
            *(
                grant.format(name)
                for name in LICENCE_NAMES.get(family, ())
                for grant in GRANT_TEMPLATES
            ),
        ]
        for family, texts in templates.items()
    }
    bigrams_by_family = {
        family: list(map(_word_bigrams, texts)) for family, texts in notices.items()
    }
    all_templates = [
        template for family in bigrams_by_family.values() for template in family
    ]
    prose = [
        line
        for line in prose
        if _max_template_overlap(_word_bigrams(line), all_templates) < 0.5
    ]

    classes = [PROSE, UNKNOWN, *notices]
    texts, label_names, source_ids = zip(
        *_generate_examples(templates, prose, random.Random(0))
    )
    labels = np.array([classes.index(name) for name in label_names])
    fold_ids = np.array(source_ids) % _NUM_FOLDS
    notice_texts = [text for family in notices.values() for text in family]
    vocabulary = pc.unique(_hash_ngrams(pa.array(notice_texts))[1])
    features = _extract_features(pa.array(texts), vocabulary)

    def fit(mask: np.ndarray) -> np.ndarray:
        return fit_logistic(
            features.rows(mask),
            labels[mask],
            len(classes),
            len(vocabulary),
            _L2_PENALTY,
        )

    scores = np.empty((len(labels), len(classes)))
    for held_out in (fold_ids == fold for fold in range(_NUM_FOLDS)):
        scores[held_out] = features.rows(held_out).scores(fit(~held_out))
    temperatures = np.geomspace(0.25, 4, 33)
    temperature = min(temperatures, key=lambda t: log_loss(softmax(scores / t), labels))
    probs = softmax(scores / temperature)
    accuracy = np.mean((probs.argmax(axis=1) == labels)[labels > 0])
    weights = fit(fold_ids >= 0) / temperature
    threshold = _find_confidence_threshold(probs, labels)
    return LicenceModel(
        classes, bigrams_by_family, vocabulary, weights, threshold, accuracy
    )


def scan_licences(
    docs: DataFrame, model: LicenceModel, wrapped_within: int = MAX_WRAP_WIDTH
) -> DataFrame:
    """Return one row per paragraph and granted licence, joining wrapped lines first.

    The output columns are ``doc_id``, the paragraph's zero-based ``first_line``, ``family``,
    ``probability``, ``template_share``, ``confirmed`` and the ``notice`` text. A paragraph with
    two licences produces two rows. Paragraphs with only negated grants and null or empty texts
    produce none. Each input row is scanned in full and independently, even if its id is null or
    duplicated. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), tasks.sanitize_utf8().alias("text")
    )
    return tasks.map_slices(
        texts, partial(_scan_batch, model, wrapped_within), _NOTICES_SCHEMA
    )


def _scan_batch(model: LicenceModel, wrapped_within: int, docs: pa.RecordBatch) -> list:
    paragraphs, doc_indices, first_lines = split_paragraphs(
        docs["text"], wrapped_within
    )
    find_licences, rows = cache(model.licences_in), []
    is_spdx = pc.match_substring_regex(paragraphs, _SPDX_EXPRESSION).to_numpy(
        zero_copy_only=False
    )
    for idx in np.flatnonzero((model.probabilities(paragraphs)[:, 0] < 0.5) | is_spdx):
        location = docs["doc_id"][doc_indices[idx]].as_py(), first_lines[idx]
        notice = paragraphs[idx].as_py()
        for family, (prob, overlap) in find_licences(notice).items():
            values = (
                *location,
                family,
                prob,
                overlap,
                overlap >= MIN_TEMPLATE_OVERLAP,
                notice,
            )
            rows.append(dict(zip(_NOTICES_SCHEMA.names, values)))
    return pa.RecordBatch.from_pylist(rows, _NOTICES_SCHEMA).columns


def _expand_licence_choices(text: str) -> list[str]:
    """Expand multi-licence expressions into one variant of the text per licence."""
    names = (
        name
        for choice in _MULTI_LICENCE.findall(text)
        for name in re.findall(_LICENCE_NAME_PATTERN, choice)
    )
    return [_MULTI_LICENCE.sub(name, text) for name in dict.fromkeys(names)] or [text]


def _hash_ngrams(paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the paragraph index and hash of every word n-gram."""
    words = split_terms(paragraphs)
    row = arrays.segment_ids(words.counts)
    hashes = words.hashes()
    words_left = words.counts[row] - arrays.concat_ranges(0, words.counts)
    sizes = range(1, _MAX_NGRAM_SIZE + 1)
    return (
        np.concatenate([row[words_left >= n] for n in sizes]),
        np.concatenate(
            [arrays.window_hashes(hashes, n)[words_left >= n] for n in sizes]
        ),
    )


def _extract_features(paragraphs: pa.Array, vocabulary: pa.Array) -> SparseRows:
    """Build binary n-gram features, ignoring out-of-vocabulary text that would dilute a notice."""
    row, hashes = _hash_ngrams(paragraphs)
    column = pc.index_in(hashes, vocabulary).fill_null(-1).to_numpy()
    flat_indices = np.sort((row * len(vocabulary) + column)[column >= 0])
    row, column = np.divmod(flat_indices[arrays.changes(flat_indices)], len(vocabulary))
    return SparseRows(row, column, np.ones(len(row)), len(paragraphs))


def _generate_examples(
    templates: Mapping[str, Sequence[str]], prose: Sequence[str], rng: random.Random
) -> Iterator[tuple[str, str, int]]:
    """Yield training examples as ``(text, label, index of the source template or line)``.

    Notices are augmented with small random edits, and about half get prose prepended or appended.
    """
    context_texts = [*prose, *HARD_NEGATIVES]

    def generate_name() -> str:
        words = (rng.sample(string.ascii_letters, 6) for _ in range(rng.randint(1, 2)))
        return " ".join(map("".join, words))

    def augment(text: str) -> str:
        words = [
            word for word in text.split() if not word.islower() or rng.random() > 0.15
        ]
        if rng.random() < 0.3:
            words.insert(rng.randint(0, len(words)), generate_name())
        if rng.random() < 0.5:
            words.insert(rng.choice([0, len(words)]), rng.choice(context_texts))
        return " ".join(words)

    def generate_negative(text: str) -> str:
        """Build a negative example from isolated notice words, which alone grant no licence."""
        words = text.split()
        sampled_words = rng.sample(words, min(len(words), 2))
        return " ".join(f"{word} {generate_name()}" for word in sampled_words)

    yield from ((line, PROSE, source_id) for source_id, line in enumerate(["", *prose]))
    for _ in range(_NUM_VARIANTS):
        yield from (
            (augment(text), PROSE, source_id)
            for source_id, text in enumerate(HARD_NEGATIVES)
        )
        for source_id, grant in [*enumerate(GRANT_TEMPLATES)] * 2:
            yield augment(grant.format(generate_name())), UNKNOWN, source_id
        for family, texts in templates.items():
            for source_id, text in enumerate(texts):
                yield augment(text), family, source_id
                yield generate_negative(text), PROSE, source_id
            for source_id, grant in rng.sample(
                [*enumerate(GRANT_TEMPLATES)], 4 * (family in LICENCE_NAMES)
            ):
                yield augment(
                    grant.format(rng.choice(LICENCE_NAMES[family]))
                ), family, source_id


def _find_confidence_threshold(probs: np.ndarray, labels: np.ndarray) -> float:
    """Return the lowest threshold (0.5 to 0.95) at which known families meet the target precision."""
    confidence = probs[:, 2:].max(axis=1)
    is_correct = 2 + probs[:, 2:].argmax(axis=1) == labels
    for threshold in np.arange(0.5, 0.95, 0.01):
        if is_correct[confidence >= threshold].sum() >= _TARGET_PRECISION * np.sum(
            confidence >= threshold
        ):
            return threshold
    return 0.95


def _word_bigrams(text: str) -> set[tuple[str, str]]:
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def _max_template_overlap(bigrams: set, templates: Sequence[set]) -> float:
    return max(
        (len(bigrams & template) / len(template) for template in templates if template),
        default=0.0,
    )
