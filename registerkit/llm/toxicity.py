"""Toxicity scoring with a classifier chain of one linear model per category.

Each model takes the probabilities of the preceding categories as extra features. Categories are
correlated, so this helps those with little signal of their own. However, a model is overconfident
on its training rows, and later models would learn to overweight its output. They are therefore
trained on out-of-fold probabilities, which are as uncertain as those seen at inference time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.llm import arrays, tasks
from registerkit.llm.linear import FEATURE_BITS, SparseRows, fit_logistic, softmax
from registerkit.llm.sampling import hash_sample
from registerkit.llm.words import compute_shingle_sets, split_terms

MOST_EXAMPLES = 12_000
FOLDS = 4
_STEM_BYTES = 5
_MARKED_SHARE = 0.04
MOST_FEATURES = 2000
# Minimum likelihood-ratio statistic for a feature to be selected for a category.
_LEAST_EVIDENCE = 12.0
_PENALTY = 0.03

_EXAMPLES = pa.schema(
    {
        "doc_id": pa.int64(),
        "labels": pa.list_(pa.int8()),
        "family": pa.int64(),
        "columns": pa.binary(),
        "values": pa.binary(),
    }
)


@dataclass
class CategoryClassifier:
    """Binary classifier over a category's selected features and the preceding probabilities."""

    features: np.ndarray
    strengths: np.ndarray
    weights: np.ndarray | None = None

    def inputs(self, rows: SparseRows, earlier: np.ndarray) -> SparseRows:
        """Scale the selected features by their association strength and append ``earlier``."""
        selected = rows.columns(self.features)
        selected.value = selected.value * self.strengths[selected.column]
        return selected.beside(earlier, len(self.features))

    def predict(self, rows: SparseRows, earlier: np.ndarray) -> np.ndarray:
        """Return the probability of the category for each row."""
        return softmax(self.inputs(rows, earlier).scores(self.weights))[:, 1]


@dataclass
class ClassifierChain:
    """Per-category classifiers in chain order, with their out-of-fold F1 at a 0.5 threshold."""

    links: dict[str, CategoryClassifier]
    held_out_f1: dict[str, float]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return a probability per text and category. Texts without words score 0."""
        rows = _extract_features(texts)
        probs = np.empty((rows.size, 0))
        for classifier in self.links.values():
            probs = np.column_stack([probs, classifier.predict(rows, probs)])
        return probs * (np.bincount(rows.row, minlength=rows.size) > 0)[:, None]


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    most_examples: int = MOST_EXAMPLES,
    folds: int = FOLDS,
    most_features: int | None = MOST_FEATURES,
) -> ClassifierChain:
    """Fit a chain on at most ``most_examples`` labelled documents, sampled by a hash of their ids.

    ``labels`` has a ``doc_id`` and a 0/1 column per category. A null label excludes the document
    from that category's training set, and conflicting labels resolve to 1. Documents without an id
    or words are dropped, and the rest are deduplicated. A category without a positive example is
    never predicted. Other columns are ignored. Each model keeps the top ``most_features`` features
    that are positively associated with its category, or all of them if the limit is None.
    """
    label_cols = [
        F.max(F.col(name).cast("boolean")).cast("byte") for name in categories
    ]
    label_array = F.array(
        *(F.coalesce(label, F.lit(-1).cast("byte")) for label in label_cols)
    )
    by_id = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    labelled = by_id.agg(label_array.alias("labels"))
    sample = hash_sample(labelled, "doc_id", most_examples)
    texts = docs.select(
        F.col("doc_id").cast("long"), tasks.sanitize_utf8().alias("text")
    )
    examples = tasks.map_slices(
        texts.join(F.broadcast(sample), "doc_id"), _build_examples, _EXAMPLES
    )
    examples = examples.dropDuplicates(["doc_id"])
    return _fit_chain(examples.toArrow(), categories, folds, most_features)


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a ``p_<category>`` probability column for each category, scored on the full text.

    Texts that are null or have no words score 0. Rows are scored independently, so ids and
    duplicates do not matter. Other columns pass through unless they share an output column's name.
    """
    schema = pa.schema({f"p_{category}": pa.float64() for category in chain.links})
    text = tasks.sanitize_utf8()
    return tasks.with_batch_columns(
        docs, lambda texts: chain.predict(texts).T, schema, text
    )


def _extract_features(texts: pa.Array) -> SparseRows:
    """Extract word, stem and style counts, log-scaled and mildly normalised by text length."""
    words, (style_rows, style_hashes) = split_terms(texts), _extract_style_features(
        texts
    )
    word_rows = arrays.segment_ids(words.counts)
    hashes = np.concatenate([words.hashes(), ~words.hashes(_STEM_BYTES), style_hashes])
    rows = SparseRows.counting(
        np.concatenate([word_rows, word_rows, style_rows]), hashes, len(texts)
    )
    rows.value = (
        np.log1p(rows.value)
        / ((words.counts + 100) ** 0.25).astype(np.float32)[rows.row]
    )
    return rows


def _extract_style_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each symbol that exceeds ``_MARKED_SHARE`` of a text.

    All uppercase ASCII letters count as a single symbol.
    """
    data, lengths = arrays.unpack_strings(texts)
    positions = np.flatnonzero((data - ord("!") < 94) & (data - ord("a") > 25))
    symbols = np.where(data[positions] - ord("A") < 26, ord("A"), data[positions])
    row_ids = arrays.segment_ids(
        np.diff(np.searchsorted(positions, arrays.lengths_to_offsets(lengths)))
    )
    counts = np.bincount(row_ids * 128 + symbols, minlength=128 * len(texts)).reshape(
        -1, 128
    )
    row_ids, symbols = np.nonzero(counts > _MARKED_SHARE * lengths[:, None])
    return row_ids, arrays.mix(symbols)


def _build_examples(batch: pa.RecordBatch) -> list:
    """Build training examples from a batch of labelled texts.

    ``family`` is a text's minimum shingle hash, shared by its duplicates and most near-duplicates.
    """
    rows = _extract_features(batch["text"])
    sizes = np.bincount(rows.row, minlength=rows.size)
    shingles, counts = compute_shingle_sets(batch["text"])
    min_hashes = np.pad(shingles, (0, 1))[arrays.lengths_to_offsets(counts)[:-1]]
    packed = [
        arrays.pack_strings(column, sizes) for column in (rows.column, rows.value)
    ]
    columns = [
        batch["doc_id"],
        batch["labels"],
        arrays.mix(min_hashes).view(np.int64),
        *packed,
    ]
    return pa.record_batch(columns, schema=_EXAMPLES).filter(sizes > 0).columns


def _fit_chain(
    examples: pa.Table, categories: Sequence[str], folds: int, most_features: int | None
) -> ClassifierChain:
    """Fit the chain using grouped k-fold cross-validation.

    Examples are deduplicated by ``family`` and labels, and each ``family`` stays in one fold, so
    that near-duplicates do not inflate the evidence for their words.
    """
    ids = examples["doc_id"].to_numpy()
    group_ids = examples["family"].to_numpy()
    labels = (
        examples["labels"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(categories))
    )
    id_order = np.argsort(ids)
    dedup_keys = np.column_stack([group_ids, labels])[id_order]
    unique_idx = id_order[np.unique(dedup_keys, axis=0, return_index=True)[1]]
    column, sizes = arrays.unpack_strings(
        examples["columns"].take(unique_idx).combine_chunks(), np.int32
    )
    value, _ = arrays.unpack_strings(
        examples["values"].take(unique_idx).combine_chunks(), np.float32
    )
    rows = SparseRows(
        arrays.segment_ids(sizes).astype(np.int32), column, value, len(unique_idx)
    )
    fold_ids = group_ids[unique_idx] % folds

    chain = ClassifierChain({}, {})
    earlier = np.empty((rows.size, 0))
    for category, truth in zip(categories, labels[unique_idx].T):
        out_of_fold = np.zeros(rows.size)
        for held_out in (fold_ids == fold for fold in range(folds)):
            classifier = _fit_link(
                rows, earlier, np.where(held_out, -1, truth), most_features
            )
            out_of_fold[held_out] = classifier.predict(rows, earlier)[held_out]
        chain.links[category] = _fit_link(rows, earlier, truth, most_features)
        y_pred = (out_of_fold >= 0.5) & (truth >= 0)
        y_true = truth == 1
        chain.held_out_f1[category] = (
            2 * (y_pred & y_true).sum() / max(y_pred.sum() + y_true.sum(), 1)
        )
        earlier = np.column_stack([earlier, out_of_fold])
    return chain


def _fit_link(
    rows: SparseRows, earlier: np.ndarray, truth: np.ndarray, most: int | None
) -> CategoryClassifier:
    """Select features and fit one category's classifier, ignoring rows labelled -1 in both steps."""
    classifier = CategoryClassifier(*_select_features(rows, truth, most))
    is_labelled = truth >= 0
    num_inputs = len(classifier.features) + earlier.shape[1]
    if (truth == 1).any():
        inputs = classifier.inputs(rows, earlier).rows(is_labelled)
        classifier.weights = fit_logistic(
            inputs, truth[is_labelled], 2, num_inputs, _PENALTY
        )
    else:
        classifier.weights = np.pad([[0], [-np.inf]], [(0, 0), (num_inputs, 0)])
    return classifier


def _select_features(
    rows: SparseRows, truth: np.ndarray, most: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features significantly more frequent in positives, and their log-count ratios."""
    counts_by_class = [
        np.bincount(
            rows.column[(truth == label)[rows.row]], minlength=1 << FEATURE_BITS
        )
        for label in (0, 1)
    ]
    candidates = np.flatnonzero(counts_by_class[1] > 1)
    doc_freqs = np.stack([counts[candidates] for counts in counts_by_class])
    class_sizes = np.array([[np.sum(truth == 0)], [np.sum(truth == 1)]])
    pooled_rates = (doc_freqs.sum(axis=0) + 0.5) / (class_sizes.sum() + 1)
    rates = (doc_freqs + pooled_rates) / (class_sizes + 1)
    llr_terms = doc_freqs * np.log(rates / pooled_rates)
    llr_terms += (class_sizes - doc_freqs) * np.log((1 - rates) / (1 - pooled_rates))
    llr_scores = np.where(rates[1] > rates[0], 2 * llr_terms.sum(axis=0), 0)
    selected = np.argsort(-llr_scores, kind="stable")[:most]
    selected = np.sort(selected[llr_scores[selected] >= _LEAST_EVIDENCE])
    return candidates[selected], np.log1p(
        doc_freqs[1, selected] / (doc_freqs[0, selected] + 1)
    )
