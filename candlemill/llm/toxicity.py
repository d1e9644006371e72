"""Toxicity scoring with a sentence-level support vector machine (SVM) and a subsequence string kernel.

The kernel has two components, both approximated by the Nyström method. The word kernel (``string_kernel``) compares
short subsequences, using toxic indicator words and similar clean words as landmarks; each task evaluates it once per
distinct word. The span kernel (``span_kernel``) matches long subsequences across the whole sentence, using spans of
toxic sentences as landmarks; it detects phrases, and insults that are split, padded throughout or concatenated with
other words. A text's margin is its highest sentence margin plus those of its other toxic sentences, in any position.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64, zeroifnull

from candlemill.llm.arrays import argmax_by_group, concat_ranges
from candlemill.llm.bag_minhash import build_shingle_bags, compute_signatures
from candlemill.llm.clues import find_toxic_indicators
from candlemill.llm.sentences import Sentences, split_sentences
from candlemill.llm.span_kernel import SpanTrie, select_landmark_spans
from candlemill.llm.string_kernel import (
    iter_kernel_blocks,
    kernel_matrix,
    nystroem_projection,
    vectorize_subsequences,
)
from candlemill.llm.tables import document_id, document_text
from candlemill.llm.tasks import ColumnBatch, with_computed_columns
from candlemill.llm.texts import StringMemoizer, TextBuffer

_LENGTH_PENALTY_GRID = np.linspace(0, 1.5, 31)
_SKETCH_SLOTS = 16
_TEXT_BATCH_SIZE = 128
_SENTENCE_BATCH_SIZE = 2048
_MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class TrainingSettings:
    """Per-label limits on the training sample, and the SVM hyperparameters."""

    max_documents: int = 1_500
    max_characters: int = 4_000_000
    lookalike_landmarks: int = 64
    penalty: float = 10.0


class ToxicityModel(NamedTuple):
    """A fitted SVM. A sentence's margin is ``bias`` plus its weighted kernel values for ``landmarks`` and ``spans``.

    Longer texts are more likely to contain spurious matches, so a length penalty of ``allowance`` times the log of the
    sentence count is subtracted. It is 0 unless the training texts show such false positives.
    """

    landmarks: list[str]
    weights: list[float]
    bias: float
    allowance: float = 0.0
    spans: tuple[str, ...] = ()
    span_decays: tuple[float, ...] = ()
    span_weights: tuple[float, ...] = ()


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if the score is at least 0.5. Only ``text`` is read.

    Null, empty and blank texts get the score of an empty sentence.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for scores in predict_scores(model, (batch["text"] for batch in batches)):
            yield {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return with_computed_columns(
        docs, {"text": document_text()}, score_batches, "score double, predicted int"
    )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents, joined on ``doc_id`` to ``labels`` with ``toxic`` 1 or 0.

    A labelled text may have one or more sentences. All sentences of a clean text are labelled clean; in a toxic text,
    those containing a toxic indicator word or phrase are labelled toxic. Other labels and null ids are ignored,
    conflicting labels resolve to toxic, and texts are deduplicated. If no feature separates the classes, the model
    predicts clean for every text, or toxic if all training texts were toxic.
    """
    sample = _sample_training_texts(docs, labels, settings).toArrow().sort_by("draw")
    return fit_model(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy() == 1, settings
    )


def predict_scores(
    model: ToxicityModel, text_batches: Iterable[pa.Array]
) -> Iterator[np.ndarray]:
    """Yield the scores for each batch of texts. A margin of 1 maps to 0.85, and even large margins keep their order."""
    for margins, log_sentence_counts in _compute_text_margins(model, text_batches):
        adjusted_margins = margins - model.allowance * log_sentence_counts
        # Round off floating-point noise from the summation order, which depends on the other texts in the batch.
        yield np.round(0.5 + 0.5 * adjusted_margins / np.hypot(adjusted_margins, 1), 9)


def fit_model(
    texts: pa.Array, toxic: np.ndarray, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Fit the SVM and tune its length penalty on labelled texts in memory."""
    keep_mask = _near_dedup_mask(texts, toxic)
    texts = texts.filter(keep_mask)
    toxic = toxic[keep_mask]
    model = _fit_sentence_model(split_sentences(texts), toxic, settings)
    if not model.landmarks and not model.spans:
        return model
    margins, log_sentence_counts = map(
        np.concatenate, zip(*_compute_text_margins(model, _batch_texts(texts)))
    )
    errors = (
        (margins >= np.outer(_LENGTH_PENALTY_GRID, log_sentence_counts)) != toxic
    ).sum(axis=1)
    # Choose the smallest length penalty whose error count is within one standard error of the minimum.
    return model._replace(
        allowance=float(
            _LENGTH_PENALTY_GRID[
                np.argmax(errors <= errors.min() + errors.min() ** 0.5)
            ]
        )
    )


def fit_svm(signed_blocks: list[np.ndarray], penalty: float) -> np.ndarray:
    """Minimise ``|w|^2 + penalty * sum(max(0, 1 - x @ w)^2)`` over rows ``x`` premultiplied by their label's sign.

    Each Newton step solves a least-squares problem on the support vectors, until that set stops changing.
    """
    feature_count = signed_blocks[0].shape[1]

    def objective(weights: np.ndarray) -> float:
        return weights @ weights + penalty * sum(
            (np.maximum(1 - rows @ weights, 0) ** 2).sum() for rows in signed_blocks
        )

    solution = np.zeros(feature_count)
    for _ in range(_MAX_NEWTON_STEPS):
        hessian = np.eye(feature_count) / penalty
        rhs = np.zeros(feature_count)
        for rows in signed_blocks:
            support_vectors = rows[rows @ solution < 1].astype(float)
            hessian = hessian + support_vectors.T @ support_vectors
            rhs = rhs + support_vectors.sum(axis=0)
        step = np.linalg.solve(hessian, rhs) - solution
        current_objective = objective(solution)
        while (
            np.abs(step).max() > 1e-6 and objective(solution + step) > current_objective
        ):
            step /= 2
        if np.abs(step).max() <= 1e-6:
            break
        solution = solution + step
    return solution


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Sample distinct, untruncated texts per label in hash order, until the document or character limit is reached."""
    texts = docs.select(document_id(), document_text())
    valid_labels = labels.select(document_id(), col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    valid_labels = valid_labels.join(texts.select("doc_id").distinct(), "doc_id")
    clean, toxic = (
        valid_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(settings.max_documents)
        for label in (0, 1)
    )
    sampled = texts.join(broadcast(clean.unionByName(toxic)), "doc_id")
    deduplicated = sampled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    preceding_window = (
        Window.partitionBy("toxic")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        deduplicated.withColumn("draw", xxhash64("text"))
        .withColumn(
            "characters_before",
            zeroifnull(F.sum(length("text")).over(preceding_window)),
        )
        .filter(col("characters_before") < settings.max_characters)
    )


def _compute_text_margins(
    model: ToxicityModel, text_batches: Iterable[pa.Array]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text margins and log sentence counts for each batch."""
    landmarks = vectorize_subsequences(pa.array(model.landmarks, pa.string()))
    weights = np.array(model.weights)
    word_margins = StringMemoizer(
        lambda words: pa.array(
            np.concatenate(
                [block @ weights for block in iter_kernel_blocks(words, landmarks)]
            )
        )
    )
    span_trie = SpanTrie(model.spans)
    span_weights = np.array(model.span_weights)
    for batch in text_batches:
        sentence_ids, word_ids, vocabulary, text_ids, _ = sentences = split_sentences(
            batch
        )
        matches = span_trie.occurrences(sentences)
        sentence_margins = model.bias + np.bincount(
            sentence_ids, word_margins(vocabulary).to_numpy()[word_ids]
        )
        np.add.at(
            sentence_margins,
            matches.sentence,
            matches.weights(model.span_decays) * span_weights[matches.span],
        )
        top_sentence_ids = argmax_by_group(text_ids, sentence_margins)
        margins = np.full(len(batch), model.bias)
        margins[text_ids[top_sentence_ids]] = np.minimum(
            sentence_margins[top_sentence_ids], 0
        )
        margins += np.bincount(text_ids, np.maximum(sentence_margins, 0), len(batch))
        yield margins, np.log(
            np.maximum(np.bincount(text_ids, minlength=len(batch)), 1)
        )


def _fit_sentence_model(
    sentences: Sentences, toxic: np.ndarray, settings: TrainingSettings
) -> ToxicityModel:
    in_toxic_text = toxic[sentences.text]
    if (
        in_toxic_text.all()
        or not in_toxic_text.any()
        or not (indicators := find_toxic_indicators(sentences, toxic)).holds.any()
    ):
        return ToxicityModel([], [], 1.0 if toxic.any() and toxic.all() else -1.0)
    toxic_words = sentences.vocabulary.take(indicators.words)
    clean_words = sentences.vocabulary.take(
        np.unique(sentences.word[~in_toxic_text[sentences.sentence]])
    )
    words = pa.concat_arrays(
        [
            toxic_words,
            _find_most_similar_words(
                clean_words, toxic_words, settings.lookalike_landmarks
            ),
        ]
    ).unique()
    # A phrase can only be detected by its span, so one prone to spurious matches is still matched, with no gaps allowed.
    span_decays = {f" {phrase} ": 0.0 for phrase in indicators.phrases}
    span_decays |= select_landmark_spans(
        [*toxic_words.to_pylist(), *indicators.phrases],
        sentences,
        ~in_toxic_text & ~indicators.holds,
    )
    feature_map = _NystromFeatureMap(words, span_decays)

    # A plain insult activates both kernel components but an obfuscated one only one, so each must suffice on its own.
    is_toxic_token = in_toxic_text[sentences.sentence] & np.isin(
        sentences.word, indicators.words
    )
    signed_blocks = [
        *feature_map.of_sentences(
            sentences, np.where(in_toxic_text, indicators.holds, -1)
        ),
        *feature_map.of_words(
            _obfuscate_words(sentences.vocabulary.take(sentences.word[is_toxic_token]))
        ),
        feature_map.of_spans(),
    ]
    return feature_map.model(fit_svm(signed_blocks, settings.penalty))


class _NystromFeatureMap:
    """Concatenates the Nyström features of both kernel components and a constant bias feature."""

    def __init__(self, words: pa.Array, decays: dict[str, float]):
        self._words = words
        self._landmarks = vectorize_subsequences(words)
        self._map = nystroem_projection(words)
        self._spans = tuple(decays)
        self._decays = tuple(decays.values())

    def of_sentences(
        self, sentences: Sentences, signs: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield blocks of sentence features multiplied by their signs, skipping sentences whose sign is 0."""
        matches = SpanTrie(self._spans).occurrences(sentences)
        labelled_ids = np.flatnonzero(signs)
        offsets = np.searchsorted(sentences.sentence, np.arange(len(signs) + 1))
        for start in range(0, len(labelled_ids), _SENTENCE_BATCH_SIZE):
            batch_ids = labelled_ids[start : start + _SENTENCE_BATCH_SIZE]
            lengths = offsets[batch_ids + 1] - offsets[batch_ids]
            word_ids, inverse = np.unique(
                sentences.word[concat_ranges(offsets[batch_ids], lengths)],
                return_inverse=True,
            )
            word_kernels = kernel_matrix(
                sentences.vocabulary.take(word_ids), self._landmarks
            )
            rows = self._rows(
                np.stack(
                    [
                        word_kernels[indices].sum(axis=0)
                        for indices in np.split(inverse, np.cumsum(lengths)[:-1])
                    ]
                )
            )
            in_batch = np.isin(matches.sentence, batch_ids)
            match_indices = (
                np.searchsorted(batch_ids, matches.sentence[in_batch]),
                self._map.shape[1] + matches.span[in_batch],
            )
            rows[match_indices] = matches.weights(self._decays)[in_batch]
            yield rows * signs[batch_ids, None].astype(np.float32)

    def of_words(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield blocks of feature rows, one row per word, using only the word kernel."""
        return map(self._rows, iter_kernel_blocks(words, self._landmarks))

    def of_spans(self) -> np.ndarray:
        """Return one row per landmark span, with only its own span feature and the bias set."""
        rows = self._rows(np.zeros((len(self._spans), len(self._map)), np.float32))
        np.fill_diagonal(rows[:, self._map.shape[1] : -1], 1)
        return rows

    def model(self, solution: np.ndarray) -> ToxicityModel:
        """Build a model from the fitted feature weights."""
        word_weights, span_weights, (bias,) = np.split(
            solution, [self._map.shape[1], -1]
        )
        span_fields = {
            "spans": self._spans,
            "span_decays": self._decays,
            "span_weights": tuple(span_weights.tolist()),
        }
        return ToxicityModel(
            self._words.to_pylist(),
            (self._map @ word_weights).tolist(),
            float(bias),
            **span_fields,
        )

    def _rows(self, word_kernels: np.ndarray) -> np.ndarray:
        rows = np.pad(word_kernels @ self._map, [(0, 0), (0, len(self._spans) + 1)])
        rows[:, -1] = 1
        return rows


def _near_dedup_mask(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Return False for near-duplicates of an earlier text with the same label, which would skew word statistics."""
    bag_batches = (
        build_shingle_bags(TextBuffer(batch), 3) for batch in _batch_texts(texts)
    )
    signatures = (
        signature
        for bags in bag_batches
        for signature in compute_signatures(bags, _SKETCH_SLOTS).tolist()
    )
    seen, keep_mask = (set(), set()), []
    for is_toxic, signature in zip(toxic.tolist(), signatures):
        keep_mask.append(
            2 * len(seen[is_toxic].intersection(signature)) <= _SKETCH_SLOTS
        )
        seen[is_toxic].update(signature)
    return np.array(keep_mask, bool)


def _find_most_similar_words(
    words: pa.Array, toxic_words: pa.Array, count: int
) -> pa.Array:
    """Return the words most similar to any toxic word. As landmarks, they let the SVM separate the two."""
    similarity = np.concatenate(
        [
            block.max(axis=1, initial=0)
            for block in iter_kernel_blocks(words, vectorize_subsequences(toxic_words))
        ]
    )
    return words.take(
        np.argsort(-similarity, kind="stable")[
            : min(count, np.count_nonzero(similarity))
        ]
    )


def _obfuscate_words(words: pa.Array) -> pa.Array:
    """Insert a non-matching character into each word, so that the SVM learns to handle obfuscation."""
    insertions = (
        (word, 1 + index % max(len(word) - 1, 1))
        for index, word in enumerate(words.to_pylist())
    )
    return pa.array(
        [f"{word[:position]}*{word[position:]}" for word, position in insertions],
        pa.string(),
    )


def _batch_texts(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        texts[start : start + _TEXT_BATCH_SIZE]
        for start in range(0, len(texts), _TEXT_BATCH_SIZE)
    )
