"""Unoptimized reference implementations of tokenization, scoring, fold assignment and SVM fitting."""

import string
import unicodedata
from collections import Counter
from functools import cache

import numpy as np

from sortdesk.schema import BOARDS, SOURCES

CLASS_PAIRS = ((0, 1), (0, 2), (1, 2))


def softmax(scores):
    exponentials = np.exp(np.asarray(scores) - max(scores))
    return exponentials / exponentials.sum()


class ReferenceEncoder:
    def __init__(self, vocabulary_rows):
        self.ids = {row["token"]: row["token_id"] for row in vocabulary_rows}
        self.vectors = {
            row["token"]: np.array(row["vector"], dtype=np.float64)
            for row in vocabulary_rows
        }

    def _word_pieces(self, word):
        pieces, remaining = [], word if len(word) <= 100 else None
        while remaining:
            prefix = "##" if pieces else ""
            match_length = next(
                (
                    n
                    for n in range(len(remaining), 0, -1)
                    if prefix + remaining[:n] in self.ids
                ),
                None,
            )
            if match_length is None:
                return ["[UNK]"]
            pieces.append(prefix + remaining[:match_length])
            remaining = remaining[match_length:]
        return pieces or ["[UNK]"]

    @cache
    def pieces(self, text):
        normalized = []
        for character in unicodedata.normalize("NFD", text.lower()):
            category = unicodedata.category(character)
            if category.startswith("P") or character in string.punctuation:
                normalized.append(f" {character} ")
            elif category != "Mn":
                normalized.append(
                    " "
                    if character.isspace() and character not in "\x1c\x1d\x1e\x1f"
                    else character
                )
        return [
            piece
            for word in "".join(normalized).split(" ")
            if word
            for piece in self._word_pieces(word)
        ]

    def truncated(self, text, limit=100):
        return ["[CLS]", *self.pieces(text)[: limit - 2], "[SEP]"]

    def clipped(self, text, limit=256):
        return ["[CLS]", *self.pieces(text), "[SEP]"][:limit]

    def mean(self, tokens):
        return np.mean([self.vectors[token] for token in tokens], axis=0)


def board_probabilities(weights, x):
    hidden = np.dot(weights["hidden_weights"], x) + weights["hidden_bias"]
    normalized = (hidden - hidden.mean()) / np.sqrt(hidden.var() + 0.00001)
    activations = np.tanh(normalized * weights["norm_gain"] + weights["norm_bias"])
    return softmax(
        np.dot(weights["output_weights"], activations) + weights["output_bias"]
    )


def one_vs_one_vote(margins):
    """Return the class with the most votes and the three class probabilities."""
    votes, margin_sums = np.zeros(3), np.zeros(3)
    for (low, high), margin in zip(CLASS_PAIRS, margins):
        votes[low if margin > 0 else high] += 1
        margin_sums[[low, high]] += margin, -margin
    return int(votes.argmax()), softmax(
        votes + margin_sums / (3 * (np.abs(margin_sums) + 1))
    )


def score_cascade(encoder, weights, text, source, limit=100):
    """Score one cleaned ticket and return its features, margins, probabilities and predictions."""
    probabilities = board_probabilities(weights, encoder.mean(encoder.clipped(text)))
    board = BOARDS[probabilities.argmax()]
    one_hot = [source == category for category in SOURCES.values()] + [
        board == category for category in BOARDS
    ]
    features = np.append(encoder.mean(encoder.truncated(text, limit)), one_hot)
    result = {
        "features": features,
        "board_predicted": board,
        "board_probabilities": probabilities,
    }
    for target in ("severity", "impact"):
        result[f"{target}_margins"] = (
            np.dot(weights[f"{target}_weights"], features) + weights[f"{target}_bias"]
        )
        result[f"{target}_predicted"], result[f"{target}_probabilities"] = (
            one_vs_one_vote(result[f"{target}_margins"])
        )
    result["prediction"] = tuple(
        value
        for target in ("board", "severity", "impact")
        for value in (
            result[f"{target}_predicted"],
            result[f"{target}_probabilities"].max(),
        )
    )
    return result


def assign_stratified_folds(label_by_row, k):
    """Map each ``row_id`` to one of ``k`` stratified folds."""
    row_ids = sorted(label_by_row)
    fold_by_row, offset = {}, 0
    for label in dict.fromkeys(label_by_row[row_id] for row_id in row_ids):
        class_row_ids = [row_id for row_id in row_ids if label_by_row[row_id] == label]
        fold_by_row.update(
            zip(
                class_row_ids,
                sorted(p % k for p in range(offset, offset + len(class_row_ids))),
            )
        )
        offset += len(class_row_ids)
    return fold_by_row


def build_pairwise_problem(features, labels, pair, cost):
    """Return the features, +1/-1 labels and class-weighted costs for one pair of classes."""
    counts = Counter(labels.tolist())
    mask = np.isin(labels, pair)
    costs = np.array(
        [cost * len(labels) / (3 * counts[label]) for label in labels[mask]]
    )
    return features[mask], np.where(labels[mask] == pair[0], 1.0, -1.0), costs


def svm_objective(weights, bias, x, y, costs):
    return np.dot(weights, weights) / 2 + costs @ np.maximum(
        0, 1 - y * (x @ weights + bias)
    )


def solve_min_svm_objective(x, y, costs):
    """Return the minimum SVM objective by solving the dual problem with sequential minimal optimization (SMO)."""
    kernel = x @ x.T
    dual_coef = np.zeros(len(y))
    gradient = y.copy()
    lower = np.minimum(0, y * costs)
    upper = np.maximum(0, y * costs)
    while True:
        i = np.where(dual_coef < upper - 1e-12, gradient, -np.inf).argmax()
        j = np.where(dual_coef > lower + 1e-12, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-5:
            return dual_coef @ y - dual_coef @ kernel @ dual_coef / 2
        curvature = max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        step = min(
            upper[i] - dual_coef[i],
            dual_coef[j] - lower[j],
            (gradient[i] - gradient[j]) / curvature,
        )
        dual_coef[[i, j]] += step, -step
        gradient -= step * (kernel[i] - kernel[j])


def weighted_f1(pairs, by=0):
    """Return the F1 of (actual, predicted) pairs, weighted by actual (``by=0``) or predicted (``by=1``) class counts."""
    counts = [Counter(pair[index] for pair in pairs) for index in (0, 1)]
    true_positives = Counter(
        actual for actual, predicted in pairs if actual == predicted
    )
    return sum(
        n * 2 * true_positives[c] / (counts[0][c] + counts[1][c])
        for c, n in counts[by].items()
    ) / len(pairs)


def accuracy(pairs):
    return np.mean([actual == predicted for actual, predicted in pairs])


def tolerant(pairs):
    return np.mean([predicted - actual in (0, 1) for actual, predicted in pairs])


def mean_recall(pairs):
    classes = {actual for actual, _ in pairs}
    return np.mean(
        [accuracy([pair for pair in pairs if pair[0] == c]) for c in classes]
    )
