"""Document quality grading by ordinal regression with a cumulative logit link (McCullagh, JRSS B 1980).

A linear model over hashed text features gives a document's score s, and ordered thresholds map it to grade
probabilities: P(grade <= k) = sigmoid(threshold[k] - s). The features are the words present, their stems, and binned
text statistics. Feature extraction and scoring run on the executors; the weights are fitted on the driver from a
bounded sample of the rated documents.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from itertools import chain
from string import ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.batches import (
    ALPHANUMERIC,
    list_array,
    list_parent_indices,
    lengths_to_offsets,
    split_ranges_by_size,
    expand_ranges,
    struct_array,
    make_text_udf,
)
from sparkbars.llm.orthant_descent import minimize, pseudo_gradient
from sparkbars.sources.scratch import write_scratch_table

SAMPLE_ROWS = 20_000
SAMPLE_FEATURES = 12_000_000
HASH_BUCKETS = 1 << 22

_ROWS_PER_BATCH = 1000
_STEM_BYTES = 6
_SHAPE_LEVELS = 12
_WORD_TRANSLATION_TABLE = bytes(
    byte if is_word else ord(" ") for byte, is_word in enumerate(ALPHANUMERIC)
).lower()
_SYMBOLS = punctuation.encode().translate(None, b".,")

# Initial working set size, which may double each iteration, and the factor by which each iteration cuts the gradient.
_FIRST_FEATURES, _PROGRESS = 64, 0.1


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: observed grades (ascending), the thresholds between them, and non-zero weights by hash bucket."""

    grades: np.ndarray
    thresholds: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray

    def assess(self, text: Column | str, min_grade: float) -> Column:
        """Return a struct column of (expected_grade, likeliest_grade, tail_probability).

        `tail_probability` is P(grade >= `min_grade`). Null text is graded as an empty string. A model fitted without
        any ratings returns null fields.
        """

        def kernel(texts: pa.Array) -> pa.Array:
            if not len(self.grades):
                nulls = pa.nulls(len(texts), pa.float64())
                return struct_array(
                    expected_grade=nulls, likeliest_grade=nulls, tail_probability=nulls
                )
            features = _hashed_features(texts)
            has_weight = np.isin(
                buckets := features.values.to_numpy(), self.buckets, kind="table"
            )
            weights = self.weights[np.searchsorted(self.buckets, buckets[has_weight])]
            scores = np.bincount(
                list_parent_indices(features)[has_weight], weights, len(texts)
            )
            probs = np.diff(
                _sigmoid(self.thresholds - scores[:, None]), prepend=0, append=1
            )
            return struct_array(
                expected_grade=(probs * self.grades).sum(axis=1),
                likeliest_grade=self.grades[probs.argmax(axis=1)],
                tail_probability=probs[:, self.grades >= min_grade]
                .sum(axis=1)
                .clip(0, 1),
            )

        return make_text_udf(
            kernel,
            "expected_grade double, likeliest_grade double, tail_probability double",
        )(text)


def fit_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_features: int = SAMPLE_FEATURES,
    l1_penalty: float = 0.5,
    l2_penalty: float = 0.02,
    tolerance: float = 0.01,
) -> OrdinalModel:
    """Fit the model to `docs` (doc_id, text) and `ratings` (doc_id, grade), where a higher grade is better.

    Rated documents are sampled in order of their hashed id, up to `sample_rows` rows and `sample_features` features in
    total. Ratings with a null id or grade, or no matching document, are ignored. A document with several ratings gets
    the lowest, and texts that share an id are deduplicated to one. Model size is unbounded: fitting stops when no
    weight's pseudo-gradient of the penalized loss, summed over the sample, exceeds `tolerance` in magnitude.
    """
    labels_df = (
        ratings.dropna(subset=["doc_id", "grade"])
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    labels_df = labels_df.join(docs.select("doc_id").distinct(), "doc_id").withColumn(
        "lot", F.xxhash64("doc_id")
    )
    sampled_df = docs.select("doc_id", "text").join(
        F.broadcast(labels_df.orderBy("lot").limit(sample_rows)), "doc_id"
    )
    features_df = sampled_df.select(
        "lot",
        "grade",
        make_text_udf(_hashed_features, "array<int>")("text").alias("features"),
    )
    train_df = write_scratch_table(
        features_df.groupBy("lot", "grade").agg(F.min("features").alias("features")),
        "rated",
    )

    sizes = (
        train_df.select("lot", F.size("features").alias("size"))
        .toArrow()
        .sort_by("lot")
    )
    id_hashes = sizes["lot"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= sample_features
    ]
    if not len(id_hashes):
        return OrdinalModel(
            np.zeros(0), np.zeros(0), np.zeros(0, np.int64), np.zeros(0)
        )
    rows = train_df.where(F.col("lot") <= int(id_hashes[-1])).toArrow()
    grades, levels = np.unique(
        rows.select(["lot", "grade"]).sort_by("lot")["grade"], return_inverse=True
    )
    solver = _ElasticNetSolver(levels, l1_penalty, l2_penalty, tolerance)
    return OrdinalModel(
        grades.astype(np.float64), *solver.run(*_build_inverted_index(rows, id_hashes))
    )


def _build_inverted_index(
    rows: pa.Table, id_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct buckets, their start offsets, and the concatenated postings (indices into `id_hashes`)."""
    entries = np.empty(pc.list_flatten(rows["features"]).length(), np.int64)
    offset = 0
    for batch in rows.to_batches(_ROWS_PER_BATCH):
        row_indices = np.searchsorted(id_hashes, batch["lot"])[
            list_parent_indices(batch["features"])
        ]
        buckets = batch["features"].flatten().to_numpy().astype(np.int64)
        entries[offset : offset + len(row_indices)] = buckets << 32 | row_indices
        offset += len(row_indices)
    entries.sort()
    postings, sorted_buckets = entries.view("<i4").reshape(-1, 2).T
    starts = np.flatnonzero(
        np.concatenate(
            [[len(sorted_buckets) > 0], sorted_buckets[1:] != sorted_buckets[:-1]]
        )
    )
    return sorted_buckets[starts], starts, postings.copy()


class _ElasticNetSolver:
    """Minimize the negative log-likelihood plus an elastic-net penalty, with no limit on non-zero weights.

    Most weights stay zero, so each iteration optimizes only a working set: the active weights and the best candidates.
    """

    def __init__(
        self, levels: np.ndarray, l1_penalty: float, l2_penalty: float, tolerance: float
    ) -> None:
        self.levels = levels
        self.l1_penalty = l1_penalty
        self.l2_penalty = l2_penalty
        self.tolerance = tolerance
        cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
        self.thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
        self.scores = np.zeros(len(levels))

    def run(
        self, buckets: np.ndarray, starts: np.ndarray, postings: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Fit the model and return the thresholds, the buckets with non-zero weights, and those weights."""
        offsets = np.append(starts, len(postings))
        weights = np.zeros(len(starts))
        while len(starts):
            grad = _sum_by_feature(
                self._loss(self.thresholds, self.scores).by_score, postings, offsets
            )
            violations = np.abs(
                pseudo_gradient(
                    weights, grad + self.l2_penalty * weights, self.l1_penalty
                )
            )
            if violations.max() <= self.tolerance:
                break
            active = np.flatnonzero(weights)
            candidates = np.flatnonzero((violations > 0) & (weights == 0))
            priority = violations[candidates] / np.sqrt(np.diff(offsets)[candidates])
            ranked_candidates = candidates[
                np.lexsort((-priority, violations[candidates] <= self.tolerance))
            ]
            working_set = np.concatenate(
                [active, ranked_candidates[: max(len(active), _FIRST_FEATURES)]]
            )
            sizes = np.diff(offsets)[working_set]
            inner_tol = (
                max(self.tolerance, violations[working_set].max() * _PROGRESS) / 2
            )
            new_weights = self._descend(
                weights[working_set],
                postings[expand_ranges(starts[working_set], sizes)],
                sizes,
                inner_tol,
            )
            if (new_weights == weights[working_set]).all():
                raise ArithmeticError(
                    f"doubles are too coarse to fit within a tolerance of {self.tolerance}"
                )
            weights[working_set] = new_weights
        return self.thresholds, buckets[weights != 0], weights[weights != 0]

    def _descend(
        self,
        weights: np.ndarray,
        postings: np.ndarray,
        sizes: np.ndarray,
        inner_tol: float,
    ) -> np.ndarray:
        """Optimize the thresholds and the working set's weights, and return the updated weights."""
        n_features = len(weights)
        offsets = lengths_to_offsets(sizes)

        def compute_scores(weights: np.ndarray) -> np.ndarray:
            return np.bincount(postings, weights.repeat(sizes), len(self.levels))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = params[:n_features]
            if (np.diff(params[n_features:]) <= 0).any():
                return np.inf, params
            loss = self._loss(params[n_features:], compute_scores(weights))
            grad = (
                _sum_by_feature(loss.by_score, postings, offsets)
                + self.l2_penalty * weights
            )
            return loss.total + self.l2_penalty * weights @ weights / 2, np.append(
                grad, loss.by_threshold
            )

        row_hessians = self._loss(self.thresholds, self.scores).curvatures
        hessian_diag = np.append(
            _sum_by_feature(row_hessians, postings, offsets),
            np.full(len(self.thresholds), row_hessians.sum()),
        )
        penalties = np.append(
            np.full(n_features, self.l1_penalty), np.zeros(len(self.thresholds))
        )
        initial_params = np.append(weights, self.thresholds)
        solution = minimize(
            objective,
            initial_params,
            penalties,
            hessian_diag + self.l2_penalty,
            inner_tol,
        )
        self.thresholds, self.scores = solution[n_features:], compute_scores(
            solution[:n_features]
        )
        return solution[:n_features]

    def _loss(self, thresholds: np.ndarray, scores: np.ndarray) -> _Loss:
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = edges[self.levels] - scores
        upper = edges[self.levels + 1] - scores
        gaps = np.diff(edges)[self.levels]
        p_below = _sigmoid(lower)
        p_above = _sigmoid(-upper)
        gap_term = 1 / np.expm1(gaps)
        total = (
            np.logaddexp(0, lower) + np.logaddexp(0, -upper) + np.log1p(gap_term)
        ).sum()
        threshold_grad = (
            np.bincount(self.levels, p_below + gap_term)[1:]
            - np.bincount(self.levels, p_above + gap_term)[:-1]
        )
        return _Loss(
            total,
            p_above - p_below,
            threshold_grad,
            p_below * (1 - p_below) + p_above * (1 - p_above),
        )


class _Loss(NamedTuple):
    """The negative log-likelihood, its score and threshold gradients, and its second derivative in each row's score."""

    total: float
    by_score: np.ndarray
    by_threshold: np.ndarray
    curvatures: np.ndarray


def _sum_by_feature(
    values: np.ndarray, postings: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum `values` over the rows in each feature's posting list, in chunks of about a million entries."""
    sums = (
        np.add.reduceat(
            values.take(postings[offsets[chunk.start] : offsets[chunk.stop]]),
            offsets[chunk] - offsets[chunk.start],
        )
        for chunk in split_ranges_by_size(np.diff(offsets), 1 << 20)
    )
    return np.concatenate(list(sums))


def _hashed_features(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hash buckets of each text's features."""
    buckets = []
    for data in texts.cast(pa.binary()).to_pylist():
        words = data.translate(_WORD_TRANSLATION_TABLE).split()
        unique_words = set(words)
        stems = [
            word[:_STEM_BYTES] + b"-"
            for word in unique_words
            if len(word) > _STEM_BYTES
        ]
        hashes = np.fromiter(
            map(
                xxhash.xxh32_intdigest,
                chain(unique_words, stems, _shape_tokens(data, words)),
            ),
            np.int64,
        )
        hashes = np.sort(hashes % HASH_BUCKETS)
        buckets.append(hashes[np.diff(hashes, prepend=-1) > 0].astype(np.int32))
    return list_array(
        np.concatenate(buckets),
        lengths_to_offsets([len(row_buckets) for row_buckets in buckets]),
    )


def _shape_tokens(data: bytes, words: list[bytes]) -> list[bytes]:
    """Thermometer-encode text statistics as one token per level reached. Levels are closer together near zero."""

    def compute_char_ratio(characters: bytes) -> float:
        return 1 - len(data.translate(None, characters)) / len(data)

    if not words:
        return [b"no words"]
    stats = {
        b"symbols": compute_char_ratio(_SYMBOLS),
        b"capitals": compute_char_ratio(ascii_uppercase.encode()),
        b"digits": compute_char_ratio(digits.encode()),
        b"lines": data.count(b"\n") / len(words),
        b"stutter": sum(map(operator.eq, words, words[1:])) / len(words),
        b"repeated pairs": 1 - (len(set(zip(words, words[1:]))) + 1) / len(words),
        b"brevity": 1 / len(words),
    }
    level_counts = {
        name: int(_SHAPE_LEVELS * min(value, 1) ** 0.5) for name, value in stats.items()
    }
    return [
        b"%b %d" % (name, level)
        for name, n_levels in level_counts.items()
        for level in range(n_levels)
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
