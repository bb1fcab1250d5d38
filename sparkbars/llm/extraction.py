"""Main-text extraction from web pages using gradient-boosted trees over DOM node features.

The model predicts the log-odds that each node's subtree contains main text. Decoding then picks the most likely
labelling in which a node is kept only if its parent is. Dropping a sidebar therefore drops its paragraphs, while
high-confidence paragraphs can outweigh a low-scoring wrapper. Parsing, scoring and decoding run in a single pass over
the pages, without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.batches import iter_chunks, list_array, make_text_udf
from sparkbars.llm.boosting import BoostedTrees
from sparkbars.llm.dom import DomForest
from sparkbars.llm.node_features import (
    TOKEN_FIELDS,
    TokenScores,
    is_furniture,
    node_features,
)
from sparkbars.llm.page_layouts import practice_page
from sparkbars.sources.scratch import write_scratch_table

SAMPLE_PAGES = 200
SYNTHETIC_PAGES = 2400
NODES_PER_PAGE = 32

_CHUNK_BYTES = 1 << 19

# Only score tokens that appear on at least this many pages. Scores for rarer tokens would just leak their labels.
_MIN_PAGES_PER_TOKEN = 3

# Named elements in or next to the main text are the hard examples, so they are oversampled by this factor.
_NAMED_WEIGHT = 4


class ExtractorModel(NamedTuple):
    """Learned attribute token scores, and the trees that classify nodes from those scores and the other features."""

    token_scores: TokenScores
    trees: BoostedTrees


def fit_extractor(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    synthetic_pages: int = SYNTHETIC_PAGES,
    nodes_per_page: int = NODES_PER_PAGE,
) -> ExtractorModel:
    """Fit the model on a sample of distinct `html` values plus synthetic pages, using up to `nodes_per_page` nodes each.

    Labels come from a page's annotations if it has any: data-main-text="yes" or "no" on an element applies to all its
    descendants unless a nested annotation overrides it. Otherwise, if the headline is inside an article or main
    element, labels are inferred from the markup. Null pages and pages that cannot be labelled are ignored.
    """
    hashed_pages = pages.select(F.xxhash64("html").alias("lot"), "html").where(
        F.col("html").isNotNull()
    )
    sampled_keys = F.broadcast(
        hashed_pages.select("lot").distinct().orderBy("lot").limit(sample_pages)
    )

    def generate_synthetic_pages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "lot": batch["id"],
                    "html": list(map(practice_page, batch["id"].to_pylist())),
                }
            )

    synthetic = pages.sparkSession.range(synthetic_pages).mapInArrow(
        generate_synthetic_pages, "lot long, html string"
    )
    training_pages = write_scratch_table(
        hashed_pages.join(sampled_keys, "lot").dropDuplicates(["lot"]).union(synthetic),
        "labelled-pages",
    )
    votes_by_token = training_pages.mapInArrow(
        _compute_token_votes, "token long, vote double"
    ).groupBy("token")
    token_stats = votes_by_token.agg(
        F.sum("vote").alias("votes"), F.count("*").alias("pages")
    ).where(F.col("pages") >= _MIN_PAGES_PER_TOKEN)
    token_scores = dict(
        token_stats.select(
            "token", F.round(F.col("votes") / (F.col("pages") + 1), 6)
        ).collect()
    )

    schema = "lot long, node long, features array<float>, label boolean"
    examples = training_pages.mapInArrow(
        partial(_sample_training_examples, token_scores, nodes_per_page), schema
    ).toArrow()
    if not len(examples):
        raise ValueError(
            "no page can be labelled; annotate some, or allow practice pages"
        )
    examples = examples.sort_by([("lot", "ascending"), ("node", "ascending")])
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(examples), -1)
        .T.copy()
    )
    return ExtractorModel(
        token_scores, BoostedTrees.fit(feature_matrix, examples["label"].to_numpy())
    )


def extract_main_text(html: Column | str, model: ExtractorModel) -> Column:
    """Return the main text blocks in page order, joined by single spaces. Empty if `html` is null or has no main text."""

    def kernel(pages: pa.Array) -> pa.Array:
        forest = DomForest(pages.to_pylist())
        log_odds = model.trees.log_odds(
            _build_feature_matrix(forest, model.token_scores)
        ) * _has_text(forest)
        # Cap phrase scores just above zero: a phrase can be dropped from its block, but must not add to the block's score.
        log_odds = np.where(
            forest.is_a("phrase"), np.minimum(log_odds, np.finfo(float).tiny), log_odds
        )
        return pa.array(
            join_kept_text(forest, decode_hierarchy(forest.parent, log_odds)),
            pa.string(),
        )

    return make_text_udf(kernel, "string", _CHUNK_BYTES)(html)


def join_kept_text(forest: DomForest, keep_mask: np.ndarray) -> list[str]:
    """Concatenate the text of the nodes selected by `keep_mask` into one string per page."""
    blocks_by_root = {
        root: [] for root in np.flatnonzero(forest.root == forest.index).tolist()
    }
    text_nodes = np.flatnonzero(keep_mask & forest.is_a("text"))
    for root, node in zip(forest.root[text_nodes].tolist(), text_nodes.tolist()):
        blocks_by_root[root].append(forest.text_of(node, keep_mask))
    return [" ".join(filter(None, texts)) for texts in blocks_by_root.values()]


def decode_hierarchy(parents: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log-odds while keeping all roots and the parent of every kept node.

    Parents must precede their children, and a root is its own parent.
    """
    edges = list(enumerate(parents.tolist()))
    gains = log_odds.tolist()
    for node, parent in reversed(edges):
        if gains[node] > 0 and parent != node:
            gains[parent] += gains[node]
    keep_mask = []
    for node, parent in edges:
        keep_mask.append(parent == node or (gains[node] > 0 and keep_mask[parent]))
    return np.array(keep_mask)


def _build_feature_matrix(forest: DomForest, token_scores: TokenScores) -> np.ndarray:
    return np.array(list(node_features(forest, token_scores).values()), np.float32)


def _has_text(forest: DomForest) -> np.ndarray:
    return forest.subtree_sum(forest.length) > 0


def _compute_token_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the mean label (-1 to 1) per page and attribute token, over elements whose parent contains main text."""
    for pages in iter_chunks(batches, "html"):
        forest, votes = DomForest(pages["html"].to_pylist()), defaultdict(list)
        labels, is_labelled = _labels(forest)
        for node in np.flatnonzero(
            is_labelled & labels[forest.parent] & (forest.naming > 0)
        ):
            attribute_tokens = forest.namings[forest.naming[node]]
            for token in (
                token
                for field in TOKEN_FIELDS
                for token in getattr(attribute_tokens, field)
            ):
                votes[forest.root[node], token].append(1 if labels[node] else -1)
        if votes:
            yield pa.record_batch(
                {
                    "token": [token for _, token in votes],
                    "vote": list(map(fmean, votes.values())),
                }
            )


def _sample_training_examples(
    token_scores: TokenScores, nodes_per_page: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pages in iter_chunks(batches, "html"):
        forest = DomForest(pages["html"].to_pylist())
        (labels, is_labelled), feature_matrix = _labels(forest), _build_feature_matrix(
            forest, token_scores
        )
        is_named = forest.naming + forest.naming[forest.parent] > 0
        weights = np.where(
            is_named & labels[forest.parent[forest.parent]], _NAMED_WEIGHT, 1
        )
        for page_key, root in zip(
            pages["lot"].to_pylist(), np.flatnonzero(forest.root == forest.index)
        ):
            nodes = root + np.flatnonzero(is_labelled[root : forest.end[root]])
            sampling_keys = (
                np.random.default_rng(abs(page_key)).exponential(size=len(nodes))
                / weights[nodes]
            )
            nodes = nodes[np.argsort(sampling_keys)[:nodes_per_page]]
            features = list_array(
                feature_matrix[:, nodes].T.ravel(),
                np.arange(len(nodes) + 1) * len(feature_matrix),
            )
            yield pa.record_batch(
                {
                    "lot": np.full(len(nodes), page_key),
                    "node": nodes - root,
                    "features": features,
                    "label": labels[nodes],
                }
            )


def _labels(forest: DomForest) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's main-text label, from annotations or else from markup, and a mask of the known labels."""
    is_positive = forest.has("wanted")
    is_annotated = is_positive | forest.has("unwanted")
    has_annotations = forest.subtree_sum(is_annotated)[forest.root] > 0

    headline = forest.headline()
    landmark = forest.nearest(forest.is_a("landmark"))
    in_article = (landmark == landmark[headline]) & (landmark != forest.root)
    outside_boilerplate = forest.nearest(is_furniture(forest)) <= landmark
    is_main_by_markup = in_article & (
        outside_boilerplate | (forest.nearest(forest.is_a("headline")) == headline)
    )

    is_main = np.where(
        has_annotations, is_positive[forest.nearest(is_annotated)], is_main_by_markup
    )
    labels = forest.subtree_sum(forest.length * is_main) > 0
    # Tags alone cannot tell whether a named element inside an article is a content section or an ad.
    is_ambiguous = (
        is_main_by_markup
        & (forest.nearest(forest.has("names")) > landmark)
        & ~has_annotations
    )
    return (
        labels,
        _has_text(forest)
        & labels[forest.root]
        & (forest.root != forest.index)
        & ~is_ambiguous,
    )
