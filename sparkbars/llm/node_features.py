"""DOM node features for the tree model: node kind, attribute tokens, subtree, position, siblings and ancestors.

No attribute word has a hard-coded meaning. Each hashed token is scored from the labels of the elements that have it.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from sparkbars.llm.dom import TAGS_BY_KIND, DomForest

# Score per hashed attribute token, from -1 (its elements never contain main text) to 1 (always). Unknown tokens get 0.
TokenScores = Mapping[int, float]
Features = dict[str, np.ndarray]

TOKEN_FIELDS = ("names", "class_words", "id_words")

# A token score beyond this magnitude flags its element as a boilerplate or content ancestor for its descendants.
_INFORMATIVE_SCORE_THRESHOLD = 0.3

# Sentinel distance used when there is no matching ancestor.
_MAX_DISTANCE = 1_000_000


def node_features(forest: DomForest, token_scores: TokenScores) -> Features:
    """Return a mapping from feature name to an array with one value per node."""
    parent = forest.parent
    root = forest.root
    subtree_sum = forest.subtree_sum
    is_phrase = forest.is_a("phrase")
    chars, non_link_chars, blocks = (
        subtree_sum(forest.chars),
        subtree_sum(forest.chars - forest.linked),
        subtree_sum(forest.is_a("text")),
    )
    chars, non_link_chars = (
        np.where(is_phrase, forest.length, values) for values in (chars, non_link_chars)
    )

    # A text block that contains all of its parent element's text is represented by that element.
    effective_node = np.where(
        forest.is_a("text") & (chars == chars[parent]), parent, forest.index
    )
    effective_parent = parent[effective_node]
    subtree_features = {
        "chars": chars,
        "blocks": blocks,
        "chars per block": _safe_ratio(chars, blocks),
        "chars per node": _safe_ratio(chars, subtree_sum(~is_phrase)),
        "link density": 1 - _safe_ratio(non_link_chars, chars),
        "stop density": _safe_ratio(subtree_sum(forest.stops), chars),
        "page share": _safe_ratio(non_link_chars, non_link_chars[root]),
        "controls per block": _safe_ratio(subtree_sum(forest.is_a("control")), blocks),
    }
    token_features = _token_features(forest, token_scores)
    features = {
        **subtree_features,
        **{
            f"parent {name}": values[effective_parent]
            for name, values in subtree_features.items()
        },
    }
    features |= {
        f"is {kind}": forest.is_a(kind)[effective_node] for kind in TAGS_BY_KIND
    }
    features |= {
        name: values[effective_node] for name, values in token_features.items()
    }

    n_children = forest.children_sum(chars > 0)
    max_child_chars = np.zeros_like(non_link_chars)
    np.maximum.at(max_child_chars, parent, non_link_chars * (parent != forest.index))
    char_offset = np.cumsum(forest.chars) - forest.chars
    is_box = forest.is_a("container", "list", "landmark") & (blocks > 1)
    n_sibling_boxes = forest.children_sum(is_box)[parent] * is_box
    is_content = (
        np.maximum(token_features["best names"], token_features["mean word"])
        > _INFORMATIVE_SCORE_THRESHOLD
    )
    features |= {
        "depth": forest.depth[effective_node],
        "siblings": n_children[effective_parent],
        "paragraph siblings": _safe_ratio(
            forest.children_sum(forest.is_a("paragraph")), n_children
        )[effective_parent],
        "boxes beside": n_sibling_boxes[effective_node],
        "boxes beside parent": n_sibling_boxes[effective_parent],
        "boxes inside": _safe_ratio(forest.children_sum(is_box), n_children),
        "share of parent": _safe_ratio(
            non_link_chars, non_link_chars[effective_parent]
        ),
        "share of largest sibling": _safe_ratio(
            non_link_chars, max_child_chars[effective_parent]
        ),
        "place in page": _safe_ratio(char_offset - char_offset[root], chars[root]),
        "place in parent": _safe_ratio(
            char_offset - char_offset[effective_parent], chars[effective_parent]
        ),
        "landmarks inside": subtree_sum(forest.is_a("landmark")),
        "content tokens inside": subtree_sum(is_content & (blocks > 1)),
    }

    headline = forest.headline()
    body = forest.best_of_page(forest.children_sum(non_link_chars * (blocks == 1)))
    for name, node in {"headline": headline, "body": body}.items():
        common_ancestor = forest.nearest(forest.holds(node))
        features[f"steps up from {name}"] = np.where(
            node == root, -1, forest.depth[node] - forest.depth[common_ancestor]
        )
        features[f"steps down from {name}"] = (
            forest.depth[effective_node] - forest.depth[common_ancestor]
        )
        features[f"after {name}"] = (forest.index > node).astype(np.int8) - (
            forest.end <= node
        )
    article = forest.nearest(forest.is_a("landmark"))[headline]
    features["beside the article"] = (forest.end <= article) | (
        forest.end[article] <= forest.index
    )

    # Attribute names are a weak signal on article wrappers: ancestors of the headline or, without one, of the body.
    is_wrapper = forest.holds(np.where(headline == root, body, headline))
    is_boilerplate = (
        token_features["worst token"] < -_INFORMATIVE_SCORE_THRESHOLD
    ) | is_furniture(forest)
    ancestor_masks = {
        "boilerplate": is_boilerplate,
        "plain boilerplate": is_boilerplate & ~is_wrapper,
        "furniture": is_furniture(forest) & ~is_wrapper,
        "repeated box": (n_sibling_boxes > 2) & ~is_wrapper & ~is_content,
        "landmark": forest.is_a("landmark"),
        "content token": is_content & (blocks > 1),
        "headline": forest.is_a("headline"),
    }
    in_clutter = (
        forest.nearest(
            ancestor_masks["plain boilerplate"] | ancestor_masks["repeated box"]
        )
        != root
    )
    features["clutter density"] = _safe_ratio(
        subtree_sum(forest.chars * in_clutter), chars
    )
    features["parent clutter density"] = features["clutter density"][effective_parent]
    features["branch share"] = subtree_features["page share"][
        forest.nearest(is_wrapper[parent] & ~is_wrapper)
    ]
    body_wrapper = forest.nearest(is_wrapper)[body]
    features["beside the core"] = (forest.end <= body_wrapper) | (
        forest.end[body_wrapper] <= forest.index
    )
    for name, mask in ancestor_masks.items():
        ancestor = forest.nearest(mask)
        distance = np.maximum(forest.depth[effective_node] - forest.depth[ancestor], 0)
        features[f"steps below {name}"] = np.where(
            ancestor == root, _MAX_DISTANCE, distance
        )
        features[f"page share of {name}"] = np.where(
            ancestor == root, -1, subtree_features["page share"][ancestor]
        )
        features[f"headline in {name}"] = np.where(
            ancestor == root, -1, forest.holds(headline)[ancestor]
        )
    return features


def is_furniture(forest: DomForest) -> np.ndarray:
    """Return a mask of elements that are hidden or whose tag marks them as non-content, such as forms and controls."""
    return forest.is_a("furniture", "form", "control") | forest.has("hidden")


def _token_features(forest: DomForest, token_scores: TokenScores) -> Features:
    scores_by_field = {
        field: [
            [token_scores.get(token, 0.0) for token in getattr(attrs, field)]
            for attrs in forest.namings
        ]
        for field in TOKEN_FIELDS
    }
    features = {}
    for field, score_lists in scores_by_field.items():
        features[f"worst {field}"] = np.array(
            [min(values, default=0.0) for values in score_lists]
        )
        features[f"best {field}"] = np.array(
            [max(values, default=0.0) for values in score_lists]
        )
        features[f"number of {field}"] = np.array(list(map(len, score_lists)))
        features[f"unfamiliar {field}"] = np.array(
            [values.count(0.0) for values in score_lists]
        )
    word_scores = [
        class_scores + id_scores
        for class_scores, id_scores in zip(
            scores_by_field["class_words"], scores_by_field["id_words"]
        )
    ]
    features["mean word"] = np.array(
        [sum(values) / max(len(values), 1) for values in word_scores]
    )
    # An id with an out-of-vocabulary word is usually a title slug, so its other words say little about the element.
    min_id_score = np.where(
        features["unfamiliar id_words"], 0, features["worst id_words"]
    )
    features["worst token"] = np.minimum.reduce(
        [features["worst names"], features["worst class_words"], min_id_score]
    )
    return {name: values[forest.naming] for name, values in features.items()} | {
        "hidden": forest.has("hidden")
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
