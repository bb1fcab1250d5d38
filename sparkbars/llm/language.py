"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, SDAIR 1994).

A profile lists the most frequent n-grams of a language or a document. A document is assigned the language with the
smallest out-of-place distance, which is the sum of the n-gram rank differences between the two profiles.
"""

from __future__ import annotations

import sys
import warnings
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkbars.llm.batches import iter_chunks, code_points, struct_array, make_text_udf

UNDETERMINED = "und"
LANGUAGE_RANKS = 1000
DOCUMENT_RANKS = 400
MAX_LANGUAGES = 1000
MIN_SCORE = 0.25

# An n-gram of up to three code points is packed into one integer, 21 bits each. A space marks a word boundary.
_POINT_BITS = 21
_SPACE_CODE_POINT = ord(" ")
_RANKING_SALTS = 64
_COUNTS_PER_BATCH = 1 << 20

Profiles = Mapping[str, Sequence[str]]


def fit_profiles(
    docs: DataFrame,
    profile_size: int = LANGUAGE_RANKS,
    max_languages: int = MAX_LANGUAGES,
) -> Profiles:
    """Return each language's top `profile_size` n-grams by descending frequency, counted over all (text, lang) rows.

    Rows with a null lang or no letters are ignored. Ties are broken by n-gram length and then by code points. Raises
    ValueError if there are more than `max_languages` languages, since every task holds all profiles in memory.
    """
    labelled = docs.select("lang", "text").where(F.col("lang").isNotNull())
    partial_counts = labelled.mapInArrow(
        _partial_ngram_counts, "lang string, ngram long, count long"
    )
    totals = partial_counts.groupBy("lang", "ngram").agg(
        (-F.sum("count")).alias("rarity")
    )
    salted_window = Window.partitionBy(
        "lang", F.pmod(F.hash("ngram"), F.lit(_RANKING_SALTS))
    ).orderBy("rarity", "ngram")
    candidates = totals.withColumn("rank", F.row_number().over(salted_window)).where(
        F.col("rank") <= profile_size
    )
    top_ngrams = F.slice(
        F.sort_array(F.collect_list(F.struct("rarity", "ngram"))), 1, profile_size
    )["ngram"]
    profiles = (
        candidates.groupBy("lang")
        .agg(top_ngrams)
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(profiles) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    return {
        lang: [_decode_ngram(ngram) for ngram in ngrams] for lang, ngrams in profiles
    }


def save_profiles(spark: SparkSession, profiles: Profiles, path: str) -> None:
    """Write profiles as Parquet to a new `path`, so they can be reused to classify unlabelled corpora."""
    spark.createDataFrame(
        list(profiles.items()), "lang string, ngrams array<string>"
    ).coalesce(1).write.parquet(path)


def load_profiles(
    spark: SparkSession, path: str, max_languages: int = MAX_LANGUAGES
) -> Profiles:
    """Load profiles written by `save_profiles`."""
    profiles = spark.read.parquet(path).select("lang", "ngrams").take(max_languages + 1)
    if len(profiles) > max_languages:
        raise ValueError(f"{path} has more than {max_languages} profiles")
    return dict(profiles)


def identify_language(
    text: Column | str, profiles: Profiles, profile_size: int = DOCUMENT_RANKS
) -> Column:
    """Return a (lang, score) struct predicted from the `profile_size` most frequent n-grams of the whole text.

    The score is 1 when every n-gram's rank matches the profile and 0 when no n-gram is in the profile. Ties between
    languages are broken alphabetically. Returns 'und' with a score of 0 if the text is null or has no letters, or if
    there are no profiles.
    """
    languages = sorted(profiles)
    vocabulary = np.unique(
        np.array(
            [
                0,
                *(
                    _encode_ngram(ngram)
                    for lang in languages
                    for ngram in profiles[lang]
                ),
            ],
            np.int64,
        )
    )
    penalty = max([profile_size, *map(len, profiles.values())])
    # Row 0 represents all out-of-vocabulary n-grams. Its rank is high enough to always incur the full penalty.
    rank_matrix = np.full((len(vocabulary), len(languages)), 2 * penalty, np.int32)
    for lang_index, lang in enumerate(languages):
        encoded_ngrams = [_encode_ngram(ngram) for ngram in profiles[lang]]
        rank_matrix[np.searchsorted(vocabulary, encoded_ngrams), lang_index] = (
            np.arange(len(encoded_ngrams))
        )

    def predict_language(points: np.ndarray) -> tuple[str, float]:
        ngrams, counts = _ngram_counts(points)
        if not len(ngrams) or not languages:
            return UNDETERMINED, 0.0
        top_ngrams = ngrams[np.argsort(-counts, kind="stable")[:profile_size]]
        rows = np.searchsorted(vocabulary, top_ngrams, "right") - 1
        rows[vocabulary[rows] != top_ngrams] = 0
        distances = np.minimum(
            np.abs(rank_matrix[rows] - np.arange(len(top_ngrams))[:, None]), penalty
        ).sum(axis=0)
        return languages[distances.argmin()], 1 - distances.min() / (
            penalty * len(top_ngrams)
        )

    normalizer = _CharNormalizer()

    def kernel(texts: pa.Array) -> pa.Array:
        langs, scores = zip(
            *(predict_language(normalizer.letters(text)) for text in texts.to_pylist())
        )
        return struct_array(
            lang=pa.array(langs, pa.string()), score=pa.array(scores, pa.float64())
        )

    return make_text_udf(kernel, "lang string, score double")(text)


def filter_by_language(
    docs: DataFrame,
    profiles: Profiles,
    wanted: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows identified as a `wanted` language (default: any with a profile) with a score of at least `min_score`.

    Texts that are undetermined, or mostly in a script that no profile covers, are dropped. With no profiles and `wanted`
    unset, languages cannot be identified, so all texts containing a letter are kept and a warning is issued. Raises
    ValueError if a `wanted` language has no profile.
    """
    if missing_langs := set(wanted or ()) - {*profiles, UNDETERMINED}:
        raise ValueError(f"there is no profile of {', '.join(sorted(missing_langs))}")
    if not profiles and wanted is None:
        if not docs.isEmpty():
            warnings.warn(
                "no language has a profile, so only texts without letters are rejected",
                stacklevel=2,
            )
        return docs.where(F.col("text").rlike(r"\p{L}"))
    prediction = identify_language("text", profiles)
    allowed_langs = [
        lang
        for lang in (profiles if wanted is None else wanted)
        if lang != UNDETERMINED
    ]
    return docs.where(
        prediction["lang"].isin(allowed_langs) & (prediction["score"] >= min_score)
    )


class _CharNormalizer:
    """Lowercases letters and maps all other characters to a space, using a lazily populated lookup table."""

    def __init__(self) -> None:
        self._table: np.ndarray | None = None

    def letters(self, text: str) -> np.ndarray:
        """Return the normalized code points of the text's words, with a single space before, between and after them."""
        if self._table is None:
            self._table = np.zeros(sys.maxunicode + 1, np.int32)
        points = code_points(f" {text} ")
        normalized = self._table[points]
        if not normalized.all():
            for point in np.unique(points[normalized == 0]).tolist():
                self._table[point] = (
                    ord(chr(point).lower()[0])
                    if chr(point).isalpha()
                    else _SPACE_CODE_POINT
                )
            normalized = self._table[points]
        is_letter = normalized != _SPACE_CODE_POINT
        return normalized[
            np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
        ].astype(np.int64)


def _ngram_counts(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their counts. An n-gram spans at most one word and its boundaries."""
    bigrams = points[:-1] << _POINT_BITS | points[1:]
    trigrams = (bigrams[:-1] << _POINT_BITS | points[2:])[
        points[1:-1] != _SPACE_CODE_POINT
    ]
    return np.unique(
        np.concatenate([points[points != _SPACE_CODE_POINT], bigrams, trigrams]),
        return_counts=True,
    )


def _partial_ngram_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts within the task, flushing whenever the buffer reaches `_COUNTS_PER_BATCH` rows."""
    normalizer, buffer = _CharNormalizer(), []
    for chunk in iter_chunks(batches):
        for lang in chunk["lang"].unique():
            texts = chunk["text"].filter(pc.equal(chunk["lang"], lang)).drop_null()
            ngrams, counts = _ngram_counts(
                normalizer.letters(" ".join(texts.to_pylist()))
            )
            buffer.append(
                pa.table(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "ngram": ngrams,
                        "count": counts,
                    }
                )
            )
        aggregated = (
            pa.concat_tables(buffer)
            .group_by(["lang", "ngram"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        buffer = [
            aggregated.rename_columns({"count_sum": "count"}).select(
                ["lang", "ngram", "count"]
            )
        ]
        if len(aggregated) >= _COUNTS_PER_BATCH:
            yield from buffer.pop().to_batches()
    for aggregated in buffer:
        yield from aggregated.to_batches()


def _decode_ngram(ngram: int) -> str:
    return (
        _decode_ngram(ngram >> _POINT_BITS) + chr(ngram % (1 << _POINT_BITS))
        if ngram
        else ""
    )


def _encode_ngram(ngram: str) -> int:
    return _encode_ngram(ngram[:-1]) << _POINT_BITS | ord(ngram[-1]) if ngram else 0
