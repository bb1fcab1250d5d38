"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir` is the input table
directory. Every stage but the last preserves the columns of `docs`, including extra ones, and returns an empty
DataFrame for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm import decontamination, language, queries, secrets, simhash
from sparkbars.llm.corpus import load_table
from sparkbars.sources.filesystem import HadoopPath
from sparkbars.sources.scratch import run_stages


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no known language.

    Uses the profiles saved by `language.save_profiles` at `<sf_dir>/language_profiles.parquet` if they exist, and
    otherwise fits profiles from the labels in `docs`. If there are no saved profiles and `lang` is entirely null, warns
    and drops only null texts and texts without letters.
    """
    profiles_path = f"{sf_dir}/language_profiles.parquet"
    if HadoopPath(spark, profiles_path).exists():
        return language.filter_by_language(
            docs, language.load_profiles(spark, profiles_path)
        )
    return language.filter_by_language(
        docs, language.fit_profiles(docs.where(~queries.is_held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest doc_id in each group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, load_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute `n_chars` if present. Keeps all rows; null text stays null."""
    redacted = secrets.redact_secrets(docs)
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs (none for null text) and a digest of the decoded bytes."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory.

    Each intermediate output is deleted once the next is written, so a completed run leaves only the tokens.
    """
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return run_stages(load_table(spark, sf_dir, "documents"), stages)
