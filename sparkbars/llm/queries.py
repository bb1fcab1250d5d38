"""Queries that run the corpus operators with default settings over the full tables in a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm import (
    bpe,
    decontamination,
    extraction,
    language,
    quality,
    secrets,
    simhash,
    substrings,
    warc,
)
from sparkbars.llm.corpus import array_sha256, load_table
from sparkbars.llm.exact_dedup import normalize_text, with_duplicate_groups
from sparkbars.llm.lexical_search import LexicalIndex
from sparkbars.sources.scratch import new_scratch_folder

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Ordinal grades derived from a document's two binary labels, from worst to best.
TOXIC, POOR, GOOD = 0, 1, 2


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum doc_id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(load_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = load_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id",
        "url",
        extraction.extract_main_text("html", extraction.fit_extractor(pages)).alias(
            "text"
        ),
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    return tokenize_documents(load_table(spark, data_dir, "documents")).drop("ids")


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize with the multilingual vocabulary and return (doc_id, n_tokens, ids_sha256, decoded_sha256, ids).

    The rank file is read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    vocabulary = bpe.Vocabulary.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS_FILE)
    )
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        array_sha256(F.col("ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with profiles fitted on a 75% training split. The rest are marked `held_out`."""
    docs = load_table(spark, data_dir, "documents")
    prediction = language.identify_language(
        "text", language.fit_profiles(docs.where(~is_held_out()))
    ).alias("verdict")
    predictions = docs.select("doc_id", is_held_out().alias("held_out"), prediction)
    return predictions.select(
        "doc_id", "held_out", F.col("verdict.lang").alias("lang_pred"), "verdict.score"
    )


def is_held_out() -> Column:
    """Flag the deterministic 25% holdout split used to evaluate language identification. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (0 = toxic, 1 = poor, 2 = good) and whether it is likely to be good.

    Labels are ignored if a null leaves the grade undetermined. If there are no labels, all documents are kept.
    """
    docs, labels = (
        load_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    non_toxic_grade = F.when(F.col("quality") == 1, GOOD).when(
        F.col("quality") == 0, POOR
    )
    grade = F.when(F.col("toxic") == 1, TOXIC).when(
        F.col("toxic") == 0, non_toxic_grade
    )
    model = quality.fit_ordinal_model(
        docs, labels.select("doc_id", grade.alias("grade"))
    )
    graded = docs.select(
        "doc_id", model.assess("text", GOOD).alias("assessment")
    ).select("doc_id", "assessment.*")
    return graded.withColumn(
        "keep", F.coalesce(F.col("tail_probability") >= 0.5, F.lit(True))
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's capture metadata."""

    def parse_page_id(metadata_col: str) -> Column:
        return warc.header_value(F.get(metadata_col, 0)["head"], "page-id").cast("long")

    archive_dir = new_scratch_folder(spark, "archives")
    warc.write_archives(load_table(spark, data_dir, "pages"), archive_dir)
    return warc.assemble_captures(
        warc.read_records(spark, archive_dir, with_payloads=False)
    ).select(
        parse_page_id("metadata").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("original.metadata").alias("refers_to"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its pattern matches, and all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("found", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    secret_spans = secrets.find_secret_spans("text", whole_matches=True)
    scanned = load_table(spark, data_dir, "documents").select(
        "doc_id", secret_spans.alias("found")
    )
    return scanned.select(
        "doc_id",
        *map(count_spans, secrets.SECRET_PATTERNS),
        array_sha256(
            format_spans(
                F.filter("found", lambda span: span["kind"] != secrets.RANDOM_KIND)
            )
        ).alias("base_sha256"),
        F.concat_ws(",", format_spans(F.col("found"))).alias("spans"),
        count_spans(secrets.RANDOM_KIND),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark, a summary of matched items, and a contamination flag."""
    docs, benchmark = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.with_benchmark_overlap(
        docs.select("doc_id", "text"), benchmark
    ).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.item_ids").cast("long").alias("n_items"),
        array_sha256(F.col("overlap.item_ids")).alias("items_sha256"),
        decontamination.is_contaminated(F.col("overlap")).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as repeated passages and a digest of the remaining text."""
    deduplicated = substrings.remove_repeated_passages(
        load_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained doc_id, size and normalized-text digest of each document's exact-duplicate group."""
    docs = load_table(spark, data_dir, "documents")
    hashed_docs = docs.select(
        "doc_id", "text", F.sha2(normalize_text("text"), 256).alias("text_sha256")
    )
    return with_duplicate_groups(hashed_docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def best_matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matching documents for each benchmark item."""
    docs, benchmark = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return LexicalIndex.build(docs).search(benchmark)
