"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMN_NAMES = (
    "anchor block cell copies count cut digest features fingerprint first found grade ids lot name original overlap "
    "payload place position row slot spans text_key token unique verdict word words _salt "
    "audit chunk conversation cost document group_size item keep_id kept leader letters offset rank score slice turns"
).split()


def prose(rng: Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def edge_case_documents() -> list[Document]:
    """Return documents covering nulls, empty, blank and very long text, unusual characters, and duplicate rows and ids."""
    rng = Random(7)
    duplicate_text = prose(rng, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f "),
        (4, "One"),
        (
            5,
            "ÉCOLE École straße İstanbul 世界 😀😀 a\u00a0b\u2028c\x00d\x1ce \ufeffit's 12,5%  \n\n x ",
        ),
        (6, prose(rng, 60_000)),
        (7, "again " * 3000),
        (8, "x" * 20_000),
        (9, duplicate_text),
        (9, duplicate_text),
        (10, prose(rng, 50)),
        (10, prose(rng, 50)),
        (None, prose(rng, 50)),
        (None, None),
        (-(2**63), prose(rng, 40)),
        (2**63 - 1, prose(rng, 40)),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with extra columns that test for column name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]
        ),
    )


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir, f"{name}.parquet"))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
