"""Builders for small test corpora. All texts, including the low-quality ones, are synthetic."""

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.runtime import create_small_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's  two spaces,\n\n\ttabs\r\nand THE end   ",
    "Ünï çödé 数据 العربية 🙂🙂 é   \x1c\x00 ½ ٣",
    "before <|endoftext|> after",
    "a" * 5_001,
    " " * 4_099 + "x",
    "ha ha " * 3_000,
]


def make_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random words, with several sentences per line."""
    rng = random.Random(seed)
    parts = []
    for position in range(1, num_words + 1):
        word = "".join(rng.choices("aeioubdklmnrst", k=rng.randint(3, 8)))
        parts.append(
            word + (".\n" if position % 40 == 0 else ". " if position % 8 == 0 else " ")
        )
    return "".join(parts).rstrip(". \n") + "."


def make_low_quality_text(seed: int) -> str:
    """Generate prose corrupted with symbols, all caps or repeated words."""
    words = make_prose(seed, 60 + seed % 200).split()
    corruptions = [
        lambda word: f"{word}###",
        lambda word: f"{word} |",
        str.upper,
        lambda word: f"{word} {word} {word}",
    ]
    return " ".join(map(corruptions[seed % 4], words))


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], **overrides: Sequence
) -> DataFrame:
    """Build one document per text, with ids from 0. ``doc_id``, ``lang`` and ``source`` can be overridden."""
    texts = list(texts)
    columns = {
        "doc_id": range(len(texts)),
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
        **overrides,
    }
    lengths = [None if text is None else len(text) for text in texts]
    rows = zip(
        columns["doc_id"],
        texts,
        columns["lang"],
        columns["source"],
        lengths,
        strict=True,
    )
    return create_small_df(spark, rows, DOCUMENTS_SCHEMA)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with edge-case texts, a duplicate row, an id with two texts, and nulls in every column."""
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(1, 50),
        make_prose(1, 50),
        make_prose(2, 50),
        make_prose(3, 50),
        make_prose(4, 50),
        None,
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 100, 100, 101, 101, None, None]
    labels = (
        [None if i % 3 == 0 else "en" for i in range(len(EDGE_CASE_TEXTS))]
        + ["en"] * 5
        + [None]
    )
    return make_documents(spark, texts, doc_id=ids, lang=labels, source=labels)


def add_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with the operators' internal columns."""
    return docs.withColumns(
        {name: F.lit(name) for name in ("_stowed_0", "a.b", *names)}
    )


def make_quality_labels(
    spark: SparkSession, labels: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return create_small_df(spark, labels, "doc_id bigint, quality int")


def get_vocabulary_file(filename: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()
