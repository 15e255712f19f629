"""Corpus queries with production settings. Each query takes a SparkSession and a data directory.

The directory contains the ``documents``, ``labels``, ``embeddings`` and ``pages`` Parquet tables. Vocabulary
files are read from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import ConfigurationError
from tillhouse.llm import bpe, repeats, search, units, urls
from tillhouse.llm.classifier import fit_quality_model, score_quality
from tillhouse.llm.frames import read_corpus, checkpoint_step, text_or_empty
from tillhouse.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tillhouse.llm.packing import pack
from tillhouse.llm.rules import apply_rules, certify_cutoffs
from tillhouse.llm.sharding import record_size, shuffle_into_shards, write_shards
from tillhouse.llm.statistics import add_text_statistics
from tillhouse.llm.token_counts import count_tokens, load_unigram_model
from tillhouse.llm.tokenizing import TextEncoder
from tillhouse.operators.lookup import lookup_join
from tillhouse.runtime import new_scratch_path

END_ID = 1
# Match duplicate passages at any position in a line. Phrases shorter than 20 words are kept
# unless they appear as a full line in at least 10 documents.
REPEAT_SETTINGS = {
    "units": (units.lines, units.sentences, units.soft_lines),
    "min_words": 20,
    "boilerplate_docs": 10,
}
# Curated allowlist and blocklist of hosts and path prefixes.
LISTED_URLS = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to the named vocabulary file."""
    vocabulary_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocabulary_dir:
        raise ConfigurationError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(vocabulary_dir, name)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, the third of documents excluded from classifier training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded bytes."""
    vocabulary = bpe.load_ranks(
        get_vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return bpe.encode(
        read_corpus(spark, data_dir, "documents"), vocabulary, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th embedding, quantized to steps of 1/256."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize(F.col("embedding"), 256).alias("vector")
    )
    return search.top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, 5)


def mixture_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences that each match the corpus source mix, and return the segments."""
    encoder = TextEncoder(get_vocabulary_path("byte_bpe_50k.json", tokenizer_dir))
    segments = pack(read_corpus(spark, data_dir, "documents"), encoder, end_id=END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a model trained without the holdout labels."""
    stats_df = checkpoint_step(
        add_text_statistics(
            read_corpus(spark, data_dir, "documents").select("doc_id", "text")
        ).drop("text"),
        "counts",
    )
    model = fit_quality_model(
        stats_df, read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_quality(stats_df, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and filter result under the cutoffs certified for its language."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang")
    stats_df = checkpoint_step(add_text_statistics(docs).drop("text"), "counts")
    evaluated_df = apply_rules(
        stats_df, certify_cutoffs(stats_df, read_corpus(spark, data_dir, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.array_join("broken_rules", ",").alias("broken"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 16 shards of equal row count and return a manifest of the written records."""
    sharded_df = shuffle_into_shards(read_corpus(spark, data_dir, "documents"), 16)
    return write_shards(sharded_df, new_scratch_path(spark, "shards")).select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a similarity threshold of 0.8 on two-word shingles."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages that occur earlier in the corpus, returning the cleaned text and removed spans."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    removed_chars = F.aggregate(
        "removed_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeats.remove_duplicate_passages(docs, **REPEAT_SETTINGS).withColumn(
        "removed_chars", removed_chars
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the curated list, falling back to rules mined from labelled pages.

    A page that matches the list takes its label from it. Otherwise it is labelled bad if its document,
    identified by the last number in the URL path, is labelled low quality or toxic.
    """
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    url = F.col("url")
    doc_id = F.regexp_extract(
        urls.url_path(url), r"(?<![0-9])([0-9]++)[^0-9]*+$", 1
    ).try_cast("bigint")
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    doc_labels = checkpoint_step(
        read_corpus(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("bad")),
        "reviews",
    )
    labelled_pages = lookup_join(
        pages.withColumn("doc_id", doc_id), doc_labels, "doc_id", spread_by="page_id"
    )
    is_blocked = F.coalesce(
        urls.match_list_entry(url, LISTED_URLS)["verdict"] == "block", "bad"
    )
    mined_rules = urls.mine_block_rules(
        checkpoint_step(
            labelled_pages.select("url", is_blocked.alias("blocked")), "labelled-urls"
        )
    )
    return urls.classify_urls(pages, LISTED_URLS, mined_rules).drop("url")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count pre-tokens and unigram tokens per document using the 32,000-piece SentencePiece vocabulary."""
    model = load_unigram_model(
        get_vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return count_tokens(read_corpus(spark, data_dir, "documents"), model)
