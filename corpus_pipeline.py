"""Corpus pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the
``documents`` and their ``labels``. Every stage except the last preserves its input columns. Invalid
rows, such as those with null ids, are handled as documented by the stage's underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.classifier import fit_quality_model, score_quality
from tillhouse.llm.frames import (
    read_corpus,
    restore_columns,
    prefilter_by_bitmap,
    checkpoint_step,
    stash_columns,
)
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import pack
from tillhouse.llm.queries import (
    END_ID,
    REPEAT_SETTINGS,
    is_held_out,
    get_vocabulary_path,
)
from tillhouse.llm.repeats import remove_duplicate_passages
from tillhouse.llm.rules import apply_rules, certify_cutoffs
from tillhouse.llm.statistics import add_text_statistics
from tillhouse.llm.tokenizing import TextEncoder


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules (e.g. null or empty text) or their language's certified cutoffs."""
    stashed_df = stash_columns(docs, doc_id="doc_id", text="text", lang="lang")
    labels_df = read_corpus(spark, sf_dir, "labels")
    cutoffs = certify_cutoffs(
        add_text_statistics(
            prefilter_by_bitmap(stashed_df, labels_df.filter("quality = 1"))
        ),
        labels_df,
    )
    return restore_columns(
        apply_rules(add_text_statistics(stashed_df), cutoffs).filter("kept"), docs
    )


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the classifier predicts to be low quality.

    The model is trained on the unfiltered labelled documents, because the rule-based filter has
    already removed most of the negative examples from ``docs``.
    """
    labels_df = read_corpus(spark, sf_dir, "labels").filter(~is_held_out())
    train_df = prefilter_by_bitmap(
        read_corpus(spark, sf_dir, "documents").select("doc_id", "text"), labels_df
    )
    model = fit_quality_model(add_text_statistics(train_df), labels_df)
    scored_df = score_quality(
        add_text_statistics(stash_columns(docs, text="text")), model
    )
    return restore_columns(scored_df.filter("predicted = 1"), docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines and passages that occur earlier in the corpus, and recompute ``n_chars``."""
    deduped_df = remove_duplicate_passages(
        stash_columns(docs, doc_id="doc_id", text="text"), **REPEAT_SETTINGS
    )
    updated_df = restore_columns(
        deduped_df.withColumn("n_chars", F.length("text").cast("bigint")),
        docs,
        "text",
        "n_chars",
    )
    return updated_df.select(
        *(F.col(f"`{name.replace('`', '``')}`") for name in docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack 2048-token sequences that each match the source mix of ``docs``; return their pieces with token ids."""
    pieces_df = pack(
        docs, TextEncoder(get_vocabulary_path("byte_bpe_50k.json")), end_id=END_ID
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet on shared storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_step(stage(spark, docs, sf_dir), name)
    return docs
