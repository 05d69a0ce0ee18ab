"""Queries that run each operator over a full table in a corpus folder, using production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, size

from playmart.llm import lm_scoring, packing, sharding, toxicity
from playmart.llm.corpus import (
    Corpus,
    doc_id,
    in_fold,
    resolve_tokenizer_path,
    text_or_empty,
)
from playmart.llm.exact_dedup import DigestIndex
from playmart.llm.line_dedup import remove_boilerplate
from playmart.llm.main_text import BlockLabeller
from playmart.llm.near_dedup import cluster_near_duplicates
from playmart.llm.neighbours import ForestIndex
from playmart.llm.sampled_pieces import PieceSampler
from playmart.storage.scratch import materialize, scratch_folder
from playmart.storage.warehouse import Warehouse

NUM_SHARDS = 40
NEIGHBOURS, QUERY_STRIDE = 20, 20
SEQUENCE_TOKENS, END_ID = 1024, 2
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

# Holdout split for each model, as (fold, number of folds).
LANGUAGE_HOLD_OUT = (2, 7)
TOXICITY_HOLD_OUT = (1, 3)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page with a block labeller trained on a sample of the pages."""
    pages = Corpus(spark, folder).pages()
    texts = pages.select(
        "page_id", "url", BlockLabeller.train(pages).main_text(spark).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    return remove_boilerplate(
        Corpus(spark, folder).documents().select("doc_id", "source", "text")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return cluster_near_duplicates(Corpus(spark, folder).documents())


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Add all documents to a new digest index and return the canonical document for each."""
    dedup_results = DigestIndex(Warehouse.temporary(spark)).admit(
        Corpus(spark, folder).documents()
    )
    return dedup_results.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with language models trained on six of seven folds."""
    docs = Corpus(spark, folder).documents()
    is_held_out = in_fold(*LANGUAGE_HOLD_OUT)
    model = lm_scoring.train(docs.filter(~is_held_out))
    return lm_scoring.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    return pack_documents(Corpus(spark, folder).documents())


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.split_into_pieces(
        docs, resolve_tokenizer_path(BYTE_VOCABULARY), SEQUENCE_TOKENS, END_ID
    )
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a segmentation of each document and check that it decodes to the original text."""
    sampler = PieceSampler(spark, resolve_tokenizer_path(PIECE_VOCABULARY))
    return sampler.encode_checked(Corpus(spark, folder).documents()).select(
        "doc_id", "ids", size("ids").alias("n_pieces"), "lossless"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on two thirds of the labels."""
    corpus = Corpus(spark, folder)
    docs = corpus.documents()
    score = toxicity.train(docs, training_labels(corpus)).score(spark)
    scored_df = docs.select(
        doc_id(), in_fold(*TOXICITY_HOLD_OUT).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def training_labels(corpus: Corpus) -> DataFrame:
    return corpus.labels().filter(~in_fold(*TOXICITY_HOLD_OUT))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Index all embeddings and find the top 20 neighbours by inner product for each id divisible by 20."""
    vectors = Corpus(spark, folder).embeddings()
    return ForestIndex.build(vectors).search(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), NEIGHBOURS
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of 40 shards balanced by bytes. ``slot`` is its position within the shard."""
    sized_df = sharding.add_size_and_hash(Corpus(spark, folder).documents())
    records = materialize(
        sized_df.select(
            doc_id(), "size", "text_hash", crc32(text_or_empty()).alias("text_crc32")
        )
    )
    slot_map = sharding.SlotMaps(spark, scratch_folder(spark, "slot-maps")).rebalance(
        records, NUM_SHARDS
    )
    return sharding.add_shard_position(slot_map.assign(records), "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )
