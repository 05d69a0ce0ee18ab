"""Turn raw documents into training sequences: filter toxic text, remove exact and near duplicates, then pack.

Each stage takes the Spark session, the previous stage's output and the corpus folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from playmart.llm import toxicity
from playmart.llm.corpus import Corpus
from playmart.llm.exact_dedup import DigestIndex
from playmart.llm.near_dedup import drop_near_duplicates
from playmart.llm.queries import pack_documents, training_labels
from playmart.session import build_session
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.7. Null and empty texts are scored like any other."""
    return toxicity.train(docs, training_labels(Corpus(spark, folder))).drop_toxic(docs)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return DigestIndex(Warehouse.temporary(spark)).drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Rows with a null id are retained."""
    return drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return each document chunk's position in 1,024-token sequences. A null text yields only the end token."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a folder's documents, materializing each result in the shared checkpoint folder.

    The first three stages preserve all columns. Empty input produces empty output.
    """
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)
