"""End-to-end tests for the corpus pipeline. The abusive texts are synthetic test data."""

import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import corpus_pipeline
from playmart.storage.scratch import materialize
from tests.llm.support import random_text, write_corpus
from tests.support import rows


def test_each_stage_drops_only_targeted_documents(spark, tmp_path):
    clean = {doc_id: random_text(doc_id, 120) for doc_id in range(200)}
    toxic = {
        doc_id: f"{random_text(doc_id, 60)} you pathetic stupid loser {random_text(-doc_id, 60)}"
        for doc_id in range(200, 230)
    }
    exact_duplicates = {
        300 + doc_id: clean[doc_id].replace("ba", "BA") for doc_id in range(10)
    }
    near_duplicates = {
        400 + doc_id: f"{clean[doc_id]} with a postscript" for doc_id in range(5, 20)
    }
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in range(0, 230, 2)]
    data_dir = write_corpus(
        tmp_path,
        documents=(clean | toxic | exact_duplicates | near_duplicates).items(),
        labels=labels,
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [toxic, range(10), near_duplicates]
    ):
        expected = [row for row in rows(docs_df) if row[0] not in dropped_ids]
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert sorted(rows(docs_df)) == sorted(expected)
    _, pack = corpus_pipeline.STAGES[-1]
    assert sorted(rows(pack(spark, docs_df, data_dir).select("doc_id"))) == sorted(
        rows(docs_df.select("doc_id"))
    )


def test_pipeline_handles_edge_case_rows(spark, odd_corpus):
    first_pieces_df = corpus_pipeline.run(spark, odd_corpus).filter("piece = 0")
    assert Counter(row[0] for row in rows(first_pieces_df)) == Counter(
        [2, 5, 6, None, -9, 2**63 - 1]
    )


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert rows(corpus_pipeline.run(spark, empty_corpus)) == []


def test_executors_import_library_when_only_on_driver_path(tmp_path, sample_data):
    script = (
        f"import sys; sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})\n"
        "from playmart.llm.queries import sampled_segmentations\n"
        "from playmart.session import build_session\n"
        f"assert sampled_segmentations(build_session('local[2]'), {sample_data!r}).first().lossless"
    )
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=environment,
        check=True,
        timeout=300,
    )
