"""Tests for toxicity filtering. The abusive texts and slang are synthetic test data."""

import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import queries, toxicity
from playmart.llm.corpus import Corpus
from playmart.llm.label_model import UNKNOWN, LabelModel
from playmart.llm.terms import find_terms
from playmart.llm.voters import LEXICONS, PATTERNS, VoterEnsemble
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    table,
    write_corpus,
)
from tests.support import assert_tables_equal, rows


def make_toxic_text(seed: int, insults: list[str]) -> str:
    return " ".join(
        [
            random_text(seed, 30),
            *Random(seed).choices(insults, k=4),
            random_text(-seed, 30),
        ]
    )


def test_find_terms_matches_words_and_stems_of_longer_words():
    matches = find_terms(
        pa.array(["Idiots, IDIOTIC idiots!", "", "idiot É"]),
        pa.array(["idiot*", "idiot", "é", "none"]),
    )
    assert list(zip(matches.text, matches.term, matches.uses, matches.forms)) == [
        (0, 0, 3, 2),
        (2, 1, 1, 1),
        (2, 2, 1, 1),
    ]


def test_each_voter_fires_only_on_matching_text():
    cases = {
        "A calm remark about a foolproof plan.": set(),
        "Quel crétin": {"french"},
        "You are such a moron, you idiot": {
            "stupidity",
            "name_calling",
            "repeated",
            "dense",
        },
        "GET OUT NOW!!!": {"shouting", "exclaiming"},
        "Shut up or I'll hurt you, f**l": {"dismissal", "threat", "masked_word"},
    }
    ensemble = VoterEnsemble(LEXICONS, PATTERNS)
    for vote_mask, expected in zip(
        ensemble.ballots(pa.array(cases.keys())), cases.values()
    ):
        assert {
            name for bit, name in enumerate(ensemble.names) if vote_mask >> bit & 1
        } == expected


def test_label_model_learns_precisions_and_correlated_voter_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(200_000) < 0.2
    rates = np.array([[0.02, 0.05, 0.01, 0.2, 0.1], [0.7, 0.6, 0.5, 0.2, 0.5]])
    votes = rng.random((len(y_true), 5)) < rates[y_true.astype(int)]
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(y_true)) < 0.02)])
    vote_masks, counts = np.unique(votes @ (1 << np.arange(6)), return_counts=True)
    model = LabelModel.fit(vote_masks, np.full(len(vote_masks), UNKNOWN), counts, 6)
    assert model.share == pytest.approx(0.2, abs=0.02) and (
        model.parents[5] == 4 or model.parents[4] == 5
    )
    assert model.precisions(vote_masks, counts) == pytest.approx(
        [y_true[fired].mean() for fired in votes.T], abs=0.04
    )
    only_correlated_fired = (votes == [0, 0, 0, 0, 1, 1]).all(axis=1)
    assert model.posterior(np.array([0b110000]))[0] == pytest.approx(
        y_true[only_correlated_fired].mean(), abs=0.03
    )


def test_classifier_detects_word_forms_missed_by_voters_without_labels(spark):
    insults = ["idiot", "loser", "disgusting", "pathetic"]
    texts = [
        make_toxic_text(seed, insults) if seed % 6 == 0 else random_text(seed, 60)
        for seed in range(1, 900)
    ]
    model = toxicity.train(
        documents(spark, enumerate(texts)), spark.createDataFrame(table("labels", []))
    )
    unseen = [
        make_toxic_text(5000, insults),
        make_toxic_text(5001, ["disgustingly", "pathetically"]),
        random_text(5002, 60),
        None,
    ]
    assert [
        doc_id
        for doc_id, *_ in rows(model.drop_toxic(documents(spark, enumerate(unseen))))
    ] == [2, 3]
    assert (
        not VoterEnsemble(LEXICONS, PATTERNS).ballots(pa.array(unseen[1:2]))
        and model.voter_precisions["stupidity"] > 0.9
    )


def test_learns_slang_from_training_labels_without_holdout_leakage(
    spark, tmp_path_factory
):
    slang = [f"zarg{suffix}" for suffix in ("o", "ak", "ins", "ule", "emo", "iz")]
    docs = [
        (
            doc_id,
            (
                make_toxic_text(doc_id, slang)
                if doc_id % 5 == 0
                else random_text(doc_id, 60)
            ),
        )
        for doc_id in range(1, 400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in docs]
    corrupted_labels = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 3 == 1))
        for doc_id, label in labels
    ]
    baseline_df, corrupted_df = (
        queries.toxicity_scores(
            spark,
            write_corpus(
                tmp_path_factory.mktemp("slang"), documents=docs, labels=label_rows
            ),
        )
        for label_rows in (labels, corrupted_labels)
    )
    assert sorted(rows(baseline_df.select("doc_id", "predicted"))) == labels
    assert_tables_equal(corrupted_df, baseline_df)


def test_ignores_spuriously_correlated_words_and_benign_lexicon_terms(spark):
    texts = [
        (
            make_toxic_text(i, ["idiot", "loser"])
            if i % 5 == 0
            else f"{random_text(i, 60)} trash"
        )
        for i in range(300)
    ]
    texts += [f"{make_toxic_text(5, ['idiot'])} quokka {i}" for i in range(30)]
    labels = table(
        "labels",
        [(doc_id, int("trash" not in text)) for doc_id, text in enumerate(texts)],
    )
    model = toxicity.train(
        documents(spark, enumerate(texts)), spark.createDataFrame(labels)
    )
    unseen_df = documents(
        spark, enumerate(["trash " * 9, "quokka " * 9, make_toxic_text(999, ["idiot"])])
    )
    assert [doc_id for doc_id, *_ in rows(model.drop_toxic(unseen_df))] == [0, 1]
    assert not {"trash", "quokka"}.intersection(model.terms.to_pylist())


def test_learns_rare_slang_despite_many_near_duplicates_of_long_toxic_text(spark):
    slang = [f"zarg{suffix}" for suffix in ("o", "ak", "ins", "ule", "emo", "iz")]
    neutral_words = [f"w{i:04d}" for i in range(6000)]
    texts = [
        make_toxic_text(i, slang) if i % 20 == 0 else random_text(i, 60)
        for i in range(400)
    ]
    texts += [
        " ".join([*neutral_words, "idiot loser moron", str(i)]) for i in range(300)
    ]
    labels = table(
        "labels",
        [
            (doc_id, int(doc_id % 20 == 0 or doc_id >= 400))
            for doc_id in range(len(texts))
        ],
    )
    model = toxicity.train(
        documents(spark, enumerate(texts)), spark.createDataFrame(labels)
    )
    unseen_df = documents(
        spark,
        enumerate(
            [
                make_toxic_text(999, slang),
                texts[-1],
                " ".join(neutral_words[:60]),
                random_text(998, 60),
            ]
        ),
    )
    assert [doc_id for doc_id, *_ in rows(model.drop_toxic(unseen_df))] == [2, 3]


def test_finds_all_discriminative_terms_regardless_of_batch_size(spark):
    slang = ["zarg", "hixx", "wyfl"]
    input_rows = [
        (f"{random_text(i, 20)} {slang[i % 3]}" + " zarg quokka" * (i % 6 == 0), 1.0)
        for i in range(60)
    ]
    input_rows += [(random_text(i, 20), 0.0) for i in range(60, 400)]
    examples_df = spark.createDataFrame(input_rows, "text string, target double")
    terms = toxicity._find_discriminative_terms(examples_df, 4)
    assert (
        terms == toxicity._find_discriminative_terms(examples_df, 5000)
        and set(slang) <= set(terms)
        and "quokka" not in terms
    )


def test_high_recall_and_low_false_positive_rate_on_holdout(spark, large_data):
    holdout_df = queries.toxicity_scores(spark, large_data).filter("held_out")
    labeled_df = holdout_df.join(Corpus(spark, large_data).labels(), "doc_id")
    confusion_matrix = Counter(rows(labeled_df.select("toxic", "predicted")))
    assert (
        confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.005 * confusion_matrix[0, 0]
    )


def test_scores_all_edge_case_rows_and_handles_empty_corpus(
    spark, odd_corpus, empty_corpus
):
    scored = rows(queries.toxicity_scores(spark, odd_corpus))
    assert Counter(row[0] for row in scored) == Counter(
        row[0] for row in EDGE_CASE_DOCUMENTS
    )
    assert all(
        held_out is not None and 0 <= score <= 1 and predicted == (score >= 0.7)
        for _, held_out, score, predicted in scored
    )
    assert len({score for doc_id, _, score, _ in scored if doc_id in (1, 2, 3)}) == 1
    assert rows(queries.toxicity_scores(spark, empty_corpus)) == []
