"""A toxicity classifier trained with weak supervision.

1. An ensemble of lexicons and patterns votes on each document. If hand labels are available, additional lexicons are
   mined from them, extending coverage to the corpus's own languages and slang.
2. A label model estimates each voter's accuracy and redundancy from the aggregated votes.
3. A logistic regression on words and stems is trained on the label model's posteriors. Only this model is used for
   scoring: it weights terms individually and covers word forms the voters miss, and its scores depend only on the text.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, log, xxhash64

from playmart.llm.corpus import doc_id
from playmart.llm.label_model import UNKNOWN, LabelModel, logistic
from playmart.llm.near_dedup import cluster_near_duplicates
from playmart.llm.selection import bounded_sample, in_hash_sample, broadcast_if_small
from playmart.llm.tasks import Batches, map_slices, sanitize_text, make_text_udf
from playmart.llm.terms import term_family, find_terms
from playmart.llm.voters import LEXICONS, PATTERNS, VoterEnsemble, build_mined_lexicons
from playmart.storage.scratch import materialize

THRESHOLD = 0.7

# A discriminative term needs this fraction of its evidence to come from toxic texts. Evidence per text is capped.
_MIN_PURITY, _EVIDENCE_PER_TEXT = 0.8, 4

# A toxic text with this many occurrences of higher-ranked terms is not counted as evidence for lower-ranked ones.
_MIN_EXPLAINING_OCCURRENCES = 2

_STEPS, _STEP_SIZE, _PENALTY = 400, 1.0, 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model. ``weights`` holds the coefficients for ``terms``, text length, then the intercept."""

    terms: pa.Array
    weights: np.ndarray
    voter_precisions: Mapping[str, float]

    def score(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return the probability that the full text is toxic. Null text is treated as empty."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            row_idx, feature_idx, values = _extract_features(texts, self.terms)
            return pa.array(
                logistic(np.bincount(row_idx, values * self.weights[feature_idx]))
            )

        return make_text_udf(spark, predict_proba, "double")(sanitize_text(text_col))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving duplicates and all columns."""
        return docs.filter(self.score(docs.sparkSession) < threshold)


def train(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    sample_rows: int = 20_000,
    terms_per_pass: int = 5_000,
) -> ToxicityModel:
    """Train a model on ``docs``. ``labels`` holds ``doc_id`` and ``toxic`` for a possibly empty subset of them.

    Votes are aggregated over all documents. Lexicons are mined from about ``sample_rows`` labels, class-balanced where
    possible, and the classifier is fitted on those plus about ``sample_rows`` additional documents. In both samples,
    near duplicates with the same label count once. All discriminative terms are evaluated in batches of
    ``terms_per_pass``, which does not affect the result. Null labels, conflicting labels and all other columns are
    ignored. If ``docs`` is empty, the model scores every text as clean.
    """
    texts = docs.select(doc_id(), sanitize_text())
    sample_df = _sample_deduplicated_examples(
        texts, _get_consistent_labels(labels), sample_rows
    )
    hand_labelled = sample_df.filter("toxic IS NOT NULL")
    labelled_examples = materialize(
        hand_labelled.groupBy("text").agg(avg("toxic").alias("target"))
    )
    mined_lexicons = build_mined_lexicons(
        _find_discriminative_terms(labelled_examples, terms_per_pass)
    )
    ensemble = VoterEnsemble(
        {**_prune_lexicons(lexicons, labelled_examples), **mined_lexicons}, patterns
    )

    spark = docs.sparkSession
    vote_mask = make_text_udf(
        spark, lambda batch: pa.array(ensemble.ballots(batch)), "bigint"
    )("text")
    joined_df = texts.join(
        broadcast_if_small(hand_labelled.select("doc_id", "toxic").distinct()),
        "doc_id",
        "left",
    )
    votes_df = joined_df.select(
        vote_mask.alias("ballot"), coalesce("toxic", lit(UNKNOWN)).alias("label")
    )
    vote_masks, known_labels, counts = _collect_sorted_columns(
        votes_df.groupBy("ballot", "label").count(), ["ballot", "label"]
    )
    label_model = LabelModel.fit(vote_masks, known_labels, counts, len(ensemble.names))

    posterior = make_text_udf(
        spark,
        lambda batch: pa.array(label_model.posterior(ensemble.ballots(batch))),
        "double",
    )
    weakly_labelled = sample_df.filter("toxic IS NULL").select(
        "text", posterior("text").alias("target")
    )
    examples = labelled_examples.union(materialize(weakly_labelled))
    terms = pa.concat_arrays(
        [
            ensemble.terms,
            pa.array(_find_discriminative_terms(examples, terms_per_pass), pa.string()),
        ]
    ).unique()
    precisions = dict(
        zip(ensemble.names, label_model.precisions(vote_masks, counts).tolist())
    )
    return ToxicityModel(terms, _fit_weights(examples, terms), precisions)


def _get_consistent_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(doc_id(), col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("toxic").alias("toxic"), F.max("toxic").alias("most")
    )
    return materialize(label_ranges.filter("toxic = most").drop("most"))


def _sample_deduplicated_examples(
    texts: DataFrame, labels: DataFrame, size: int
) -> DataFrame:
    """Sample about ``size`` labelled and ``size`` unlabelled texts, each representing its near-duplicate cluster.

    All labelled texts are clustered before sampling, so even a large cluster contributes at most one row per label.
    Unlabelled rows have a null ``toxic``.
    """
    num_unlabelled = texts.count() - min(labels.count(), size)
    joined_df = texts.join(broadcast_if_small(labels), "doc_id", "left").withColumns(
        {
            "key": xxhash64("doc_id", "text"),
            "further": in_hash_sample("text", size / max(num_unlabelled, 1)),
        }
    )
    candidates = materialize(joined_df.filter("toxic IS NOT NULL OR further"))
    clusters = cluster_near_duplicates(
        candidates.selectExpr("key AS doc_id", "text")
    ).selectExpr("doc_id AS key", "class_id")
    members = candidates.select("key", "toxic", "further").join(
        clusters.distinct(), "key"
    )
    deduped_df = members.groupBy("class_id", "toxic").agg(
        F.min("key").alias("key"), F.max("further").alias("further")
    )
    deduped_df = materialize(deduped_df)

    clean, toxic = (
        bounded_sample(deduped_df.filter(col("toxic") == label), "key", size // 2)
        for label in (0, 1)
    )
    hand_labelled = clean.union(toxic)
    unlabelled = deduped_df.filter("further").join(
        hand_labelled.select("class_id"), "class_id", "left_anti"
    )
    unlabelled = (
        unlabelled.groupBy("class_id")
        .agg(F.min("key").alias("key"))
        .select("key", lit(None).cast("int"))
    )
    sampled_keys = materialize(hand_labelled.select("key", "toxic").union(unlabelled))
    return materialize(
        candidates.select("key", "doc_id", "text")
        .join(broadcast_if_small(sampled_keys), "key")
        .dropDuplicates(["key"])
    )


def _prune_lexicons(
    lexicons: Mapping[str, Sequence[str]], labelled_examples: DataFrame
) -> dict[str, list[str]]:
    """Remove lexicon terms that the labels show are harmless in this corpus, e.g. terms from another language."""
    terms = VoterEnsemble(lexicons, {}).terms
    row_idx, feature_idx, _, targets = _build_feature_matrix(labelled_examples, terms)
    toxic, clean = (
        np.bincount(feature_idx, weights[row_idx], len(terms) + 2)
        for weights in (targets, 1 - targets)
    )
    is_harmless = (clean > 1.5) & (toxic * clean[-1] <= 3 * clean * toxic[-1])
    harmless_terms = set(terms.filter(is_harmless[:-2]).to_pylist())
    return {
        name: [term for term in lexicon if term not in harmless_terms]
        for name, lexicon in lexicons.items()
    }


def _find_discriminative_terms(examples: DataFrame, terms_per_pass: int) -> list[str]:
    """Find terms in several toxic texts but few clean ones, significant after correcting for multiple comparisons."""

    def compute_term_stats(batches: Batches) -> Batches:
        for batch in batches:
            matches = find_terms(batch["text"])
            targets = batch["target"].to_numpy()[matches.text]
            evidence = np.minimum(matches.forms, _EVIDENCE_PER_TEXT)
            stats = {
                "texts": targets,
                "toxic": targets * evidence,
                "clean": (1 - targets) * evidence,
            }
            sums = {
                name: np.bincount(matches.term, values).astype(np.float32)
                for name, values in stats.items()
            }
            yield pa.record_batch({"term": matches.terms, **sums})

    partial_stats = map_slices(
        examples,
        compute_term_stats,
        "term string, texts float, toxic float, clean float",
    )
    term_stats = partial_stats.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("texts", "toxic", "clean"))
    )
    term_stats = materialize(term_stats.filter("toxic + clean > 1.5"))
    num_terms, toxic_total, clean_total = term_stats.agg(
        count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not (toxic_total and clean_total):
        return []

    def log_likelihood_ratio(class_col: str, class_total: float) -> Column:
        expected = (
            (col("toxic") + col("clean")) * class_total / (toxic_total + clean_total)
        )
        return coalesce(col(class_col) * log(col(class_col) / expected), lit(0.0))

    scored_df = term_stats.withColumn(
        "surprise",
        F.round(
            log_likelihood_ratio("toxic", toxic_total)
            + log_likelihood_ratio("clean", clean_total),
            3,
        ),
    )
    significant_df = scored_df.filter(
        f"texts > 1.5 AND toxic >= {_MIN_PURITY} * (toxic + clean) AND surprise > {math.log(num_terms)}"
    )
    ranked = (
        significant_df.select("surprise", "term")
        .toArrow()
        .sort_by([("surprise", "descending"), ("term", "ascending")])
    )
    return _drop_redundant_terms(ranked["term"].to_pylist(), examples, terms_per_pass)


def _drop_redundant_terms(
    ranked_terms: list[str], examples: DataFrame, terms_per_pass: int
) -> list[str]:
    """Keep a term family only if one of its terms explains several toxic texts that higher-ranked terms do not.

    Otherwise, every rare word in a passage quoted by many toxic texts would be treated as abusive.
    """
    match_counts = np.zeros(examples.count())
    selected_families = set()
    for start in range(0, len(ranked_terms), terms_per_pass):
        term_batch = ranked_terms[start : start + terms_per_pass]
        # Every text has the intercept feature, so row indices are stable across passes.
        row_idx, feature_idx, values, targets = _build_feature_matrix(
            examples, pa.array(term_batch, pa.string())
        )
        for term, entries in zip(
            term_batch,
            np.split(np.argsort(feature_idx), np.cumsum(np.bincount(feature_idx))),
        ):
            matched_rows = row_idx[entries]
            if (
                targets[matched_rows][
                    match_counts[matched_rows] < _MIN_EXPLAINING_OCCURRENCES
                ].sum()
                > 1.5
            ):
                selected_families.add(term_family(term))
                match_counts[matched_rows] += np.rint(np.expm1(values[entries]))
    return [term for term in ranked_terms if term_family(term) in selected_families]


def _extract_features(
    texts: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a COO matrix (rows, features, values) of log-scaled term counts, log-scaled length and an intercept."""
    matches = find_terms(texts, terms)
    rows = np.arange(len(texts))
    return (
        np.concatenate([matches.text, rows, rows]),
        np.concatenate(
            [
                matches.term,
                np.full_like(rows, len(terms)),
                np.full_like(rows, len(terms) + 1),
            ]
        ),
        np.concatenate(
            [
                np.log1p(matches.uses),
                np.log1p(matches.words_per_text / 1000),
                np.ones(len(texts)),
            ]
        ),
    )


def _build_feature_matrix(
    examples: DataFrame, terms: pa.Array
) -> tuple[np.ndarray, ...]:
    """Run ``_extract_features`` on the executors and collect the small sparse matrix along with each row's target."""

    def featurise(batches: Batches) -> Batches:
        for batch in batches:
            row_idx, feature_idx, values = _extract_features(batch["text"], terms)
            columns = {name: batch[name].take(row_idx) for name in ("key", "target")}
            yield pa.record_batch({**columns, "feature": feature_idx, "value": values})

    keyed_df = examples.withColumn("key", xxhash64("text"))
    features_df = map_slices(
        keyed_df, featurise, "key bigint, target double, feature bigint, value double"
    )
    keys, targets, feature_idx, values = _collect_sorted_columns(
        features_df, ["key", "feature"]
    )
    _, first_idx, row_idx = np.unique(keys, return_index=True, return_inverse=True)
    return row_idx, feature_idx, values, targets[first_idx]


def _fit_weights(examples: DataFrame, terms: pa.Array) -> np.ndarray:
    """Fit logistic regression weights with RMSProp."""
    row_idx, feature_idx, values, targets = _build_feature_matrix(examples, terms)
    # Regularize towards a prior that classifies every text as clean.
    prior = np.append(np.zeros(len(terms) + 1), -3.0)
    weights = prior.copy()
    squared_grads = np.full(len(prior), 1e-6)
    for _ in range(_STEPS):
        errors = logistic(np.bincount(row_idx, values * weights[feature_idx])) - targets
        gradient = np.bincount(
            feature_idx, values * errors[row_idx], len(weights)
        ) + _PENALTY * (weights - prior)
        squared_grads = 0.95 * squared_grads + gradient**2
        weights -= _STEP_SIZE * gradient / np.sqrt(squared_grads + 1)
    return weights


def _collect_sorted_columns(df: DataFrame, sort_cols: list[str]) -> list[np.ndarray]:
    """Collect a bounded DataFrame as NumPy columns, sorted so that floating-point sums are deterministic."""
    return [
        column.to_numpy()
        for column in df.toArrow()
        .sort_by([(name, "ascending") for name in sort_cols])
        .columns
    ]
