"""Toxicity scoring with weak supervision (Ratner et al., NeurIPS 2016).

Lexicon and regex voters (labeling functions) run over the full corpus. A generative label model estimates their
accuracies and correlations and assigns each document a posterior label, which is used to train a logistic regression.
Manual labels are optional: they are used to mine additional lexicon voters and to anchor the label model.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from firmlake.llm.batches import to_list_array, chunk_texts
from firmlake.llm.label_model import LabelModel, fit_label_model, logistic
from firmlake.llm.lexicons import CHUNK_BYTES, mine_terms
from firmlake.llm.voters import STOCK_VOTERS, Observations, Voter
from firmlake.operators.skew import repartition_if_small
from firmlake.sources.files import materialized

# The label model is fitted on one row per distinct vote pattern, so this bounds the data collected to the driver.
MAX_VOTERS = 20
_MINED_VOTERS = 5
_OBSERVATION_SCHEMA = "votes bigint, n_words bigint, hits array<int>, terms array<int>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Sample size limits and thresholds for training. Votes are always counted over all documents and labels.

    Lexicons are mined from at most ``mining_rows`` labeled documents, and the classifier is fitted on at most
    ``classifier_rows`` documents with posterior labels. A mined term needs ``voter_evidence`` nats of evidence to be
    included in a voter, and half that to be used as a feature.
    """

    mining_rows: int = 20_000
    classifier_rows: int = 50_000
    voter_evidence: float = 10.0
    max_terms: int = 1000
    max_candidates: int = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over voter hits and term features, with the label model that produced its training labels."""

    voters: tuple[Voter, ...]
    terms: tuple[str, ...]
    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null text is scored as an empty string."""

        @arrow_udf("double")
        def toxicity_udf(texts: pa.Array) -> pa.Array:
            logits = []
            for chunk in chunk_texts(texts, CHUNK_BYTES):
                observations = Observations.of(texts[chunk], self.voters, self.terms)
                logits.append(
                    _Features(observations, self.voters, len(self.terms)).times(
                        self.weights
                    )
                )
            return pa.array(logistic(np.concatenate(logits)))

        return toxicity_udf(text)


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    voters: Sequence[Voter] = STOCK_VOTERS,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a toxicity model on ``docs_df`` and ``labels_df`` (``doc_id``, ``toxic``), which may be empty.

    Labels other than 0 and 1 are ignored, and the maximum is used when an id has several. If there are no documents,
    the model classifies everything as non-toxic.
    """
    texts_df = docs_df.select("doc_id", "text")
    labels_df = (
        labels_df.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    labels_df = materialized(labels_df.join(texts_df, "doc_id", "left_semi"))
    sampled_labels_df = broadcast(
        labels_df.orderBy(xxhash64("doc_id")).limit(settings.mining_rows)
    )
    examples_df = materialized(
        texts_df.join(sampled_labels_df, "doc_id").select("text", "label").distinct()
    )
    mined_terms = mine_terms(
        examples_df,
        settings.voter_evidence / 2,
        settings.max_terms,
        settings.max_candidates,
    )
    voters = _with_derived_voters(voters, mined_terms, settings.voter_evidence)
    terms = tuple(
        dict.fromkeys(
            [*(term for voter in voters for term in voter.terms), *mined_terms]
        )
    )

    observations_df = materialized(
        _extract_observations(
            repartition_if_small(texts_df, docs_df), voters, terms
        ).join(labels_df, "doc_id", "left")
    )
    pattern_counts = observations_df.groupBy("votes", "label").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    votes = pattern_counts["votes"].to_numpy()[:, None] >> np.arange(len(voters)) & 1
    prior_weights = np.array([voter.leaning for voter in voters], float)
    label_model = fit_label_model(
        votes, pattern_counts["count"].to_numpy(), _known(pattern_counts), prior_weights
    )

    sample = (
        observations_df.orderBy(xxhash64("doc_id", lit(1)), "votes")
        .limit(settings.classifier_rows)
        .toArrow()
    )
    hits = sample["hits"].combine_chunks().flatten().to_numpy().reshape(-1, len(voters))
    observations = Observations(
        sample["n_words"].to_numpy(), hits, sample["terms"].combine_chunks()
    )
    known_labels = _known(sample)
    posterior = np.where(
        np.isnan(known_labels),
        label_model.posterior(observations.votes(voters)),
        known_labels,
    )
    return ToxicityModel(
        voters,
        terms,
        label_model,
        _fit_logistic(_Features(observations, voters, len(terms)), posterior),
    )


def _with_derived_voters(
    voters: Sequence[Voter], mined_terms: Mapping[str, float], min_evidence: float
) -> tuple[Voter, ...]:
    """Append lexicon voters for the mined terms, strongest first, and two aggregate voters over all abusive terms."""
    selected_terms = np.array(
        [term for term, evidence in mined_terms.items() if evidence >= min_evidence],
        object,
    )
    lexicons = [
        tuple(terms)
        for terms in np.array_split(selected_terms, _MINED_VOTERS)
        if len(terms)
    ]
    voters = (
        *voters,
        *(Voter(f"mined_{rank}", 5, terms) for rank, terms in enumerate(lexicons, 1)),
    )
    abusive_terms = tuple(
        term for voter in voters if voter.leaning > 0 for term in voter.terms
    )
    voters += (
        Voter("repeated_abuse", 3, abusive_terms, min_hits=2),
        Voter("dense_abuse", 2, abusive_terms, min_share=0.005),
    )
    if len(voters) > MAX_VOTERS:
        raise ValueError(
            f"at most {MAX_VOTERS - _MINED_VOTERS - 2} voters can be given"
        )
    return voters


def _extract_observations(
    texts_df: DataFrame, voters: Sequence[Voter], terms: Sequence[str]
) -> DataFrame:
    def apply_voters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in chunk_texts(batch["text"], CHUNK_BYTES)
        ):
            observations = Observations.of(rows["text"], voters, terms)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "votes": observations.votes(voters) @ (1 << np.arange(len(voters))),
                    "n_words": observations.n_words,
                    "hits": to_list_array(
                        np.full(len(rows), len(voters)), observations.hits.ravel()
                    ),
                    "terms": observations.terms,
                }
            )

    return texts_df.mapInArrow(
        apply_voters,
        f"{texts_df.select('doc_id').schema.toDDL()}, {_OBSERVATION_SCHEMA}",
    )


def _known(table: pa.Table) -> np.ndarray:
    return table["label"].cast(pa.float64()).fill_null(np.nan).to_numpy()


class _Features:
    """A sparse design matrix in COO format: intercept, text length, per-voter votes and hits, and per-term evidence."""

    def __init__(
        self, observations: Observations, voters: Sequence[Voter], num_terms: int
    ):
        log_length = np.log1p(observations.n_words / 100)
        dense = np.column_stack(
            [
                np.ones(len(log_length)),
                log_length,
                observations.votes(voters),
                np.log1p(observations.hits),
            ]
        )
        rows, columns = np.nonzero(dense)
        occurrences = (
            observations.terms.value_parent_indices().to_numpy() * num_terms
            + observations.terms.flatten().to_numpy()
        )
        flat_indices, counts = np.unique(occurrences, return_counts=True)
        self.shape = len(dense), dense.shape[1] + num_terms
        self.rows = np.concatenate([rows, flat_indices // max(num_terms, 1)])
        self.columns = np.concatenate(
            [columns, dense.shape[1] + flat_indices % max(num_terms, 1)]
        )
        self.values = np.concatenate([dense[rows, columns], np.log1p(counts)])

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_values[self.rows], self.shape[1]
        )


def _fit_logistic(
    features: _Features,
    targets: np.ndarray,
    l2_penalty: float = 0.3,
    num_steps: int = 400,
) -> np.ndarray:
    """Fit logistic regression on soft labels with Adam, L2-regularized toward a constant non-toxic prediction."""
    prior_weights = np.zeros(features.shape[1])
    prior_weights[0] = -3.0
    weights = prior_weights.copy()
    momentum = 0.0
    variance = 0.0
    for step in range(1, num_steps + 1):
        errors = logistic(features.times(weights)) - targets
        gradient = features.transposed_times(errors) + l2_penalty * (
            weights - prior_weights
        )
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        weights -= 0.2 * (1 - step / num_steps) * momentum / (np.sqrt(variance) + 1e-9)
    return weights
