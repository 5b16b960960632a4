"""Text quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the positives, and no negative examples are needed. Unlabelled text is a
mixture of positives, whose fraction is the class *prior*, and negatives. The loss on negatives is
therefore the unlabelled loss minus ``prior`` times the trusted loss. A flexible model can overfit
and drive this unbiased estimate below zero, so it is constrained to be non-negative (Kiryo, Niu,
du Plessis and Sugiyama, 2017).

The prior is estimated first, using a classifier trained to separate trusted from unlabelled
documents. Its top-scoring bin contains almost no negatives, so the ratio of the two groups'
fractions in that bin gives the prior (best-bin estimation; Garg, Wu, Smola, Balakrishnan and
Lipton, 2021).

Training uses every unlabelled row. Each task runs gradient descent on one shard, and the weights
are averaged after every pass (parameter mixing; McDonald, Hall and Mann, 2010). The first pass is a
warm-up that only separates the two groups: the PU loss saturates for scores near 1, so a rare type
of low-quality text that started there would never be corrected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, first, lit, md5, pmod, unhex

from ranksieve.llm.quality_features import (
    FEATURE_DTYPE,
    Projection,
    cross_products,
    text_features,
)
from ranksieve.llm.quality_network import (
    N_STEPS,
    Network,
    LossGradientFn,
    non_negative_risk_slopes,
    separation_slopes,
)
from ranksieve.llm.texts import annotate, to_valid_text
from ranksieve.operators.skew import lookup_join
from ranksieve.workspace import materialize, measure, scratch

_STEPS_PER_PASS = N_STEPS // 5
_SHARD_ROWS = 1 << 15

# One record per distinct text. "draw" is a random key, big-endian so raw row bytes sort by it.
_ROW = np.dtype([("draw", ">u8"), ("trusted", "?"), ("features", FEATURE_DTYPE)])

_SCORE_BINS = 1000

# Minimum fraction of trusted documents in the top bin used to estimate the prior.
_MIN_TOP_SHARE = 0.5

# Maximum margin between the estimated prior and its upper confidence bound.
_MAX_CAUTION = 0.1


class _FeatureShards:
    """Deduplicated feature rows, hash-partitioned into bounded-size arrays stored in Spark."""

    def __init__(self, df: DataFrame, n_shards: int):
        row_expr = "concat(substr(digest, 1, 8), if(trusted, X'01', X'00'), features)"
        shards = (
            df.withColumn("shard", pmod(F.hash("digest"), lit(n_shards)))
            .repartitionById(n_shards, "shard")
            .groupBy("shard")
            .agg(
                expr(f"listagg({row_expr}) WITHIN GROUP (ORDER BY digest) AS rows"),
                *(expr("count(*) AS n_rows"), expr("count_if(trusted) AS n_trusted")),
            )
        )
        self._table, totals = measure(
            shards, materialize, n_rows="sum(n_rows)", n_trusted="sum(n_trusted)"
        )
        self.n_rows = totals["n_rows"]
        self.n_trusted = totals["n_trusted"]

    def _map(self, func: Callable[[np.ndarray], dict], schema: str) -> DataFrame:
        def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in (shard for batch in batches for shard in batch["rows"]):
                yield pa.record_batch(func(np.frombuffer(shard.as_buffer(), _ROW)))

        return self._table.select("rows").mapInArrow(map_shards, schema)

    def sum_of(self, func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply ``func`` to each shard and return the flattened element-wise sum.

        The result is rounded to single precision to mask differences caused by summation order.
        """

        def compute_entries(rows: np.ndarray) -> dict:
            values = np.ravel(func(rows)).astype(np.float64)
            return {"place": np.arange(len(values)), "value": values}

        sums = (
            self._map(compute_entries, "place BIGINT, value DOUBLE")
            .groupBy("place")
            .sum("value")
        )
        return np.array(sums.toArrow().sort_by("place")[1], np.float32).astype(
            np.float64
        )

    def trusted_sample(self, n_rows: int) -> np.ndarray:
        """Return up to ``n_rows`` trusted rows with the lowest random keys.

        Shards are prefiltered, so they emit only about twice that many rows.
        """
        threshold = 2.0**64 * (2 * n_rows + 50) / self.n_trusted

        def select_candidates(rows: np.ndarray) -> dict:
            candidates = rows[rows["trusted"] & (rows["draw"] < threshold)]
            return {"row": pa.array([row.tobytes() for row in candidates], pa.binary())}

        sample = (
            self._map(select_candidates, "row BINARY")
            .orderBy("row")
            .limit(n_rows)
            .toArrow()
        )
        return np.frombuffer(b"".join(sample["row"].to_pylist()), _ROW)


class _Trainer:
    """Fits networks on a sample of the trusted rows and on all shards."""

    def __init__(self, shards: _FeatureShards, sample_rows: int, seed: int):
        gram_matrix = shards.sum_of(lambda rows: cross_products(rows["features"]))
        self.projection = Projection.fit(
            gram_matrix.reshape(math.isqrt(len(gram_matrix)), -1)
        )
        sample = shards.trusted_sample(sample_rows)
        self._trusted = self.projection.inputs(sample["features"])
        self._halves = sample["draw"] % 2
        self._shards, self._start = shards, Network.untrained(
            self._trusted.shape[1], seed
        )

    def fit(self, loss_grad_fn: LossGradientFn, *folds: Sequence[int]) -> list[Network]:
        """Train one network per fold. Each fold lists the halves of the data (0, 1) to train on."""
        projection = self.projection
        n_rows = self._shards.n_rows
        trusted_by_fold = [self._trusted[np.isin(self._halves, fold)] for fold in folds]

        def train_on_shard(
            networks: list[Network], steps: range, rows: np.ndarray
        ) -> np.ndarray:
            inputs = projection.inputs(rows["features"])
            grad_fn = loss_grad_fn if steps.start else separation_slopes
            states = [
                network.descended(
                    grad_fn, trusted, inputs[np.isin(rows["draw"] % 2, fold)], steps
                ).state
                for network, trusted, fold in zip(networks, trusted_by_fold, folds)
            ]
            return np.array(states) * (len(rows) / n_rows)

        networks = [self._start] * len(folds)
        for start_step in range(0, N_STEPS, _STEPS_PER_PASS):
            steps = range(start_step, start_step + _STEPS_PER_PASS)
            averaged_states = self._shards.sum_of(
                partial(train_on_shard, networks, steps)
            )
            networks = list(
                map(Network, averaged_states.reshape(-1, *self._start.state.shape))
            )
        return networks

    def held_out_histograms(self) -> np.ndarray:
        """Return out-of-fold score histograms of trusted rows and all rows, highest score first."""
        projection = self.projection
        classifiers = self.fit(separation_slopes, [1], [0])

        def compute_histograms(rows: np.ndarray) -> np.ndarray:
            inputs = projection.inputs(rows["features"])
            even_scores, odd_scores = (
                classifier.score(inputs) for classifier in classifiers
            )
            bins = (
                (1 - np.where(rows["draw"] % 2, odd_scores, even_scores)) * _SCORE_BINS
            ).astype(int)
            groups = bins[rows["trusted"]], bins
            return np.array(
                [np.bincount(group, minlength=_SCORE_BINS + 1) for group in groups]
            )

        return self._shards.sum_of(compute_histograms).reshape(2, -1)


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the positive class prior from two score histograms, ordered highest score first.

    Selects the bin by its ratio's upper confidence bound and returns the lower bound: a slight
    underestimate is harmless, while an overestimate lets bad rows pass. A large underestimate
    rejects good rows, so the margin is capped and small samples with wide intervals give a high
    prior. Trusted rows are a subset of the unlabelled rows, so their fraction is the minimum.
    """
    sizes = np.array([[trusted.sum()], [unlabelled.sum()]])
    if not sizes.all():
        return 1.0
    fractions = np.cumsum([trusted, unlabelled], axis=1) / sizes
    fractions = fractions[:, (fractions[0] >= _MIN_TOP_SHARE) & (fractions[1] > 0)]
    ratios = fractions[1] / fractions[0]
    margins = (
        2
        * ratios
        * np.sqrt(((1 - fractions + 1 / sizes) / (fractions * sizes)).sum(axis=0))
    )
    best_bin = np.argmin(ratios + margins)
    prior = (
        ratios[best_bin] + margins[best_bin] - min(2 * margins[best_bin], _MAX_CAUTION)
    )
    return float(np.clip(prior, trusted.sum() / unlabelled.sum(), 1))


def _has_words(features: np.ndarray) -> np.ndarray:
    return features["statistics"][:, 0] > 0


@dataclass(frozen=True)
class QualityModel:
    """The estimated class prior and, if training data was available, the fitted model."""

    prior: float = 1.0
    projection: Projection | None = None
    network: Network | None = None

    def describe(self, texts: pa.Array) -> dict:
        """Return the quality score of each text."""
        features = text_features(texts)
        scores = (
            self.network.score(self.projection.inputs(features))
            if self.network
            else 1.0
        )
        return {"score": scores * _has_words(features)}


def fit_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    *,
    sample_rows: int = 20_000,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a quality model on unlabelled ``docs``, with those in ``trusted_ids`` as positives.

    The networks are trained on all unlabelled feature rows and at most ``sample_rows`` trusted
    rows. The prior is estimated over all documents, each scored by a network trained on the other
    half. Text is the model's only input.

    Texts are deduplicated so that heavily duplicated ones cannot dominate training. Texts without
    words are skipped, and null, duplicate and unknown trusted ids are ignored. If no trusted text
    remains, the model accepts every text that contains a word.
    """

    def extract_features(texts: pa.Array) -> dict:
        features = text_features(texts)
        records = zip(features, _has_words(features))
        return {
            "features": [
                record.tobytes() if has_words else None for record, has_words in records
            ]
        }

    texts = docs.select(col(id_col).alias("id"), to_valid_text(text_col).alias("text"))
    digest = unhex(md5(concat(lit(f"{seed} "), "text"))).alias("digest")
    ids = trusted_ids.select(col(id_col).alias("id")).distinct()
    # Join only the digests to the trusted ids; the features are thirty times as large.
    trusted_digests = lookup_join(texts.select("id", digest), ids, "id").selectExpr(
        "digest", "true AS trusted"
    )
    featurized = annotate(texts, "text", extract_features, "features BINARY").select(
        digest, "features"
    )
    deduplicated = (
        featurized.unionByName(trusted_digests, allowMissingColumns=True)
        .groupBy("digest")
        .agg(
            *(
                first(name, ignorenulls=True).alias(name)
                for name in ("features", "trusted")
            )
        )
        .filter("features IS NOT NULL")
    )
    with scratch(docs.sparkSession):
        shards = _FeatureShards(deduplicated, texts.count() // _SHARD_ROWS + 1)
        if not shards.n_trusted:
            return QualityModel()
        trainer = _Trainer(shards, sample_rows, seed)
        prior = estimate_prior(*trainer.held_out_histograms())
        (network,) = trainer.fit(partial(non_negative_risk_slopes, prior=prior), [0, 1])
    return QualityModel(prior, trainer.projection, network)


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column in [0, 1], where higher means more similar to the trusted texts.

    Null texts and texts without words score 0. Texts are never truncated, and scoring uses under
    40 bytes of memory per character.
    """
    return annotate(docs, text_col, model.describe, "score DOUBLE")
