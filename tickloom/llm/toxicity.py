"""Find toxic passages as maximal-scoring segments, and score documents by their significance.

Each term is scored by its toxic-to-clean log-odds, smoothed with a Dirichlet prior (Monroe et al.,
2008). A single linear scan finds all maximal segments of a text (Ruzzo and Tompa, 1999). In clean
text, segment scores follow an extreme value distribution (Karlin and Altschul, 1990), which gives
each a length-adjusted p-value. The p-values are combined into a toxicity probability.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tickloom.llm.batches import (
    chunk_texts,
    offsets_to_run_ids,
    split_terms,
    run_start_mask,
)
from tickloom.llm.corpus import sample_labelled_texts
from tickloom.llm.logistic import fit_logistic, sigmoid
from tickloom.runtime.scratch import working_tables

THRESHOLD = 0.5
SIGNIFICANCE = 0.05

_N_FOLDS = 5
_COUNT_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(_N_FOLDS)
]
_MAX_TERM_CHARS = 64

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_RESULT_TYPE = pa.struct({"score": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)})


class Segment(NamedTuple):
    """A half-open range of terms ``[start, end)`` and the sum of their scores."""

    start: int
    end: int
    score: float


class _CandidateSegment(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    # Stack index of the nearest earlier candidate with a lower total_before, or -1 if none.
    lower: int


def maximal_segments(
    positions: Sequence[int], scores: Sequence[float], background: float
) -> list[Segment]:
    """Find all maximal segments, given positive ``scores`` at ``positions`` and ``background`` elsewhere."""
    stack: list[_CandidateSegment] = []
    total, prev_position = 0.0, -1
    for position, score in zip(positions, scores):
        start = position
        total_before = total + background * (position - prev_position - 1)
        total = total_before + score
        prev_position = position
        lower_idx = len(stack) - 1
        while lower_idx >= 0:
            candidate = stack[lower_idx]
            if candidate.total_before < total_before:
                if candidate.total_after >= total:
                    break
                start = candidate.start
                total_before = candidate.total_before
                del stack[lower_idx:]
            lower_idx = candidate.lower
        stack.append(
            _CandidateSegment(start, position + 1, total_before, total, lower_idx)
        )
    return [Segment(c.start, c.end, c.total_after - c.total_before) for c in stack]


@dataclass(frozen=True)
class TermScores:
    """Positive ``log_odds`` for discriminative ``terms``; others get the negative ``background``."""

    terms: pa.Array
    log_odds: np.ndarray
    background: float

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, list[Segment]]]:
        """Yield the term count and maximal segments of each text."""
        for chunk in chunk_texts(texts):
            terms = split_terms(texts[chunk])
            term_ids = (
                pc.index_in(terms.distinct, self.terms)
                .fill_null(-1)
                .to_numpy()[terms.codes]
            )
            hits = np.flatnonzero(term_ids >= 0)
            hits_by_text = np.split(hits, np.searchsorted(hits, terms.offsets[1:-1]))
            for start, end, text_hits in zip(
                terms.offsets, terms.offsets[1:], hits_by_text
            ):
                positions = (text_hits - start).tolist()
                scores = self.log_odds[term_ids[text_hits]].tolist()
                yield int(end - start), maximal_segments(
                    positions, scores, self.background
                )


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null model: clean text has ``rate * exp(-decay * s)`` segments per term scoring above ``s``."""

    rate: float
    decay: float

    def surprise(self, score: float, n_terms: int) -> float:
        """Return the negative log p-value of a segment score in a clean text of this length."""
        log_expected = math.log(self.rate * n_terms) - self.decay * score
        if log_expected < -30:
            return -log_expected
        return -math.log(-math.expm1(-math.exp(log_expected)))

    def evidence(self, scores: Sequence[float], n_terms: int) -> float:
        """Return log1p of the total surprisal of the best segment and all other significant ones."""
        best, *others = sorted(
            (self.surprise(s, n_terms) for s in scores), reverse=True
        ) or [0.0]
        return math.log1p(best + sum(s for s in others if s > -math.log(SIGNIFICANCE)))


@dataclass(frozen=True)
class ToxicityModel:
    scores: TermScores
    extremes: ExtremeValueDistribution
    intercept: float
    slope: float

    def rate(self, texts: pa.Array) -> pa.Array:
        results = []
        for text, (n_terms, segments) in zip(texts, self.scores.scan(texts)):
            evidence = self.extremes.evidence(
                [segment.score for segment in segments], n_terms
            )
            score = (
                float(sigmoid(self.intercept + self.slope * evidence))
                if segments
                else 0.0
            )
            results.append((score, self._passages(text, n_terms, segments)))
        return pa.array(results, _RESULT_TYPE)

    def _passages(
        self, text: pa.Scalar, n_terms: int, segments: list[Segment]
    ) -> list[tuple]:
        with_p_values = (
            (s, math.exp(-self.extremes.surprise(s.score, n_terms))) for s in segments
        )
        significant = [
            (segment, p_value)
            for segment, p_value in with_p_values
            if p_value < SIGNIFICANCE
        ]
        if not significant:
            return []
        spans = [
            term.span() for term in regex.finditer(r"[\p{L}\p{M}\p{N}]+", text.as_py())
        ]
        last_idx = len(spans) - 1
        return [
            (
                spans[min(start, last_idx)][0],
                spans[min(end - 1, last_idx)][1],
                score,
                p_value,
            )
            for (start, end, score), p_value in significant
        ]


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_labelled: int = 100_000,
    max_terms: int = 50_000,
    prior: float = 1.0,
) -> ToxicityModel:
    """Train on up to ``max_labelled`` documents labelled in ``labels_df`` (``doc_id, toxic``).

    Texts are deduplicated and each term counts once per text. ``prior`` is the Dirichlet
    pseudo-count per term. The model keeps up to ``max_terms`` terms significantly associated with
    toxic texts, allowing for multiple testing, and is calibrated on out-of-fold scores.
    Unless both classes are present, it scores every text 0.
    """
    labelled_df = sample_labelled_texts(docs_df, labels_df, "toxic", max_labelled)
    fold = F.pmod(F.xxhash64("text"), F.lit(_N_FOLDS))
    with working_tables(docs_df.sparkSession) as save:
        deduplicated_df = labelled_df.groupBy("text").agg(F.max("label").alias("label"))
        texts_df = save(deduplicated_df.withColumn("fold", fold))
        schema = ", ".join(
            ["term string", *(f"{name} long" for name in _COUNT_COLUMNS)]
        )
        sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS]
        counts_df = save(
            texts_df.mapInArrow(_count_terms, schema).groupBy("term").agg(*sum_exprs)
        )
        *scores_by_fold, term_scores = _fit_term_scores(counts_df, max_terms, prior)
        out_of_fold_df = texts_df.mapInArrow(
            lambda batches: _scan_out_of_fold(batches, scores_by_fold),
            "label int, n_terms long, scores array<double>",
        )
        return _calibrate(
            term_scores, save(out_of_fold_df).limit(max_labelled).toArrow().to_pylist()
        )


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score, passages`` for each row of ``docs_df``, without truncating text.

    ``passages`` lists all significant segments, with code point offsets. Texts with no
    discriminative term, including null and empty ones, score 0. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input returns an empty result.
    """
    return docs_df.select("doc_id", _build_score_column(model).alias("rating")).select(
        "doc_id", "rating.*"
    )


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs_df`` to rows whose :func:`score_toxicity` score is below ``threshold``."""
    return docs_df.where(_build_score_column(model)["score"] < threshold)


def _build_score_column(model: ToxicityModel) -> Column:
    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def score_udf(texts: pa.Array) -> pa.Array:
        return model.rate(texts)

    return score_udf("text")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency by label and fold, one batch per chunk."""
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            rows = batch[chunk]
            terms = split_terms(rows["text"])
            term_row_keys = np.sort(
                terms.codes.astype(np.int64) * len(rows)
                + offsets_to_run_ids(terms.offsets)
            )
            term_idx, row_idx = np.divmod(
                term_row_keys[run_start_mask(term_row_keys)], len(rows)
            )
            column_idx = (
                rows["label"].to_numpy() * _N_FOLDS + rows["fold"].to_numpy()
            )[row_idx]
            counts = np.zeros((len(_COUNT_COLUMNS), len(terms.distinct)), np.int64)
            np.add.at(counts, (column_idx, term_idx), 1)
            yield pa.record_batch([terms.distinct, *counts], ["term", *_COUNT_COLUMNS])


def _fit_term_scores(
    counts_df: DataFrame, max_terms: int, prior: float
) -> list[TermScores]:
    """Fit term scores with each fold held out in turn, followed by a final fit on all folds."""
    n_clean, n_toxic = (
        sum(map(F.col, cols))
        for cols in (_COUNT_COLUMNS[:_N_FOLDS], _COUNT_COLUMNS[_N_FOLDS:])
    )
    n_tested, *sums = counts_df.agg(
        F.count_if(n_clean + n_toxic > 2),
        *(F.zeroifnull(F.sum(name)) for name in _COUNT_COLUMNS),
    ).first()
    totals = np.reshape(sums, (2, _N_FOLDS))
    expected = (n_clean + n_toxic) * float(totals[1].sum() / max(totals.sum(), 1))
    candidates = (
        counts_df.where(
            (n_toxic > 1) & (n_toxic > expected) & (F.length("term") <= _MAX_TERM_CHARS)
        )
        .orderBy(((n_toxic - expected) / F.sqrt(expected + 1)).desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms = candidates["term"].combine_chunks()
    counts_by_fold = np.reshape(
        [candidates[name].to_numpy() for name in _COUNT_COLUMNS],
        (2, _N_FOLDS, len(terms)),
    )
    min_z = -NormalDist().inv_cdf(1 / max(n_tested, 20))
    return [
        _select_discriminative_terms(
            terms,
            counts_by_fold[:, train_mask].sum(1),
            totals[:, train_mask].sum(1),
            prior,
            min_z,
        )
        for train_mask in (
            np.arange(_N_FOLDS) != held_out for held_out in range(_N_FOLDS + 1)
        )
    ]


def _select_discriminative_terms(
    terms: pa.Array, counts: np.ndarray, totals: np.ndarray, prior: float, min_z: float
) -> TermScores:
    """Select toxic terms by G-test. ``counts`` rows are (clean, toxic); ``totals`` covers all terms."""
    if not totals.all():
        return TermScores(terms[:0], np.zeros(0), 0.0)
    class_shares = (totals / totals.sum())[:, None]
    clean_rate, toxic_rate = (counts + prior * class_shares) / totals[:, None]
    log_odds = np.log(toxic_rate / clean_rate)
    expected = np.maximum(counts.sum(0), 1) * class_shares
    deviance = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(0)
    is_discriminative = (deviance > min_z**2) & (log_odds > 1)
    clean_background, toxic_background = (
        totals - counts[:, is_discriminative].sum(1) + prior * class_shares[:, 0]
    ) / totals
    return TermScores(
        terms.filter(is_discriminative),
        log_odds[is_discriminative],
        math.log(toxic_background / clean_background),
    )


def _scan_out_of_fold(
    batches: Iterator[pa.RecordBatch], scores_by_fold: list[TermScores]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fold, term_scores in enumerate(scores_by_fold):
            rows = batch.filter(pc.equal(batch["fold"], fold))
            scan_results = list(term_scores.scan(rows["text"]))
            scores = [
                [segment.score for segment in segments] for _, segments in scan_results
            ]
            yield pa.record_batch(
                {
                    "label": rows["label"],
                    "n_terms": pa.array(
                        [n_terms for n_terms, _ in scan_results], pa.int64()
                    ),
                    "scores": pa.array(scores, pa.list_(pa.float64())),
                }
            )


def _calibrate(term_scores: TermScores, scored_rows: list[dict]) -> ToxicityModel:
    """Fit the extreme value distribution on clean texts, then a logistic regression on all texts.

    One pseudo-observation of score 1 acts as a prior: in theory, true log-odds decay at rate 1.
    """
    clean_rows = [row for row in scored_rows if not row["label"]]
    segment_scores = [1.0, *(score for row in clean_rows for score in row["scores"])]
    n_clean_terms = 1 + sum(row["n_terms"] for row in clean_rows)
    null_dist = ExtremeValueDistribution(
        len(segment_scores) / n_clean_terms,
        len(segment_scores) / math.fsum(segment_scores),
    )
    examples = sorted(
        (null_dist.evidence(row["scores"], row["n_terms"]), row["label"])
        for row in scored_rows
    )
    evidence, label = np.reshape(examples, (-1, 2)).T
    intercept, (slope,) = fit_logistic(
        evidence[:, None], label, np.ones(len(label)), penalty=0.1
    )
    return ToxicityModel(term_scores, null_dist, intercept, float(slope))
