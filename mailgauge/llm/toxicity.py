"""Toxicity classifier trained on confirmed toxic texts and unlabelled texts. No negative labels are required.

Uses the risk estimator from Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative
risk estimator" (2017). A text's *terms* are its lowercased words plus the prefixes and suffixes of longer words,
which generalise to unseen word forms. The model is linear in binary *features*: a term is present, or it repeats
at some minimum frequency. A word that is harmless on its own can therefore still signal toxicity when used often.
"""

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgauge.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    split_words,
    iter_text_chunks,
)
from mailgauge.llm.frames import column
from mailgauge.scratch import materialize, collect_metrics

_PREFIX_LETTERS, _SUFFIX_LETTERS = (5, 7), (5,)
# Minimum term count and minimum relative term frequency for each feature level.
_LEVELS = ((1, 0.0), (2, 1 / 512), (2, 1 / 128), (2, 1 / 32))
# Fraction of features dropped at each step, so that texts with only one or two features are also detected.
_DROPOUT = 0.5
# Minimum estimated precision for a feature to be selected, allowing for one standard error.
_MIN_PRECISION = 0.75
_STEPS, _STEP_SIZE, _WEIGHT_DECAY = 400, 0.1, 1e-5


class LexicalFeature(NamedTuple):
    term: str
    level: int


def _join_affix(prefix: pa.Array | str, suffix: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(prefix, suffix, "-")


def _extract_features(
    texts: pa.Array, lexicon: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lexicon (all terms found, by default) and the sorted, distinct (text index, feature code) pairs.

    A feature code is ``term_id * len(_LEVELS) + level``.
    """
    tokens = split_words(texts)
    encoded = tokens.values.dictionary_encode()
    parts = pc.split_pattern_regex(
        pc.utf8_lower(encoded.dictionary.cast(pa.string())), r"[^\pL\pM\pN]+"
    )
    words, token_ids = parts.flatten(), pc.list_parent_indices(parts).to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    variants = [(lengths > 0, words)]
    variants += [
        (lengths > size, _join_affix(pc.utf8_slice_codeunits(words, 0, size), ""))
        for size in _PREFIX_LETTERS
    ]
    variants += [
        (lengths > size, _join_affix("", pc.utf8_slice_codeunits(words, -size)))
        for size in _SUFFIX_LETTERS
    ]
    terms = pa.concat_arrays([values.filter(mask) for mask, values in variants])
    token_ids = np.concatenate([token_ids[mask] for mask, _ in variants])

    lexicon = terms.unique() if lexicon is None else lexicon
    term_ids = pc.index_in(terms, lexicon).fill_null(-1).to_numpy()
    token_ids, term_ids = token_ids[term_ids >= 0], term_ids[term_ids >= 0]
    term_ids = term_ids[np.argsort(token_ids)]
    n_terms = np.bincount(token_ids, minlength=len(encoded.dictionary))

    codes = encoded.indices.to_numpy()
    text_idx = np.repeat(np.arange(len(texts)), np.diff(tokens.bounds)).repeat(
        n_terms[codes]
    )
    pairs = np.sort(
        text_idx << 32
        | term_ids[concat_ranges(lengths_to_offsets(n_terms)[codes], n_terms[codes])]
    )
    run_starts, counts = find_runs(pairs)
    text_idx = pairs[run_starts] >> 32
    term_ids = pairs[run_starts] & 0xFFFFFFFF
    freqs = counts / np.diff(tokens.bounds)[text_idx]
    pair_idx, levels = np.column_stack(
        [(counts >= count) & (freqs >= freq) for count, freq in _LEVELS]
    ).nonzero()
    return lexicon, text_idx[pair_idx], term_ids[pair_idx] * len(_LEVELS) + levels


class _FeatureMatcher:
    """Matches texts against a fixed list of features."""

    def __init__(self, features: Collection[LexicalFeature]):
        terms = pa.array(
            [feature.term for feature in features], pa.string()
        ).dictionary_encode()
        self.lexicon = terms.dictionary
        self.places = np.full((len(terms.dictionary), len(_LEVELS)), -1, np.int32)
        self.places[
            terms.indices.to_numpy(), [feature.level for feature in features]
        ] = np.arange(len(features))

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching (text index, feature index) pairs, ordered by text index."""
        _, text_idx, codes = _extract_features(texts, self.lexicon)
        feature_idx = self.places.ravel()[codes]
        return text_idx[feature_idx >= 0], feature_idx[feature_idx >= 0]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[LexicalFeature, float]
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1, where higher means more likely toxic. The decision threshold is 0.5.

        Long texts are not truncated. A null or empty text gets the same score as a text with no known terms. Rows
        are scored independently, so ids, duplicate rows, other columns and empty inputs need no special handling.
        """

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = _FeatureMatcher(self.weights)
            weights = np.array(list(self.weights.values()))
            for texts in batches:
                logits = np.full(len(texts), self.bias)
                for chunk in iter_text_chunks(texts):
                    text_idx, feature_idx = matcher.find(texts[chunk])
                    np.add.at(logits[chunk], text_idx, weights[feature_idx])
                yield pa.array(_sigmoid(logits))

        return toxicity(F.make_valid_utf8(text))


def minimise_pu_risk(
    example_idx: np.ndarray,
    feature_idx: np.ndarray,
    confirmed: np.ndarray,
    n_features: int,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to (example index, feature index) pairs using full-batch Adam on the sigmoid loss.

    The negative-class risk is the risk on unlabelled texts minus ``prior`` times the risk on confirmed texts. An
    estimate below zero indicates overfitting, in which case the step performs gradient ascent on it instead.
    """
    positive = prior * confirmed / confirmed.sum()
    unlabelled = ~confirmed / np.count_nonzero(~confirmed)
    parameters, momentum, variance = np.zeros((3, n_features + 1))
    rng = np.random.default_rng(0)
    for step in range(1, _STEPS + 1):
        keep_mask = rng.random(n_features) >= _DROPOUT
        weights = parameters[:-1] * keep_mask
        scores = _sigmoid(
            np.bincount(example_idx, weights[feature_idx], len(confirmed))
            + parameters[-1]
        )
        neg_risk = (unlabelled - positive) @ scores
        logit_grad = (
            (unlabelled - 2 * positive if neg_risk >= 0 else positive - unlabelled)
            * scores
            * (1 - scores)
        )
        gradient = np.append(
            np.bincount(feature_idx, logit_grad[example_idx], n_features) * keep_mask
            + _WEIGHT_DECAY * weights,
            logit_grad.sum(),
        )
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        parameters -= (
            _STEP_SIZE
            * momentum
            / (1 - 0.9**step)
            / (np.sqrt(variance / (1 - 0.99**step)) + 1e-8)
        )
        # Keep weights non-negative: benign padding can dilute a term's frequency but never offset its presence.
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _sample_ids(ids: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` ids by hash, prefiltering so that only about ``10 * size`` need to be sorted."""
    id_hash = F.pmod(F.xxhash64("id"), F.lit(1 << 40))
    return (
        ids.filter(id_hash < (1 << 40) * 10 * size / max(ids.count(), 1))
        .orderBy(id_hash, "id")
        .limit(size)
    )


def _sample_training_examples(
    texts: DataFrame, toxic_ids: DataFrame, size: int
) -> DataFrame:
    """Sample ``confirmed`` and ``unlabelled`` examples. The latter come from all texts, so the samples may overlap."""
    ids = materialize(texts.select("id").dropna().distinct())
    confirmed = _sample_ids(
        ids.join(toxic_ids.toDF("id"), "id", "left_semi"), size
    ).withColumn("confirmed", F.lit(True))
    sampled_ids = confirmed.unionByName(
        _sample_ids(ids, size).withColumn("confirmed", F.lit(False))
    )
    grouped = texts.join(F.broadcast(sampled_ids), "id").groupBy("id")
    flags = [
        F.bool_or("confirmed").alias("confirmed"),
        F.bool_or(~F.col("confirmed")).alias("unlabelled"),
    ]
    return materialize(grouped.agg(F.max("text").alias("text"), *flags))


def _select_features(
    examples: DataFrame, toxic_per_confirmed: float, max_features: int
) -> list[LexicalFeature]:
    """Select features that are significantly overrepresented in confirmed texts, correcting for multiple testing."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                lexicon, text_idx, codes = _extract_features(batch["text"][chunk])
                confirmed, unlabelled = (
                    np.asarray(batch[flag][chunk])[text_idx]
                    for flag in ("confirmed", "unlabelled")
                )
                masks = {
                    "hits": confirmed,
                    "misses": ~confirmed,
                    "anywhere": unlabelled,
                }
                totals = np.bincount(codes)
                observed = np.flatnonzero(totals)
                counts = {
                    name: np.bincount(codes[mask], minlength=len(totals))[observed]
                    for name, mask in masks.items()
                }
                term_ids, levels = np.divmod(observed, len(_LEVELS))
                yield pa.record_batch(
                    {"term": lexicon.take(term_ids), "level": levels, **counts}
                )

    counts = examples.mapInArrow(
        count_features, "term string, level long, hits long, misses long, anywhere long"
    )
    counts = materialize(
        counts.groupBy(*LexicalFeature._fields)
        .sum("hits", "misses", "anywhere")
        .toDF(*counts.columns)
    )
    hits, misses = F.col("hits"), F.col("misses")
    metrics = collect_metrics(
        counts,
        hits=F.sum(hits),
        misses=F.sum(misses),
        tried=F.count_if(hits + misses > 1),
    )
    if not all(metrics.values()):
        return []
    base_rate = metrics["hits"] / (metrics["hits"] + metrics["misses"])
    log_likelihood_ratio = sum(
        F.coalesce(count * F.log(count / (hits + misses) / expected_rate), F.lit(0))
        for count, expected_rate in [(hits, base_rate), (misses, 1 - base_rate)]
    )
    is_significant = (hits > base_rate * (hits + misses)) & (
        log_likelihood_ratio >= math.log(metrics["tried"]) - 1
    )
    is_precise = hits * toxic_per_confirmed >= _MIN_PRECISION * (
        F.col("anywhere") - F.sqrt("anywhere")
    )
    ranked = counts.filter(is_significant & is_precise).orderBy(
        log_likelihood_ratio.desc(), *LexicalFeature._fields
    )
    return [
        LexicalFeature(row.term, row.level)
        for row in ranked.limit(max_features).collect()
    ]


def fit_toxicity(
    df: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = 20_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Train a model from documents, a single-column DataFrame of confirmed toxic ids, and the toxic class prior.

    Training uses the full text of at most ``max_examples`` confirmed documents and as many sampled from the whole
    corpus. Spark selects at most ``max_terms`` features from them, counting each level of a term separately, and
    only the occurrences of those features are collected to the driver.

    - Null text is treated as empty. Rows with a null id are not sampled, and duplicate ids are sampled once.
    - Ids that match no document are ignored. If there are no confirmed documents, every text scores 0.
    - Other columns are ignored, regardless of their names.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share from 0 to 1.")
    text = F.make_valid_utf8(F.coalesce(column(text_column), F.lit("")))
    examples = _sample_training_examples(
        df.select(column(id_column).alias("id"), text.alias("text")),
        toxic_ids,
        max_examples,
    )
    sizes = collect_metrics(
        examples.drop("text"),
        **{flag: F.count_if(flag) for flag in ("confirmed", "unlabelled")},
    )
    if not sizes["confirmed"]:
        return ToxicityModel({}, -math.inf)
    features = _select_features(
        examples, prior * sizes["unlabelled"] / sizes["confirmed"], max_terms
    )

    @F.arrow_udf("array<int>")
    def find_feature_indices(texts: pa.Array) -> pa.Array:
        matcher = _FeatureMatcher(features)
        feature_lists = []
        for chunk in iter_text_chunks(texts):
            text_idx, feature_idx = matcher.find(texts[chunk])
            offsets = np.searchsorted(text_idx, np.arange(len(texts[chunk]) + 1))
            feature_lists.append(pa.ListArray.from_arrays(offsets, feature_idx))
        return pa.concat_arrays(feature_lists)

    table = (
        examples.select("id", *sizes, find_feature_indices("text").alias("cues"))
        .toArrow()
        .sort_by("id")
    )
    feature_lists = pa.concat_arrays(
        [table["cues"].filter(table[flag]).combine_chunks() for flag in sizes]
    )
    confirmed = np.repeat([flag == "confirmed" for flag in sizes], list(sizes.values()))
    example_idx = pc.list_parent_indices(feature_lists).to_numpy()
    feature_idx = feature_lists.flatten().to_numpy()
    weights, bias = minimise_pu_risk(
        example_idx, feature_idx, confirmed, len(features), prior
    )
    return ToxicityModel(
        {
            feature: weight
            for feature, weight in zip(features, weights.tolist())
            if weight
        },
        bias,
    )
