"""Language identification by Bayesian fusion of a page's text and metadata.

    P(language | page)  ~  P(text | language) * P(declaration | language) * P(language | host)

The first factor is a naive Bayes model over byte trigrams. The others are estimated from the corpus itself by
aggregating the text-only predictions. A host's language distribution is smoothed towards its domain's, the
domain's towards its top-level domain's (TLD), and the TLD's towards the corpus distribution and the language
of its country. A declared language is weighted by how well it agrees with the texts that declare it.
Text evidence therefore dominates for long texts, while metadata resolves short or ambiguous ones.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.columns import ColumnOrName, as_column, let
from sluiceway.llm.frames import (
    join_lookup,
    unique_column_name,
    limit_arrow_batches,
    with_results,
    working_tables,
)
from sluiceway.llm.texts import (
    list_array,
    slice_by_bytes,
    segment_sums,
    text_bytes,
    text_udf,
)
from sluiceway.operators.joins import join_by_key
from sluiceway.sources.scratch import materialize

UNDETERMINED = "und"

# Maps each language to the country-code TLDs where most pages are written in it.
COUNTRY_SUFFIXES = {
    "de": ["at", "de"],
    "en": ["au", "ie", "nz", "uk", "us"],
    "es": ["ar", "cl", "es", "mx", "pe"],
    "fr": ["fr"],
    "it": ["it"],
    "ja": ["jp"],
    "ko": ["kr"],
    "nl": ["nl"],
    "pl": ["pl"],
    "pt": ["br", "pt"],
    "ru": ["ru"],
    "sv": ["se"],
    "tr": ["tr"],
    "zh": ["cn", "tw"],
}

_FEATURE_BITS = 16
_FEATURES = 2**_FEATURE_BITS
_FOREIGN_SHARE = 0.05
_PRIOR_PSEUDOCOUNT = 20.0
_HINT_RELIABILITY = 0.8
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)
_SUFFIX_PATTERN = r"(?<=\.)[a-z]+$"
_DOMAIN_PATTERN = r"[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"


class LanguageModel(NamedTuple):
    """Log-likelihood ratios for each language and hashed trigram, relative to a uniform background model.

    The first language is ``UNDETERMINED``, which represents the background model.
    """

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def evidence(self, text: ColumnOrName) -> Column:
        """Return the text's log-likelihood per language, divided by 3 because each letter is in three trigrams."""
        log_ratios = self.log_ratios

        def score_texts(texts: pa.Array) -> pa.Array:
            features, offsets = _hash_trigrams(texts)
            sums = np.column_stack(
                [segment_sums(row.take(features), offsets) for row in log_ratios]
            )
            return list_array(
                sums.ravel().astype(np.float64) / 3,
                np.arange(len(texts) + 1) * len(log_ratios),
            )

        return text_udf(score_texts, "array<double>")(F.make_valid_utf8(text))


def train_language_model(
    labelled: DataFrame, text: ColumnOrName = "text", label: str = "lang"
) -> LanguageModel:
    """Train a trigram model on all rows that have a text and a label. It has 65,536 weights per language.

    If there are no such rows, the model has no languages and classifies every text as undetermined.
    """
    limit_arrow_batches(labelled.sparkSession)
    examples = labelled.select(
        F.make_valid_utf8(text), F.col(label).cast("string")
    ).toDF("text", "label")
    examples = examples.filter(F.col("label") != UNDETERMINED)
    partial_counts = examples.mapInArrow(
        _count_trigrams, "label string, feature long, count long"
    )
    counts = (
        partial_counts.groupBy("label", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = sorted(pc.unique(counts["label"]).to_pylist())
    count_matrix = np.zeros((len(languages), _FEATURES))
    label_indices = pc.index_in(
        counts["label"], pa.array(languages, counts["label"].type)
    )
    count_matrix[label_indices.to_numpy(), counts["feature"].to_numpy()] = counts[
        "count"
    ].to_numpy()
    ratios = (1 - _FOREIGN_SHARE) * count_matrix / count_matrix.sum(
        axis=1, keepdims=True
    ) * _FEATURES + _FOREIGN_SHARE
    return LanguageModel(
        (UNDETERMINED, *languages),
        np.log(np.vstack([np.ones(_FEATURES), ratios]), dtype=np.float32),
    )


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    text: ColumnOrName = "text",
    host: ColumnOrName | None = None,
    declared: ColumnOrName | None = None,
    wanted: Sequence[str] | None = None,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Add each row's most probable ``language``, its ``confidence``, ``text_language`` and ``accepted``.

    ``text_language`` is the text-only prediction. A row is accepted if its language is in ``wanted`` (by default,
    all trained languages) and its confidence is at least ``min_confidence``. A text with no letters is undetermined
    with confidence 0, regardless of metadata. Null hosts, null declarations and declared languages unknown to
    the model are ignored. Ties are broken alphabetically.
    """
    limit_arrow_batches(df.sparkSession)
    known_languages = model.languages[1:]
    evidence_col, site_col, context_col, posterior_col = (
        unique_column_name(df, name)
        for name in ("evidence", "site", "context", "posterior")
    )
    host, declared = (
        F.lit(None) if value is None else as_column(value) for value in (host, declared)
    )
    declared = let(
        declared.cast("string"), lambda code: F.when(code.isin(*known_languages), code)
    )
    metadata = F.struct(host.cast("string").alias("host"), declared.alias("declared"))
    scored = df.withColumns({evidence_col: model.evidence(text), site_col: metadata})

    has_letters = F.exists(evidence_col, lambda value: value != 0)
    votes = scored.select(
        f"{site_col}.*",
        F.when(has_letters, _softmax(F.col(evidence_col))).alias("votes"),
    )
    join_keys = {name: F.col(site_col)[name] for name in ("host", "declared")}
    fused = join_lookup(
        scored, _context_evidence(votes, model.languages), join_keys, context_col
    ).withColumn(
        posterior_col,
        _softmax(
            F.zip_with(evidence_col, f"{context_col}.evidence", lambda x, y: x + y)
        ),
    )

    def top_language(scores: str) -> Column:
        return F.element_at(
            F.lit(list(model.languages)),
            F.array_position(scores, F.array_max(scores)).cast("int"),
        )

    language = F.when(has_letters, top_language(posterior_col)).otherwise(UNDETERMINED)
    confidence = F.when(has_letters, F.array_max(posterior_col)).otherwise(0.0)
    accepted = language.isin(*(known_languages if wanted is None else wanted)) & (
        confidence >= min_confidence
    )
    results = {
        "language": language,
        "confidence": confidence,
        "text_language": top_language(evidence_col),
        "accepted": accepted,
    }
    return with_results(
        fused, results, evidence_col, site_col, context_col, posterior_col
    )


def _context_evidence(votes: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Compute log(host prior * declaration likelihood) for each (``host``, ``declared``) pair."""
    vote_sums = F.array(
        *(F.zeroifnull(F.sum(F.col("votes")[i])) for i in range(len(languages)))
    ).alias("votes")
    language_by_suffix = {
        suffix: code
        for code, suffixes in COUNTRY_SUFFIXES.items()
        for suffix in suffixes
    }
    suffix_map = F.map_from_arrays(
        F.lit(list(language_by_suffix)), F.lit(list(language_by_suffix.values()))
    )
    host_parts = {
        "domain": F.regexp_substr("host", F.lit(_DOMAIN_PATTERN)),
        "suffix": F.regexp_substr("host", F.lit(_SUFFIX_PATTERN)),
    }

    with working_tables(votes.sparkSession) as store:
        grouped = joined = store(
            votes.groupBy("host", "declared").agg(vote_sums).withColumns(host_parts)
        )
        counts = np.array(grouped.agg(vote_sums).first()[0]) + 1
        corpus_prior = F.lit((counts / counts.sum()).tolist())

        def prior_with_hint(code: Column) -> Column:
            """Shift the corpus prior towards the hinted language, if the model knows it."""
            weight = F.when(code.isin(*languages), _HINT_RELIABILITY).otherwise(0.0)
            names = F.lit(list(languages))
            return F.zip_with(
                corpus_prior,
                names,
                lambda prob, name: (1 - weight) * prob
                + F.when(name == code, weight).otherwise(0),
            )

        for level in ("declared", "suffix", "domain", "host"):
            sums = (
                grouped.dropna(subset=level)
                .groupBy(level)
                .agg(vote_sums)
                .withColumnRenamed("votes", f"{level}_votes")
            )
            joined = join_by_key(joined, sums, [level], "left")
        prior = prior_with_hint(F.try_element_at(suffix_map, "suffix"))
        for level in ("suffix", "domain", "host"):
            prior = _smoothed_distribution(F.col(f"{level}_votes"), prior)
        given_declaration = _smoothed_distribution(
            F.col("declared_votes"), prior_with_hint(F.col("declared"))
        )
        likelihood = F.zip_with(
            given_declaration,
            corpus_prior,
            lambda conditional, marginal: conditional / marginal,
        )
        evidence = F.zip_with(prior, likelihood, lambda x, y: F.log(x) + F.log(y))
        return materialize(
            joined.select("host", "declared", evidence.alias("evidence"))
        )


def _smoothed_distribution(votes: Column, parent: Column) -> Column:
    """Return a group's language distribution, smoothed with pseudocounts from its parent distribution."""
    total = F.aggregate(votes, F.lit(_PRIOR_PSEUDOCOUNT), lambda acc, vote: acc + vote)

    def smooth(prior: Column) -> Column:
        return F.coalesce(
            F.zip_with(
                votes,
                prior,
                lambda vote, prob: (vote + _PRIOR_PSEUDOCOUNT * prob) / total,
            ),
            prior,
        )

    return let(parent, smooth)


def _softmax(logits: Column) -> Column:
    """Convert an array of logits to probabilities."""

    def normalize(weights: Column) -> Column:
        total = F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
        return let(
            total,
            lambda denominator: F.transform(
                weights, lambda weight: weight / denominator
            ),
        )

    def exponentiate(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_value: F.transform(
                values, lambda value: F.exp(value - max_value)
            ),
        )

    return let(let(logits, exponentiate), normalize)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram centred on each byte of a lower-cased letter. Return the hashes and per-text offsets."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    letters = np.frombuffer(data.translate(_LETTERS_ONLY), np.uint8)
    prev_bytes = np.roll(letters, 1)
    next_bytes = np.roll(letters, -1)
    non_empty = np.diff(offsets) > 0
    prev_bytes[offsets[:-1][non_empty]] = next_bytes[offsets[1:][non_empty] - 1] = ord(
        " "
    )
    trigrams = (
        (prev_bytes.astype(np.uint32) << 16)
        | (letters.astype(np.uint32) << 8)
        | next_bytes
    )
    positions = np.flatnonzero(letters != ord(" "))
    features = (trigrams.take(positions) * np.uint32(0x9E3779B1)) >> (
        32 - _FEATURE_BITS
    )
    return features.astype(np.int64), np.searchsorted(positions, offsets)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_FEATURES, np.int64))
    for batch in batches:
        for label in pc.unique(batch["label"]):
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for chunk in slice_by_bytes(texts):
                counts[label.as_py()] += np.bincount(
                    _hash_trigrams(texts[chunk])[0], minlength=_FEATURES
                )
    for label, totals in counts.items():
        seen = np.flatnonzero(totals)
        yield pa.record_batch(
            {
                "label": pa.repeat(label, len(seen)),
                "feature": seen,
                "count": totals[seen],
            }
        )
