"""Licence notice detection using an exact set-containment join.

Notice templates and text blocks are both represented as sets of tokens (word bigrams), so matching tolerates
small changes in wording, punctuation or line breaks. Tokens are ordered by their frequency across the corpus.
A block that meets the containment threshold must have one of the template's rarest tokens (prefix filter),
enough tokens overall (length filter) and enough tokens after that one (positional filter). Only these candidates
are verified by intersection (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.frames import limit_arrow_batches
from sluiceway.llm.texts import (
    NOT_ALPHANUMERIC,
    Words,
    list_array,
    parent_indices,
    mix64,
    split_words,
    struct_array,
    text_bytes,
    text_udf,
)
from sluiceway.sources.scratch import materialize

# Maps phrases, which are matched as exact word sequences, to their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Maps each licence label to its standard notice templates.
NOTICES = {
    "agpl": ["GNU Affero General Public License"],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met"
    ],
    "cc-by": [
        "Creative Commons Attribution 4.0 International License",
        "creativecommons.org/licenses/by/4",
    ],
    "cc-by-nc": [
        "CC BY-NC",
        "Creative Commons Attribution-NonCommercial",
        "creativecommons.org/licenses/by-nc",
    ],
    "cc-by-nd": [
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "creativecommons.org/licenses/by-nd",
    ],
    "cc-by-sa": [
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "creativecommons.org/licenses/by-sa",
    ],
    "cc0": ["CC0 1.0 Universal", "creativecommons.org/publicdomain/zero"],
    "gfdl": ["under the terms of the GNU Free Documentation License"],
    "gpl-2.0": ["General Public License, version 2", "Foundation; either version 2 of"],
    "gpl-3.0": ["General Public License, version 3", "Foundation, either version 3 of"],
    "lgpl": ["GNU Lesser General Public License"],
    "mit": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "mpl-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0"],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}
MAX_TEMPLATE_TOKENS = 200_000

_HITS_TYPE = "n_words long, places array<struct<word: long, phrase: long>>, hits array<struct<word: long, token: int>>"


def scan_licenses(
    documents: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find the ``phrases`` in each text, and every block containing at least ``threshold`` of a notice's tokens.

    Words are runs of digits, case-insensitive ASCII letters and non-ASCII characters; positions are zero-based.
    Blocks are twice as long as the longest notice and overlap by half, so every notice fits within one block.

    Returns one row per input row, even for null or duplicate ids: the id, ``n_words``, phrase occurrences in
    ``places`` (``word``, ``label``), notice ``matches`` (``first_word``, ``last_word``, ``label``, ``containment``),
    sorted ``labels`` and ``score`` (the highest containment, 1 for a phrase match, or 0 if nothing matches).
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must be in (0, 1], got {threshold}")
    notice_words = [
        (label, _words(pa.array([text])).hashes)
        for label, texts in notices.items()
        for text in texts
    ]
    phrase_words = [_words(pa.array([phrase])).hashes for phrase in phrases]
    if any(len(words) < 2 for _, words in notice_words) or not all(
        map(len, phrase_words)
    ):
        raise ValueError("a notice needs at least two words, and a phrase one")
    if sum(len(words) for _, words in notice_words) > MAX_TEMPLATE_TOKENS:
        raise ValueError(
            f"the notices are broadcast, and may have {MAX_TEMPLATE_TOKENS} words in all"
        )
    vocabulary = np.unique(
        np.concatenate(
            [
                np.empty(0, np.uint64),
                *(_hash_bigrams(words) for _, words in notice_words),
            ]
        )
    )
    templates = [
        (label, set(np.searchsorted(vocabulary, _hash_bigrams(words)).tolist()))
        for label, words in notice_words
    ]

    limit_arrow_batches(documents.sparkSession)
    find_hits_udf = text_udf(
        lambda texts: _find_hits(texts, phrase_words, vocabulary), _HITS_TYPE
    )
    hits = documents.select(id_column, find_hits_udf(text_column)).toDF("id", "found")
    scanned = materialize(
        hits.select(F.monotonically_increasing_id().alias("row"), "id", "found.*")
    )
    stride = max((len(words) for _, words in notice_words), default=1)
    matches = _containment_join(
        scanned.select("row", F.inline("hits")), templates, stride, threshold
    )
    matches_by_row = matches.groupBy("row").agg(
        F.sort_array(F.collect_set("match")).alias("matches")
    )

    phrase_labels = F.lit(list(phrases.values())).cast("array<string>")
    phrase_hits = F.transform(
        "places",
        lambda hit: F.struct(
            hit.word.alias("word"), phrase_labels[hit.phrase].alias("label")
        ),
    )
    joined = scanned.join(matches_by_row, "row", "left").select(
        F.col("id").alias(id_column),
        "n_words",
        phrase_hits.alias("places"),
        F.coalesce("matches", F.array()).alias("matches"),
    )
    labels = F.sort_array(F.array_union("places.label", "matches.label"))
    score = F.greatest(
        F.array_max("matches.containment"), (F.size("places") > 0).cast("double")
    )
    return joined.withColumns({"labels": labels, "score": score})


def _containment_join(
    hits: DataFrame,
    templates: Sequence[tuple[str, set[int]]],
    stride: int,
    threshold: float,
) -> DataFrame:
    """Group (``row``, ``word``, ``token``) hits into blocks and return template matches that meet the threshold."""
    frequencies = dict(hits.groupBy("token").count().collect())
    tokens = sorted(
        set().union(*(token_ids for _, token_ids in templates)),
        key=lambda token: (frequencies.get(token, 0), token),
    )
    ranks = np.argsort(tokens).tolist()

    last_block = F.floor(F.col("word") / stride)
    block_hits = hits.withColumn(
        "block", F.explode(F.sequence(F.greatest(last_block - 1, F.lit(0)), last_block))
    )
    ranked_hit = F.struct("word", _int_array(ranks)[F.col("token")].alias("rank"))
    blocks = block_hits.groupBy("row", "block").agg(
        F.collect_list(ranked_hit).alias("hits")
    )
    blocks = blocks.withColumn("ranks", F.sort_array(F.array_distinct("hits.rank")))
    probes = blocks.select("*", F.posexplode("ranks").alias("place", "rank"))

    ratio = Fraction(threshold).limit_denominator(10**6)
    template_rows = [
        (
            template_id,
            label,
            sorted(ranks[token] for token in token_ids),
            math.ceil(ratio * len(token_ids)),
        )
        for template_id, (label, token_ids) in enumerate(templates)
    ]
    template_df = hits.sparkSession.createDataFrame(
        template_rows, "template int, label string, members array<int>, needed int"
    )
    prefix = F.slice("members", 1, F.size("members") - F.col("needed") + 1)
    prefix_index = template_df.select(
        "template", "needed", F.explode(prefix).alias("rank")
    )
    length_filter = F.size("ranks") >= F.col("needed")
    positional_filter = F.size("ranks") - F.col("place") >= F.col("needed")
    candidates = probes.join(F.broadcast(prefix_index), "rank").filter(
        length_filter & positional_filter
    )

    overlap = F.array_intersect("ranks", "members")
    word_positions = F.filter(
        "hits", lambda hit: F.array_contains("members", hit.rank)
    )["word"]
    match = F.struct(
        F.array_min(word_positions).alias("first_word"),
        (F.array_max(word_positions) + 1).alias("last_word"),
        "label",
        (F.size(overlap) / F.size("members")).alias("containment"),
    )
    verified = candidates.join(
        F.broadcast(template_df.drop("needed")), "template"
    ).filter(F.size(overlap) >= F.col("needed"))
    return verified.select("row", match.alias("match"))


def _int_array(values: Sequence[int]) -> Column:
    """Build a large integer array column from a single JSON literal."""
    return F.from_json(F.lit(str(list(values))), "array<int>")


def _words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    return split_words(data.lower(), offsets, NOT_ALPHANUMERIC)


def _hash_bigrams(word_hashes: np.ndarray) -> np.ndarray:
    return mix64(word_hashes[:-1]) + word_hashes[1:]


def _find_hits(
    texts: pa.Array, phrases: Sequence[np.ndarray], vocabulary: np.ndarray
) -> pa.Array:
    """Locate the phrases and template tokens in each text. Other tokens cannot contribute to an overlap."""
    words = _words(texts)
    text_indices = parent_indices(words.bounds)

    def filter_in_bounds(starts: np.ndarray, length: int) -> np.ndarray:
        return starts[starts + length <= words.bounds[text_indices[starts] + 1]]

    def group_by_text(starts: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
        entries = struct_array(
            word=starts - words.bounds[text_indices[starts]], **fields
        )
        return list_array(entries, np.searchsorted(starts, words.bounds))

    is_phrase_start = np.zeros((len(text_indices), len(phrases)), bool)
    for i, phrase in enumerate(phrases):
        starts = filter_in_bounds(
            np.flatnonzero(words.hashes == phrase[0]), len(phrase)
        )
        is_phrase_start[starts, i] = (
            words.hashes[starts[:, None] + np.arange(len(phrase))] == phrase
        ).all(axis=1)
    phrase_starts, phrase_ids = np.nonzero(is_phrase_start)
    tokens = pc.index_in(_hash_bigrams(words.hashes), pa.array(vocabulary))
    hits = filter_in_bounds(np.flatnonzero(tokens.is_valid()), 2)
    return struct_array(
        n_words=np.diff(words.bounds),
        places=group_by_text(phrase_starts, phrase=phrase_ids.copy()),
        hits=group_by_text(hits, token=tokens.take(hits)),
    )
