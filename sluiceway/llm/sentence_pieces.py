"""Encoding and decoding with a SentencePiece BPE model, without running the merge loop over the text.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is *compatible*: encoding
the pair's text yields the same two pieces. Every prefix of a text therefore has a unique last piece, the only one
that ends there and is compatible with the last piece of the text before it. An Aho-Corasick automaton finds the
pieces that end at each position, a dynamic programming table stores the last piece of each prefix, and the token
ids are recovered by backtracking. Running time is linear in the text length, regardless of word length.

Token ids and decoded texts match those of the sentencepiece library, without BOS and EOS ids.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Hashable
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from sluiceway.functions.columns import ColumnOrName
from sluiceway.llm.frames import limit_arrow_batches
from sluiceway.llm.texts import counts_to_offsets, list_array, struct_array, text_udf

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE = "▁"

_CACHE_MAX_ENTRIES = 600_000
_CACHE_MAX_WORD_LENGTH = 48
_WORD_PATTERN = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class SentencePieceTokenizer:
    """Column functions for one SentencePiece model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    The file is read on the driver. It must be a BPE model with byte fallback, no normalisation
    and no pieces that span words; any other model raises ``ValueError``.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None) -> None:
        limit_arrow_batches(spark)
        path = Path(
            model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        self._vocabulary = spark.sparkContext.broadcast(
            read_vocabulary(path.read_bytes())
        )

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as token ids. A null or empty text yields an empty array."""
        vocabulary = self._vocabulary
        return text_udf(lambda texts: vocabulary.value.encode(texts), "array<int>")(
            F.make_valid_utf8(text)
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode an array of token ids to text.

        A null array yields an empty string. Null and control ids are skipped; out-of-range ids raise an error.
        """
        vocabulary = self._vocabulary
        return F.arrow_udf(
            lambda id_lists: vocabulary.value.decode(id_lists), "string"
        )(ids)

    def round_trip(self, text: ColumnOrName) -> Column:
        """Return a struct of a text's token ``ids`` and the text ``decoded`` from them, using a single UDF call."""
        vocabulary = self._vocabulary

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = vocabulary.value.encode(texts)
            return struct_array(ids=ids, decoded=vocabulary.value.decode(ids))

        return text_udf(encode_and_decode, "ids array<int>, decoded string")(
            F.make_valid_utf8(text)
        )


def read_vocabulary(model_bytes: bytes) -> Vocabulary:
    """Parse and validate a serialized SentencePiece model and return its vocabulary."""
    model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    types = model.SentencePiece
    ranks = {
        entry.piece: -entry.score
        for entry in model.pieces
        if entry.type == types.NORMAL
    }
    unsupported = {
        "a type other than BPE": trainer.model_type != trainer.BPE,
        "no byte fallback": not trainer.byte_fallback,
        "normalisation": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "unescaped or trailing spaces": not normalizer.escape_whitespaces
        or trainer.treat_whitespace_as_suffix,
        "user-defined or unused pieces": any(
            e.type in (types.USER_DEFINED, types.UNUSED) for e in model.pieces
        ),
        "pieces that span words": any(SPACE in piece.lstrip(SPACE) for piece in ranks),
    }
    if violations := [name for name, applies in unsupported.items() if applies]:
        raise ValueError(f"cannot use a model with {', '.join(violations)}")

    def decode_piece(entry: Any) -> bytes:
        if entry.type == types.BYTE:
            return bytes.fromhex(entry.piece[3:-1])
        text_by_type = {
            types.NORMAL: entry.piece.replace(SPACE, " "),
            types.UNKNOWN: trainer.unk_surface,
        }
        return text_by_type.get(entry.type, "").encode()

    def decode_first_piece(entry: Any) -> bytes:
        return decode_piece(entry).removeprefix(
            b" " * (normalizer.add_dummy_prefix and entry.type == types.NORMAL)
        )

    ids = {
        entry.piece: token_id.to_bytes(4, "little")
        for token_id, entry in enumerate(model.pieces)
    }
    surfaces = [
        decode(entry)
        for decode in (decode_piece, decode_first_piece)
        for entry in model.pieces
    ]
    return Vocabulary(ranks, ids, surfaces, SPACE * normalizer.add_dummy_prefix)


class Vocabulary:
    """Encodes and decodes Arrow columns. Each worker reuses one instance, and its caches, across tasks.

    Lower-ranked pieces merge first. ``surfaces`` holds each id's decoded bytes, followed by each id's decoded
    bytes at the start of a text, where the ``prefix`` added during encoding is stripped.
    """

    def __init__(
        self,
        ranks: dict[str, float],
        ids: dict[str, bytes],
        surfaces: list[bytes],
        prefix: str,
    ) -> None:
        self._ranks = ranks
        self._ids = ids
        self._prefix = prefix
        self._surfaces = pa.array(surfaces, pa.binary())
        self._word_ids = _BoundedCache(self._encode_word)
        self._compatible = _BoundedCache(self._stay_apart)
        self._merges = _BoundedCache(self._merge_history)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        escaped = (
            self._prefix + text.replace(" ", SPACE) if text else ""
            for text in texts.to_pylist()
        )
        packed = [
            b"".join(map(self._word_ids.__getitem__, _WORD_PATTERN.findall(text)))
            for text in escaped
        ]
        lengths = np.fromiter(map(len, packed), np.int64, len(packed))
        return list_array(
            np.frombuffer(b"".join(packed), "<i4"), counts_to_offsets(lengths // 4)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Each invalid UTF-8 byte is replaced with U+FFFD."""
        vocab_size = len(self._surfaces) // 2
        flat_ids = pc.list_flatten(id_lists)
        has_text = (
            pc.binary_length(self._surfaces[:vocab_size])
            .take(flat_ids)
            .fill_null(0)
            .to_numpy()
            > 0
        )
        ids = flat_ids.fill_null(0).to_numpy()[has_text]
        offsets = counts_to_offsets(has_text)[
            counts_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        is_control = ~has_text & np.asarray(flat_ids.is_valid())
        if not is_control.any():
            return self._texts(ids, offsets)
        # A control id terminates a byte sequence, so a multi-byte character cannot span it.
        run_offsets = np.union1d(offsets, counts_to_offsets(has_text)[:-1][is_control])
        return pc.binary_join(
            list_array(
                self._texts(ids, run_offsets), np.searchsorted(run_offsets, offsets)
            ),
            "",
        )

    def _texts(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        joined = pc.binary_join(list_array(self._surfaces.take(ids), offsets), b"")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                text.decode(errors="surrogateescape").translate(_ESCAPED_BYTES)
                for text in joined.to_pylist()
            )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece in self._ranks:
            if len(piece) > 1:
                automaton.add_word(piece, (piece, len(piece)))
        automaton.make_automaton()
        return automaton

    def _encode_word(self, word: str) -> bytes:
        """Encode one word as packed token ids.

        ``last_piece[i]`` is the last piece of the prefix ending at i: that character, or a longer compatible piece.
        """
        last_piece = [*word, ""]
        compatible = self._compatible
        resolved_end = -1
        for end, (piece, length) in self._automaton.iter(word):
            if end != resolved_end and compatible[last_piece[end - length], piece]:
                last_piece[end], resolved_end = piece, end
        id_chunks, end = [], len(word) - 1
        while end >= 0:
            piece = last_piece[end]
            id_chunks.append(
                self._ids.get(piece)
                or b"".join(self._ids[f"<0x{byte:02X}>"] for byte in piece.encode())
            )
            end -= len(piece)
        return b"".join(id_chunks[::-1])

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether both pieces are fully formed before any merge across their boundary would apply.

        The first piece may be empty. Merges are replayed in rank order, with ties broken left to right.
        """
        left, right = (self._merges[piece] for piece in pair)
        if not right or not pair[0]:
            return bool(right)
        left_step = right_step = 0
        while True:
            (left_rank, _, left_edge), (right_rank, right_edge, _) = (
                left[left_step],
                right[right_step],
            )
            boundary_rank = self._ranks.get(left_edge + right_edge, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_step += 1
            else:
                right_step += 1

    def _merge_history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge rank, first part, last part) for each merge step, or [] if the piece is unreachable."""
        parts, history = list(piece) or [""], []
        while len(parts) > 1:
            rank, index = min(
                (self._ranks.get(a + b, math.inf), index)
                for index, (a, b) in enumerate(pairwise(parts))
            )
            if rank == math.inf:
                return []
            history.append((rank, parts[0], parts[-1]))
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [*history, (math.inf, piece, piece)]


class _BoundedCache(dict):
    """Memoizes a function for short arguments. The whole cache is cleared when it is full."""

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __missing__(self, argument: Hashable) -> Any:
        result = self._function(argument)
        if len(argument) <= _CACHE_MAX_WORD_LENGTH:
            if len(self) >= _CACHE_MAX_ENTRIES:
                self.clear()
            self[argument] = result
        return result
