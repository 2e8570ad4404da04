"""SentencePiece encoding using a shared-prefix Viterbi search, and the corresponding decoding.

Texts are split into words that begin with the word boundary marker. Sorting the distinct words
gives the depth-first order of their trie, so the forward scores of a common prefix are computed
once and kept on a stack for all words that share it.

In a unigram vocabulary any piece may follow any other, and the highest total score is chosen. In a
BPE vocabulary the scores are merge ranks, and maximizing their sum does not reproduce the merges.
There, a piece may follow another only if applying BPE to their concatenation yields exactly those
two pieces. Exactly one path meets that condition, and it matches SentencePiece's output.

Null or empty text encodes to no ids, and a null or empty id array decodes to the empty string. An
out-of-vocabulary character falls back to its UTF-8 bytes, or to the unknown id if there are no
byte pieces. These are row-wise column functions that do not depend on other columns or rows.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from panelcast.llm.tasks import map_column, map_texts, worker_cache
from panelcast.llm.words import WordEncoder, EncodedWords, lengths_to_offsets

WORD_BOUNDARY_MARKER = "▁"

_PAIR_CACHE_SIZE = 1 << 17
_TEXT_BATCH_SIZE = 256


class PieceLattice:
    """Segments words into vocabulary pieces. Set ``ranked`` if the scores are BPE merge ranks."""

    def __init__(self, scores: Mapping[str, float], ranked: bool) -> None:
        self._scores = scores
        self._ranked = ranked
        self._unknown_score = min(scores.values()) - 10
        self._endings = {
            piece[start:] for piece in scores for start in range(len(piece))
        }
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._survives_merging)

    def split(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Yield ``(word, pieces)`` for each word, in sorted order."""
        # path[n] holds the best score and last piece for the current word's first n characters.
        path, prev_word = [(0.0, "")], ""
        for word in sorted(words):
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            for end in range(prefix_len + 1, len(word) + 1):
                path.append(self._best_step(word, end, path))
            pieces, end, prev_word = [], len(word), word
            while end:
                pieces.append(path[end][1])
                end -= len(pieces[-1])
            yield word, pieces[::-1]

    def _best_step(
        self, word: str, end: int, path: list[tuple[float, str]]
    ) -> tuple[float, str]:
        min_start = end - 1
        while min_start and word[min_start - 1 : end] in self._endings:
            min_start -= 1
        best = (-math.inf, word[end - 1])
        for start in range(min_start, end):
            piece = word[start:end]
            score = self._scores.get(
                piece, self._unknown_score if start == end - 1 else None
            )
            if score is None:
                continue
            prefix_score, prev_piece = path[start]
            if self._ranked:
                if self._may_follow(prev_piece, piece):
                    return prefix_score + score, piece
            elif prefix_score + score > best[0]:
                best = (prefix_score + score, piece)
        return best

    def _survives_merging(self, prev_piece: str, piece: str) -> bool:
        parts = list(prev_piece + piece)
        get_score = self._scores.get
        while len(parts) > 1:
            scores = [
                get_score(left + right, -math.inf)
                for left, right in zip(parts, parts[1:])
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            idx = scores.index(best_score)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts == ([prev_piece, piece] if prev_piece else [piece])


class _Codec:
    """Codec for one model. SentencePiece itself is only used to list pieces and normalize text."""

    def __init__(self, model: bytes) -> None:
        self._model = processor = SentencePieceProcessor(model_proto=model)
        scores, surfaces = {}, []
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        for piece_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(
                    " ⁇ ".encode() if processor.is_unknown(piece_id) else b""
                )
            else:
                scores[piece], self._ids[piece] = (
                    processor.get_score(piece_id),
                    piece_id,
                )
                surfaces.append(piece.replace(WORD_BOUNDARY_MARKER, " ").encode())
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in scores
        ):
            raise ValueError("the vocabulary has pieces that reach across words")
        self._surfaces = pa.array(surfaces, pa.binary())
        self._added_space = (
            " " if processor.normalize("a").startswith(WORD_BOUNDARY_MARKER) else ""
        )
        self._lattice = PieceLattice(
            scores, all(score.is_integer() for score in scores.values())
        )
        self._encoder = WordEncoder(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = [
            self._model.normalize(text).encode() for text in texts.to_pylist()
        ]
        return self._encoder(_split_on_markers(normalized))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        chunks = [pa.array([], pa.string())]
        for start in range(0, len(ids), _TEXT_BATCH_SIZE):
            batch = ids.slice(start, _TEXT_BATCH_SIZE)
            offsets = lengths_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
            surfaces = self._surfaces.take(batch.flatten()).fill_null(b"")
            joined = pc.binary_join(
                pa.ListArray.from_arrays(offsets, surfaces), b""
            ).to_pylist()
            texts = [
                raw.decode(errors="replace").removeprefix(self._added_space)
                for raw in joined
            ]
            chunks.append(pa.array(texts, pa.string()))
        return pa.concat_arrays(chunks)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids, offsets = array("i"), array("i", [0])
        for _, pieces in self._lattice.split(words.to_numpy(zero_copy_only=False)):
            for piece in pieces:
                if piece in self._ids:
                    ids.append(self._ids[piece])
                else:
                    ids.extend(self._spell(piece))
            offsets.append(len(ids))
        ids_by_sorted_word = pa.ListArray.from_arrays(np.array(offsets), np.array(ids))
        return ids_by_sorted_word.take(pc.rank(words).to_numpy() - 1)

    def _spell(self, character: str) -> list[int]:
        if not self._byte_ids:
            return [self._model.unk_id()]
        return [self._byte_ids[byte] for byte in character.encode()]


class SentencePieces:
    """Column functions for a SentencePiece model. Only the driver needs access to the file."""

    def __init__(self, model_file: str) -> None:
        self._model = Path(model_file).read_bytes()

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, without BOS or EOS tokens."""

        def encode_batch(texts: pa.Array) -> pa.Array:
            return _load_codec(self._model).encode(texts)

        return map_texts(text, encode_batch, "array<int>", WordEncoder.SLICE_BYTES)

    def encode_checked(self, text: Column | str) -> Column:
        """Return a struct of the token ``ids`` and ``round_trip``: whether they decode to the text.

        This uses one Python worker per task, whereas chaining ``encode`` and ``decode`` uses two.
        """

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            codec = _load_codec(self._model)
            ids = codec.encode(texts)
            round_trip = pc.equal(codec.decode(ids), texts)
            return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

        fields = "ids: array<int>, round_trip: boolean"
        return map_texts(
            text, encode_and_verify, f"struct<{fields}>", WordEncoder.SLICE_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to text. Control ids and nulls are skipped; invalid UTF-8 becomes U+FFFD."""
        column = col(ids) if isinstance(ids, str) else ids
        return map_column(
            column, lambda batch: _load_codec(self._model).decode(batch), "string"
        )


@worker_cache
def _load_codec(model: bytes) -> _Codec:
    return _Codec(model)


def _split_on_markers(texts: list[bytes]) -> EncodedWords:
    """Split UTF-8 texts before each run of word boundary markers."""
    data = b"".join(texts)
    marker = WORD_BOUNDARY_MARKER.encode()
    raw = np.frombuffer(data, np.uint8)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    marker_pos = np.flatnonzero(raw == marker[0])
    marker_pos = marker_pos[
        (raw[marker_pos + 1] == marker[1]) & (raw[marker_pos + 2] == marker[2])
    ]
    word_offsets = np.sort(
        np.concatenate(
            [marker_pos[np.diff(marker_pos, prepend=-4) > len(marker)], text_offsets]
        )
    )
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, data))
    )
    return EncodedWords.of(
        pa.ListArray.from_arrays(np.searchsorted(word_offsets, text_offsets), words)
    )
