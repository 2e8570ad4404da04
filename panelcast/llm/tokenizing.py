"""Wrap a ``tokenizers`` tokenizer as a function from Arrow string arrays to token id lists."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from itertools import batched
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from panelcast.llm.words import WordEncoder, EncodedWords, split_words

_WORD_BATCH_SIZE = 256
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_PUNCTUATION_MARKS = ".,;:!?"


@lru_cache(maxsize=1)
def load_tokenizer(
    definition: bytes, by_word: bool
) -> Callable[[pa.Array], pa.ListArray]:
    """Build a tokenize function from a JSON definition. See ``TokenFormat`` for ``by_word``."""
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not by_word:
        return lambda texts: pa.array(
            [_ids(tokenizer, text) for text in texts.to_pylist()], _TOKEN_IDS_TYPE
        )
    encoder = WordEncoder(_WordTokenIds(tokenizer))
    by_stem = _lowercases_and_splits_punctuation(tokenizer)

    def tokenize(texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        if by_stem:
            return words.joined(encoder(_split_stems_and_punctuation(words.distinct)))
        return encoder(words)

    return tokenize


def _lowercases_and_splits_punctuation(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer lowercases and splits off trailing punctuation before merging."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = (
        token.content.strip(_PUNCTUATION_MARKS)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        normalizer is not None
        and pre_tokenizer is not None
        and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        and all(
            pre_tokenizer.pre_tokenize_str(f"a{mark}")[-1][0] == mark
            for mark in _PUNCTUATION_MARKS
        )
        and not any(map(str.isalpha, added_tokens))
    )


def _simplify_for_lowercase_ascii(tokenizer: Tokenizer) -> Tokenizer:
    """Strip the tokenizer's expensive preprocessing if it is a no-op for lowercase ASCII words."""
    if not _lowercases_and_splits_punctuation(tokenizer):
        return tokenizer
    pieces = tokenizer.pre_tokenizer.pre_tokenize_str(ascii_lowercase)
    if [piece for piece, _ in pieces] != [ascii_lowercase]:
        return tokenizer
    simplified = Tokenizer(tokenizer.model)
    simplified.pre_tokenizer = WhitespaceSplit()
    return simplified


def _split_stems_and_punctuation(words: pa.Array) -> EncodedWords:
    """Split words into a lowercased stem and trailing punctuation, so each stem is encoded once.

    For example, ``Word,`` becomes ``word`` and a comma. A word is left unchanged unless it consists
    of letters, the last of them in Latin-1, followed by at most one punctuation mark. Other letters
    can be normalised into combining accents, which would attach to the punctuation.
    """
    stems = pc.ascii_rtrim(words, _PUNCTUATION_MARKS)
    n_marks = pc.subtract(pc.binary_length(words), pc.binary_length(stems)).to_numpy()
    is_valid_stem = pc.and_(
        pc.utf8_is_alpha(stems), pc.less_equal(_last_character(stems), "ÿ")
    )
    is_splittable = is_valid_stem.to_numpy(zero_copy_only=False) & (n_marks <= 1)
    prefixes = pc.if_else(is_splittable, pc.ascii_lower(stems), words)
    suffixes = pc.if_else(is_splittable & (n_marks == 1), _last_character(words), "")
    interleaved_idx = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
    parts = pa.concat_arrays([prefixes, suffixes]).take(interleaved_idx)
    return EncodedWords.of(
        pa.ListArray.from_arrays(2 * np.arange(len(words) + 1), parts)
    )


def _last_character(words: pa.Array) -> pa.Array:
    return pc.utf8_slice_codeunits(words, -1)


class _WordTokenIds:
    """Callable that maps each word in an array to its token ids."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._bare = _simplify_for_lowercase_ascii(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True

    def __call__(self, words: pa.Array) -> pa.ListArray:
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        is_ascii_lower = pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words))
        categories = is_alpha.astype(np.int8) + is_ascii_lower.to_numpy(
            zero_copy_only=False
        )
        fast_encoders = (
            partial(self._as_one_text, tok) for tok in (self._tokenizer, self._bare)
        )
        word_array = words.to_numpy(zero_copy_only=False)
        id_lists = [
            encode(batch)
            for category, encode in enumerate([self._one_by_one, *fast_encoders])
            for batch in batched(word_array[categories == category], _WORD_BATCH_SIZE)
        ]
        return pa.concat_arrays(id_lists).take(
            np.argsort(np.argsort(categories, kind="stable"))
        )

    def _as_one_text(self, tokenizer: Tokenizer, words: Sequence[str]) -> pa.ListArray:
        """Encode the words as a single string, which is twice as fast as ``_one_by_one``.

        Falls back to ``_one_by_one`` unless there are as many end-of-word tokens as words.
        """
        ids = np.array(_ids(tokenizer, " ".join(words)), np.int32)
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(words):
            return self._one_by_one(words)
        return pa.ListArray.from_arrays(np.append(0, word_ends), ids)

    def _one_by_one(self, words: Sequence[str]) -> pa.ListArray:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, pa.array(encoded.ids, pa.int32()))


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
