"""Counts that describe the surface of a text: its words, symbols and repetitions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from panelcast.llm.tasks import map_texts
from panelcast.llm.words import (
    HASH_MULTIPLIER,
    EncodedWords,
    lengths_to_offsets,
    hash_strings,
    hash_windows,
    sorted_distinct,
    split_words,
)

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_stutter_words",
    "n_upper_words",
    "n_letterless_words",
    "n_short_words",
    "n_exclamations",
)

REPEAT_WINDOW = 8
_SYMBOL_PATTERN = "[#*$%&|<>]"
_SHORT_WORD_LENGTH = 3


def text_statistics(text: Column | str) -> Column:
    """A struct of ``STATISTICS``, all 0 for a null or empty text.

    Words lie between ASCII white space, and lines count if they have a word. ``n_dup_lines``
    equal an earlier line. ``n_repeat_words`` lie in a window of eight words that the text has
    twice or more. ``n_stutter_words`` equal the word before.
    """
    fields = ", ".join(f"{name}: long" for name in STATISTICS)
    return map_texts(text, count_statistics, f"struct<{fields}>")


def count_statistics(texts: pa.Array) -> pa.StructArray:
    """``text_statistics`` inside a task."""
    words = split_words(texts)
    lines = EncodedWords.of(pc.split_pattern(texts, "\n"))
    owners = words.owners
    lengths = pc.utf8_length(words.distinct)
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines.distinct)).to_numpy() > 0
    has_word = has_word[lines.codes]
    n_lines = lines.sum_by_text(has_word)
    own_words = owners << 32 | words.codes

    def total(per_distinct_word: pa.Array) -> np.ndarray:
        return words.sum_by_text(
            per_distinct_word.to_numpy(zero_copy_only=False)[words.codes]
        )

    def n_distinct(owned_codes: np.ndarray) -> np.ndarray:
        return np.bincount(sorted_distinct(owned_codes) >> 32, minlength=len(texts))

    counts = {
        "n_words": words.counts,
        "word_chars": total(lengths),
        "n_symbols": total(pc.count_substring_regex(words.distinct, _SYMBOL_PATTERN)),
        "n_dup_lines": n_lines
        - n_distinct((lines.owners << 32 | lines.codes)[has_word]),
        "n_repeat_words": words.sum_by_text(_in_repeated_window(words, owners)),
        "n_lines": n_lines,
        "n_distinct_words": n_distinct(own_words),
        "n_stutter_words": words.sum_by_text(np.diff(own_words, prepend=-1) == 0),
        "n_upper_words": total(pc.utf8_is_upper(words.distinct)),
        "n_letterless_words": total(
            pc.invert(pc.match_substring_regex(words.distinct, r"\pL"))
        ),
        "n_short_words": total(pc.less_equal(lengths, _SHORT_WORD_LENGTH)),
        "n_exclamations": total(pc.count_substring(words.distinct, "!")),
    }
    return pa.StructArray.from_arrays([counts[name] for name in STATISTICS], STATISTICS)


def _in_repeated_window(words: EncodedWords, owners: np.ndarray) -> np.ndarray:
    windows = hash_windows(hash_strings(words.distinct)[words.codes], REPEAT_WINDOW)
    starts = np.flatnonzero(owners[: len(windows)] == owners[REPEAT_WINDOW - 1 :])
    keys = windows[starts] + owners[starts].astype(np.uint64) * HASH_MULTIPLIER
    order = np.argsort(keys)
    twins = np.flatnonzero(np.diff(keys[order]) == 0)
    opens = np.zeros(len(owners) + REPEAT_WINDOW - 1, bool)
    opens[starts[order[np.concatenate([twins, twins + 1])]] + REPEAT_WINDOW - 1] = True
    opened = lengths_to_offsets(opens)
    return opened[REPEAT_WINDOW:] > opened[:-REPEAT_WINDOW]
