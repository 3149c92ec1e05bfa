"""Words of many texts at once, as numbers that numpy can work on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_PUNCTUATION = ".,;:!?\"'()[]{}«»„“”‘’…|*#$%&<>=/\\-_"


def slices(batches: Iterator[pa.RecordBatch], text: int, chars: int = 6_000_000) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of up to ``chars`` bytes of text, or of one longer text."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + chars, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def coded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between white space: where each text's begin, their codes, the words by code.

    The first result has one entry more than there are texts. A null text has no words.
    """
    lists = pc.utf8_split_whitespace(texts.fill_null(""))
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())]).astype(np.int64)
    empty = pc.index(coded.dictionary, "").as_py()
    if empty >= 0:
        real = codes != empty
        bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
        codes = codes[real]
    return bounds, codes, coded.dictionary


def plain(words: pa.Array) -> pa.Array:
    """Words in lower case without punctuation around them; words of punctuation stay."""
    lower = pc.utf8_lower(words)
    bare = pc.utf8_trim(lower, characters=_PUNCTUATION)
    return pc.if_else(pc.equal(bare, ""), lower, bare)


def hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit number for each word, the same everywhere."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well mixed 64-bit numbers from 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_spans(text: str, first: int, last: int) -> tuple[int, int]:
    """Where words ``first`` to ``last`` of a text start and end, in characters."""
    at, number, start = 0, -1, 0
    for word in text.split():
        at = text.index(word, at)
        number += 1
        if number == first:
            start = at
        at += len(word)
        if number == last:
            break
    return start, at
