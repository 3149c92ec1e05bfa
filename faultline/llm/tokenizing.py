"""Byte-pair encoding of whole texts with the ``tokenizers`` library.

Byte-level vocabularies cut a text before a single space or line feed that stands between two
other characters, and between a letter or digit and the punctuation that ends a word. ``PieceEncoder``
has the library encode each distinct part between such places once and joins the ids that it remembers;
texts with longer runs of white space or special tokens are encoded whole. The ids equal the library's
for the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from operator import attrgetter
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def default_tokenizer_file() -> str:
    """``byte_bpe_50k.json`` in the folder that the variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> np.ndarray:
    """The characters that stand for bytes in byte-level vocabularies; 0 stays, to part words."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = np.zeros(256, "<u2")
    letters[shown] = shown
    others = np.flatnonzero(letters == 0)
    letters[others] = 256 + np.arange(len(others))
    letters[0] = 0
    return letters


def _binary(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.large_binary())


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; remembers up to ``keep`` parts between calls.

    When there are more, the half of ``keep`` that most calls had stays."""

    def __init__(self, tokenizer_json: str, keep: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocab = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocab.values()) + 1, dtype=bool)
        self.opens[[i for token, i in vocab.items() if token[0] in "ĠĊ"]] = True
        self.byte_letters = _byte_letters()
        self.letters: dict[str, bool] = {}
        self.keep = keep
        self.parts = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_binary())
        self.calls = np.zeros(0, np.int64)

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        texts = pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string())
        if not len(texts):
            return []
        lists = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
        coded = lists.flatten().dictionary_encode()
        codes = coded.indices.to_numpy().copy()
        parts = coded.dictionary
        # No space stands before a text's first part.
        firsts = bounds[:-1]
        heads = parts.take(pa.array(codes[firsts])).to_pylist()
        codes[firsts] = len(parts) + np.arange(len(heads))
        ids = pa.concat_arrays([self._ids_of(parts), _binary(self._encode_whole(heads))]).take(pa.array(codes))
        ends = np.frombuffer(ids.buffers()[1], np.int64)[: len(codes) + 1]
        raw = memoryview(ids.buffers()[2] or b"")
        cuts = ends[bounds].tolist()
        out = [bytes(raw[a:b]) for a, b in zip(cuts, cuts[1:])]
        unknown = ends[1:] == ends[:-1]
        unknown[firsts] = [head[-1:].isspace() for head in heads]
        whole = set((np.searchsorted(bounds, np.flatnonzero(unknown), side="right") - 1).tolist())
        for token in self.special:
            whole.update(np.flatnonzero(pc.match_substring(texts, token).to_numpy(zero_copy_only=False)).tolist())
        for i, found in zip(whole, self._encode_whole([texts[i].as_py() for i in whole])):
            out[i] = found
        return out

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False) if texts else []
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _ids_of(self, parts: pa.Array) -> pa.Array:
        """The ids of distinct parts, each after a space; none for one that touches other white space."""
        stems = pc.utf8_rtrim(parts, characters=punctuation)
        cut = pc.and_(pc.not_equal(stems, parts), pc.utf8_is_alnum(pc.utf8_slice_codeunits(stems, -1)))
        coded = pc.if_else(cut, stems, parts).dictionary_encode()
        ids = self._remembered(coded.dictionary).take(coded.indices)
        cut = pc.and_(cut, pc.greater(pc.binary_length(ids), 0))
        ends = [part[len(stem) :] for part, stem in zip(parts.filter(cut).to_numpy(False), stems.filter(cut).to_numpy(False))]
        some = list(set(ends))
        ids_of = dict(zip(some, self._encode_whole(some)))
        whole = pc.binary_join_element_wise(ids.filter(cut), _binary([ids_of[end] for end in ends]), pa.scalar(b"", pa.large_binary()))
        return pc.replace_with_mask(ids, cut, whole)

    def _remembered(self, parts: pa.Array) -> pa.Array:
        """The ids of distinct parts, learned if they are new."""
        place = pc.index_in(parts, value_set=self.parts)
        new = parts.filter(place.is_null())
        place = place.fill_null(-1).to_numpy().copy()
        place[place < 0] = len(self.parts) + np.arange(len(new))
        self.parts = pa.concat_arrays([self.parts, new])
        self.ids = pa.concat_arrays([self.ids, _binary(self._learn(new.to_numpy(zero_copy_only=False).tolist()))])
        self.calls = np.append(self.calls, np.zeros(len(new), np.int64))
        self.calls[place] += 1
        ids = self.ids.take(pa.array(place))
        if len(self.parts) > self.keep:
            stay = np.argsort(-self.calls, kind="stable")[: self.keep // 2]
            self.parts, self.ids, self.calls = self.parts.take(pa.array(stay)), self.ids.take(pa.array(stay)), self.calls[stay]
        return ids

    def _learn(self, new: list[str]) -> list[bytes]:
        found: dict[str, bytes] = {}
        words = [part for part in new if part.isalpha()]
        others = []
        for part in new:
            if not part.isalpha():
                bare = part.lstrip("\n") if part[:1] == "\n" else part
                if not bare or bare[0].isspace() or bare[-1].isspace():
                    found[part] = b""
                else:
                    others.append(part)
        unlike = self._not_letters(words)
        if unlike:
            others += [word for word in words if not unlike.isdisjoint(word)]
            words = [word for word in words if unlike.isdisjoint(word)]
        found.update(self._of_words(words))
        found.update(self._of_others(others))
        return [found[part] for part in new]

    def _not_letters(self, words: list[str]) -> set[str]:
        """Characters of the words that the library does not take for letters."""
        used = set("".join(words))
        for letter in used.difference(self.letters):
            self.letters[letter] = len(self.tokenizer.pre_tokenizer.pre_tokenize_str("a" + letter)) == 1
        return {letter for letter in used if not self.letters[letter]}

    def _of_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Words of letters are never cut, so the library's model takes them as they are."""
        get, tokenize = attrgetter("id"), self.model.tokenize
        for i in range(0, len(words), 20_000):
            some = words[i : i + 20_000]
            shown = self.byte_letters[np.frombuffer((" " + "\0 ".join(some)).encode(), np.uint8)]
            ids, ends = [], [0]
            for word in shown.tobytes().decode("utf-16-le").split("\0"):
                ids.extend(map(get, tokenize(word)))
                ends.append(4 * len(ids))
            raw = np.array(ids, dtype="<u4").tobytes()
            yield from zip(some, (raw[a:b] for a, b in zip(ends, ends[1:])))

    def _of_others(self, parts: list[str]) -> Iterator[tuple[str, bytes]]:
        for i in range(0, len(parts), 20_000):
            some = parts[i : i + 20_000]
            text = "".join([p if p[0] == "\n" else " " + p for p in some])
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
            cuts = (np.flatnonzero(self.opens[ids]) * 4).tolist()
            raw = ids.tobytes()
            yield from zip(some, (raw[a:b] for a, b in zip(cuts, [*cuts[1:], len(raw)])))
