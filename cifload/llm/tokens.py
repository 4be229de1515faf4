"""Token ids of whole texts by a `tokenizers` vocabulary file, much faster than text by text.

Both supported kinds of vocabulary never join characters across a break before white space, so a
text's ids are those of its words in a row. Arrow splits a column into words and reduces them to
distinct ones; only words not seen before by this Python worker reach the tokenizer. Texts for
which that does not hold are encoded whole.
"""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cifload.llm.text_arrays import free_memory, hash_texts

#: White space next to white space or at the start of a text, kinds other than space and line feed,
#: and the character that marks the cuts.
_ODD_SPACE = (r"[ \n][ \n]|\A[ \n]|[\x00\t\x0b\f\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
              r"\x{202f}\x{205f}\x{3000}]")

#: Latin-1 letters between an optional blank and optional marks: at most three units for the model.
_PLAIN_WORD = r"\A(?P<feed>\n?)(?P<letters> ?[A-Za-zªµºÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:-@\[-`{-~]*)\z"

_READY: dict[str, "WordEncoder"] = {}


def byte_characters() -> dict[int, str]:
    """Byte-level vocabularies write each byte as one printable character: itself if it is
    printable in Latin-1, else the next free one from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def _pick(pool: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of the pool in a row, and where each of them starts, with the end last."""
    ends = np.concatenate([[0], np.cumsum(size)])
    return pool[np.repeat(first - ends[:-1], size) + np.arange(ends[-1])], ends


class WordEncoder:
    """Encodes Arrow text columns; remembers at most `remember` distinct words, by 96 bits of hash each."""

    def __init__(self, path: str, remember: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        normalised = json.dumps(spec["normalizer"])
        splitter = spec["pre_tokenizer"] or {}
        self.lowers = all(x in normalised for x in ('"NFC"', '"Lowercase"', '"Replace"'))
        self.by_word = self.lowers or (spec["normalizer"] is None and splitter.get("type") == "ByteLevel"
                                       and splitter.get("use_regex") and not splitter.get("add_prefix_space"))
        characters = byte_characters()
        self.characters = {i: "".join(characters[b] for b in chr(i).encode()) for i in range(1, 256)}
        self.remember = remember
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)  # in ascending order
        self.checks = np.zeros(0, dtype=np.uint32)
        self.places = np.zeros(0, dtype=np.int32)
        self.pool = np.zeros(1 << 20, dtype=np.uint32)
        self.starts = np.zeros(1 << 16, dtype=np.int64)
        self.used = 0

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _units(self, units: pa.Array) -> list[list[int]]:
        """The ids of distinct runs of letters or marks."""
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(units)], units), "\0")[0].as_py()
        text = (text.lower() if self.lowers else text).translate(self.characters)
        tokenize = self.tokenizer.model.tokenize
        return [[t.id for t in tokenize(unit)] if unit else [] for unit in text.split("\0")]

    def _learn(self, words: pa.Array) -> None:
        """Append the ids of new words to the pool. Plain words go unit by unit to the tokenizer's model, and each
        distinct unit only once; all others go through the whole tokenizer."""
        parts = pc.extract_regex(words, _PLAIN_WORD)
        units = pa.concat_arrays([pc.fill_null(pc.struct_field(parts, i), "") for i in range(3)]).dictionary_encode()
        odd = np.flatnonzero(parts.is_null().to_numpy(zero_copy_only=False))
        found = self._units(units.dictionary) + self._whole(words.take(pa.array(odd)).to_pylist()) + [[]]
        of_word = units.indices.to_numpy().reshape(3, -1).T.copy()
        of_word[odd] = len(found) - 1
        of_word[odd, 0] = len(units.dictionary) + np.arange(len(odd))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
        new, ends = _pick(ids, (np.cumsum(sizes) - sizes)[of_word.reshape(-1)], sizes[of_word.reshape(-1)])
        n = len(self.known)
        while self.used + len(new) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        while n + len(words) + 1 > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        self.pool[self.used:self.used + len(new)] = new
        self.starts[n + 1:n + 1 + len(words)] = self.used + ends[3::3]
        self.used += len(new)

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """For each word its place in the pool."""
        distinct = words.dictionary_encode()
        names = distinct.dictionary
        if not len(names):
            return np.zeros(0, np.int64)
        if len(self.known) + len(names) > self.remember:
            self._forget()
        keys, checks = hash_texts(names)
        order = np.argsort(keys)
        keys, checks = keys[order], checks[order]
        at, n = np.searchsorted(self.known, keys), len(self.known)
        old = at < n
        old[old] = (self.known[at[old]] == keys[old]) & (self.checks[at[old]] == checks[old])
        places = np.zeros(len(names), dtype=np.int64)
        places[order[old]] = self.places[at[old]]
        if not old.all():
            new = ~old
            self._learn(names.take(pa.array(order[new])))
            given = np.arange(n, n + new.sum())
            places[order[new]] = given
            self.known, self.checks, self.places = (
                np.insert(had, at[new], more) for had, more in ((self.known, keys[new]), (self.checks, checks[new]), (self.places, given)))
        return places[distinct.indices.to_numpy(zero_copy_only=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row (uint32) and where each text's ids start, with the end last.
        A null text is empty."""
        texts = pc.fill_null(texts, "")
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        if self.lowers:
            apart = pa.array(np.zeros(len(texts), dtype=bool))
            words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        else:
            # White space beside white space, or of a rare kind, is left to the tokenizer itself.
            apart = pc.match_substring_regex(texts, _ODD_SPACE)
            plain = pc.if_else(apart, "", texts)
            words = pc.split_pattern(pc.replace_substring(pc.replace_substring(plain, " ", "\x00 "), "\n", "\x00\n"), "\x00")
        if not self.by_word:
            apart = pa.array(np.ones(len(texts), dtype=bool))
        apart = apart.to_numpy(zero_copy_only=False)
        bounds = words.offsets.to_numpy().astype(np.int64)
        places = self._numbers(words.flatten())
        ids, ends = _pick(self.pool, self.starts[places], self.starts[places + 1] - self.starts[places])
        starts = ends[bounds - bounds[0]]
        if apart.any():
            rows = np.flatnonzero(apart)
            whole = dict(zip(rows.tolist(), self._whole(texts.take(pa.array(rows)).to_pylist())))
            parts = [np.asarray(whole[i], dtype=np.uint32) if i in whole else ids[starts[i]:starts[i + 1]]
                     for i in range(len(texts))]
            return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return ids, starts


def encoder(path: str, remember: int = 300_000) -> WordEncoder:
    """This worker's encoder for a vocabulary file."""
    if path not in _READY:
        _READY[path] = WordEncoder(path, remember)
    return _READY[path]


def release() -> None:
    """Forget this worker's encoders and the words they remember, once its work needs no more ids, and give
    the memory back to the system."""
    _READY.clear()
    free_memory()


def with_end(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put the end id after each text's ids."""
    return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))
