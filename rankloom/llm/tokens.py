"""Encoding texts with a public tokenizer, each distinct word once."""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words kept per Python worker before the memory is started anew; bounds it to some 200 MB.
REMEMBERED_WORDS = 1_000_000
#: Bytes of text split into words at once.
CHUNK_BYTES = 8_000_000

#: Words that lower-casing first could change: marks that may join a letter, final sigma.
_AS_IS = re.compile("[\u0300-\u036f\u03a3]")
_ENCODERS: dict[str, WordEncoder] = {}


class WordEncoder:
    """A tokenizer that remembers the ids of words it has met.

    For tokenizers that drop white space and never join two words, a text's
    ids are those of its blank-separated words in a row, so each distinct word
    is encoded once and texts are put together from remembered ids.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Byte-level models name each byte by a printable character: itself, or the next one from 256 on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.byte_names = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in shown)}
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _ids(self, word: str) -> list[int]:
        """The ids of a word. Composed letters (NFC) pass normalizing and splitting as they are, but for
        case, so the model alone gives theirs; a stop or comma behind them is a token of its own."""
        given = word.rstrip(".,")
        core, tail = given.lower(), word[len(given):]
        if not core.isalpha() or _AS_IS.search(given) or not unicodedata.is_normalized("NFC", given):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        if not core.isascii():
            core = core.encode().decode("latin-1").translate(self.byte_names)
        ids = [x.id for x in self.tokenizer.model.tokenize(core)]
        return ids + [x.id for x in self.tokenizer.model.tokenize(tail)] if tail else ids

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.places) + len(distinct) > REMEMBERED_WORDS:
            self._forget()
        if new := [w for w in distinct if w not in self.places]:
            model = self.tokenizer.model.tokenize
            found = [[x.id for x in model(w)] if w.isalpha() and w.isascii() and w.islower() else self._ids(w) if w else [] for w in new]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new)), strict=True))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.int32, int(sizes.sum()))])
        at = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        sizes = self.sizes[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        offsets = words.offsets.to_numpy()
        return ids, ends[offsets - offsets[0]]

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of consecutive runs of texts: all ids of a run, and where each of its texts starts and ends.

        A null text has no ids. Only one run, of some :data:`CHUNK_BYTES`, is held at a time.
        """
        texts = pc.fill_null(texts, "")
        run = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // CHUNK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), len(texts)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a < b:
                yield self._encode(texts.slice(a, b - a))


def encoder(path: str) -> WordEncoder:
    """This process's encoder for the tokenizer file at ``path``."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
