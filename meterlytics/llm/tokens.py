"""Token ids of whole texts from a tokenizer file, with repeated words encoded once.

The tokenizers used here never merge characters across the start of a word, nor
letters with punctuation. A text's ids are therefore the ids of its parts in
order, and each task looks up the parts it has met before.
"""

from __future__ import annotations

import os
import re
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from meterlytics.llm.shingles import mix

#: Most parts of words that a worker process remembers, some 60 bytes each; new ones take the place of the oldest.
KNOWN_PARTS = 1_000_000
#: Longest remembered part in bytes, and most ids of one.
PART_BYTES, PART_IDS = 23, 8
#: Words that the tokenizer gets in one text.
JOINED_WORDS = 1000

#: Words of letters that stay letters when the tokenizer normalises them, so that none merges with a comma.
_PLAIN_WORD = "^ ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff\u0400-\u0481\u4e00-\u9fa5\uac00-\ud7a3]+$"
#: White space that can join what stands around it into other tokens: texts with it are encoded whole.
_JOINED_SPACE = re.compile("[\x00\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
_ASCII_LETTER = np.isin(_BYTES, list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
#: First bytes of the characters above.
_JOINING = np.isin(_BYTES, [0x00, *range(0x1C, 0x20), 0xC2, 0xE1, 0xE2, 0xE3])
#: Every white space as a blank, and A-Z in lower case.
_PLAIN = np.frombuffer(bytes(_BYTES.tolist()).lower(), np.uint8).copy()
_PLAIN[_SPACE] = 0x20
#: By length, which of a key's bytes belong to its part; the last byte holds the length.
_OWN = np.where(np.arange(PART_BYTES + 1) < np.arange(PART_BYTES + 1)[:, None], 0xFF, 0).astype(np.uint8).view("<u8")
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_SLOT_BITS = 22


def tokenizer_spec(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer's JSON file, to ship with the tasks; the folder defaults to TOKENIZER_DIR."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the parts of texts begin whose ids do not depend on what stands around them.

    ``data`` holds the texts' bytes, ``offsets`` where they begin and end. A part begins at white space, and where a
    word's first letters end. Letters are those of Latin-1; a word that goes on with any other character
    outside ASCII is one part.
    """
    space = _SPACE[data]
    before = np.append(True, space[:-1])
    # An accented letter is 0xC3 and a second byte; 0x97 and 0xB7 are signs.
    lead = data == 0xC3
    accent = np.append(False, lead[:-1]) & (data >= 0x80) & (data != 0x97) & (data != 0xB7)
    letter = _ASCII_LETTER[data] | accent | (lead & np.append(accent[1:], False))
    starts = np.zeros(len(data) + 1, bool)
    starts[offsets] = True
    words = np.flatnonzero(~space & (before | starts[:-1]))
    others = np.append(np.flatnonzero(~letter), len(data))
    ends = others[np.searchsorted(others, words)]
    inner = ends[(ends > words) & (ends < len(data))]
    starts[inner[data[inner] < 0x80]] = True
    starts[:-1] |= space & ~before
    return np.flatnonzero(starts[:-1])


class Encoder:
    """Encodes arrays of texts.

    ``spaced``: white space belongs to tokens. Otherwise the tokenizer drops it
    and lower-cases words.
    """

    def __init__(self, spec: str, spaced: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(spec)
        # Control strings inside a text are ordinary text.
        self.tokenizer.encode_special_tokens = True
        self.spaced = spaced
        [self.comma] = self._direct([","])[0]
        # The row that a key's hash leads to holds its part, unless the key there is another.
        self.rows = np.zeros(1 << _SLOT_BITS, np.int32)
        self.keys = np.zeros((KNOWN_PARTS, _OWN.shape[1]), np.uint64)
        self.ids = np.zeros((KNOWN_PARTS, PART_IDS), np.uint32)
        self.sizes = np.zeros(KNOWN_PARTS, np.uint8)
        self.added = 0

    def _direct(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, np.uint32) for one in found]

    def _new(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of parts, how many each has, and the order in which they come: plain words first, joined by commas."""
        parts = parts.cast(pa.large_string())
        plain = pc.match_substring_regex(parts, _PLAIN_WORD)
        words, others = parts.filter(plain).to_pylist(), parts.filter(pc.invert(plain)).to_pylist()
        joined = [",".join([*words[i:i + JOINED_WORDS], ""]) for i in range(0, len(words), JOINED_WORDS)]
        ids = np.concatenate([np.zeros(0, np.uint32), *self._direct(joined)])
        commas = np.flatnonzero(ids == self.comma)
        rest = self._direct(others)
        sizes = np.concatenate([np.diff(commas, prepend=-1) - 1, np.fromiter(map(len, rest), np.int64, len(rest))])
        return (np.concatenate([np.delete(ids, commas), *rest]), sizes,
                np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"))

    def _lookup(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array with the ids of distinct parts, and where in it each part's begin and how many they are."""
        bounds = np.frombuffer(parts.buffers()[1], np.int64)[parts.offset:parts.offset + len(parts) + 1]
        lengths = np.diff(bounds)
        data = np.append(np.frombuffer(parts.buffers()[2] or b"", np.uint8), np.zeros(PART_BYTES + 1, np.uint8))
        keys = sliding_window_view(data, PART_BYTES + 1)[bounds[:-1]].view("<u8") & _OWN[np.minimum(lengths, PART_BYTES)]
        keys[:, -1] |= np.minimum(lengths, 255).astype(np.uint64) << np.uint64(56)
        slots = mix((keys * _FACTORS).sum(1, dtype=np.uint64)) >> np.uint64(64 - _SLOT_BITS)
        rows = self.rows[slots]
        known, sizes = self.ids[rows], self.sizes[rows].astype(np.int64)
        starts = np.arange(len(parts)) * PART_IDS
        missing = np.flatnonzero((self.keys[rows] != keys).any(1))
        if not len(missing):
            return known.ravel(), starts, sizes
        ids, counts, order = self._new(parts.take(pa.array(missing)))
        missing, first = missing[order], np.cumsum(counts) - counts
        starts[missing], sizes[missing] = known.size + first, counts

        kept = np.flatnonzero((counts <= PART_IDS) & (lengths[missing] <= PART_BYTES))[:KNOWN_PARTS]
        rows = (self.added + np.arange(len(kept))) % KNOWN_PARTS
        self.added += len(kept)
        ids = np.append(ids, np.zeros(PART_IDS, np.uint32))
        self.ids[rows], self.sizes[rows] = sliding_window_view(ids, PART_IDS)[first[kept]], counts[kept]
        self.keys[rows], self.rows[slots[missing[kept]]] = keys[missing[kept]], rows
        return np.append(known, ids), starts, sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the offsets where each text's begin and end; a null text has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        whole = np.unique(np.searchsorted(offsets, np.flatnonzero(_JOINING[data]), "right") - 1)
        whole = [i for i in whole if _JOINED_SPACE.search(texts[i].as_py())]
        if not self.spaced:
            data = _PLAIN[data]
        starts = part_starts(data, offsets)
        bounds = pa.py_buffer(np.append(starts, len(data)))
        coded = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, bounds, pa.py_buffer(data)]).dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        flat, begins, sizes = self._lookup(coded.dictionary)
        first = np.searchsorted(starts, offsets)
        if whole:
            direct = self._direct([texts[i].as_py() for i in whole])
            lengths = np.fromiter(map(len, direct), np.int64, len(direct))
            for code, i in enumerate(whole, len(sizes) + 1):
                codes[first[i]:first[i + 1]] = len(sizes)
                codes[first[i]] = code
            begins = np.concatenate([begins, [0], len(flat) + np.cumsum(lengths) - lengths])
            sizes = np.concatenate([sizes, [0], lengths])
            flat = np.concatenate([flat, *direct])
        own = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(own)])
        return flat[np.repeat(begins[codes] - ends[:-1], own) + np.arange(ends[-1])], ends[first]


@cache
def encoder(spec: str, spaced: bool) -> Encoder:
    """One encoder per worker process and tokenizer."""
    return Encoder(spec, spaced)
