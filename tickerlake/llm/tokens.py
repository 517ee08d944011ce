"""Token identifiers of whole texts, with every distinct word tokenised once.

Some tokenizers drop white space and never merge letters with punctuation. With
those, a text's tokens are its words' tokens in order, so a table of words seen
before answers most of them without running the tokenizer.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import xxhash
from tokenizers import Tokenizer

from .arrays import LOWER_CASE, Block, _powers, mixed

GAP, LETTER, POINT, OTHER = 0, 1, 2, 3
LONG_WORD = 256
LINE_WORDS = 100
TABLE = 1 << 22


def _kinds() -> np.ndarray:
    """GAP, LETTER (also digits) or POINT for bytes between which a word may end.
    Apostrophes, control and non-ASCII bytes stay with their neighbours."""
    kinds = np.full(256, OTHER, np.uint8)
    for b in range(0x20, 0x7F):
        kinds[b] = LETTER if chr(b).isalnum() else POINT
    kinds[ord("'")] = OTHER
    kinds[[*range(9, 14), 32]] = GAP
    return kinds


KINDS = _kinds()
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)[LOWER_CASE]
BYTE_VALUES[KINDS == GAP] = 0


class WordTokens:
    """Tokenises blocks of text with the tokenizer that ``definition`` (JSON) describes."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [t["content"].encode() for t in json.loads(definition).get("added_tokens", [])]
        parts = ["one", "two", ",", "it's", "three", ".)", "4"]
        self.by_word = self._encoded(["one\n two,it's  three.)4"])[0] == sum(self._encoded(parts), [])
        self._clear()

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _clear(self) -> None:
        self.keys = np.zeros(TABLE, np.uint64)
        self.places = np.zeros(TABLE, np.int32)
        self.begins = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.uint32)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a block in order, and how many belong to each of its texts."""
        raw = block.data.tobytes() if self.added or not self.by_word else b""
        if not self.by_word or any(token in raw for token in self.added):
            ends = np.append(block.starts[1:], len(block.data))
            found = self._encoded([raw[a:b].decode() for a, b in zip(block.starts, ends)])
            return np.array(sum(found, []), np.uint32), np.array([len(x) for x in found])
        hashes, starts, ends = self._words(block)
        places = self._known(hashes)
        if (new := np.flatnonzero(places < 0)).size:
            if len(self.begins) + len(new) > TABLE // 2:
                self._clear()
                new = np.arange(len(hashes))
            _, first = np.unique(hashes[new], return_index=True)
            self._learn(hashes[new[first]], [bytes(block.data[a:b]).decode() for a, b in
                                             zip(starts[new[first]], ends[new[first]])])
            places = self._known(hashes)
        sizes = self.begins[places + 1] - self.begins[places]
        out_starts = np.cumsum(sizes) - sizes
        ids = self.ids[np.repeat(self.begins[places] - out_starts, sizes) + np.arange(int(sizes.sum()))]
        before = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, np.append(block.starts, len(block.data)))]
        return ids, np.diff(before)

    @staticmethod
    def _words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        kinds = KINDS[block.data]
        # Two-byte letters from U+00C0 to U+00FF; 0xC3 0x97 and 0xC3 0xB7 are signs.
        lead = np.flatnonzero(block.data[:-1] == 0xC3)
        lead = lead[(block.data[lead + 1] != 0x97) & (block.data[lead + 1] != 0xB7)]
        kinds[lead] = kinds[lead + 1] = LETTER
        fresh = np.ones(len(kinds), bool)
        # Differing kinds part two words unless one of them is OTHER and none is GAP.
        a, b = kinds[:-1], kinds[1:]
        fresh[1:] = (a != b) & ((a * b == GAP) | (a * b == LETTER * POINT))
        fresh[block.starts] = True
        runs = np.flatnonzero(fresh)
        ends = np.append(runs[1:], len(kinds))
        real = kinds[runs] != GAP
        starts, ends = runs[real], ends[real]
        if not len(starts):
            return np.empty(0, np.uint64), starts, ends
        up, down = _powers(1 << max(20, len(kinds).bit_length()))
        hashes = mixed(np.add.reduceat(BYTE_VALUES[block.data] * up[:len(kinds)], starts) * down[starts])
        for i in np.flatnonzero(ends - starts > LONG_WORD):
            hashes[i] = xxhash.xxh64_intdigest(block.data[starts[i]:ends[i]].tobytes())
        return np.maximum(hashes, np.uint64(1)), starts, ends

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's place among those learnt, or -1."""
        found = np.full(len(hashes), -1, np.int64)
        left, slots = np.arange(len(hashes)), (hashes & np.uint64(TABLE - 1)).astype(np.int64)
        while len(left):
            keys = self.keys[slots]
            hit = keys == hashes[left]
            found[left[hit]] = self.places[slots[hit]]
            on = ~hit & (keys != 0)
            left, slots = left[on], (slots[on] + 1) % TABLE
        return found

    def _word_ids(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """The ids of some words in order, and how many belong to each."""
        # Words of letters alone can share a line, where each gives one word again,
        # unless a letter changes its kind in lower case.
        if all(map(str.isalpha, words)):
            line = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
            if line.word_ids and line.word_ids[-1] == len(words) - 1:
                return line.ids, np.bincount(line.word_ids)
        each = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        return each.ids, np.bincount(np.array(each.word_ids, np.int64), minlength=len(words))

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        order = sorted(range(len(words)), key=lambda i: words[i].isalpha())
        hashes, words = hashes[order], [words[i] for i in order]
        ids, sizes = zip(*(self._word_ids(words[i:i + LINE_WORDS]) for i in range(0, len(words), LINE_WORDS)))
        places = np.arange(len(words), dtype=np.int32) + len(self.begins) - 1
        self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(np.concatenate(sizes))])
        self.ids = np.concatenate([self.ids, np.array(list(chain.from_iterable(ids)), np.uint32)])
        left, slots = np.arange(len(hashes)), (hashes & np.uint64(TABLE - 1)).astype(np.int64)
        while len(left):
            free = np.flatnonzero(self.keys[slots] == 0)
            _, one = np.unique(slots[free], return_index=True)
            taken = free[one]
            self.keys[slots[taken]], self.places[slots[taken]] = hashes[left[taken]], places[left[taken]]
            on = np.ones(len(left), bool)
            on[taken] = False
            left, slots = left[on], (slots[on] + 1) % TABLE


@lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """The tokenizer of this Python worker, which keeps its words between tasks."""
    return WordTokens(definition)
