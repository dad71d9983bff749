"""Byte-level BPE encoding of whole texts, with the work for equal pre-tokens done once.

The tokenizers library encodes each distinct pre-token; its ids are kept in a bounded cache and
gathered for every place where the pre-token occurs. The result equals encoding the whole text,
because pairs never merge across pre-tokens. Texts that hold a special string of the vocabulary go
through the library whole.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from pushlens.llm.text_arrays import Block

LETTER, NUMBER, OTHER, SPACE, UNKNOWN = range(5)
#: The endings that the vocabulary's pattern splits off after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def vocabulary_path(path: str | None = None) -> str:
    """The given vocabulary file, or byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def encoder(path: str | None = None) -> Encoder:
    """One encoder per Python worker, so that its cache serves every task there."""
    return Encoder(vocabulary_path(path))


class Encoder:
    SLOT_BITS = 22
    MAX_KEPT = 3_000_000

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self.letters = self.byte_letters()
        self.forget()

    def byte_letters(self) -> dict[int, str]:
        """The letter that stands for each byte in the vocabulary, as the library's pre-tokenizer maps them."""
        letters = {}
        # Together these characters hold every byte that UTF-8 uses.
        points = [*range(0xC0), *range(0xC0, 0x800, 0x40), 0x800, *range(0x1000, 0x10000, 0x1000), 0x10000, *range(0x40000, 0x110000, 0x40000)]
        for character in map(chr, points):
            mapped = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(character))
            letters.update(zip(character.encode(), mapped, strict=True))
        return letters

    def encode_pre_token(self, text: bytes) -> list[int]:
        return [piece.id for piece in self.tokenizer.model.tokenize(text.decode("latin-1").translate(self.letters))]

    def forget(self) -> None:
        self.keys = np.zeros(1 << self.SLOT_BITS, np.uint64)
        self.entries = np.zeros(1 << self.SLOT_BITS, np.int32)
        self.kept = 0
        self.offsets, self.lengths, self.ids = np.zeros(1, np.int64), np.zeros(1, np.int32), np.zeros(0, np.int32)

    def learn_kinds(self, points: np.ndarray) -> None:
        """Ask the library's own pre-tokenizer which class each new character belongs to."""
        for point in points.tolist():
            joined = (len(self.tokenizer.pre_tokenizer.pre_tokenize_str(x + chr(point))) == 1 for x in "a1!")
            self.kinds[point] = next((kind for kind, one in enumerate(joined) if one), SPACE)

    def pre_tokens(self, block: Block) -> np.ndarray:
        """The byte positions at which pre-tokens start, ascending; each ends where the next starts."""
        points = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), np.uint32)
        if not len(points):
            return np.zeros(0, np.int64)
        kinds = self.kinds[points]
        if (kinds == UNKNOWN).any():
            self.learn_kinds(np.unique(points[kinds == UNKNOWN]))
            kinds = self.kinds[points]
        bytes_at = np.flatnonzero((block.data & 0xC0) != 0x80) if len(points) < len(block.data) else None
        bounds = block.bounds if bytes_at is None else np.searchsorted(bytes_at, block.bounds)
        n = len(points)
        first = np.zeros(n + 1, bool)
        first[bounds] = True
        starts = first.copy()
        starts[1:n] |= kinds[1:] != kinds[:-1]
        # The last white space before a word stands alone or, if it is a space, opens the word.
        last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~first[1:n])
        starts[last] = True
        starts[last[points[last] == 0x20] + 1] = False
        quotes = np.flatnonzero((points == 0x27) & starts[:n])
        for ending in CONTRACTIONS:
            at = quotes[quotes + len(ending) < n]
            for k, letter in enumerate(ending, 1):
                at = at[(points[at + k] == ord(letter)) & ~first[at + k]]
            starts[at + 1] = False
            starts[at + len(ending) + 1] = True
        at = np.flatnonzero(starts[:n])
        return at if bytes_at is None else bytes_at[at]

    def special_texts(self, block: Block) -> np.ndarray:
        """The numbers of the texts that hold a special string."""
        data, found = block.data.tobytes(), []
        for special in map(str.encode, self.specials):
            at = data.find(special)
            while at >= 0:
                text = int(np.searchsorted(block.bounds, at, "right")) - 1
                if at + len(special) <= block.bounds[text + 1]:
                    found.append(text)
                at = data.find(special, at + 1)
        return np.unique(np.array(found, np.int64))

    def encode_whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def look_up(self, block: Block, starts: np.ndarray) -> np.ndarray:
        """The cache entry of each pre-token, encoding those that it lacks."""
        ends = np.append(starts[1:], len(block.data))
        hashes = block.hashes(starts, ends)
        slots = (hashes >> np.uint64(64 - self.SLOT_BITS)).astype(np.int64)
        entries = np.where(self.keys[slots] == hashes, self.entries[slots], 0)
        missing = np.flatnonzero(entries == 0)
        if len(missing):
            keys, first, inverse = np.unique(hashes[missing], return_index=True, return_inverse=True)
            at = missing[first]
            data = block.data.tobytes()
            encoded = [self.encode_pre_token(data[a:b]) for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
            entries[missing] = self.keep(keys, encoded)[inverse]
        return entries

    def piece_counts(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How many ids each pre-token has, encoding equal ones once; `data` holds them one after another."""
        ends = np.cumsum(lengths)
        starts = ends - lengths
        _, first, inverse = np.unique(Block(data, starts).hashes(starts, ends), return_index=True, return_inverse=True)
        whole, spans = data.tobytes(), zip(starts[first].tolist(), ends[first].tolist(), strict=True)
        counts = [len(self.encode_pre_token(whole[a:b])) for a, b in spans]
        return np.array(counts, np.int64)[inverse]

    def keep(self, keys: np.ndarray, encoded: list[list[int]]) -> np.ndarray:
        lengths = np.fromiter(map(len, encoded), np.int32, len(encoded))
        flat = np.fromiter((i for ids in encoded for i in ids), np.int32, int(lengths.sum()))
        entries = np.arange(self.kept + 1, self.kept + 1 + len(keys), dtype=np.int32)
        self.offsets = grown(self.offsets, self.kept + 1, self.used + np.cumsum(lengths) - lengths)
        self.lengths = grown(self.lengths, self.kept + 1, lengths)
        self.ids = grown(self.ids, self.used, flat)
        self.kept += len(keys)
        slots = (keys >> np.uint64(64 - self.SLOT_BITS)).astype(np.int64)
        self.keys[slots], self.entries[slots] = keys, entries
        return entries

    @property
    def used(self) -> int:
        return int(self.offsets[self.kept] + self.lengths[self.kept]) if self.kept else 0

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block's texts in order, and the bounds of each text's ids."""
        if self.kept > self.MAX_KEPT:
            self.forget()
        starts = self.pre_tokens(block)
        entries = self.look_up(block, starts)
        lengths = self.lengths[entries].astype(np.int64)
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(self.offsets[entries] - ends + lengths, lengths) + np.arange(total)]
        bounds = np.concatenate(([0], ends))[np.searchsorted(starts, block.bounds)]
        special = self.special_texts(block)
        if len(special):
            parts = [ids[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
            for text in special.tolist():
                whole = block.data[block.bounds[text] : block.bounds[text + 1]].tobytes().decode()
                parts[text] = np.array(self.encode_whole(whole), np.int32)
            ids, bounds = np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])))
        return ids, bounds


def grown(array: np.ndarray, at: int, more: np.ndarray) -> np.ndarray:
    """The array with `more` written from place `at`, enlarged by half as much again when full."""
    if len(array) < at + len(more):
        array = np.concatenate((array, np.zeros(max(at + len(more) - len(array), len(array) // 2), array.dtype)))
    array[at : at + len(more)] = more
    return array
