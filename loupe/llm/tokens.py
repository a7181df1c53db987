"""Token ids of texts under a public byte-level BPE vocabulary.

Texts are cut before single spaces, where byte-level BPE never joins tokens.  Each
distinct piece is encoded once and looked up afterwards by its hash, since words repeat far
more often than they are new.  Its bytes are compared, so a text in which two pieces share a
hash is encoded whole.  The ids are those that the ``tokenizers`` library gives for
the same file with ``add_special_tokens=False``.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken

from loupe.llm.text_arrays import hash_exact_spans, text_blocks

#: The split pattern of this family of vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces remembered before the memory starts afresh; it takes about 40 bytes each.
MOST_PIECES = 2_000_000
#: Bytes of text encoded together; a block takes about 60 times as much memory.
_BLOCK = 1 << 19


def vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_vocabulary(path: str) -> dict:
    """Ranks and special tokens of a ``tokenizers`` file, in a form that tasks can be sent."""
    with open(path, "rb") as file:
        content = file.read()
    found = json.loads(content)
    # Bytes that print stand for themselves; the others are written as code points from 256 on.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [code for code in range(256) if code not in set(shown)]
    to_byte = {chr(code): code for code in shown} | {chr(256 + at): code for at, code in enumerate(hidden)}
    special = {token["content"]: token["id"] for token in found["added_tokens"]}
    ranks = {bytes(to_byte[char] for char in token): number for token, number in found["model"]["vocab"].items() if token not in special}
    return {"ranks": ranks, "special": special, "digest": hashlib.sha256(content).hexdigest()}


def _cuts(data: np.ndarray) -> np.ndarray:
    """Where a single space stands between two characters that certainly aren't white space."""
    if len(data) < 3:
        return np.empty(0, dtype=np.int64)
    plain = (data > 0x20) & (data < 0x7F)
    # White space beyond ASCII starts with the bytes C2, E1, E2 or E3; letters of two bytes start with C3 to DF.
    letter = (data >= 0xC3) & (data <= 0xDF)
    after = plain | letter
    before = plain.copy()
    before[1:] |= letter[:-1]
    return np.flatnonzero((data[1:-1] == 0x20) & before[:-2] & after[2:]) + 1


class Encoder:
    """Encodes string columns, and remembers pieces between calls."""

    def __init__(self, vocabulary: dict):
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=vocabulary["ranks"],
                                          special_tokens=vocabulary["special"])
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, dtype=np.uint64)
        self.slots = np.empty(0, dtype=np.int64)
        self.first = np.zeros(1, dtype=np.int64)
        self.ids = np.empty(0, dtype=np.uint32)
        self.opens = np.zeros(1, dtype=np.int64)
        self.bytes = np.empty(0, dtype=np.uint8)

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        found = [self.encoding.encode(piece.decode(), allowed_special="all") for piece in pieces]
        self.opens = np.append(self.opens, self.opens[-1] + np.cumsum([len(piece) for piece in pieces]))
        self.bytes = np.append(self.bytes, np.frombuffer(b"".join(pieces), dtype=np.uint8))
        places = np.searchsorted(self.known, hashes)
        self.slots = np.insert(self.slots, places, np.arange(len(pieces)) + len(self.first) - 1)
        self.known = np.insert(self.known, places, hashes)
        self.first = np.append(self.first, self.first[-1] + np.cumsum([len(ids) for ids in found]))
        self.ids = np.append(self.ids, np.fromiter((number for ids in found for number in ids), dtype=np.uint32))

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; null counts as an empty text."""
        for row, end, data, offsets in text_blocks(column, _BLOCK):
            opens = np.zeros(len(data) + 1, dtype=bool)
            opens[_cuts(data)] = opens[offsets] = True
            starts = np.flatnonzero(opens[:-1])
            ends = np.append(starts[1:], len(data))[:len(starts)]
            hashes, where, back = np.unique(hash_exact_spans(data, starts, ends), return_index=True, return_inverse=True)
            if len(self.known) + len(hashes) > MOST_PIECES:
                self._forget()
            places = np.searchsorted(self.known, hashes)
            new = np.ones(len(hashes), dtype=bool)
            inside = places < len(self.known)
            new[inside] = self.known[places[inside]] != hashes[inside]
            if new.any():
                whole = data.tobytes()
                self._learn(hashes[new], [whole[starts[at]:ends[at]] for at in where[new]])
            slots = self.slots[np.searchsorted(self.known, hashes)][back]
            mistaken = self._mistaken(data, starts, ends, slots, offsets)
            sizes = self.first[slots + 1] - self.first[slots]
            total = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
            ids = self.ids[np.repeat(self.first[slots] - total[:-1], sizes) + np.arange(total[-1])]
            bounds = total[np.searchsorted(starts, offsets)]
            for at in range(end - row):
                if at in mistaken:
                    text = data[offsets[at]:offsets[at + 1]].tobytes().decode()
                    yield np.array(self.encoding.encode(text, allowed_special="all"), dtype=np.uint32)
                else:
                    yield ids[bounds[at]:bounds[at + 1]]

    def _mistaken(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, slots: np.ndarray, offsets: np.ndarray) -> set[int]:
        """The texts with a piece that isn't the remembered one, though it has the same hash."""
        sizes = ends - starts
        differing = starts[self.opens[slots + 1] - self.opens[slots] != sizes]
        remembered = np.repeat(self.opens[slots] - starts, sizes) + np.arange(len(data))
        differing = np.append(differing, np.flatnonzero(self.bytes.take(remembered, mode="clip") != data))
        return set((np.searchsorted(offsets, differing, side="right") - 1).tolist())


_ENCODERS: dict[str, Encoder] = {}


def shared_encoder(vocabulary: dict) -> Encoder:
    """One encoder for each Python worker and vocabulary, so that tasks share what it remembers."""
    if vocabulary["digest"] not in _ENCODERS:
        _ENCODERS[vocabulary["digest"]] = Encoder(vocabulary)
    return _ENCODERS[vocabulary["digest"]]
