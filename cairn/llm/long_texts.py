"""Hashed words of texts of any length, with memory for one piece of a text at a time."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cairn.llm.wordhash import CHUNK_BYTES, chunks, text_bytes, words

SPACES = b" \t\n\x0b\f\r"


class HashedTexts(NamedTuple):
    """Some rows of a column: ``hashes[first[i]:first[i + 1]]`` are the words of text i, ``pieces`` the UTF-8 bytes of all."""

    rows: range
    first: np.ndarray
    hashes: np.ndarray
    pieces: list[bytes]


def cut_at_spaces(text: bytes, size: int = CHUNK_BYTES) -> list[bytes]:
    """Pieces of about ``size`` bytes that split no word; a longer word makes a longer piece."""
    pieces, at = [], 0
    while len(text) - at > size:
        ends = [end for s in SPACES if (end := text.rfind(bytes([s]), at, at + size)) > at]
        end = max(ends) if ends else min([e for s in SPACES if (e := text.find(bytes([s]), at + size)) >= 0], default=len(text))
        pieces.append(text[at:end])
        at = end
    return [*pieces, text[at:]]


def hashed_texts(texts: pa.Array) -> Iterator[HashedTexts]:
    """All texts of a column, many short ones or one long one at a time; null reads as empty."""
    data, offsets = text_bytes(texts)
    for rows in chunks(offsets):
        body = data[offsets[rows.start] : offsets[rows.stop]].tobytes()
        if len(rows) > 1 or len(body) <= CHUNK_BYTES:
            part = next(words(texts.slice(rows.start, len(rows))))
            edges = offsets[rows.start : rows.stop + 1] - offsets[rows.start]
            yield HashedTexts(rows, part.first, part.hashes, [body[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)])
        else:
            pieces = cut_at_spaces(body)
            hashes = np.concatenate([next(words(pa.array([piece.decode()], pa.large_string()))).hashes for piece in pieces])
            yield HashedTexts(rows, np.array([0, len(hashes)]), hashes, pieces)
