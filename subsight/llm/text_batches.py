"""The texts of an Arrow batch as one array of bytes, for functions that work on many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def joined_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` in a row, and where each text begins, with the end of the last. Nulls are not allowed."""
    raw = texts.cast(pa.binary())
    _, offsets, data = raw.buffers()
    edges = np.frombuffer(offsets, np.int32)[raw.offset : raw.offset + len(raw) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]] if data else np.empty(0, np.uint8)
    return whole, edges - edges[0]


def stretches(edges: np.ndarray, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Cut texts into stretches (first, end) of up to ``most_bytes``; a longer text is alone in its own."""
    first = 0
    while first < len(edges) - 1:
        end = max(first + 1, int(np.searchsorted(edges, edges[first] + most_bytes, "right")) - 1)
        yield first, end
        first = end


def blanks(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII blanks: space, tab, line breaks and page breaks."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def strings(parts: list[bytes]) -> pa.Array:
    """Bytes that are known to be UTF-8 as an Arrow string array."""
    return pa.array(parts, pa.binary()).view(pa.string())
