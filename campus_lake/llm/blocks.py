"""Documents in blocks: many texts in one row, with numbers packed as compressed bytes.

Operators that need corpus-wide facts about tiny pieces of text (words, byte strings) hold each block's distinct
pieces once, ask for what the whole corpus knows about them, and get the answers back per block. Shuffles then carry
a few bytes per distinct piece of a block instead of a row per occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard


def pack(a: np.ndarray) -> bytes:
    """Numbers as compressed bytes: first the low byte of each, then the next, so that high zero bytes vanish."""
    planes = np.ascontiguousarray(a).view(np.uint8).reshape(-1, a.dtype.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(b: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(b), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def document_groups(
    batches: Iterator[pa.RecordBatch], most: int, kind: Callable[[int], bool] = lambda _: False
) -> Iterator[tuple[list[int], list[bytes | None]]]:
    """Gather rows of (`doc_id`, binary `text`) into groups of one kind and up to `most` bytes; a longer text is a group
    alone."""
    groups: dict[bool, tuple[list[int], list[bytes | None]]] = {}
    held = {False: 0, True: 0}
    for b in batches:
        for i, t in zip(b.column("doc_id").to_pylist(), b.column("text")):
            text, k = t.as_py(), kind(i)
            if k in groups and held[k] + len(text or b"") > most:
                yield groups.pop(k)
                held[k] = 0
            ids, texts = groups.setdefault(k, ([], []))
            ids.append(i)
            texts.append(text)
            held[k] += len(text or b"")
    yield from groups.values()


def ranges(keys: np.ndarray, buckets: int) -> list[tuple[int, slice]]:
    """Cut ascending 64-bit keys into equal ranges of their values: (range number, slice) of those that aren't empty."""
    edges = np.searchsorted(keys, np.arange(buckets, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // buckets))
    return [(k, slice(s, e)) for k, (s, e) in enumerate(zip(edges, [*edges[1:], len(keys)])) if s < e]
