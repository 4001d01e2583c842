"""Words and word shingles as 64-bit hashes, computed with numpy over the UTF-8 bytes of a text.

A word is a run of bytes other than space and \\x09-\\x0D; A-Z are lower-cased first.  The hash is a
polynomial modulo 2**64 taken from prefix sums, so a text costs a fixed number of array passes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
VALUES = np.arange(1, 257, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
CHUNK = 1 << 16


def _powers(base: int) -> np.ndarray:
    steps = np.full(CHUNK + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


POWERS = _powers(BASE)
INVERSE_POWERS = _powers(pow(BASE, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit values that spreads every input bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _long_word(data: np.ndarray) -> int:
    total = 0
    for at in range(0, len(data), CHUNK):
        part = data[at : at + CHUNK].astype(np.uint64) + np.uint64(1)
        total += int((part * POWERS[: len(part)]).sum(dtype=np.uint64)) * pow(BASE, at, 1 << 64)
    return total % (1 << 64)


def _hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, last byte and unmixed hash of every word in at most CHUNK bytes, or in one longer word."""
    if len(data) > CHUNK:
        return np.zeros(1, np.int64), data[-1:], np.array([_long_word(data)], np.uint64)
    inside = np.zeros(len(data) + 2, np.bool_)
    inside[1:-1] = IS_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(VALUES[data] * POWERS[: len(data)], out=sums[1:])
    return starts, data[ends - 1], (sums[ends] - sums[starts]) * INVERSE_POWERS[starts]


def _parts(data: np.ndarray) -> Iterator[np.ndarray]:
    """Cut a long text at white space into parts of at most CHUNK bytes; a longer word is one part."""
    start = 0
    while len(data) - start > CHUNK:
        spaces = np.flatnonzero(~IS_WORD[data[start : start + CHUNK]])
        end = start + int(spaces[-1]) + 1 if len(spaces) else start + CHUNK
        while not len(spaces) and end < len(data):
            more = np.flatnonzero(~IS_WORD[data[end : end + CHUNK]])
            end = end + int(more[0]) if len(more) else min(len(data), end + CHUNK)
            if len(more):
                break
        yield data[start:end]
        start = end
    yield data[start:]


def word_hashes(texts: Iterable[bytes | None], table: bytes = LOWER) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every text, the hash of each word in order and each word's last byte.

    ``table`` maps single bytes beforehand.  Short texts are hashed together, which saves most of the
    time spent on array calls.
    """

    def together(group: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        data = np.frombuffer(b"\n".join(group).translate(table), np.uint8)
        starts, lasts, hashes = _hash_words(data)
        offsets = np.cumsum([len(t) + 1 for t in group])
        bounds = [0, *np.searchsorted(starts, offsets).tolist()]
        hashes = mix(hashes)
        for low, high in zip(bounds, bounds[1:]):
            yield hashes[low:high], lasts[low:high]

    group, size = [], 0
    for text in texts:
        text = text or b""
        if group and size + len(text) >= CHUNK:
            yield from together(group)
            group, size = [], 0
        if len(text) >= CHUNK:
            found = [_hash_words(p) for p in _parts(np.frombuffer(text.translate(table), np.uint8))]
            yield mix(np.concatenate([h for _, _, h in found])), np.concatenate([last for _, last, _ in found])
        else:
            group.append(text)
            size += len(text) + 1
    if group:
        yield from together(group)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` words, in order; a shorter text is one shingle, none has none."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = (total * np.uint64(BASE)) + words[k : len(words) - size + 1 + k]
    return mix(total + np.uint64(size))
