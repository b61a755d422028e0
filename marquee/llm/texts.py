"""Words and fingerprints of whole batches of texts, held as numpy arrays.

Spark hands a task its texts in Arrow batches. The texts of a batch already lie
end to end in one buffer, so words are found and hashed for millions of bytes
at a time instead of one by one. Batches are taken in blocks of whole texts of
half a megabyte, which bounds the working memory; one longer text is a block of
its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_FINISH = np.uint64(0xD6E8FEB86659FD93)
_powers = {step: np.ones(1, np.uint64) for step in (_BASE, pow(_BASE, -1, 1 << 64))}


def _power_table(step: int, length: int) -> np.ndarray:
    """step ** 0, 1, 2, ... modulo 2 ** 64, at least ``length`` of them.

    The table for a usual block is kept; that for one very long text is not.
    """
    table = _powers[step]
    if len(table) < length:
        table = np.full(max(length, BLOCK_BYTES + 2), step, np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if length <= BLOCK_BYTES + 2:
            _powers[step] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(32))) * _FINISH
    values = (values ^ (values >> np.uint64(29))) * _FINISH
    return values ^ (values >> np.uint64(32))


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and the byte that stands for each of them."""

    member: np.ndarray
    folded: np.ndarray
    value: np.ndarray


def alphabet(separators: bytes, fold_case: bool = True) -> Alphabet:
    """Words are runs of all bytes except ``separators``; A-Z count as a-z if folded."""
    member = np.ones(256, bool)
    member[list(separators)] = False
    folded = np.arange(256, dtype=np.uint8)
    if fold_case:
        folded[65:91] += 32
    value = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[folded]
    return Alphabet(member, folded, value)


SPACES = b" \t\n\v\f\r"
#: Everything between white space is a word.
SPACED = alphabet(SPACES)
SPACED_EXACT = alphabet(SPACES, fold_case=False)
#: ASCII letters, digits and every character beyond ASCII make up words.
ALPHANUMERIC = alphabet(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Lines, with all of their bytes.
LINES = alphabet(b"\n", fold_case=False)


@dataclass(frozen=True)
class Block:
    """Consecutive texts of a batch: text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


def blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of an Arrow string column in blocks; a null is an empty text."""
    if len(column) == 0:
        return
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, places, content = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), len(column))
        start = offsets[first]
        yield Block(first, data[start : offsets[last]], offsets[first : last + 1] - start)
        first = last


@dataclass(frozen=True)
class Words:
    """Word i is data[start[i]:end[i]]; text t has the words first[t] to first[t + 1] - 1."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def text_of(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(block: Block, letters: Alphabet) -> Words:
    """Every maximal run of word bytes; a run ends where its text ends."""
    size = len(block.data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(block) + 1, np.int64))
    inside = letters.member[block.data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    cuts = block.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < size)]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    start = np.flatnonzero(opens)
    return Words(start, np.flatnonzero(closes) + 1, np.searchsorted(start, block.offsets))


def _sums(block: Block, letters: Alphabet) -> np.ndarray:
    size = len(block.data)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(letters.value[block.data] * _power_table(_BASE, size)[:size], out=sums[1:])
    return sums


def fingerprints(block: Block, words: Words, letters: Alphabet) -> np.ndarray:
    """64-bit hashes of the words, the same in every process and on every machine."""
    sums = _sums(block, letters)
    back = _power_table(pow(_BASE, -1, 1 << 64), len(sums))
    return mix((sums[words.end] - sums[words.start]) * back[words.start])


def byte_windows(block: Block, length: int) -> np.ndarray:
    """64-bit hashes of the ``length`` bytes from each place on, across texts."""
    sums = _sums(block, LINES)
    count = max(len(sums) - length, 0)
    back = _power_table(pow(_BASE, -1, 1 << 64), len(sums))
    return mix((sums[length:] - sums[:count]) * back[:count])


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` neighbours, in order; empty if there are fewer."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + hashes[k : k + count]
    return mix(total)


def map_columns(
    function: Callable[[pa.RecordBatch], dict[str, object]], schema: pa.Schema
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn a function from a batch to named columns into one for ``mapInArrow``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = function(batch)
            yield pa.record_batch([pa.array(columns[f.name], f.type) for f in schema], schema=schema)

    return run
