"""Token counts of documents under a byte-level BPE vocabulary, without producing tokens.

Two deterministic transducers read the texts.

The first splits text into the pieces that the tokenizer encodes one by one. It
has ten states. Texts are cut into equal chunks; for each chunk it is worked out
where every possible entry state would lead, and these state maps are composed
by a parallel prefix scan, which gives each chunk its true entry state. All
chunks are then read side by side.

The second reads a piece byte by byte. Each transition is annotated with the
change in the number of tokens emitted so far, so their sum is the piece's
token count. A state stands for everything that later bytes can still change:
the end of the piece that may yet grow into a longer token, and the last token
of each prefix within it. States are compiled when first reached.

The second transducer rests on a property of BPE: a row of tokens is the
encoding of its text exactly if each two neighbours encode to themselves.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.llm.word_pieces import WHITE_SPACE, byte_letters
from marquee.session import share_code
from marquee.sources.tables import table_path

VOCABULARY = "byte_bpe_50k.json"
CHUNK = 512
#: Compiled transitions that a Python worker keeps; beyond them it starts afresh.
MOST_TRANSITIONS = 700_000

#: Pieces whose counts it keeps as well.
REMEMBERED = 200_000

# Kinds of characters. The last four are letters that can end 's 't 'm 'd 're 've 'll.
BREAK, SPACE, BLANK, LETTER, NUMBER, OTHER, QUOTE, R_V, L, E, S_T_M_D = range(11)
# What was read last. QUOTED_R_V and QUOTED_L may be half of a contraction.
START, WORD, DIGITS, SIGNS, AFTER_SPACE, AFTER_BLANK, QUOTED, QUOTED_R_V, QUOTED_L, ENDED = range(10)
# Outputs: a piece begins here; a piece began at the character before.
HERE, BEFORE = 1, 2


def _split_step(state: int, kind: int) -> tuple[int, int]:
    """Next state and output of the splitting transducer."""
    out = 0
    if state in (QUOTED_R_V, QUOTED_L):
        if (state, kind) in ((QUOTED_R_V, E), (QUOTED_L, L)):
            return ENDED, 0
        state, out = WORD, BEFORE
    if kind == BREAK:
        return START, out | HERE
    if kind in (SPACE, BLANK):
        return (AFTER_SPACE if kind == SPACE else AFTER_BLANK), out | (0 if state in (AFTER_SPACE, AFTER_BLANK) else HERE)
    letter = kind in (LETTER, R_V, L, E, S_T_M_D)
    plain = WORD if letter else DIGITS if kind == NUMBER else SIGNS
    if state == AFTER_SPACE:
        return plain, BEFORE
    if state == QUOTED:
        contraction = {S_T_M_D: ENDED, R_V: QUOTED_R_V, L: QUOTED_L}.get(kind)
        return (contraction, 0) if contraction else (plain, 0 if plain == SIGNS else HERE)
    if state == plain:
        return plain, out
    return (QUOTED if kind == QUOTE else plain), out | HERE | (BEFORE if state == AFTER_BLANK else 0)


_STEPS = np.array([[_split_step(state, kind) for state in range(10)] for kind in range(11)], np.uint8)
_NEXT, _OUT = _STEPS[:, :, 0].ravel().astype(np.intp), _STEPS[:, :, 1].ravel()


def split_outputs(kinds: np.ndarray) -> np.ndarray:
    """Outputs of the splitting transducer for a row of characters."""
    chunks = -(-len(kinds) // CHUNK)
    padded = np.zeros(chunks * CHUNK, np.intp)
    padded[: len(kinds)] = kinds
    rows = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T) * 10
    maps = np.tile(np.arange(10), (chunks, 1))
    for row in rows:
        maps = _NEXT[row[:, None] + maps]
    step = 1
    while step < chunks:
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step], 1)
        step *= 2
    states = np.append(START, maps[:-1, START])
    out = np.empty((CHUNK, chunks), np.uint8)
    for k, row in enumerate(rows):
        at = row + states
        out[k] = _OUT[at]
        states = _NEXT[at]
    return out.T.ravel()[: len(kinds)]


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """The kind of every Unicode character."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, range(0xD800))) + " " * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (f"[{WHITE_SPACE}]+", BLANK)):
        for found in regex.finditer(pattern, every):
            kinds[found.start() : found.end()] = kind
    kinds[0xD800:0xE000] = OTHER
    for letters, kind in ((" ", SPACE), ("'", QUOTE), ("rv", R_V), ("l", L), ("e", E), ("stmd", S_T_M_D)):
        kinds[[ord(x) for x in letters]] = kind
    return kinds


class Counter:
    """The compiled vocabulary: counts the tokens of single pieces."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as source:
            spec = json.load(source)
        value = {letter: byte for byte, letter in enumerate(byte_letters())}
        ids = spec["model"]["vocab"]
        self.special = [token["content"].encode() for token in spec["added_tokens"]]
        self.tokens = {bytes(value[c] for c in token): number for token, number in ids.items() if all(c in value for c in token)}
        self.beginnings = {token[:size] for token in self.tokens for size in range(len(token) + 1)}
        self.merges: dict[tuple[int, int], int] = {}
        # What a token's outermost symbols were before each merge, with the rank that ended them.
        never = len(spec["model"]["merges"])
        self.right_edge = {number: [(number, never)] for number in ids.values()}
        self.left_edge = {number: [(number, never)] for number in ids.values()}
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            whole, left, right = ids[left + right], ids[left], ids[right]
            self.merges[left, right] = rank
            self.right_edge[whole] = [(whole, never), (right, rank), *self.right_edge[right][1:]]
            self.left_edge[whole] = [(whole, never), (left, rank), *self.left_edge[left][1:]]
        self.reset()

    def reset(self) -> None:
        self.remembered = lru_cache(maxsize=REMEMBERED)(self.count)
        self.start: dict = {}
        self.states = {(b"", ((None, 0),)): self.start}
        self.meaning = {id(self.start): (b"", ((None, 0),))}
        self.transitions = 0

    def neighbours(self, left: int | None, right: int) -> bool:
        """Whether the two tokens' text encodes to just these two: no merge joins their edges."""
        merges = self.merges
        for x, x_ends in self.right_edge[left] if left is not None else ():
            for y, y_ends in self.left_edge[right]:
                rank = merges.get((x, y))
                if rank is not None and rank < x_ends and rank <= y_ends:
                    return False
        return True

    def compile(self, state: dict, byte: int) -> tuple[dict, int]:
        """Work out the transition from a state: the next state and the change in tokens."""
        tail, prefixes = self.meaning[id(state)]
        tail += bytes((byte,))
        for size in range(len(tail), 0, -1):
            token = self.tokens.get(tail[-size:])
            if token is not None and self.neighbours(prefixes[size - 1][0], token):
                break
        change = prefixes[size - 1][1] + 1
        keep = next(k for k in range(len(tail), -1, -1) if tail[len(tail) - k :] in self.beginnings)
        meaning = (tail[len(tail) - keep :], ((token, 0), *((t, n - change) for t, n in prefixes[:keep])))
        following = self.states.get(meaning)
        if following is None:
            following = self.states[meaning] = {}
            self.meaning[id(following)] = meaning
        state[byte] = following, change
        self.transitions += 1
        return following, change

    def count(self, piece: bytes) -> int:
        state, total = self.start, 0
        for byte in piece:
            step = state.get(byte) or self.compile(state, byte)
            state = step[0]
            total += step[1]
        return total

    def counts(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Token counts of the texts of a column, a block at a time."""
        for block in texts.blocks(column):
            yield self.block_counts(block)
            if self.transitions > MOST_TRANSITIONS:
                self.reset()

    def block_counts(self, block: texts.Block) -> np.ndarray:
        content = block.data.tobytes()
        at = np.flatnonzero((block.data & 0xC0) != 0x80)
        kinds = _character_kinds()[np.frombuffer(content.decode("utf-8").encode("utf-32-le"), np.uint32)]
        total = np.zeros(len(block), np.int64)
        for token in self.special:
            found = content.find(token)
            while found >= 0:
                text = int(np.searchsorted(block.offsets, found, "right")) - 1
                inside = found + len(token) <= block.offsets[text + 1]
                if inside:
                    total[text] += 1
                    kinds[np.searchsorted(at, found) : np.searchsorted(at, found + len(token))] = BREAK
                found = content.find(token, found + (len(token) if inside else 1))
        breaks = np.searchsorted(at, block.offsets[:-1])
        kinds = np.insert(kinds, breaks, BREAK)
        at = np.append(np.insert(at, breaks, block.offsets[:-1]), len(content))
        out = split_outputs(kinds)
        begins = (out & HERE) > 0
        begins[:-1] |= (out[1:] & BEFORE) > 0
        begins = np.flatnonzero(begins)
        start, end = at[begins], at[np.append(begins[1:], len(kinds))]
        real = (kinds[begins] != BREAK) & (end > start)
        start, end = start[real], end[real]
        pieces = texts.Words(start, end, np.searchsorted(start, block.offsets))
        _, sample, kind = np.unique(texts.fingerprints(block, pieces, texts.LINES), return_index=True, return_inverse=True)
        sizes = [self.remembered(content[a:b]) for a, b in zip(start[sample].tolist(), end[sample].tolist(), strict=True)]
        sums = np.append(0, np.cumsum(np.array(sizes, np.int64)[kind]))
        return total + sums[pieces.first[1:]] - sums[pieces.first[:-1]]


@lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    return Counter(path)


def count_tokens(docs: DataFrame, vocab_path: str, limit: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens and whether it has more than ``limit`` tokens.

    A null or empty text has no bytes and no tokens. Special tokens written out
    in a text count as one token. Repeated rows and null ids are kept; further
    columns are ignored, whatever their names.
    """
    share_code(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [*counter(vocab_path).counts(batch.column(1))]
            yield pa.record_batch({"doc_id": batch.column(0), "n_bytes": batch.column(2), "n_tokens": np.concatenate(counts) if counts else np.zeros(0, np.int64)})

    columns = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    counted = columns.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents under the byte vocabulary in TOKENIZER_DIR, against a 512-token window."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(spark.read.parquet(table_path(tables_dir, "documents")), path, limit=512)
