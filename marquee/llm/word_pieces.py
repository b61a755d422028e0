"""Byte-pair encoding of documents with a published tokenizer file, and its decoding.

The encoder works on all distinct words of a batch at once. Their symbols lie in
one long list, and an index maps every mergeable pair to all its positions in
that list. Pairs are then merged in ascending order of rank, each at all of its
positions together; a merge enters the pairs it creates into the index. This equals
merging word by word, because a pair that holds a merged token always ranks
behind the merge that made the token. Vocabulary files are checked for that.

The file must describe BPE with word ends over lower-cased text in which white
space only separates, with no decoder of its own (tokens are joined by spaces).
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.llm.cluster import widened
from marquee.session import share_code
from marquee.sources.tables import table_path

#: Documents whose tokens a task holds at a time.
ENCODED_ROWS = 500
VOCABULARY = "word_bpe_49k.json"
#: Distinct words whose tokens a Python worker remembers between batches.
REMEMBERED = 100_000
#: Characters with Unicode's White_Space property.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the characters
    from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Ids, merge ranks and splitting rules read from a tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as source:
            spec = json.load(source)
        ids, merges = spec["model"]["vocab"], spec["model"]["merges"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special = special
        self.tokens = {number: token for token, number in (ids | special).items()}
        letters = byte_letters()
        self.inner = np.array([ids[x] for x in letters])
        self.final = np.array([ids[x + suffix] for x in letters])
        self.merges = [(ids[left], ids[right], ids[left + right]) for left, right in merges]
        made = dict.fromkeys([*self.inner.tolist(), *self.final.tolist()], -1)
        for rank, (left, right, whole) in enumerate(self.merges):
            if whole in made or max(made.get(left, rank), made.get(right, rank)) >= rank:
                raise ValueError(f"{path}: merge {rank} comes before its parts or makes a known token")
            made[whole] = rank
        keys = np.array([left << 32 | right for left, right, _ in self.merges])
        self.rank = np.argsort(keys)
        self.keys = keys[self.rank]
        self.cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        split = next(x for x in spec["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", WHITE_SPACE))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of symbol pairs; -1 for pairs that never merge."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0), self.rank[at], -1)

    def split(self, run: bytes) -> list[bytes | int]:
        """Words of a run of text without white space; special tokens come as their ids."""
        if run.isalpha():
            return [run.lower()]
        text = run.decode("utf-8", "replace")
        parts = self.cut.split(text) if self.cut and "<" in text else [text]
        found: list[bytes | int] = []
        for part in parts:
            if part in self.special:
                found.append(self.special[part])
            elif part:
                if not part.isascii():
                    part = "".join(c.lower() for c in unicodedata.normalize("NFC", part))
                found.extend(x.encode() for x in self.words.findall(part.lower() if part.isascii() else part))
        return found


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class PairIndex:
    """The symbols of many words as one linked list, and the positions of each mergeable pair."""

    def __init__(self, words: list[bytes], vocab: Vocabulary) -> None:
        self.vocab = vocab
        size = np.fromiter(map(len, words), np.int64, len(words)) + 1
        letters = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        ends = np.cumsum(size) - 1
        self.begins = ends - size + 1
        self.symbols = vocab.inner[letters]
        self.symbols[ends - 1] = vocab.final[letters[ends - 1]]
        self.symbols[ends] = -1
        self.following = np.arange(1, len(letters) + 1)
        self.previous = np.arange(-1, len(letters) - 1)
        self.places: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        self.enter(np.arange(len(letters) - 1))

    def enter(self, at: np.ndarray) -> None:
        """Add the pairs that begin at these positions."""
        ranks = self.vocab.ranks(self.symbols[at], self.symbols[self.following[at]])
        known = ranks >= 0
        ranks, at = ranks[known], at[known]
        order = np.argsort(ranks)
        ranks, at = ranks[order], at[order]
        starts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        ends = [*starts.tolist(), len(at)] if len(at) else []
        for rank, a, b in zip(ranks[np.append(0, starts)].tolist() if ends else [], [0, *ends], ends, strict=False):
            if rank in self.places:
                self.places[rank].append(at[a:b])
            else:
                self.places[rank] = [at[a:b]]
                heapq.heappush(self.active, rank)

    def merge(self, rank: int) -> None:
        """Join the pair of this rank wherever it still stands."""
        symbols, following, previous = self.symbols, self.following, self.previous
        left, right, whole = self.vocab.merges[rank]
        lists = self.places.pop(rank)
        at = lists[0] if len(lists) == 1 else np.concatenate(lists)
        at = at[(symbols[at] == left) & (symbols[following[at]] == right)]
        if left == right and len(at) > 1:
            at = self.apart(np.unique(at))
        if not len(at):
            return
        other = following[at]
        after = following[other]
        symbols[at], symbols[other] = whole, -2
        following[at], previous[after] = after, at
        before = previous[at]
        self.enter(np.concatenate([before[before >= 0], at]))

    def apart(self, at: np.ndarray) -> np.ndarray:
        """Of overlapping places of a doubled symbol, every second one from the left."""
        joined = np.append(False, self.following[at[:-1]] == at[1:])
        run = np.maximum.accumulate(np.where(joined, 0, np.arange(len(at))))
        return at[(np.arange(len(at)) - run) % 2 == 0]

    def encoded(self) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids in a row, and how many each word has."""
        while self.active:
            self.merge(heapq.heappop(self.active))
        kept = self.symbols >= 0
        return self.symbols[kept], np.add.reduceat(kept, self.begins) if len(self.begins) else self.begins


def encode_words(words: list[bytes], vocab: Vocabulary) -> list[list[int]]:
    """Token ids of every word, found for all words together through a pair index."""
    if not words:
        return []
    ids, sizes = PairIndex(words, vocab).encoded()
    ids, ends = ids.tolist(), np.cumsum(sizes).tolist()
    return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]


class Encoder:
    """Encodes batches of texts, remembering the tokens of a bounded number of words."""

    def __init__(self, vocab: Vocabulary) -> None:
        self.vocab = vocab
        self.known: dict[bytes, list[int]] = {}

    def runs(self, runs: list[bytes]) -> list[list[int]]:
        """Token ids of each run of text between white space."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [self.vocab.split(run) for run in runs]
        new = list({word for words in split for word in words if isinstance(word, bytes) and word not in self.known})
        self.known.update(zip(new, encode_words(new, self.vocab), strict=True))
        known = self.known
        return [[i for word in words for i in (known[word] if isinstance(word, bytes) else (word,))] for words in split]

    def texts(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of every text of a column, a null being an empty text."""
        for block in texts.blocks(column):
            words = texts.find_words(block, texts.SPACED_EXACT)
            _, sample, kind = np.unique(texts.fingerprints(block, words, texts.SPACED_EXACT), return_index=True, return_inverse=True)
            content = block.data.tobytes()
            encoded = self.runs([content[a:b] for a, b in zip(words.start[sample].tolist(), words.end[sample].tolist(), strict=True)])
            sizes = np.array([len(ids) for ids in encoded], np.int64)
            tokens = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(sizes.sum()))
            begins = np.cumsum(sizes) - sizes
            for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                own = kind[a:b]
                size = sizes[own]
                ends = np.cumsum(size)
                yield tokens[np.repeat(begins[own] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


class Decoder:
    """Turns token ids back into text."""

    def __init__(self, vocab: Vocabulary) -> None:
        pieces = [(vocab.tokens.get(i, "") + " ").encode() for i in range(max(vocab.tokens) + 1)]
        self.pieces = np.array(pieces, object)

    def text(self, ids: np.ndarray) -> bytes:
        return b"".join(self.pieces[ids].tolist())[:-1]


def encode(docs: DataFrame, vocab_path: str, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """The documents with one more column: the ids of each text's tokens.

    A null or empty text has no tokens. All rows and columns stay as they are,
    repeated rows and null ids included; a column of the new name is replaced.
    """
    share_code(docs.sparkSession)
    plain = docs.drop(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what earlier tasks of this process left
        encoder = Encoder(vocabulary(vocab_path))
        for batch in (whole.slice(i, ENCODED_ROWS) for whole in batches for i in range(0, len(whole), ENCODED_ROWS)):
            found = [ids.view(np.int32) for ids in encoder.texts(batch.column(text))]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(ends, np.concatenate(found) if found else np.zeros(0, np.int32))
            yield batch.append_column(tokens, ids)

    return plain.mapInArrow(run, widened(plain, tokens, "array<int>"))


def round_trip(docs: DataFrame, vocab_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text; return its token count and digests of both results."""
    share_code(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(vocabulary(vocab_path)), Decoder(vocabulary(vocab_path))
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for ids in encoder.texts(batch.column(1)):
                counts.append(len(ids))
                encoded.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                decoded.append(hashlib.sha256(decoder.text(ids)).hexdigest())
            yield pa.record_batch(
                {"doc_id": batch.column(0), "n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(encoded, pa.string()), "decoded_sha256": pa.array(decoded, pa.string())}
            )

    columns = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text)
    return columns.mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def run_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents under the word vocabulary in TOKENIZER_DIR."""
    return round_trip(spark.read.parquet(table_path(tables_dir, "documents")), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
