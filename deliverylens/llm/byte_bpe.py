"""Byte-level BPE by replaying merges over the words of many documents at once.

A task gathers the different words (matches of the split pattern) of a portion of its
documents and lays their bytes out in one array. An inverted index leads from the rank
of each adjacent token pair to the places where it stands. Merges are applied in rank
order to all places at once; only pairs next to a merged place are looked up again.
Each word is therefore encoded once a portion, however often it occurs.
"""

from __future__ import annotations

import base64
import heapq
import itertools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of text that are encoded together; bounds a task's memory.
PORTION = 5_000_000


@dataclass(frozen=True)
class Ranks:
    """A BPE vocabulary: token bytes by rank, and the rank that each pair of tokens merges into."""

    tokens: list[bytes]
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    #: Ranks whose merge can make way for a merge of lower rank.
    early: frozenset[int]
    split: str = SPLIT

    @classmethod
    def read(cls, path: str, split: str = SPLIT) -> Ranks:
        """Load a file of lines ``<base64 token> <rank>`` with ranks from 0 without gaps."""
        ranks = {}
        with open(path, "rb") as lines:
            for line in lines:
                token, rank = line.split()
                ranks[base64.b64decode(token)] = int(rank)
        tokens = sorted(ranks, key=ranks.__getitem__)
        if [ranks[t] for t in tokens] != list(range(len(tokens))) or any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("ranks must run from 0 without gaps and include every single byte")
        keys, merged, early = [], [], set()
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    merged.append(rank)
                    early.update(x for x in (left, right) if x > rank)
        order = np.argsort(np.array(keys, dtype=np.int64))
        return cls(tokens, np.array(keys, dtype=np.int64)[order], np.array(merged, dtype=np.int64)[order], frozenset(early), split)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank that each pair merges into, or -1."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], -1) if len(self.pair_keys) else np.full(len(keys), -1)


class _Numbers(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``starts``, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def replay_merges(words: list[bytes], ranks: Ranks) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words, one after the other, and how many each word has."""
    single = np.zeros(256, dtype=np.int32)
    for rank, token in enumerate(ranks.tokens):
        if len(token) == 1:
            single[token[0]] = rank
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    n = int(lengths.sum())
    word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    # Place n stands for "no neighbour"; its token -1 is in no pair.
    token = np.append(single[np.frombuffer(b"".join(words), dtype=np.uint8)], np.int32(-1))
    after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
    ends = np.cumsum(lengths)
    after[ends - 1] = n
    before[ends - lengths] = n
    if n:
        after[n] = before[n] = n

    # rank[i]: what the pair that begins at place i merges into. index: places by that rank.
    rank = np.full(n + 1, -1, dtype=np.int32)
    for i in range(0, n, 1 << 20):
        part = slice(i, min(n, i + (1 << 20)))
        rank[part] = ranks.rank_of(token[part], token[after[part]])
    index: dict[int, list[np.ndarray]] = defaultdict(list)
    waiting: list[int] = []

    def file(places: np.ndarray) -> None:
        found = rank[places]
        order = np.argsort(found, kind="stable")
        found, places = found[order], places[order]
        cuts = np.flatnonzero(np.diff(found)) + 1
        for start, stop in itertools.pairwise([0, *cuts.tolist(), len(found)]):
            if start < stop and (r := int(found[start])) >= 0:
                if r not in index:
                    heapq.heappush(waiting, r)
                index[r].append(places[start:stop])

    file(np.arange(n, dtype=np.int32))
    while waiting:
        r = heapq.heappop(waiting)
        filed = index.pop(r)
        places = filed[0] if len(filed) == 1 else np.unique(np.concatenate(filed))
        places = places[rank[places] == r]
        if not len(places):
            continue
        if len(places) > 1:
            if r in ranks.early:
                # A merge of lower rank may follow in the same word: only its first place now.
                first = np.append(True, word[places[1:]] != word[places[:-1]])
                later, places = places[~first], places[first]
                if len(later):
                    heapq.heappush(waiting, r)
                    index[r].append(later)
            elif (after[places[:-1]] == places[1:]).any():
                places = _leftmost(places, after)
        right = after[places]
        beyond = after[right]
        token[places], token[right], rank[right] = r, -1, -1
        after[places], before[beyond] = beyond, places
        before[n] = n
        left = before[places]
        touched = np.concatenate((places, left[left < n]))
        rank[touched] = ranks.rank_of(token[touched], token[after[touched]])
        file(touched)
    alive = np.flatnonzero(token[:n] >= 0)
    return token[alive].astype(np.int32), np.bincount(word[alive], minlength=len(words))


def _leftmost(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Leave out each place whose first token the place before it has just taken."""
    kept, taken = [], -1
    for place, following in zip(places.tolist(), after[places].tolist(), strict=True):
        if place != taken:
            kept.append(place)
            taken = following
    return np.array(kept, dtype=np.int32)


class Encoder:
    """Encodes portions of documents; each match of the split pattern on its own."""

    def __init__(self, ranks: Ranks):
        self.ranks = ranks
        self.known = {token: rank for rank, token in enumerate(ranks.tokens)}
        self.matches = regex.compile(ranks.split).findall

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the number of ids of each."""
        numbers = _Numbers()
        places = [np.fromiter(map(numbers.__getitem__, found), np.int32, len(found))
                  for found in (self.matches(text or "") for text in texts)]
        words = [word.encode("utf-8", "replace") for word in numbers]
        # A word that is a token by itself stays whole.
        whole = np.fromiter((self.known.get(word, -1) for word in words), np.int64, len(words))
        split = np.flatnonzero(whole < 0)
        ids, counts = replay_merges([words[i] for i in split.tolist()], self.ranks)
        sizes = np.ones(len(words), dtype=np.int64)
        sizes[split] = counts
        starts = np.arange(len(words)) + len(ids)
        starts[split] = np.cumsum(counts) - counts
        pool = np.concatenate((ids, whole)).astype(np.int32)
        flat = np.concatenate([*places, np.empty(0, np.int32)])
        owner = np.repeat(np.arange(len(places)), [len(x) for x in places])
        lengths = np.bincount(owner, weights=sizes[flat], minlength=len(places)).astype(np.int64)
        ids = np.empty(int(lengths.sum()), np.int32)
        done = 0
        for i in range(0, len(flat), 1 << 19):
            some = flat[i:i + (1 << 19)]
            found = pool[_ranges(starts[some], sizes[some])]
            ids[done:done + len(found)] = found
            done += len(found)
        return ids, lengths


class Decoder:
    """Turns token ids back into bytes."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts, self.pool = np.cumsum(self.lengths) - self.lengths, np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The bytes of several texts, whose ids stand one after the other and end at ``ends``."""
        upto = np.append(0, np.cumsum(self.lengths[ids]))
        parts = [self.pool[_ranges(self.starts[some], self.lengths[some])] for some in np.array_split(ids, 1 + len(ids) // (1 << 19))]
        offsets = pa.py_buffer(upto[np.append(0, ends)].astype(np.int64))
        texts = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, offsets, pa.py_buffer(np.concatenate(parts))])
        return texts.cast(pa.binary())


def _portions(texts: Iterator[pa.Array], portion: int) -> Iterator[list[str | None]]:
    held, size = [], 0
    for batch in texts:
        for one in batch:
            held.append(one.as_py())
            size += len(held[-1] or "")
            if size >= portion:
                yield held
                held, size = [], 0
    if held:
        yield held


def _ids(flat: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(flat, pa.int32()))


def encode(text: Column, ranks: Ranks, spark: SparkSession, portion: int = PORTION) -> Column:
    """Token ids of a text as ``array<int>``; a null or empty text gives an empty array."""
    shared = spark.sparkContext.broadcast(vars(ranks))

    @F.arrow_udf("array<int>")
    def encoded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(Ranks(**shared.value))
        for held in _portions(texts, portion):
            flat, lengths = encoder.encode(held)
            yield _ids(flat, np.cumsum(lengths))

    return encoded(text)


def round_trip(text: Column, ranks: Ranks, spark: SparkSession, portion: int = PORTION) -> Column:
    """``ids`` of a text, as ``encode`` gives them, and ``decoded``, the bytes that they stand for.

    One pass in one Python process, for checking a vocabulary or a corpus.
    """
    shared = spark.sparkContext.broadcast(vars(ranks))

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def both(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = Encoder(Ranks(**shared.value)), Decoder(shared.value["tokens"])
        for held in _portions(texts, portion):
            flat, lengths = encoder.encode(held)
            ends = np.cumsum(lengths)
            yield pa.StructArray.from_arrays([_ids(flat, ends), decoder.decode(flat, ends)], names=["ids", "decoded"])

    return both(text)


def decode(ids: Column, ranks: Ranks, spark: SparkSession) -> Column:
    """The bytes that token ids stand for; null ids give null."""
    shared = spark.sparkContext.broadcast(ranks.tokens)

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(shared.value)
        for batch in batches:
            out = []
            for one in batch:
                these = one.values.to_numpy(zero_copy_only=False) if one.is_valid else None
                out.append(None if these is None else decoder.decode(these.astype(np.int64), np.array([len(these)]))[0].as_py())
            yield pa.array(out, pa.binary())

    return decoded(ids)
