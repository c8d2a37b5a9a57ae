"""Find passages of benchmark items in training documents.

Texts are compared word by word. Every run of ``WINDOW`` words of an item is a
pattern; an item of fewer words is one pattern. Patterns of one length are searched
together in the manner of Wu and Manber, with words as the alphabet: a table over
pairs of neighbouring words says how far the search may jump, pairs that end a pattern
lead to a bucket of candidates, and each candidate is compared in full.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverylens.sources.staging import staged

WINDOW = 10
#: Items searched in one pass over the documents; more items take more passes.
ITEMS_A_PASS = 10_000
#: Words of items searched in one pass, about; each may begin a pattern.
WORDS_A_PASS = 250_000

# Words are runs of 0-9, a-z and non-ASCII characters once A-Z are lower-cased.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

FOUND = "struct<n_words:bigint,spans:array<struct<start:bigint,stop:bigint>>,items:array<string>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


class Search:
    """All patterns of one length."""

    def __init__(self, patterns: dict[tuple[bytes, ...], list[str]]):
        self.patterns = patterns
        self.length = length = len(next(iter(patterns)))
        self.block = block = min(2, length)
        self.jump: dict[tuple[bytes, ...], int] = {}
        # Full patterns by the block they end with.
        self.ending: dict[tuple[bytes, ...], list[tuple[bytes, ...]]] = defaultdict(list)
        for pattern in patterns:
            for end in range(block, length + 1):
                key = pattern[end - block:end]
                self.jump[key] = min(self.jump.get(key, length), length - end)
            self.ending[pattern[length - block:]].append(pattern)
        self.far = length - block + 1

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """Start and pattern of every occurrence, in order."""
        length, block, far, jump = self.length, self.block, self.far, self.jump.get
        end, last = length, len(words)
        while end <= last:
            key = tuple(words[end - block:end])
            step = jump(key, far)
            if step:
                end += step
                continue
            here = None
            for pattern in self.ending[key]:
                if pattern[0] == words[end - length]:
                    here = here or tuple(words[end - length:end])
                    if pattern == here:
                        yield end - length, pattern
            end += 1


def searches(items: list[tuple[str, bytes]], window: int = WINDOW) -> list[Search]:
    """One search for each length of pattern among the items (id, text)."""
    by_length: dict[int, dict[tuple[bytes, ...], list[str]]] = defaultdict(lambda: defaultdict(list))
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        if size:
            for i in range(len(words) - size + 1):
                owners = by_length[size][tuple(words[i:i + size])]
                if not owners or owners[-1] != item:
                    owners.append(item)
    return [Search(dict(patterns)) for patterns in by_length.values()]


def scan(text: bytes, tables: list[Search]) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words, covered word ranges (disjoint, in order) and items with a pattern in the text."""
    words = words_of(text)
    covered, items = [], set()
    for table in tables:
        for start, pattern in table.occurrences(words):
            covered.append((start, start + table.length))
            items.update(table.patterns[pattern])
    return len(words), merged(covered), items


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def _scanned(text: Column, before: Column, items: Broadcast, window: int) -> Column:
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))])

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        patterns = searches(items.value, window)
        for texts, earlier in batches:
            out = []
            for one, old in zip(texts.cast(pa.binary()).to_pylist(), earlier.to_pylist(), strict=True):
                n, spans, leaked = scan(one or b"", patterns)
                if old:
                    spans = merged([*spans, *((s["start"], s["stop"]) for s in old["spans"])])
                    leaked |= set(old["items"])
                out.append({"n_words": n, "spans": [{"start": a, "stop": b} for a, b in spans], "items": sorted(leaked)})
            yield pa.array(out, kind)

    return find(text, before)


def pieces(items: DataFrame, window: int, most: int) -> DataFrame:
    """Cut items (item, text) into pieces of up to ``most`` words that overlap, so that every pattern is whole in one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = words_of(text)
                step = most - window + 1
                parts = [words[i:i + most] for i in range(0, max(1, len(words) - window + 1), step)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * len(parts), pa.string()), pa.array([b" ".join(part) for part in parts], pa.binary()),
                     pa.array([len(part) for part in parts], pa.int64())], names=["item", "text", "n_words"])

    return items.mapInArrow(cut, "item string, text binary, n_words bigint")


def find_leaks(df: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", window: int = WINDOW, items_a_pass: int = ITEMS_A_PASS,
               words_a_pass: int = WORDS_A_PASS) -> DataFrame:
    """Add ``leaks``: the number of words, the word ranges that benchmark items cover, and those items.

    ``leaks.spans`` are disjoint ranges of word places in order, ``leaks.items`` sorted
    ids as text. Null texts have no words. Items without an id or without words match
    nothing; items with equal texts are all reported. A column named ``leaks`` is
    replaced. The documents are never shuffled.

    The items travel to every task in portions of about ``items_a_pass`` items and
    ``words_a_pass`` words at most, long items in overlapping pieces. So a benchmark of
    any size needs bounded memory and a pass over the documents for each portion.
    """
    spark = df.sparkSession
    items = (benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("binary").alias("text"))
             .dropna().distinct())
    items = pieces(items, window, max(2 * window, words_a_pass // 16))
    size = items.agg(F.count("*").alias("items"), F.coalesce(F.sum("n_words"), F.lit(0)).alias("words")).first()
    portions = max(1, -(-size["items"] // items_a_pass), -(-size["words"] // words_a_pass))
    out = df.withColumn("leaks", F.lit(None).cast(FOUND))
    for k in range(portions):
        portion = items if portions == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(portions)) == k)
        texts = spark.sparkContext.broadcast(sorted((r["item"], bytes(r["text"])) for r in portion.toLocalIterator()))
        out = out.withColumn("leaks", _scanned(F.col(text_col), F.col("leaks"), texts, window))
        if k < portions - 1:
            # Written in between, so that no task holds the patterns of two portions.
            out = staged(out, "leaks")
    return out
