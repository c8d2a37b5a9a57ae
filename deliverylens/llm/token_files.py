"""Write a corpus as files of compressed token ids, and read it back.

The files are a Parquet table of blocks. Each holds whole documents in ascending order
of id: their ids and lengths, and the token ids coded by ``range_coder``. Files and
blocks are in order too, so a document's place in the sequence of all ids is known
from the lengths alone.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deliverylens.llm.range_coder import decode_block, encode_block

END = 2
#: A block takes documents until it has so many ids.
BLOCK = 1 << 20
#: Characters of text that are tokenised together; bounds a task's memory.
PORTION = 16_000_000
#: An encoder that knows more words than this starts anew; bounds its memory.
REMEMBERED = 600_000
#: Words that are encoded in one call, and the sign after each.
JOINED = 512
MARK = "\x01"
#: Signs that may close a word. No apostrophe: it can belong to the letters around it.
SIGNS = ".,;:!?&%*#)]}\""

class _Numbers(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def _gather(pool: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the runs that stand in ``pool`` one after the other, those numbered ``which``; also where each ends."""
    lengths = sizes[which]
    ends = np.cumsum(lengths)
    moved = (np.cumsum(sizes) - sizes)[which] - (ends - lengths)
    return pool[np.repeat(moved, lengths) + np.arange(ends[-1] if len(ends) else 0)], ends


class Encoder:
    """A tokenizer that remembers the ids of words it has met.

    It has to drop white space and to keep letters apart from ``SIGNS``: tokens then
    never cross a blank, nor the place between a word and the signs that close it.
    """

    def __init__(self, definition: str) -> None:
        # Spark runs a task a core; threads of the library's own would only get in its way.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        # Names of special tokens that stand in a text are ordinary text.
        self.tokenizer.encode_special_tokens = True
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.words, self.pool, self.sizes = _Numbers({"": 0}), np.empty(0, np.int32), np.zeros(1, np.int64)

    def _learn(self) -> None:
        """Encode the words that were numbered since the last call.

        Calls for single words cost more than their encoding, so many are encoded as one
        text with a mark after each. Words that hold the mark themselves go alone.
        """
        words = list(itertools.islice(self.words, len(self.sizes), None))
        ids, sizes = [self.pool], [self.sizes]
        for i in range(0, len(words), JOINED):
            some = words[i:i + JOINED]
            text = "".join([f"{word} {MARK} " for word in some])
            if len(self.mark) == 1 and text.count(MARK) == len(some):
                found = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)
                marks = np.flatnonzero(found == self.mark[0])
                ids.append(np.delete(found, marks))
                sizes.append(np.diff(marks, prepend=-1) - 1)
            else:
                alone = [x.ids for x in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
                ids.append(np.fromiter(itertools.chain.from_iterable(alone), np.int32))
                sizes.append(np.fromiter(map(len, alone), np.int64, len(alone)))
        self.pool, self.sizes = np.concatenate(ids), np.concatenate(sizes)

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, one after the other, and how many each piece has."""
        if len(self.words) > REMEMBERED:
            self._forget()
        # Each piece as two words: what stands before its closing signs, and the signs.
        halves = []
        for piece in pieces:
            word = piece.rstrip(SIGNS)
            if word[-1:].isalpha():
                halves += self.words[word], self.words[piece[len(word):]]
            else:
                halves += self.words[piece], 0
        self._learn()
        ids, ends = _gather(self.pool, self.sizes, np.array(halves, np.int64))
        return ids, np.diff(ends[1::2], prepend=0)

    def token_ids(self, texts: list[str | None], end: int = END) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other and each closed by ``end``, and their numbers."""
        if not texts:
            return np.empty(0, np.int32), np.empty(0, np.int64)
        numbers, places = _Numbers(), []
        for text in texts:
            pieces = (text or "").replace("\n", " ").split(" ")
            places.append(np.fromiter(map(numbers.__getitem__, pieces), np.int32, len(pieces)))
        pool, sizes = self._encode(list(numbers))
        last = np.array([len(sizes)], np.int32)
        flat = np.concatenate([x for place in places for x in (place, last)])
        ids, ends = _gather(np.append(pool, np.int32(end)), np.append(sizes, 1), flat)
        return ids, np.diff(ends[np.cumsum([len(place) + 1 for place in places]) - 1], prepend=0)


#: The encoder that this process used last; loading one takes as long as using it on many texts.
_LOADED: dict[str, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """The encoder for a tokenizer's JSON, shared by the tasks of a process."""
    if definition not in _LOADED:
        _LOADED.clear()
        _LOADED[definition] = Encoder(definition)
    return _LOADED[definition]


def write_tokens(df: DataFrame, path: str, definition: str, id_col: str = "doc_id", text_col: str = "text",
                 end: int = END, block: int = BLOCK, portion: int = PORTION) -> None:
    """Tokenise all texts and write them to the new folder ``path`` in ascending order of id.

    ``definition`` is the tokenizer's JSON. Null texts count as empty: they have the end
    id only. Rows without an id come first; rows that share an id stand in the order of
    a hash of their text. An empty table gives files without blocks.
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)
    kind = dict(df.select(id_col).dtypes)[id_col]
    rows = (df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text")).select("id", "text"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, number = encoder(shared.value), TaskContext.get().partitionId(), itertools.count()

        def block_of(ids: list[pa.Array], tokens: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
            owners = pa.concat_arrays(ids)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([next(number)], pa.int32()), pa.array([len(tokens)], pa.int64()),
                 pa.ListArray.from_arrays(pa.array([0, len(owners)], pa.int32()), owners),
                 pa.array([lengths], pa.list_(pa.int64())), pa.array([encode_block(tokens)], pa.binary())],
                names=["part", "block", "n_ids", "ids", "lengths", "data"])

        held = _Held()
        for batch in itertools.chain(_portions(batches, portion), [None]):
            if batch is not None:
                held.add(batch.column(0), *known.token_ids(batch.column(1).to_pylist(), end))
            while held.size >= block or (batch is None and held.size):
                yield block_of(*held.take(block))

    rows.mapInArrow(blocks, f"part int, block int, n_ids bigint, ids array<{kind}>, lengths array<bigint>, data binary").write.parquet(path)


def _portions(batches: Iterator[pa.RecordBatch], portion: int) -> Iterator[pa.RecordBatch]:
    """Join small batches until their texts have about ``portion`` bytes."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= portion:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


class _Held:
    """Tokenised documents that aren't in a block yet."""

    def __init__(self) -> None:
        self.size = 0
        self.ids: list[pa.Array] = []
        self.tokens, self.lengths = np.empty(0, np.int32), np.empty(0, np.int64)

    def add(self, ids: pa.Array, tokens: np.ndarray, lengths: np.ndarray) -> None:
        self.ids = [pa.concat_arrays([*self.ids, ids])]
        self.tokens, self.lengths = np.append(self.tokens, tokens), np.append(self.lengths, lengths)
        self.size = len(self.tokens)

    def take(self, block: int) -> tuple[list[pa.Array], np.ndarray, np.ndarray]:
        """The fewest whole documents that have ``block`` ids, or all."""
        n = min(len(self.lengths), int(np.searchsorted(np.cumsum(self.lengths), block)) + 1)
        cut = int(self.lengths[:n].sum())
        taken = [self.ids[0][:n]], self.tokens[:cut], self.lengths[:n]
        self.ids, self.tokens, self.lengths = [self.ids[0][n:]], self.tokens[cut:], self.lengths[n:]
        self.size = len(self.tokens)
        return taken


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row a document: its id, ``start`` (ids of all documents before it) and ``tokens``.

    ``tokens`` holds the ids, the end id included, as little-endian unsigned 32-bit
    integers. A damaged block fails the job.
    """
    blocks = spark.read.parquet(path)
    # One row a written file; earlier files hold smaller ids.
    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select(F.col("part").alias("of"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.select("part", "block", "n_ids")
              .withColumn("block_start", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)))
              .join(parts, F.col("part") == F.col("of"))
              .select(F.col("part").alias("p"), F.col("block").alias("b"), (F.col("part_start") + F.col("block_start")).alias("first")))
    placed = (blocks.join(starts, (F.col("part") == F.col("p")) & (F.col("block") == F.col("b")))
              .select("ids", "lengths", "first", "data"))
    kind = dict(blocks.dtypes)["ids"][len("array<"):-1]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, lengths, first, data in zip(*batch.columns, strict=True):
                sizes = lengths.values.to_numpy(zero_copy_only=False)
                ends = np.cumsum(sizes)
                tokens = decode_block(data.as_py()).astype("<u4")
                offsets = pa.py_buffer(np.append(0, 4 * ends).astype(np.int64))
                large = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, offsets, pa.py_buffer(tokens.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(ends - sizes + first.as_py(), pa.int64()), large.cast(pa.binary())],
                    names=[id_col, "start", "tokens"])

    return placed.mapInArrow(documents, f"`{id_col}` {kind}, start bigint, tokens binary")
