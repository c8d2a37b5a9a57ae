"""Score documents by how well each word can be told from the words around it.

A small network reads the two words before and the two after a hidden word and
predicts it. The sum of the log-probabilities of all words, each hidden in turn, is a
document's pseudo-log-likelihood: high for text that reads like the corpus, low for
jumbled or foreign text.

All words of the corpus are counted in a table that grows with it. A word's probability
is its count times a factor that depends on the context, divided by the sum of these
products over the whole vocabulary. Frequent words have a factor of their own. Any other
word's factor is the product of one for its first letters and one for its last, which
tell much about its language and kind. The sum over the vocabulary then needs only the
total count of each combination. Counts don't pass through the network, so those of
rarer words are joined to the scored documents at the end.

Every document trains the network: tasks train copies on their own rows, which are then
averaged. Scores therefore depend slightly on how the rows are dealt to tasks.

Words are runs of bytes between blanks, A-Z in lower case. Null, empty and blank texts
have no words and a likelihood of 0. Long texts are read whole. Repeated rows and
repeated or missing ids each keep their row. An empty corpus gives an untrained network.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverylens.sources.staging import staged

#: Words with a factor and an embedding of their own, at most.
FREQUENT = 128
#: Factors for beginnings, and as many for endings, dealt by checksum; both are so many bytes long.
FACTORS, LETTERS = 61, 3
#: Embeddings that rarer neighbours are dealt to by their checksum.
NEIGHBOURS = 1 << 14
SIDE = 2  # words read on either side
WIDTH, HIDDEN = 8, 32
#: Words whose counts every task holds, and the bytes that such a word has at most.
HELD, HELD_BYTES = 1 << 16, 64
#: Words between two changes of the weights, and words that are predicted at once: few enough for a processor's cache.
BATCH, TOGETHER = 4_096, 512
#: Texts are read together up to about so many words.
PORTION = 1 << 18
#: Different words that a task counts before it passes them on.
COUNTED = 1 << 19
#: How often a word that the corpus lacks counts as seen.
UNSEEN = 0.5
#: Weights that are averaged together.
BLOCK = 1 << 14


@dataclass(frozen=True)
class Counts:
    """What each task knows of the vocabulary: the most frequent words by falling count, and the
    total count of all words beyond the first ``FREQUENT`` for each combination of factors."""

    words: pa.Array
    n: np.ndarray
    rest: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """All words of a corpus with their counts ``n``, and the bounded part that tasks hold."""

    words: DataFrame
    counts: Counts


def _texts(df: DataFrame, text_col: str, *others: Column) -> DataFrame:
    return df.select(F.col(text_col).cast("binary").alias("text"), *others)


def count_words(df: DataFrame, text_col: str = "text") -> Vocabulary:
    """Count all words of a corpus."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                found.update((text.as_py() or b"").lower().split())
                if len(found) >= COUNTED:
                    yield rows()
                    found.clear()
        yield rows()

    words = staged(_texts(df, text_col).mapInArrow(counted, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    held = words.where(F.length("word") <= HELD_BYTES).orderBy(F.desc("n"), "word").limit(HELD).toArrow()
    known, n = held["word"].combine_chunks().cast(pa.binary()), held["n"].to_numpy().astype(np.float64)
    rest = np.full(FACTORS * FACTORS, UNSEEN)
    ends = [F.substring("word", 1, LETTERS), F.substring("word", -LETTERS, LETTERS)]
    first, second = (F.crc32(letters) % FACTORS for letters in ends)
    for row in words.groupBy((first * FACTORS + second).alias("at")).agg(F.sum("n").alias("n")).collect():
        rest[row["at"]] += row["n"]
    np.subtract.at(rest, _combination(known[:FREQUENT].to_pylist()), n[:FREQUENT])
    return Vocabulary(words, Counts(known, n, rest.reshape(FACTORS, FACTORS)))


def _combination(words: list[bytes]) -> np.ndarray:
    """Which of the combinations of beginnings and endings each word has."""
    return np.array([crc32(w[:LETTERS]) % FACTORS * FACTORS + crc32(w[-LETTERS:]) % FACTORS for w in words], dtype=np.int64)


class Network:
    """Embeddings of the neighbours, one hidden layer, and the logarithms of all factors.

    Words are numbered: the ends of a text are 0, frequent words follow, and others have a
    number by their checksum. An untrained network gives each word its share of the corpus.
    """

    def __init__(self, counts: Counts, weights: np.ndarray | None = None):
        self.own = counts.n[:FREQUENT].astype(np.float32)
        self.rest = counts.rest.astype(np.float32)
        self.split = np.cumsum([len(self.own), FACTORS])
        shapes = ((1 + len(self.own) + NEIGHBOURS, WIDTH), (2 * SIDE * WIDTH, HIDDEN), (HIDDEN,), (HIDDEN, len(self.own) + 2 * FACTORS))
        ends = np.cumsum([int(np.prod(s)) for s in shapes])
        self.flat = np.zeros(ends[-1], dtype=np.float32) if weights is None else np.array(weights, dtype=np.float32)
        self.parts = [self.flat[e - int(np.prod(s)):e].reshape(s) for e, s in zip(ends, shapes, strict=True)]
        self.moved = [np.full(s, 1e-6, dtype=np.float32) for s in shapes]
        self.order = np.zeros(shapes[0][0], dtype=np.int64)
        if weights is None:
            rng = np.random.default_rng(3)
            for part in self.parts[:2]:
                part[:] = rng.normal(0, 0.3, part.shape)

    def forward(self, around: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Inputs, hidden layer, all factors, what each ending adds to the sum over the vocabulary, that sum,
        and the log of each word's factor over it."""
        embedding, inner, bias, outer = self.parts
        read = embedding[around].reshape(len(around), -1)
        hidden = np.tanh(read @ inner + bias)
        logs = hidden @ outer
        np.minimum(logs, 30, out=logs)
        right = np.take_along_axis(logs, factors, axis=1)
        right[factors[:, 0] == factors[:, 1], 1] = 0  # frequent words have one factor
        every = np.exp(logs, out=logs)
        own, first, second = np.split(every, self.split, axis=1)
        reach = first @ self.rest
        sums = own @ self.own + np.einsum("ij,ij->i", reach, second)
        return read, hidden, every, reach, sums, right.sum(axis=1) - np.log(sums)

    def log_probability(self, around: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Log-probability of each word between its neighbours, less the log of the word's count."""
        return np.concatenate([np.empty(0), *(self.forward(around[k:k + TOGETHER], factors[k:k + TOGETHER])[-1] for k in range(0, len(around), TOGETHER))])

    def pull(self, around: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Gradients of the neighbours' embeddings, one row each, and of the other weights."""
        read, hidden, error, reach, sums, _ = self.forward(around, factors)
        own, first, second = np.split(error, self.split, axis=1)
        first *= second @ self.rest.T
        second *= reach
        own *= self.own
        error *= (1 / sums)[:, None]
        rows = np.arange(len(error))
        error[rows, factors[:, 0]] -= 1
        two = np.flatnonzero(factors[:, 0] != factors[:, 1])
        error[two, factors[two, 1]] -= 1
        inside = (error @ self.parts[3].T) * (1 - hidden**2)
        return (inside @ self.parts[1].T).reshape(-1, WIDTH), read.T @ inside, inside.sum(axis=0), hidden.T @ error

    def learn(self, around: np.ndarray, factors: np.ndarray, rate: float = 0.05) -> None:
        """One step down the gradient, scaled by what each weight has moved so far."""
        pulls = [self.pull(around[k:k + TOGETHER], factors[k:k + TOGETHER]) for k in range(0, len(around), TOGETHER)]
        for weights, squares, gradient in zip(self.parts[1:], self.moved[1:], (sum(x[i] for x in pulls) for i in (1, 2, 3)), strict=True):
            self._move(weights, squares, gradient / len(around), rate)
        # Only the embeddings that were read move.
        met = np.flatnonzero(np.bincount(around.ravel(), minlength=len(self.parts[0])))
        self.order[met] = np.arange(len(met))
        cells = self.order[around.ravel(), None] * WIDTH + np.arange(WIDTH)
        back = np.concatenate([x[0] for x in pulls]).ravel()
        gradient = np.bincount(cells.ravel(), weights=back, minlength=len(met) * WIDTH).astype(np.float32).reshape(-1, WIDTH)
        weights, squares = self.parts[0][met], self.moved[0][met]
        self._move(weights, squares, gradient / len(around), rate)
        self.parts[0][met], self.moved[0][met] = weights, squares

    @staticmethod
    def _move(weights: np.ndarray, squares: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        squares += gradient**2
        weights -= rate * gradient / np.sqrt(squares)


def _around(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each word of several texts the numbers of its neighbours; 0 beyond the ends of its text."""
    # Texts are laid out with gaps between them.
    at = np.arange(len(words)) + SIDE * np.repeat(np.arange(1, len(lengths) + 1), lengths)
    laid = np.zeros(len(words) + SIDE * (len(lengths) + 1), dtype=np.int32)
    laid[at] = words
    return np.stack([laid[at + i] for i in range(-SIDE, SIDE + 1) if i], axis=1)


@dataclass(frozen=True)
class Portion:
    """Texts read together: how many words each has, the different words, and all words as places in that list.

    ``held`` gives the place of each different word among the held ones, or -1. ``steps``
    are the neighbours and factors of all words, ``BATCH`` at a time.
    """

    lengths: np.ndarray
    words: pa.Array
    places: np.ndarray
    held: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray]]


def _portion(words: list[bytes], lengths: list[int], counts: Counts) -> Portion:
    coded = pa.array(words, pa.binary()).dictionary_encode()
    different, places, sizes = coded.dictionary, coded.indices.to_numpy(), np.array(lengths, dtype=np.int64)
    held = pc.fill_null(pc.index_in(different, value_set=counts.words), -1).to_numpy()
    own = min(FREQUENT, len(counts.words))
    frequent = (held >= 0) & (held < own)
    listed = different.to_pylist()
    first, second = np.divmod(_combination(listed), FACTORS)
    factors = np.stack([np.where(frequent, held, own + first), np.where(frequent, held, own + FACTORS + second)], axis=1)
    numbers = 1 + np.where(frequent, held, own + np.fromiter(map(crc32, listed), np.int64, len(listed)) % NEIGHBOURS)
    around = _around(numbers[places], sizes)
    return Portion(sizes, different, places, held, [(around[k:k + BATCH], factors[places[k:k + BATCH]]) for k in range(0, len(places), BATCH)])


def _read(texts: pa.Array, counts: Counts) -> Iterator[Portion]:
    words, lengths = [], []
    for i, text in enumerate(texts, 1):
        own = (text.as_py() or b"").lower().split()
        words += own
        lengths.append(len(own))
        if len(words) >= PORTION or i == len(texts):
            yield _portion(words, lengths, counts)
            words, lengths = [], []


def train(df: DataFrame, vocabulary: Vocabulary, text_col: str = "text", rounds: int = 1) -> np.ndarray:
    """Weights of a network trained on all texts. An empty table gives the weights it starts with."""
    context = df.sparkSession.sparkContext
    counts = context.broadcast(vocabulary.counts)
    weights = Network(vocabulary.counts).flat
    for _ in range(rounds):
        shared = context.broadcast(weights)

        def fit(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            network, seen = Network(counts.value, shared.value), 0
            for batch in batches:
                for portion in _read(batch.column(0), counts.value):
                    for step in portion.steps:
                        network.learn(*step)
                    seen += len(portion.places)
            if seen:
                blocks = [network.flat[i:i + BLOCK].tobytes() for i in range(0, len(network.flat), BLOCK)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.binary()),
                                                  pa.array([seen] * len(blocks), pa.int64())], names=["block", "weights", "seen"])

        def average(copies: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            seen: Counter[int] = Counter()
            for batch in copies:
                for block, own, n in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    sums[block] = sums.get(block, 0) + np.frombuffer(own, np.float32) * np.float64(n)
                    seen[block] += n
            yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([(x / seen[b]).astype(np.float32).tobytes() for b, x in sums.items()], pa.binary())],
                                             names=["block", "weights"])

        # Averaged by Spark, by the words each copy has seen: one set of weights reaches the driver.
        found = (_texts(df, text_col).mapInArrow(fit, "block int, weights binary, seen bigint")
                 .repartition("block").mapInArrow(average, "block int, weights binary").collect())
        if found:
            weights = np.frombuffer(b"".join(bytes(r["weights"]) for r in sorted(found, key=lambda r: r["block"])), dtype=np.float32)
    return weights


def score(df: DataFrame, vocabulary: Vocabulary, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, number of words and pseudo-log-likelihood of each text."""
    context = df.sparkSession.sparkContext
    counts, shared = context.broadcast(vocabulary.counts), context.broadcast(weights)
    kind = df.schema[id_col].dataType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(counts.value, shared.value)
        logs = np.append(np.log(counts.value.n), 0)
        for batch in batches:
            done = 0
            for portion in _read(batch.column(0), counts.value):
                held = portion.held[portion.places]
                found = np.concatenate([np.empty(0), *(network.log_probability(*step) for step in portion.steps)]) + logs[held]
                # Texts are scored together; running totals part them again.
                ends = np.append(0, np.cumsum(portion.lengths))
                total, others = (np.append(0, np.cumsum(x))[ends] for x in (found, held < 0))
                rarer = pa.ListArray.from_arrays(pa.array(others, pa.int32()), portion.words.take(pa.array(portion.places[held < 0])))
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(done, len(portion.lengths)), pa.array(portion.lengths), pa.array(np.diff(total)), rarer],
                                                 names=["id", "n_words", "found", "rarer"])
                done += len(portion.lengths)

    texts = staged(_texts(df, text_col, F.col(id_col).alias("id")).mapInArrow(scored, f"id {kind}, n_words bigint, found double, rarer array<binary>")
                   .withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    counted = (texts.select("row", F.explode("rarer").alias("word")).join(vocabulary.words, "word", "left")
               .groupBy("row").agg(F.sum(F.log(F.coalesce("n", F.lit(UNSEEN)))).alias("more")))
    return (texts.drop("rarer").join(counted, "row", "left")
            .select(F.col("id").alias(id_col), "n_words", (F.col("found") + F.coalesce("more", F.lit(0.0))).alias("log_likelihood")))
