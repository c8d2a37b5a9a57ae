"""Group the spelling variants of a corpus's words under their most common form.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
All near pairs come from composing finite-state machines: an acceptor of the vocabulary, a
transducer that makes one edit, and the acceptor again.

The composed machine copies letters until its edit and after it. The vocabulary is dealt
into partitions by these copied letters, so a partition holds words that agree outside a
few letters, and a pair is accepted in exactly one partition. The number of ways to
fill those letters bounds a partition, however common its words or beginnings are.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverylens.sources.staging import staged

#: Letters that may differ inside a partition, and the most partitions that a word of one length is dealt to.
FREE, PARTS = 4, 8


def words(text: Column) -> Column:
    """The runs of Latin letters of a text in order, with A-Z in lower case; null for a null text."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), F.lit(0))


class Acceptor:
    """The smallest deterministic automaton of a set of words, given in sorted order.

    ``steps[s]`` maps a letter to the next state, and ``final`` holds the states in which a
    word may end. States with the same future are one state.
    """

    def __init__(self, words: list[str]):
        self.steps: list[dict[str, int]] = [{}]
        self.final: set[int] = set()
        known: dict[tuple, int] = {}
        path, last = [0], ""

        def settle(depth: int) -> None:
            """Replace the states of the last word below ``depth`` by equal ones that are known."""
            while len(path) > depth + 1:
                state = path.pop()
                future = (state in self.final, *self.steps[state].items())
                self.steps[path[-1]][last[len(path) - 1]] = known.setdefault(future, state)

        for word in words:
            shared = 0
            while shared < min(len(word), len(last)) and word[shared] == last[shared]:
                shared += 1
            settle(shared)
            for letter in word[shared:]:
                self.steps.append({})
                self.steps[path[-1]][letter] = len(self.steps) - 1
                path.append(len(self.steps) - 1)
            self.final.add(path[-1])
            last = word
        settle(0)

    def common(self, a: int, b: int) -> Iterator[str]:
        """Endings that both states accept."""
        open_pairs = [(a, b, "")]
        while open_pairs:
            a, b, ending = open_pairs.pop()
            if a in self.final and b in self.final:
                yield ending
            for letter in self.steps[a].keys() & self.steps[b].keys():
                open_pairs.append((self.steps[a][letter], self.steps[b][letter], ending + letter))

    def edits(self, state: int) -> list[tuple[str, str]]:
        """Pairs of endings of a state whose first letters differ and that one edit there turns into each other."""
        letters = sorted(self.steps[state])
        found = []
        for i, one in enumerate(letters):
            after = self.steps[state][one]
            for other in letters[i + 1:]:
                found += [(one + rest, other + rest) for rest in self.common(after, self.steps[state][other])]
            # A deleted letter differs from the next one; otherwise the edit belongs to a later state.
            found += [(one + rest, rest) for rest in self.common(after, state) if not rest.startswith(one)]
        return found

    def near(self) -> Iterator[tuple[str, str]]:
        """All pairs of accepted words with exactly one edit between them, each once."""
        edits: dict[int, list[tuple[str, str]]] = {}
        open_states = [(0, "")]
        while open_states:
            state, start = open_states.pop()
            if state not in edits:
                edits[state] = self.edits(state)
            for a, b in edits[state]:
                yield start + a, start + b
            for letter, after in self.steps[state].items():
                open_states.append((after, start + letter))


def _near_words(group: Column) -> Column:
    """For a partition: each word that has near words here, their number and the most common one."""
    kind = pa.list_(pa.struct([("word", pa.string()), ("near", pa.int64()), ("best_n", pa.int64()), ("best", pa.string())]))

    @F.arrow_udf("array<struct<word:string,near:bigint,best_n:bigint,best:string>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([_composed(**one) for one in batch.to_pylist()], kind)

    return found(group)


def _composed(length: int, start: int, stop: int, members: list[dict]) -> list[dict]:
    """``members`` have ``length`` letters or one more, and agree before ``start`` and after ``stop``."""
    some = members[0]["word"]
    head, tail = some[:start], some[len(some) - (length - stop):]
    counts = {m["word"][start:len(m["word"]) - len(tail)]: m["n"] for m in members}
    out: dict[str, dict] = {}
    for a, b in Acceptor(sorted(counts)).near():
        # Two longer words meet among the longer ones, and words that agree up to ``stop`` in a later partition.
        if min(len(a), len(b)) > stop - start or tail and a[:-1] == b:
            continue
        for one, other in ((a, b), (b, a)):
            row = out.setdefault(one, {"word": head + one + tail, "near": 0, "best_n": 0, "best": ""})
            row["near"] += 1
            if (-counts[other], head + other + tail) < (-row["best_n"], row["best"]):
                row |= {"best_n": counts[other], "best": head + other + tail}
    return list(out.values())


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Per word of ``vocabulary`` (``word``, ``n``) with near words: their number ``near``, and the most common one.

    The latter stands in ``best`` with its count ``best_n``; ties go to the smallest word.
    """
    # Words of one length meet each other, and those with one letter more.
    dealt = vocabulary.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")).where("length > 0")
    parts = F.least(F.ceil(F.col("length") / FREE), F.lit(PARTS)).cast("int")
    dealt = dealt.withColumn("parts", parts).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.withColumns({"start": F.expr("cast(length * part div parts as int)"), "stop": F.expr("cast(length * (part + 1) div parts as int)")})
    copied = F.struct(F.expr("left(word, start)").alias("head"), F.expr("right(word, length - stop)").alias("tail"))
    groups = (dealt.groupBy("length", "start", "stop", copied.alias("copied"))
              .agg(F.collect_list(F.struct("word", "n")).alias("members")).where(F.size("members") > 1))
    found = groups.select(F.inline(_near_words(F.struct("length", "start", "stop", "members"))))
    return found.groupBy("word").agg(
        F.sum("near").alias("near"), F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("top")
    ).select("word", "near", F.col("top.best").alias("best"), (-F.col("top.less")).alias("best_n"))


def roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last one, the ``root``; forms must not lead in a circle.

    Every round doubles the steps taken, and is written to shared storage.
    """
    reached = staged(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = reached.select(F.col("word").alias("at"), F.col("root").alias("further"))
        step = staged(reached.join(further, F.col("root") == F.col("at"), "left")
                      .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "forms")
        if step.where("moved").isEmpty():
            return step.select("word", "root")
        reached = step.select("word", "root")


def variants(occurrences: DataFrame, word_col: str = "word", least_length: int = 5, least_count: int = 3,
             times: int = 2) -> DataFrame:
    """One row for each frequent word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``occurrences`` holds a row for each time that a word occurs. Words count from
    ``least_length`` code points and ``least_count`` occurrences (``n``) on. ``form`` is the
    most common near word if it occurs at least ``times`` times as often, else null; ties
    go to the first in code-point order. ``root`` is where a word's forms end, or the word
    itself. ``times`` must be above 1. Null words are ignored; without words there are no
    rows. Words may be of any length and any letters.
    """
    counted = (occurrences.select(F.col(word_col).alias("word")).where(F.length("word") >= least_length)
               .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count))
    vocabulary = staged(counted, "vocabulary")
    better = F.col("best_n") >= times * F.col("n")
    formed = staged(
        vocabulary.join(near_words(vocabulary), "word", "left").select(
            "word", "n", F.coalesce("near", F.lit(0)).cast("long").alias("n_near"),
            F.when(better, F.col("best")).alias("form"), F.when(better, F.col("best_n")).alias("form_n")), "variants")
    return (formed.join(roots(formed.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
