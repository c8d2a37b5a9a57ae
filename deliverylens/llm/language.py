"""Which languages a document mixes, and in what proportions.

Each language is a distribution over hashed character trigrams, counted over every
training document. A document is explained as a mixture of those distributions:
expectation-maximisation finds the proportions, and a language joins the set only if
it raises the log-likelihood by more than a penalty that grows with the log of the
document's length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BITS = 15
GRAMS = 1 << HASH_BITS
#: Neighbouring trigrams share characters, so their evidence counts a third each.
OVERLAP = 3.0
UNKNOWN = "und"

# ASCII bytes that aren't letters become spaces; bytes of longer characters stay.
_SPACED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))

RESULT = "struct<lang_pred:string,score:double,languages:array<string>,proportions:array<double>,fit:double>"


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed trigram of the lower-cased text occurs."""
    data = f" {text.lower()} ".encode("utf-8", "replace").translate(_SPACED)
    codes = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    grams = (codes[:-2] << np.uint32(16)) | (codes[1:-1] << np.uint32(8)) | codes[2:]
    grams = grams[grams != 0x202020]
    hashed = (grams * np.uint32(2_654_435_761)) >> np.uint32(32 - HASH_BITS)
    return np.bincount(hashed, minlength=GRAMS)


@dataclass(frozen=True)
class LanguageModel:
    """Trigram probabilities: one row a hashed trigram, one column a language."""

    languages: list[str]
    probability: np.ndarray
    penalty: float = 3.0

    def mixture(self, text: str | None) -> tuple[list[str], list[float], float, float]:
        """Languages in falling order of proportion, their proportions, a score from 0 to 1, and the fit.

        The fit is the mean log-likelihood of a trigram above that of a random one: positive for
        text in the learned languages, negative for random letters.
        """
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return [], [], 0.0, 0.0
        counts = gram_counts(text)
        seen = np.flatnonzero(counts)
        n = counts[seen] / OVERLAP
        p = self.probability[seen]
        alone = n @ np.log(p)
        best = int(alone.argmax())
        chosen, share, value = [best], np.ones(1), float(alone[best])
        cost = self.penalty * np.log(n.sum() + 2.0)
        open_ = True
        while open_ and len(chosen) < len(self.languages):
            open_ = False
            # The gain from adding languages never exceeds the largest slope, so most
            # documents in one language stop here without a single iteration.
            slope = n @ (p / (p[:, chosen] @ share)[:, None]) - n.sum()
            for more in np.argsort(-slope):
                if slope[more] <= cost:
                    break
                if more in chosen:
                    continue
                trial = [*chosen, int(more)]
                fitted, reached = _expectation_maximisation(n, p[:, trial])
                if reached - value > cost:
                    chosen, share, value, open_ = trial, fitted, reached, True
                    break
        order = np.argsort(-share, kind="stable")
        score = float(share[order[0]])
        if len(chosen) == 1:
            score = float(1.0 / np.exp(alone - alone[best]).sum())
        return [self.languages[chosen[i]] for i in order], [float(share[i]) for i in order], min(1.0, score), value / float(n.sum()) + float(np.log(GRAMS))


def _expectation_maximisation(n: np.ndarray, p: np.ndarray, rounds: int = 60) -> tuple[np.ndarray, float]:
    """Proportions of the columns of ``p`` that best explain the counts, and their log-likelihood."""
    share = np.full(p.shape[1], 1.0 / p.shape[1])
    total = n.sum()
    for _ in range(rounds):
        new = share * (n @ (p / (p @ share)[:, None])) / total
        moved = np.abs(new - share).max()
        share = new
        if moved < 1e-4:
            break
    return share, float(n @ np.log(p @ share))


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", penalty: float = 3.0,
          smoothing: float = 0.5) -> LanguageModel:
    """Count trigrams over all rows that have a text and a language.

    Tasks add up their own rows first, and Spark sums the counts. The driver gets one
    number for each language and hashed trigram, however large the table is.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(GRAMS, dtype=np.int64))
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if any(map(str.isalpha, text)):
                    sums[lang] += gram_counts(text)
        for lang, counts in sums.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(counts[seen], pa.int64())],
                names=["lang", "gram", "n"])

    found = (rows.mapInArrow(count, "lang string, gram int, n bigint")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["lang"].unique())
    table = np.full((GRAMS, len(languages)), smoothing)
    place = {lang: i for i, lang in enumerate(languages)}
    table[found["gram"].to_numpy(dtype=np.int64), found["lang"].map(place).to_numpy(dtype=np.int64)] += found["n"].to_numpy()
    return LanguageModel(languages, table / table.sum(axis=0), penalty) if languages else LanguageModel([], table)


def detect(text: Column, model: LanguageModel) -> Column:
    """The language mixture of a text as a struct.

    ``lang_pred`` is the language with the largest proportion and ``score`` how sure that
    is; ``languages`` and ``proportions`` describe the whole mixture, and ``fit`` how far the
    text is from random letters. A null text, a text
    without letters and a model without languages give ``und``, 0 and empty lists.
    """
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()),
                      ("languages", pa.list_(pa.string())), ("proportions", pa.list_(pa.float64())), ("fit", pa.float64())])

    @F.arrow_udf(RESULT)
    def mixtures(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            out = []
            for one in batch:
                languages, shares, score, fit = model.mixture(one.as_py())
                out.append({"lang_pred": languages[0] if languages else UNKNOWN, "score": score,
                            "languages": languages, "proportions": shares, "fit": fit})
            yield pa.array(out, kind)

    return mixtures(text)
