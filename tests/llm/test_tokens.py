import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deliverylens.llm import byte_bpe, range_coder, token_files


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.Ranks.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as text:
        return text.read()


def _tiktoken(ranks):
    return tiktoken.Encoding("test", pat_str=ranks.split, mergeable_ranks={t: i for i, t in enumerate(ranks.tokens)}, special_tokens={})


def test_byte_bpe_equals_tiktoken_and_decodes(spark, odd_documents, ranks):
    found = odd_documents.select("text", byte_bpe.encode(F.col("text"), ranks, spark, portion=500).alias("ids"))
    rows = found.withColumn("back", byte_bpe.decode(F.col("ids"), ranks, spark)).collect()
    expected = _tiktoken(ranks)
    assert len(rows) == 17
    for row in rows:
        assert row["ids"] == expected.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]).decode() == (row["text"] or "")
    assert found.where("false").collect() == []
    both = odd_documents.select("text", byte_bpe.round_trip(F.col("text"), ranks, spark, portion=500).alias("b")).collect()
    assert sorted((r["b"]["ids"], bytes(r["b"]["decoded"])) for r in both) == sorted((r["ids"], bytes(r["back"])) for r in rows)


def test_merges_follow_rank_order_in_dense_vocabularies():
    # Every string over two letters up to length 4, in shuffled order: merges overlap and overtake each other.
    rng = np.random.default_rng(0)
    longer = [format(i, f"0{n}b").replace("0", "a").replace("1", "b").encode() for n in (2, 3, 4) for i in range(2**n)]
    for _ in range(20):
        tokens = [bytes([b]) for b in range(256)] + [longer[i] for i in rng.permutation(len(longer))[:18]]
        keys, merged, early = [], [], set()
        place = {t: i for i, t in enumerate(tokens)}
        for t, r in place.items():
            for cut in range(1, len(t)):
                if t[:cut] in place and t[cut:] in place:
                    keys.append(place[t[:cut]] << 32 | place[t[cut:]])
                    merged.append(r)
                    early |= {x for x in (place[t[:cut]], place[t[cut:]]) if x > r}
        order = np.argsort(keys)
        ranks = byte_bpe.Ranks(tokens, np.array(keys)[order], np.array(merged)[order], frozenset(early))
        words = ["".join(rng.choice(["a", "b"], rng.integers(1, 30))) for _ in range(60)]
        ids, lengths = byte_bpe.Encoder(ranks).encode(words)
        expected = _tiktoken(ranks)
        assert ids.tolist() == [i for word in words for i in expected.encode_ordinary(word)]
        assert lengths.sum() == len(ids)


@pytest.mark.parametrize("n", [0, 1, 63, 64, 129, 5_000, 200_000])
def test_range_coder_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, 65_536, n), np.minimum(rng.zipf(1.4, n), 65_535), np.zeros(n, np.int64), np.arange(n) % 700):
        assert (range_coder.decode_block(range_coder.encode_block(ids)) == ids).all()


def test_contexts_shorten_blocks_and_damage_is_found():
    ids = np.random.default_rng(1).integers(0, 50_000, 700)
    block = range_coder.encode_block(np.tile(ids, 400))
    assert len(block) < 0.15 * 2 * 700 * 400
    for damaged in (block[:-8], block[:200] + bytes([block[200] ^ 1]) + block[201:], b"nonsense"):
        with pytest.raises(ValueError):
            range_coder.decode_block(damaged)
    with pytest.raises(ValueError):
        range_coder.encode_block(np.array([65_536]))


def test_token_files_read_back_in_order(spark, tmp_path, odd_documents, definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    ids = odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    token_files.write_tokens(ids, str(tmp_path / "tokens"), definition, block=1_000, portion=2_000)
    rows = {r["doc_id"]: r for r in token_files.read_tokens(spark, str(tmp_path / "tokens")).collect()}
    at = 0
    for row in sorted(ids.collect(), key=lambda r: r["doc_id"]):
        expected = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        found = rows.pop(row["doc_id"])
        assert found["start"] == at and np.frombuffer(found["tokens"], "<u4").tolist() == expected
        at += len(expected)
    assert not rows


def test_token_files_of_repeated_rows_and_no_rows(spark, tmp_path, odd_documents, definition):
    token_files.write_tokens(odd_documents, str(tmp_path / "all"), definition)
    rows = token_files.read_tokens(spark, str(tmp_path / "all")).collect()
    assert len(rows) == 17 and sum(len(r["tokens"]) for r in rows) // 4 == max(r["start"] + len(r["tokens"]) // 4 for r in rows)
    token_files.write_tokens(odd_documents.where("false"), str(tmp_path / "none"), definition)
    assert token_files.read_tokens(spark, str(tmp_path / "none")).collect() == []
