"""Token counts against the tokenizer on whole texts, and a round trip of the training shards."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from basketflow.llm.tokens import (BETWEEN, PieceTokens, count_tokens, permute, rank_encoding, read_tokenizer, read_training_order,
                                   write_training_order)
from invented import frame, odd_rows, prose

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names the folder of tokenizer files")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_counts_equal_the_tokenizer(spark, tokenizer):
    rng = random.Random(9)
    special = [" lead", "trail ", "a  b", "a   b \n c", "it's  we'll", "x<|endoftext|>y <|endoftext|> z", "\n\n a", "tab\t b", " ", "  ",
               "a  b", "a  b", "don't 'stop'", "7 8  9", "é è  ê", "a" * 3000]
    marks = [" ", "  ", "\n", "\t", "a", "B", "'s", "1", ".", "<|endoftext|>", " ", "é", "\r\n"]
    special += ["".join(rng.choice(marks) for _ in range(rng.randint(1, 30))) for _ in range(500)]
    rows = odd_rows(rng) + [(i, t, "en", "a", 0) for i, t in enumerate(special)]
    got = count_tokens(frame(spark, rows)).collect()
    n = lambda t: len(tokenizer.encode(t or "", add_special_tokens=False).ids)
    assert Counter(map(tuple, got)) == Counter((r[0], len((r[1] or "").encode()), n(r[1]), n(r[1]) > 1024) for r in rows)
    assert count_tokens(frame(spark, [])).count() == 0


def test_permutation_is_one_to_one():
    for size in (1, 2, 7, 1000, 4097):
        slots = permute(np.arange(size), size, key=3)
        assert sorted(slots) == list(range(size))
    assert (permute(np.arange(1000), 1000, key=3) != permute(np.arange(1000), 1000, key=4)).mean() > 0.9


def test_training_order_round_trip(spark, tokenizer, tmp_path):
    rng = random.Random(10)
    rows = [(i, prose(rng, rng.randint(1, 300)), "en", "a", 0) for i in range(80)] + [(90, None, None, None, None), (91, "", None, None, None)]
    documents = frame(spark, rows).coalesce(2)
    folder = str(tmp_path / "shards")
    index = write_training_order(documents, folder, length=64, shard_sequences=16).collect()
    read = {r.slot: np.frombuffer(r.tokens, "<u2") for r in read_training_order(spark, folder, 64, 16).collect()}
    assert sorted(read) == sorted(r.slot for r in index) == list(range(len(index)))
    tokens = Counter(t for s in read.values() for t in s.tolist() if t != 50256)
    want = Counter(t for r in rows for t in tokenizer.encode(r[1] or "", add_special_tokens=False).ids)
    assert tokens == want
    for r in index:  # the record lies where the index says
        assert r.shard == r.slot // 16 and r.byte_offset == r.slot % 16 * 129
    later = read_training_order(spark, folder, 64, 16, first_slot=20).collect()
    assert sorted(r.slot for r in later) == list(range(20, len(index)))
    assert write_training_order(frame(spark, []), str(tmp_path / "none")).count() == 0


def test_pieces_give_the_tokens_of_whole_texts(tokenizer):
    encoding = rank_encoding(read_tokenizer(None, "byte_bpe_50k.tiktoken"))
    rng = random.Random(13)
    marks = [" ", "  ", "\n", "\t", "a", "B", "'s", "12", ".", "<|endoftext|>", " the", "é", "\r\n", "漢", "\u00a0", "\u3000"]
    texts = ["".join(rng.choice(marks) for _ in range(rng.randint(0, 30))) for _ in range(2000)]
    for held in (texts, [*texts[:20], f"a {BETWEEN} b{BETWEEN}"], [""], []):
        found = PieceTokens(encoding, pa.array(held, pa.string()))
        want = [encoding.encode(t, disallowed_special=()) for t in held]
        if BETWEEN not in "".join(held):
            assert found.stream(50256).tolist() == [t for own in want for t in [*own, 50256]]
        assert found.counts.tolist() == list(map(len, want))


def test_training_order_is_the_permuted_stream(spark, tokenizer, tmp_path):
    rng = random.Random(12)
    rows = [(i, prose(rng, rng.randint(0, 200)), "en", "a", 0) for i in range(60)]
    folder = str(tmp_path / "shards")
    index = {r.slot: r.doc_ids for r in write_training_order(frame(spark, rows).coalesce(1), folder, 32, 8, key=5, most_tasks=3).collect()}
    stream, owner = [], []
    for doc_id, text, *_ in rows:
        if text:
            stream += [*tokenizer.encode(text, add_special_tokens=False).ids, 50256]
            owner += [doc_id] * (len(stream) - len(owner))
    size = -(-len(stream) // 32)
    stream += [50256] * (size * 32 - len(stream))
    slots = permute(np.arange(size), size, key=5).tolist()
    read = {r.slot: np.frombuffer(r.tokens, "<u2").tolist() for r in read_training_order(spark, folder, 32, 8).collect()}
    assert read == {slot: stream[32 * i:32 * i + 32] for i, slot in enumerate(slots)}
    assert index == {slot: sorted(set(owner[32 * i:32 * i + 32])) for i, slot in enumerate(slots)}
