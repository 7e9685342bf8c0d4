"""Token files: exact round trip, starts, keyed access; words encoded alone equal whole texts."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tunestar.llm import tokenfiles
from tunestar.llm.tokenizing import Encoder
from tunestar.session import fresh_dir

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no tokenizer files")


def texts():
    rnd = random.Random(3)
    bits = [" ", "  ", "\n", "\t", "\xa0", "a", "It's", "é", "12", "!?", "<|endoftext|>", "\U0001F600", "word", "\r\n"]
    return ["".join(rnd.choice(bits) for _ in range(rnd.randint(0, 30))) for _ in range(400)] + [
        "".join(rnd.choice(bits[:3] + bits[5:9]) for _ in range(20)) for _ in range(400)]


def test_word_by_word_equals_whole_text():
    plain, encode = Tokenizer.from_file(FILE), Encoder(FILE)
    for text in texts() * 2:
        want = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode.encode(text), encode.dtype).tolist() == want, repr(text)


def test_files_give_back_every_document(spark, monkeypatch):
    monkeypatch.setattr(tokenfiles, "SHARD_IDS", 500)
    plain = Tokenizer.from_file(FILE)
    rows = [(i * 3 - 50, t) for i, t in enumerate(texts())] + [(7, None), (7, "again"), (7, "again"), (None, "x"), (None, "y")]
    random.Random(1).shuffle(rows)
    path = fresh_dir(spark, "test_tokens")
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, shard int")
    tokenfiles.write_token_files(docs, path, FILE)
    want, start = [], 0
    for d, t in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1])):
        ids = np.array(plain.encode(t or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
        want.append((d, start, len(ids) // 4, zlib.crc32(ids), ids))
        start += len(ids) // 4
    got = tokenfiles.read_token_files(spark, path).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want
    some = tokenfiles.read_token_files(spark, path, [-50, 100, 101, 10**9]).collect()
    assert sorted(map(tuple, some)) == [w for w in want if w[0] in (-50, 100)]


def test_index_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 63, 5000, dtype=np.uint64))
    slots = tokenfiles.find_slots(keys, *tokenfiles.build_index(keys))
    assert sorted(slots) == list(range(len(keys)))


def test_empty_table(spark):
    path = fresh_dir(spark, "test_tokens")
    tokenfiles.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, FILE)
    assert tokenfiles.read_token_files(spark, path).count() == 0
