"""Word positions and hashes against Python's regular expressions."""

import re

import numpy as np
import pyarrow as pa

from tunestar.llm.words import find_words, runs_hash, slices

TEXTS = ["a bb  a", "", None, "bb\n\tÉa a b\x0b\x0cq", "x" * 1000 + " bb", "Aa aA aa", "no break space"]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_words_are_those_of_each_text():
    found = find_words(pa.array(TEXTS))
    data = found.data.tobytes()
    for i, text in enumerate(TEXTS):
        own = range(found.first[i], found.first[i + 1])
        assert [data[found.start[k]:found.end[k]].decode() for k in own] == words(text)


def test_equal_words_have_equal_hashes_wherever_they_stand():
    seen = {}
    for texts in (TEXTS, ["zzz " + (t or "") for t in TEXTS[::-1]], ["bb"]):
        found = find_words(pa.array(texts))
        for s, e, h in zip(found.start, found.end, found.hash):
            assert seen.setdefault(found.data[s:e].tobytes(), h) == h
    assert len(set(seen.values())) == len(seen)


def test_lower_maps_only_ascii_letters():
    found = find_words(pa.array(["Aa aA aa ÉA éa"]), lower=True)
    assert len(set(found.hash[:3].tolist())) == 1
    assert found.hash[3] != found.hash[4]


def test_runs_depend_on_order():
    h = np.arange(1, 8, dtype=np.uint64)
    assert len(runs_hash(h, 9)) == 0
    assert len(set(runs_hash(np.concatenate((h, h[::-1])), 3).tolist())) == 12


def test_slices_cover_every_row_once():
    batch = pa.record_batch({"text": ["x" * 3_000_000, None, "y", "z" * 5_000_000, ""], "n": range(5)})
    assert [n for part in slices(batch) for n in part["n"].to_pylist()] == list(range(5))
