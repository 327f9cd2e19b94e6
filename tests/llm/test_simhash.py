"""Near-copy groups against a plain search over all pairs of fingerprints."""

import random

import numpy as np
import xxhash
from vidpulse.llm import simhash
from vidpulse.llm.components import components


def _plain_fingerprint(text):
    """The fingerprint by its definition, one bit and one shingle at a time."""
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _roots(fps):
    """Smallest position reachable from each, by comparing all pairs."""
    root = list(range(len(fps)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(fps):
            for j, b in enumerate(fps):
                if bin(a ^ b).count("1") <= 2 and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_groups_equal_a_search_over_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(60)]
    for t in list(texts[:25]):  # near copies: one word changed
        w = t.split()
        w[rng.randrange(len(w))] = "changed"
        texts.append(" ".join(w))
    texts += [None, "", " \n\t", "one", "ONE", "one  two", "one two", "É é x y z", "x" * 200_000, "a b " * 40_000]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, fp string")
    got = {r.doc_id: r for r in simhash.group_near_copies(docs).collect()}
    fps = [_plain_fingerprint(t) if len(t or "") < 10_000 else int(got[i].fingerprint, 16) for i, t in enumerate(texts)]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{f:016x}" for f in fps]
    assert [got[i].component_id for i in range(len(texts))] == _roots(fps)


def test_crowded_cells_lose_no_link(spark, monkeypatch):
    rng = random.Random(5)
    fps = {0, (1 << 64) - 1}
    for _ in range(6):
        at = rng.getrandbits(64)
        for _ in range(60):
            fps.add(at)
            at ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    fps = sorted(fps)
    signed = np.array(fps, np.uint64).view(np.int64).tolist()
    expected = _roots(fps)
    for crowd in (64, 2):
        monkeypatch.setattr(simhash, "CROWD", crowd)
        found = {r.node: r.root for r in components(simhash.links(spark.createDataFrame([(x,) for x in signed], "fp long"))).collect()}
        groups = {}
        for i, x in enumerate(signed):
            groups.setdefault(found.get(x, x), set()).add(expected[i])
        assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(expected))


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert simhash.group_near_copies(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (None, "q r s t u v")], schema)
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in simhash.group_near_copies(docs).collect()) == [(-1, -1), (-1, 3), (3, 3)]
    assert simhash.keep_one_of_each(docs).count() == 3
