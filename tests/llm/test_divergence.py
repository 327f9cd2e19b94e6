"""The divergence audit against its definition in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from vidpulse.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, value double"


def _plain_audit(rows, top):
    words = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))
    langs = defaultdict(lambda: defaultdict(Counter))
    inside = defaultdict(Counter)
    for text, lang, source in rows:
        found = words(text)
        langs[lang or ""][source or ""].update(found)
        inside[lang or ""].update(set(found))
    out = set()
    for lang, sources in langs.items():
        kept = sorted((t for t, n in inside[lang].items() if n >= 3), key=str.encode)
        share = lambda counts: {t: 1 + 10**9 * (counts[t] + 1) // (sum(counts[x] for x in kept) + len(kept)) for t in kept}
        p = {s: share(c) for s, c in sources.items()}
        q = share(sum(sources.values(), Counter()))
        differ = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            pairs = [(-sum(differ(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(-differ(p[s][t], q[t]), t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ordered = sorted(found, key=lambda x: (x[0], x[1].encode()))[:most]
                out |= {(lang, s, part, item, -v, i + 1) for i, (v, item) in enumerate(ordered)}
    return out


def test_audit_equals_its_definition(spark, monkeypatch):
    rng = random.Random(6)
    words = [a + b for a in "abcdeéß語Z" for b in "uvwxyzÀ😀"]
    rows = [(None, "en", "s1"), ("", None, None), ("rare once", "it", "only"), ("x", "it", None), ("a " * 90_000 + "B-b_b", "en", "s1")]
    for i in range(400):
        lang, source = rng.choice(["en", "en", "de", None]), rng.choice(["s1", "s1", "s2", "S3", "é", None])
        pool = words[len(source or "") * 7 :] if i % 3 else words
        rows.append((rng.choice([" ", ", ", "9"]).join(rng.choices(pool, k=rng.randint(0, 60))), lang, source))
    docs = spark.createDataFrame([(i, t, lang, s, "clash", 0.1) for i, (t, lang, s) in enumerate(rows)], SCHEMA).repartition(20)
    for top, rows_in_block, held in ((200, 200_000, 500_000), (4, 50, 30)):
        monkeypatch.setattr(divergence, "_BLOCK_ROWS", rows_in_block)
        monkeypatch.setattr(divergence, "_HELD_TERMS", held)
        got = {tuple(r) for r in divergence.audit(docs, top=top).collect()}
        assert got == _plain_audit(rows, top)


def test_skyband_keeps_rows_with_few_dominators():
    rng = np.random.default_rng(1)
    for n, k, reach in ((1500, 5, 40), (900, 1, 500), (300, 400, 3), (0, 3, 2)):
        a, b, place = rng.integers(1, reach, n), rng.integers(1, reach, n), rng.permutation(n)
        dominators = [((a >= a[i]) & (b <= b[i]) & (place < place[i])).sum() for i in range(n)]
        assert sorted(divergence.skyband(a, b, place, k)) == [i for i in range(n) if dominators[i] < k]


def test_empty_tables(spark):
    assert divergence.audit(spark.createDataFrame([], SCHEMA)).count() == 0
