"""URL verdicts, licence notices and quality rules against plain Python."""

import random
import re
from collections import Counter

from vidpulse.llm import licenses, quality_rules, url_filter
from vidpulse.llm.queries import SITE_RULES

# Invented addresses.
URLS = [
    "http://a.example.net/en/1", "HTTP://X.NET/", "https://net/fr/", "http://a.example.net", "http://b.Example.COM/de/x?y#z",
    "http://notexample.com/de/x", "http://x.org/fr/1", "http://x.org/french", "http://x.org?u=http://y.net/", "no address", "", None,
    "http://listed.org/page/?utm_source=a#top", "https://www.LISTED.org/page", "http://listed.org/page?id=2", "http://listed.org/other",
    "x://y://z.net/a", "http://listed.org/page",
]


def _parts(url):
    if url is None or "://" not in url:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host), path


def test_longest_rule_then_the_list_decides(spark):
    pages = spark.createDataFrame([(i, u, "w") for i, u in enumerate(URLS)], "page_id long, url string, w0 string")
    listed = spark.createDataFrame([("http://listed.org/page",), ("ftp://other.org/q",), (None,), ("bad",)], "url string")
    got = {r.page_id: r for r in url_filter.judge(pages, SITE_RULES, listed).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        host, path = _parts(url)
        fits = [r for r in SITE_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        rule = max(fits, key=lambda r: len(r.text), default=None)
        verdict = rule.verdict if rule else "block" if i in (12, 13, 17) else "allow"
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule and rule.text, verdict)
    assert url_filter.judge(pages.limit(0), SITE_RULES, listed.limit(0)).count() == 0


def test_visit_parameters_make_no_difference(spark):
    listed = spark.createDataFrame([("http://s.org/p?id=2",), ("http://s.org/q?ref=x",)], "url string")
    same = ["http://s.org/p?utm_source=a&id=2", "http://s.org/p?id=2&gclid=7#top", "http://s.org/q", "http://s.org/q/?fbclid=1&ref=2"]
    other = ["http://s.org/p", "http://s.org/p?id=3", "http://s.org/p?id=2&page=1", "http://s.org/q?utm_source=a&id=2"]
    pages = spark.createDataFrame(list(enumerate(same + other)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge(pages, [], listed).collect()}
    assert [got[i] for i in range(8)] == ["block"] * 4 + ["allow"] * 4


def test_a_full_filter_changes_no_verdict(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_BLOCKS", 1)
    pages = spark.range(3000).selectExpr("id AS page_id", "concat('http://s.org/', id) AS url")
    found = url_filter.judge(pages, [], pages.where("page_id % 3 = 0").select("url")).collect()
    assert all((r.verdict == "block") == (r.page_id % 3 == 0) for r in found) and len(found) == 3000


# Invented notices.
NOTES = [
    None, "", "Released under the MIT License.", "MIT\n\nlicense, mit-license; summit license", "the Apache License, Version 2.0",
    "GNU General Public License general public license", "Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0",
    "Permission is hereby granted, free of charge, to any person obtaining a copy", "mit der License", "\u212a MIT Licen\u0130se", "é mit licenseé",
    "word " * 60_000 + "apache license", "permission free charge granted hereby",
]


def test_licence_places_equal_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(NOTES)], "doc_id long, text string, words string")
    got = {r.doc_id: r for r in licenses.scan(docs).collect()}
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for i, text in enumerate(NOTES):
        lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(k, phrases[p]) for p in phrases for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        r = got[i]
        assert (r.n_words, r.n_base) == (len(words), len(places)), text
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert (got[6].labels, got[7].labels, got[8].labels, got[9].labels, got[13].labels) == ("cc-by-nc", "cc-by", "mit", "", "")
    assert licenses.scan(docs.limit(0)).count() == 0


def _has_template(words, text, phrase):
    """Whether the words hold the template as a whole."""
    wanted = text.split()
    return any(words[k : k + len(wanted)] == wanted for k in range(len(words)))


def test_whole_notices_match_and_scattered_words_do_not(spark):
    rng = random.Random(4)
    texts = [f"x {text.upper()}. y" for _, text, _ in licenses.TEMPLATES]
    texts += [" ".join(rng.sample(text.split(), len(text.split()))) for _, text, _ in licenses.TEMPLATES]
    rows = [(i, t) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(rows + rows[:1], "doc_id long, text string")).collect()}
    for i, text in rows:
        words = re.findall(r"\w+", text.lower())
        own = {label for label, *template in licenses.TEMPLATES if _has_template(words, *template)}
        assert set(filter(None, got[i].labels.split(","))) == own | set(filter(None, got[i].base_labels.split(","))), text


def test_a_very_long_text_of_licence_words(spark):
    text = "general license public gnu permission granted " * 35_000 + "subject to the terms of the mozilla public license"
    (row,) = licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (row.n_words, row.n_base, row.labels) == (210_009, 0, "mpl")


def _plain_counts(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_and_verdicts(spark):
    clean = [" ".join(f"w{i}x{k * (i % 96 + 1) % 97}" for k in range(80)) for i in range(250)]
    odd = [None, "", " \n ", "é\u00a0x\u2003y " * 3, "a b c a b c d", "l\nl\n l\nl\n", "same words here " * 40_000, clean[0].replace(" ", "### ")]
    rows = [(i, t, ["en", None][i % 2], "s", 1) for i, t in enumerate(clean + odd)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept int")
    got = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for i, text, *_ in rows:
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _plain_counts(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert all(got[i].kept for i in range(250)) and not any(got[i].kept for i in range(250, 258))
    left = quality_rules.keep_good(docs)
    assert left.columns == docs.columns and left.count() == 250
    assert quality_rules.judge(docs.limit(0)).count() == 0 and quality_rules.keep_good(docs.limit(0)).count() == 0


def test_each_source_has_its_own_limits(spark):
    """A third of one source's clean texts are rich in symbols; the other has none."""
    def text(i, every):
        return " ".join(f"w{i}x{k}" + ("#" if every and k % every == 0 else "") for k in range(80))

    rows = [(i, text(i, 2 if i % 3 == 0 else 0), "en", "tables") for i in range(300)]
    rows += [(1000 + i, text(i, 0), "en", "prose") for i in range(300)]
    rows += [(2000, text(7, 2), "en", "prose")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_rules.judge(docs).where("NOT kept").collect()} == {2000}
    limits = {r.t_source: r.max_symbol_share for r in quality_rules.thresholds(quality_rules.measure_documents(docs)).collect()}
    assert limits["tables"] > 2 * limits["prose"]
