"""Collocations, address rules and spelling variants on small made-up tables, against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardlens.llm import collocations, spelling, sweep, url_rules


@pytest.fixture(params=[20_000, 9], ids=["one range", "many ranges"])
def ranges(request, monkeypatch):
    """Small tables cut into many ranges give what one range gives."""
    for module in (collocations, url_rules):
        monkeypatch.setattr(module, "choose_cuts", lambda rows, key: sweep.choose_cuts(rows, key, request.param))


def phrases_by_brute_force(rows: list[tuple], least: int) -> dict:
    counts, totals = Counter(), Counter()
    for group, text in rows:
        group = "und" if group is None else group
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[group] += len(words)
            counts.update((group, *words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if a >= least}
    inside = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 1, len(p) + 1)
              if j - i < len(p) - 1 and frequent[p[0], *p[i:j]] == a}
    found = {}
    for (group, *words), a in frequent.items():
        if len(words) > 1 and (group, *words) not in inside:
            cuts = [(1000 * a * totals[group] // (counts[group, *words[:k]] * counts[group, *words[k:]]), k,
                     counts[group, *words[:k]], counts[group, *words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min(cuts)
            found[group, " ".join(words)] = (a, left, right, totals[group], score)
    return found


def test_collocations_match_brute_force(spark, ranges):
    pick = random.Random(3)
    words = ["lan", "Mer", "nis", "\x01", "é", "É", "pot-rux", "\u2003", "b", "ba"]
    rows = [(None, "lan mer"), ("x", None), ("x", ""), ("", " \t "), ("x", "lan lan lan lan lan lan lan, lan\tlan")]
    for i in range(300):
        made = "".join(pick.choice(words) + pick.choice([" ", " ", " ", "\t", "  ", ", ", "\x0b", "? "])
                       for _ in range(pick.randint(1, 30)))
        rows.append((pick.choice(["x", "x", "y", None]), made))
    rows += [("y", "one two three four five six")] * 9  # copies: most shorter phrases only occur in the longest
    docs = spark.createDataFrame([(g, t, 1, "p") for g, t in rows], "lang string, text string, n long, path string")
    mined = collocations.mine_collocations(docs.repartition(3), least=5).collect()
    found = {(r.group, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in mined}
    assert len(mined) == len(found)
    assert found == phrases_by_brute_force(rows, 5)
    assert len(found) > 100 and ("y", "one two three four five") in found and ("y", "one two") not in found


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 10 ** 13
    counts = [(["x"], 7 * big), (["x", "a"], big + 1), (["x", "b"], big + 3), (["x", "a", "b"], big)]
    row, = collocations.score_phrases(spark.createDataFrame(counts, "path array<string>, n long")).collect()
    assert row.score == 1000 * big * 7 * big // ((big + 1) * (big + 3))


def test_address_rules_match_brute_force(spark, ranges):
    pick = random.Random(5)
    hosts = ["com", "a.com", "b.a.com", "ba.com", "www.b.a.com", "net", "A.net", "a.com:80", "", "com.", ".com"]
    paths = ["", "/", "/e", "/e/", "/e/n", "/é/", "/e/n/x.html", "/E/"]
    rules = sorted({(pick.choice(hosts[:8]), pick.choice(paths), pick.choice(["allow", "block"])) for _ in range(25)})
    rules += [("com", "/?q", "block"), rules[0], (None, None, "block")]
    urls = [None, "", "a.com/e/", "://", "https://a.com?x=/e/", "x://b.a.com#/e", "http://com/\n",
            "http://a.com/e/?u=http://net/"]
    urls += [f"http://{pick.choice(hosts)}{pick.choice(paths)}{pick.choice(['', '?q=1', '#e', '/n/'])}"
             for _ in range(300)]
    urls += ["http://www.b.a.com/e/n"] * 50
    pages = spark.createDataFrame([(i, u, "h", "r") for i, u in enumerate(urls)],
                                  "page_id long, url string, host string, rule string").repartition(3)
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = {r.row.page_id: r for r in url_rules.judge_addresses(pages, table).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path, host = re.split("[?#]", rest[len(host):])[0], host.lower()
        fitting = []
        for h, p, verdict in rules:
            h, p = (h or "").lower(), p or ""
            if h and (host == h or host.endswith("." + h)) and path.startswith(p):
                fitting.append((len(h + p), h + p, verdict))
        assert (found[i].host, found[i].path) == (host, path)
        assert (found[i].rule, found[i].verdict) == (max(fitting)[1:] if fitting else (None, "allow"))


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("indexed_at_once", [20_000, 7])
def test_spelling_variants_match_brute_force(spark, monkeypatch, indexed_at_once):
    monkeypatch.setattr(spelling, "INDEXED_AT_ONCE", indexed_at_once)
    pick = random.Random(9)
    counts: Counter[str] = Counter({"letters": 5000, "letterz": 500, "lettarz": 50, "lettar": 9, "lettarzy": 2})
    for i in range(250):
        word = list(pick.choice(["aabbaabb", "ababababa", "éabcdefg", "aaaaaaa", "aaaaaaaa"]))
        for _ in range(pick.randint(0, 2)):
            at = pick.randrange(len(word))
            word[at:at + pick.randint(0, 1)] = pick.choice(["a", "b", "É", "", "ab"])
        counts["".join(word)] += pick.choice([1, 2, 3, 40])
    texts = [None, "", "Letters-LETTERS 1letters2", "x" * 100_000]
    texts += [f"{word} {pick.choice(['.', 'of', '12'])} " * n for word, n in counts.items()]
    rows = [(t, "w", 3) for t in texts]
    docs = spark.createDataFrame(rows, "text string, word string, n long").repartition(3)
    found = spelling.group_variants(docs).collect()
    n = {w: c for w, c in (counts + Counter({"letters": 3})).items() if c >= 2 and len(w) >= 7}
    assert {r.word: r.n for r in found} == n and len(found) == len(n)
    forms, near = {}, {}
    for word in n:
        near[word] = sorted((-n[v], v) for v in n if one_letter_apart(word, v))
        if near[word] and -near[word][0][0] >= 10 * n[word]:
            forms[word] = near[word][0][1]
    for r in found:
        root = r.word
        while root in forms:
            root = forms[root]
        assert (r.n_near, r.form, r.form_n, r.root) == (
            len(near[r.word]), forms.get(r.word), n.get(forms.get(r.word)), root)
    assert next(r.root for r in found if r.word == "lettarzy") == "letters"


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "lang string, text string, url string")
    rules = spark.createDataFrame([("com", "/", "block")], "host string, path string, verdict string")
    assert collocations.mine_collocations(docs).count() == 0
    assert spelling.group_variants(docs).count() == 0
    assert url_rules.judge_addresses(docs, rules).count() == 0
    pages = spark.createDataFrame([("http://a.com/",)], "url string")
    row, = url_rules.judge_addresses(pages, rules.where(F.lit(False))).collect()
    assert (row.host, row.path, row.rule, row.verdict) == ("a.com", "/", None, "allow")
