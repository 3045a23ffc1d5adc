"""Divergence of sources against a plain count of every word."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm.source_divergence import shares, source_divergence

SCHEMA = "text string, lang string, source string, term string, docs int"


def plainly(rows, min_docs, top):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        uses[lang, source].update(terms)
        docs[lang].update(set(terms))
    kept = {lang: {t for t, n in docs[lang].items() if n >= min_docs} for lang, _ in uses}

    def share(count, n, v):
        return 1 + 10 ** 9 * (count + 2) // (n + 2 * v)

    out = []
    for lang, source in uses:
        terms, v = kept[lang], len(kept[lang])
        of = {s: {t: uses[l, s][t] for t in terms} for l, s in uses if l == lang}
        n = {s: sum(c.values()) for s, c in of.items()}
        p = {s: {t: share(c[t], n[s], v) for t in terms} for s, c in of.items()}
        q = {t: share(sum(c[t] for c in of.values()), sum(n.values()), v) for t in terms}
        pair = [(-sum((p[source][t] - p[o][t]) ** 2 // (p[source][t] + p[o][t]) for t in terms), o.encode())
                for o in of if o != source]
        term = [(-((p[source][t] - q[t]) ** 2 // (p[source][t] + q[t])), t.encode())
                for t in terms if of[source][t] and p[source][t] > q[t]]
        for part, found in (("pair", sorted(pair)), ("term", sorted(term)[:top])):
            out += [(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


def invented(n):
    random.seed(11)
    words = [a + b for a in ("ka", "LO", "mié", "x") for b in ("ru", "ta", "É", "no", "w")]
    rows = []
    for i in range(n):
        source = random.choice(["s1", "s1", "s1", "s2", None, "é", "z"])
        own = words[:14] if source == "s1" else words[5:]
        rows.append((random.choice([" ", "1", "-", "\n"]).join(random.choices(own, k=random.randint(0, 30))),
                     random.choice(["aa", "aa", "bb", None]), source, "clash", 1))
    return rows + [(None, "aa", "s9", None, None), ("once only", "rare", "one", None, 1), ("", "rare", "two", None, 1),
                   ("ka " * 5000, "bb", "s2", None, 1)] + rows[:3]


@pytest.mark.parametrize("most_entries", [2_000_000, 5])
def test_against_a_plain_count(spark, most_entries):
    rows = invented(300)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert sorted(map(tuple, source_divergence(docs, min_docs=6, top_terms=4, most_entries=most_entries).collect())) == plainly(rows, 6, 4)


def test_an_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_of_very_large_counts():
    total = 3 * 10 ** 15 + 7
    for uses in (0, 1, 10 ** 14, total - 2):
        assert shares(np.array([uses]), np.array([total]))[0] == 1 + 10 ** 9 * (uses + 2) // total
