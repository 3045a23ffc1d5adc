"""Shared passages against a search for every window."""

import random
import re

from tessera.llm.decontamination import find_contamination

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plainly(docs, items, window):
    out = []
    for doc_id, text, *_ in docs:
        words, hit, listed = words_of(text), set(), set()
        for item, item_text in items:
            own = words_of(item_text)
            n = min(window, len(own))
            passages = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else set()
            for i in range(len(words) - n + 1) if own else ():
                if tuple(words[i:i + n]) in passages:
                    hit.update(range(i, i + n))
                    listed.add(item)
        listed = sorted(str(i) for i in listed if i is not None)
        out.append((doc_id, len(words), len(hit), len(listed), listed, bool(hit)))
    return sorted(out, key=str)


def test_against_a_search_for_every_window(spark):
    random.seed(12)
    vocabulary = ["ka", "Lo", "mié", "42", "x", "ru"]
    items = [(i, " ".join(random.choices(vocabulary, k=random.choice([2, 3, 7, 9, 10, 11, 30])))) for i in range(24)]
    items += [(100, None), (101, " .. "), (None, "wholly own words"), (3, items[5][1]), (102, "zz " * 12), (103, "Ünique")]
    docs = []
    for i in range(150):
        words = [f"w{random.randrange(9)}" for _ in range(random.randint(0, 60))]
        for _ in range(random.randint(0, 3)):
            source = words_of(random.choice(items)[1])
            a = random.randint(0, len(source))
            at = random.randint(0, len(words))
            words[at:at] = source[a:a + random.randint(5, 20)]
        docs.append((i, random.choice([" ", ", ", "\n"]).join(words).upper().replace("É", "é"), 1, 2))
    docs += [(900, None, 1, 1), (901, "", 1, 1), (902, "zz " * 3000, 1, 1), (900, "42 " + items[0][1], 1, 1), (None, items[1][1], 1, 1),
             (903, "wholly own words", 1, 1), (904, "ünique Ünique", 1, 1)]
    for window in (10, 4):
        found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string, item_id int, row int").repartition(4),
                                   spark.createDataFrame(items, "item_id long, text string"), window=window)
        assert sorted(map(tuple, found.collect()), key=str) == plainly(docs, items, window)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_contamination(docs, items).collect()] == [(1, 3, 0, 0, [], False)]
    assert find_contamination(docs.where("false"), items).count() == 0
