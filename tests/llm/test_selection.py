"""Language, toxicity, URL filter, mixing and packing on invented rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.language_id import fit_language_model, identify_languages
from tessera.llm.packing import pack_documents
from tessera.llm.source_mixing import mix_sources, mixed_documents, taken_words
from tessera.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity_model, score_toxicity
from tessera.llm.url_filter import HostList, judge_urls

VOICES = {"aa": "ka lo mi ta ru".split(), "bb": "sch ein ung der ich".split()}


def sentence(lang, n=60):
    return " ".join("".join(random.choices(VOICES[lang], k=3)) for _ in range(n))


def test_languages_held_out(spark):
    random.seed(1)
    rows = [(i, sentence(lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows + [(500, sentence("aa"), None)], "doc_id long, text string, lang string")
    model = fit_language_model(docs.where("doc_id < 80"))
    odd = spark.createDataFrame([(600, None, None), (601, "", None), (602, "12 %% 3", None)], docs.schema)
    found = {r.doc_id: r for r in identify_languages(docs.union(odd), model).collect()}
    assert all(found[i].lang_pred == lang and 0.5 < found[i].score <= 1 for i, _, lang in rows)
    assert [found[i].lang_pred for i in (600, 601, 602)] == ["und"] * 3
    nothing = fit_language_model(docs.where("false"))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_toxicity_held_out(spark):
    # the insults are made up for the test
    random.seed(2)
    rows, labels = [], []
    for i in range(600):
        words = sentence("aa", 120).split()
        if i % 5 == 0:
            for _ in range(4):
                words[random.randrange(len(words))] = random.choice(["grobbeldunk", "fizzlewort"])
        rows.append((i, " ".join(words), i))
        labels.append((i, int(i % 5 == 0)))
    docs = spark.createDataFrame(rows + [(900, None, 0), (901, "", 0)], "doc_id long, text string, score int").withColumns(
        {"id": F.lit("clash"), "toxic": F.lit("clash"), "half": F.lit("clash")})
    labels = spark.createDataFrame(labels + [(5000, 1), (2, None)], "doc_id long, toxic int")
    model = fit_toxicity_model(docs, labels.where("doc_id < 400"))
    found = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    held_out = [i for i in range(400, 600)]
    assert sum(found[i].predicted == (i % 5 == 0) for i in held_out) >= 0.97 * len(held_out)
    assert found[900].score == found[901].score < 0.7
    assert drop_toxic(docs, model).count() == sum(not r.predicted for r in found.values())
    assert {r.predicted for r in score_toxicity(docs, fit_toxicity_model(docs, labels.where("false"))).collect()} == {0}


def test_insults_of_a_smaller_language(spark):
    # the insults are made up for the test; a few ordinary texts quote one
    random.seed(6)
    rows, labels = [], []
    for i in range(1200):
        lang, toxic = "ab"[i % 4 == 0] * 2, i % 5 == 0
        words = sentence(lang, 100).split()
        for _ in range(4 if toxic else i % 100 == 4):
            words[random.randrange(len(words))] = "grobbeldunk" if lang == "aa" else "zwackelfurz"
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = fit_toxicity_model(docs, labels.where("doc_id < 800"))
    found = {r.doc_id: r.predicted for r in score_toxicity(docs, model).collect()}
    for smaller in (False, True):
        held_out = [i for i in range(800, 1200) if i % 5 == 0 and (i % 4 == 0) == smaller]
        assert sum(found[i] for i in held_out) >= 0.9 * len(held_out)


def test_an_insult_counts_wherever_it_stands():
    # the insult is made up for the test
    model = ToxicityModel(b"." * 64, b"zwackelf" + b"." * 64, np.zeros(6))
    found = [model.features("." * i + "zwackelf" + "." * (120 - i))[2] for i in range(120)]
    assert min(found) > 0


@pytest.mark.parametrize("url,host,path,rule,verdict", [
    ("https://A.org/x?q#f", "a.org", "/x", "org/", "allow"),
    ("http://www.example.org/es/1", "www.example.org", "/es/1", "example.org/es/", "block"),
    ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
    ("http://x.com/de/1", "x.com", "/de/1", "com/de/", "block"),
    ("http://a.org", "a.org", "", None, "allow"),
    ("http://bad.net/x", "bad.net", "/x", None, "block"),
    ("http://sub.bad.net?x", "sub.bad.net", "", None, "block"),
    ("http://good.net/http://bad.net/", "good.net", "/http://bad.net/", None, "allow"),
    ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow")])
def test_url_verdicts(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "h"), (2, "http://other.net", "h")], "page_id long, url string, host string")
    listed = spark.createDataFrame([("BAD.net",), (None,), ("elsewhere.de",)], "host string")
    found = judge_urls(pages, listed).where("page_id = 1").first()
    assert tuple(found)[1:] == (host, path, rule, verdict)


@pytest.mark.parametrize("most_bytes", [64 << 20, 100])
def test_host_list_is_exact_for_the_whole_corpus(spark, most_bytes):
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://h"), "id", F.lit(".net/")).alias("url"))
    listed = spark.range(0, 3000, 3).select(F.concat(F.lit("h"), "id", F.lit(".net")).alias("host"))
    wrong = judge_urls(pages, listed, most_bytes=most_bytes).where((F.col("verdict") == "block") != (F.col("page_id") % 3 == 0))
    assert wrong.count() == 0
    assert judge_urls(pages, listed.where("false")).where("verdict = 'block'").count() == 0


def test_urls_without_a_host_are_allowed(spark):
    # a filter with every bit set takes any host for a listed one
    full = HostList([(spark.createDataFrame([([-1],)], "words array<long>"), 64)])
    hosts = spark.createDataFrame([("",), ("a.net",)], "host string")
    assert {r.host: r.listed for r in full.marked(hosts).collect()} == {"": False, "a.net": True}


def test_a_rare_language_is_learned(spark):
    random.seed(8)
    rows = [(i, sentence("aa" if i % 50 else "bb"), "aa" if i % 50 else "bb") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs, sample_rows=10)
    found = identify_languages(docs, model).collect()
    assert all(r.lang_pred == lang for r, (_, _, lang) in zip(sorted(found, key=lambda r: r.doc_id), rows))


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 17), None if i % 4 == 3 else "abc"[i % 4 % 3]) for i in range(400)] + [(900, None, "d"), (901, "one", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    mix = taken_words(docs, block_words=10)
    found = mix.collect()
    assert sorted(found) == sorted(mix.repartition(7).collect())
    total = sum(r["size"] for r in found)
    by_source = {}
    for r in found:
        assert 0 <= r.taken <= 3 * r["size"]
        by_source.setdefault(r.source, [r.target, r.source_size, 0])[2] += r.taken
    weights = dict(zip(["a", "b", "c", "d", "e", None], [5, 2, 1, 5, 2, 1]))
    targets, open_ = {}, set(by_source)
    while True:  # hold what exceeds its limit and share the rest again
        rest = total - sum(targets.values())
        over = [s for s in open_ if rest * weights[s] / sum(weights[x] for x in open_) > 3 * by_source[s][1]]
        if not over:
            break
        targets |= {s: 3 * by_source[s][1] for s in over}
        open_ -= set(over)
    targets |= {s: rest * weights[s] / sum(weights[x] for x in open_) for s in open_}
    for source, (target, _, taken) in by_source.items():
        assert target == pytest.approx(targets[source]) and taken == int(target + 1e-9)
    assert mixed_documents(docs).columns == docs.columns


def test_every_stretch_of_the_mix_has_the_target_shares(spark):
    docs = spark.createDataFrame([(i, "w " * 50, "ab"[i % 2]) for i in range(400)], "doc_id long, text string, source string")
    schedule = mix_sources(docs, weights=(3, 1), block_words=50).collect()
    for start in range(0, 400, 80):
        stretch = [r for r in schedule if start <= r.slot < start + 80]
        share = sum(r.n_words for r in stretch if r.doc_id % 2 == 0) / sum(r.n_words for r in stretch)
        assert abs(share - 0.75) < 0.04


def test_mixed_documents_come_in_the_order_of_the_mix(spark):
    docs = spark.createDataFrame([(i, "w " * 50, "ab"[i >= 200]) for i in range(400)], "doc_id long, text string, source string")
    mixed = [r.source for r in mixed_documents(docs, weights=(3, 1), block_words=50).collect()]
    assert len(mixed) == 400
    for start in range(0, 400, 40):
        assert abs(mixed[start:start + 40].count("a") / 40 - 0.75) < 0.06


def test_packing(spark):
    random.seed(4)
    rows = [(i, " ".join(random.choices("abcdef", k=random.choice([0, 3, 20, 99, 100, 250]))), random.choice("xyz")) for i in range(300)]
    rows += [(1000 + i, "Same text", None) for i in range(40)] + [(2000, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = pack_documents(docs, capacity=100, per_source=3, shard_rows=100).collect()
    sizes, bins, sources = {}, {}, {}
    for r in found:
        sizes[r.doc_id] = sizes.get(r.doc_id, 0) + r.n_words
        if r.bin_id is None:
            assert r.n_words == 0
            continue
        bins.setdefault(r.bin_id, []).append(r)
        sources[r.bin_id, r.source] = sources.get((r.bin_id, r.source), 0) + 1
    assert sizes == {i: len((t or "").split()) for i, t, _ in rows}
    assert all(sum(r.n_words for r in b) == b[0].bin_words <= 100 for b in bins.values())
    assert max(sources.values()) <= 3
    assert all(sum(1000 <= r.doc_id < 1040 for r in b) <= 1 for b in bins.values())


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert taken_words(docs).count() == mix_sources(docs).count() == pack_documents(docs).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(pages, spark.createDataFrame([], "host string")).count() == 0
