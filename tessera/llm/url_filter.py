"""URL filtering by rules and by an exact host list kept in Bloom filters. Spark built-ins only."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from tessera.session import checkpoint_root

#: (verdict, host and path): the rule holds for the host, its subdomains, and paths that begin so.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
HASHES = 4


@dataclass
class HostList:
    """A set of hosts as a cascade of Bloom filters, exact for all hosts of one corpus.

    The first filter holds the listed hosts, the second the corpus's other hosts that the
    first lets through by mistake, the third the listed ones that the second holds by
    mistake, and so on until no mistake is left. Each level is (one-row DataFrame of
    64-bit words, number of bits). A list too long for filters is kept as the table ``hosts``.
    """

    levels: list[tuple[DataFrame, int]]
    hosts: DataFrame | None = None

    def marked(self, rows: DataFrame) -> DataFrame:
        """Add whether the row's ``host`` is ``listed``; exact for hosts of the corpus that the list was built on."""
        if self.hosts is not None:
            return rows.join(self.hosts.select("host", F.lit(True).alias("listed")), "host", "left").fillna(False, ["listed"])
        held = F.lit(len(self.levels) % 2 == 1)
        for i in reversed(range(len(self.levels))):
            held = F.when(_may_hold(self.levels[i], i, F.col("host")), held).otherwise(F.lit(i % 2 == 1))
        # no filter was built on the empty host
        return rows.withColumn("listed", (F.col("host") != "") & held)


def build_host_list(hosts: DataFrame, listed: DataFrame, most_bytes: int = 64 << 20) -> HostList:
    """Encode which of the corpus's ``hosts`` are ``listed``; both have a column ``host``.

    A listed host lists its subdomains too. The filters take about 1.5 bytes for each
    listed host of the corpus and are sent to every task. Where one would take more than
    ``most_bytes``, the listed hosts are joined instead.
    """
    checkpoint_root(hosts.sparkSession)
    entry = listed.select(_lower(listed["host"]).alias("parent")).where("parent != ''").distinct()
    universe = hosts.select("host").where("host != ''").distinct()
    parents = universe.withColumn("parent", F.explode(_with_parents(F.col("host"))))
    inside = parents.join(entry, "parent", "left_semi").select("host").distinct().withColumn("listed", F.lit(True))
    marked = universe.join(inside, "host", "left").select("host", F.coalesce("listed", F.lit(False)).alias("listed"))
    marked = marked.checkpoint()
    levels: list[tuple[DataFrame, int]] = []
    own, others = marked.where("listed"), marked.where("NOT listed")
    while n := own.count():
        # few mistakes at the first level; later ones are small and may let half through
        bits = 64 * (n * (12 if not levels else 6) // 64 + 1)
        if bits > 8 * most_bytes:
            return HostList([], marked.where("listed"))
        level = _filter(own, len(levels), bits), bits
        own, others = others.where(_may_hold(level, len(levels), F.col("host"))).checkpoint(), own
        levels.append(level)
    return HostList(levels)


def judge_urls(pages: DataFrame, listed: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: Sequence[tuple[str, str]] = RULES, most_bytes: int = 64 << 20) -> DataFrame:
    """Allow or block every page by its url.

    The longest fitting rule decides; where none fits, a page is blocked if its host or a
    parent domain is ``listed`` (a table with a column ``host``). Returns one row
    per page: page_id, host, path, rule (null if none fits) and verdict.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z
    lower-cased; the path goes on to ``?`` or ``#``. A url that is null or has no ``://``
    has neither and is allowed. Repeated rows are judged alike; other columns are ignored.
    """
    url = F.coalesce(pages[url_col].cast("string"), F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    split = pages.select(pages[id_col].alias("page_id"), _lower(F.regexp_extract(url, parts, 1)).alias("host"),
                         F.regexp_extract(url, parts, 2).alias("path"))
    split = build_host_list(split.select("host"), listed, most_bytes).marked(split)
    rule = F.lit(None).cast("string")
    verdict = F.when(F.col("listed"), "block").otherwise("allow")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule = F.when(fits, text).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return split.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _with_parents(host: Column) -> Column:
    """The host and all domains above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _positions(level: int, bits: int, host: Column) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level * HASHES + i), host), F.lit(bits)) for i in range(HASHES)]


def _filter(hosts: DataFrame, level: int, bits: int) -> DataFrame:
    """One row with the filter's 64-bit words, built by a bitwise or over all hosts."""
    at = hosts.select(F.explode(F.array(*_positions(level, bits, F.col("host")))).alias("at"))
    held = at.groupBy(F.floor(F.col("at") / 64).alias("id")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % 64).cast("int"))).alias("word"))
    every = hosts.sparkSession.range(bits // 64).join(held, "id", "left")
    return every.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0)).alias("word")))).alias("w")).select(
        F.col("w.word").alias("words")).checkpoint()


def _may_hold(level: tuple[DataFrame, int], number: int, host: Column) -> Column:
    words, bits = level
    words = words.scalar()
    held = F.lit(True)
    for at in _positions(number, bits, host):
        word = F.element_at(words, (F.floor(at / 64) + 1).cast("int"))
        held = held & (F.getbit(word, (at % 64).cast("int")) == 1)
    return held
