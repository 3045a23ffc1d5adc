"""Toxicity by compression distance.

Two zstandard dictionaries are built from labelled text, one from ordinary and one from
toxic documents. A window of text that compresses better with the toxic dictionary than
with the ordinary one resembles toxic text; how many windows do so, and by how many bytes,
gives a calibrated probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.frames import runs_from_mask
from tessera.session import checkpoint_root

#: Shortest match of the compressor, and length of the runs by which toxic and ordinary texts are told apart.
RUN = 6
#: (k, times): a run is typical if texts that hold it k times or more are surely more than ``times`` times as
#: frequent among toxic texts. An everyday word can be an insult to one who reads it in every line.
TYPICAL = ((1, 10), (2, 3))
#: Log of the odds against a run passing by chance.
SURE = 10
WINDOW = 48
#: Bytes that a window shares with the one before, so that a word on a border is whole in one of them.
OVERLAP = 16
#: Bytes saved by the toxic dictionary from which on a window counts, for each feature.
SAVED = (1, 2, 3, 4, 6)
ORDINARY_BYTES = 2000
#: Windows of each ordinary text that train the ordinary dictionary, evenly spread, and their bytes.
TRAINING_WINDOWS, TRAINING_BYTES = 16, 64
#: Longest passage of the toxic dictionary. What is longer is cut, the parts overlapping.
MOST_PASSAGE = 64
#: A window follows this much of the dictionary's end, or zstandard would store short windows uncompressed.
LEAD = 64
#: The sample is halved: 1 and 2 are the halves' bits, 3 stands for both.
PARTS = (1, 2, 3)


def lowered(text: str | None) -> bytes:
    return (text or "").lower().encode(errors="replace")


def grams(data: bytes, length: int = RUN) -> np.ndarray:
    """All runs of ``length`` bytes, at most seven, each as one number."""
    n = max(0, len(data) - length + 1)
    return np.ndarray(n, np.uint64, data + bytes(8), strides=(1,)) & np.uint64((1 << 8 * length) - 1)


@dataclass
class ToxicityModel:
    """Both dictionaries' content and the weights of the calibration."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def __post_init__(self) -> None:
        self._compressors = None

    def __getstate__(self):
        return {"ordinary": self.ordinary, "toxic": self.toxic, "weights": self.weights, "_compressors": None}

    def features(self, text: str | None) -> np.ndarray:
        """A constant, the length, and how many windows the toxic dictionary saves bytes on."""
        if self._compressors is None:
            self._compressors = [_compressor(d) for d in (self.ordinary, self.toxic)]
        plain, toxic = self._compressors
        lead, data = self.ordinary[-LEAD:], lowered(text)
        starts = range(0, max(len(data) - OVERLAP, min(len(data), 1)), WINDOW - OVERLAP)
        saved = np.fromiter((len(plain(lead + data[i:i + WINDOW])) - len(toxic(lead + data[i:i + WINDOW]))
                             for i in starts), np.int64, len(starts))
        return np.array([1.0, np.log1p(len(saved)), *(np.log1p((saved >= s).sum()) for s in SAVED)])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -30, 30))))


def _compressor(content: bytes):
    params = zstandard.ZstdCompressionParameters(
        min_match=RUN, strategy=zstandard.STRATEGY_LAZY, window_log=17, hash_log=15, chain_log=15, search_log=5,
        write_content_size=False, write_dict_id=False)
    content = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=params).compress


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       label_col: str = "toxic", sample_rows: int = 3000) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled documents of either class, chosen by a hash of their id.

    The ordinary dictionary is trained on passages of ordinary texts. The toxic one also
    holds the typical passages of all toxic texts, the most frequent last: those made of short
    runs that stand, or stand repeatedly, in more toxic texts than chance explains. How many
    of the toxic texts hold a run doesn't matter, so a rarer language's insults count as well.

    Texts compress better with a dictionary built from them than unseen texts do. So the
    scores are calibrated on halves of the sample, each with the other half's dictionaries.
    Rows with a null label are left out. Without toxic examples every text scores low.
    """
    checkpoint_root(docs.sparkSession)
    known = labels.select(labels[id_col].alias("labelled_id"), labels[label_col].cast("int").alias("toxic")).where(
        "labelled_id IS NOT NULL AND toxic IN (0, 1)")
    totals = dict(known.groupBy("toxic").count().collect())
    chosen = [known.where(F.col("toxic") == t).orderBy(F.xxhash64(F.lit("sample"), "labelled_id"), "labelled_id").limit(sample_rows)
              for t in (0, 1)]
    texts = docs.select(docs[id_col].alias("text_id"), docs[text_col].cast("string").alias("text"))
    sample = (texts.join(F.broadcast(chosen[0].union(chosen[1])), F.col("text_id") == F.col("labelled_id"))
              .select("toxic", (F.pmod(F.xxhash64(F.lit("half"), "text_id"), F.lit(2)) + 1).cast("int").alias("half"), "text")
              .checkpoint())
    sizes = {(r.toxic, r.half): r["count"] for r in sample.groupBy("toxic", "half").count().collect()}

    runs = _typical_runs(sample, sizes)
    passages = _typical_passages(sample, runs)
    windows = sample.where("toxic = 0").mapInArrow(_spread_windows, "half int, window binary").toArrow()
    half, windows = windows["half"].to_numpy(), np.array(windows["window"].to_pylist() + [b""], object)[:-1]
    models = {}
    for part in PARTS:
        ordinary = _trained(windows[half & part > 0].tolist())
        models[part] = ToxicityModel(ordinary, _toxic_content(passages.get(part, [])) + ordinary, np.zeros(2 + len(SAVED)))

    model, n = models[3], [sizes.get((t, 1), 0) + sizes.get((t, 2), 0) for t in (0, 1)]
    if all(n):
        rows = sample.mapInArrow(_featured(models), "toxic int, features array<double>").toArrow()
        model.weights = _calibrated(np.array(rows["features"].to_pylist()), rows["toxic"].to_numpy())
        # the sample holds more toxic documents than the labels at large
        model.weights[0] += np.log(totals[1] / totals[0]) - np.log(n[1] / n[0])
    else:
        model.weights[0] = 5.0 if n[1] else -5.0
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = 0.7) -> DataFrame:
    """Score every whole text: doc_id, score (probability that it is toxic) and predicted (1 from ``threshold`` on).

    A null text is scored as an empty one, which has nothing toxic about it. Ids are
    passed on as they are, nulls and repeats included; other columns are ignored.
    """
    scored = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text")).mapInArrow(
        _scored(model, ["doc_id"]), "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t) for t in batch.column(place).to_pylist()]
            yield batch.filter(pa.array([s < threshold for s in scores], pa.bool_()))

    place = docs.columns.index(text_col)
    return docs.mapInArrow(kept, docs.schema)


def _scored(model: ToxicityModel, columns: list[str]):
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(t) for t in batch.column("text").to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), scores], [*columns, "score"])
    return scored


def _featured(models: dict[int, ToxicityModel]):
    """Features of each text by the dictionaries of the half that it isn't in."""
    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [models[3 - half].features(t).tolist()
                    for half, t in zip(batch.column("half").to_pylist(), batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, pa.list_(pa.float64()))],
                                             ["toxic", "features"])
    return featured


def _typical_runs(sample: DataFrame, sizes: dict[tuple[int, int], int]) -> dict[int, np.ndarray]:
    """The sorted runs that are typical of toxic texts, for each part of the sample."""
    names = [f"n{toxic}{half}{i}" for toxic in (0, 1) for half in (1, 2) for i in range(len(TYPICAL))]
    counts = (sample.mapInArrow(_run_documents(names), f"run long, {', '.join(f'{n} long' for n in names)}")
              .groupBy("run").agg(*(F.sum(n).alias(n) for n in names)))
    parts = F.lit(0)
    for bit, part in enumerate(PARTS):
        halves = [h for h in (1, 2) if part & h]
        n_toxic, n_ordinary = (max(1, sum(sizes.get((t, h), 0) for h in halves)) for t in (1, 0))
        sure = F.lit(False)
        for i, (_, times) in enumerate(TYPICAL):
            toxic, ordinary = (sum(F.col(f"n{t}{h}{i}") for h in halves) for t in (1, 0))
            sure |= _surely_more(toxic, ordinary, times * n_toxic / (times * n_toxic + n_ordinary))
        parts = parts.bitwiseOR(F.when(sure, 1 << bit).otherwise(0))
    found = counts.select("run", parts.alias("parts")).where("parts > 0").toArrow()
    run, parts = found["run"].to_numpy().view(np.uint64), found["parts"].to_numpy()
    return {part: np.sort(run[parts >> bit & 1 == 1]) for bit, part in enumerate(PARTS)}


def _surely_more(toxic: Column, ordinary: Column, expected: float) -> Column:
    """Whether the toxic share is higher than ``expected`` by more than chance, by Chernoff's bound."""
    share = toxic / F.greatest(toxic + ordinary, F.lit(1))
    odds = F.when(toxic > 0, toxic * (F.log(share) - math.log(expected))).otherwise(0) + F.when(
        (ordinary > 0) & (toxic > 0), ordinary * (F.log(1 - share) - math.log(1 - expected))).otherwise(0)
    return (share > expected) & (odds > SURE)


def _run_documents(names: list[str]):
    """In how many texts of either class and half each run stands, and stands repeatedly."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch.column("toxic").to_numpy() * 2 + batch.column("half").to_numpy() - 1
            own = [np.unique(grams(lowered(t)), return_counts=True) for t in batch.column("text").to_pylist()]
            if not own:
                continue
            run, place = np.unique(np.concatenate([g for g, _ in own]), return_inverse=True)
            times, group = np.concatenate([n for _, n in own]), np.repeat(group, [len(g) for g, _ in own])
            counts = [np.bincount(place[(group == g) & (times >= k)], minlength=len(run)).astype(np.int64)
                      for g in range(4) for k, _ in TYPICAL]
            yield pa.RecordBatch.from_arrays([pa.array(run.view(np.int64)), *map(pa.array, counts)], ["run", *names])
    return counted


def _typical_passages(sample: DataFrame, runs: dict[int, np.ndarray]) -> dict[int, list[tuple[int, bytes]]]:
    """For each part of the sample, how many toxic texts hold each passage made of typical runs.

    Of the passages around one run, only the most frequent is returned, so there are no more
    passages than typical runs.
    """
    found = (sample.where("toxic = 1").mapInArrow(_passages(runs), "part int, passage binary")
             .groupBy("part", "passage").agg(F.count(F.lit(1)).alias("n"))
             .mapInArrow(_by_run, "part int, run long, n long, passage binary")
             .groupBy("part", "run").agg(F.max(F.struct("n", "passage")).alias("best"))
             .select("part", "best.n", "best.passage").distinct().collect())
    passages: dict[int, list[tuple[int, bytes]]] = {}
    for part, n, passage in found:
        passages.setdefault(part, []).append((n, bytes(passage)))
    return passages


def _passages(runs: dict[int, np.ndarray]):
    """The longest stretches of each text that consist of typical runs, each once per text."""
    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, out = [], []
            for half, text in zip(batch.column("half").to_pylist(), map(lowered, batch.column("text").to_pylist())):
                own = grams(text)
                for part in (half, 3):
                    first, last = runs_from_mask(np.isin(own, runs[part]))
                    found = {text[i:min(i + MOST_PASSAGE, b + RUN)] for a, b in zip(first.tolist(), last.tolist())
                             for i in range(a, b + 1, MOST_PASSAGE - RUN + 1)}
                    out.extend(found)
                    parts.extend([part] * len(found))
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(out, pa.binary())], ["part", "passage"])
    return passages


def _by_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each passage once for every run in it."""
    for batch in batches:
        own = [grams(p) for p in batch.column("passage").to_pylist()]
        if not own:
            continue
        row = pa.array(np.repeat(np.arange(len(own)), [len(g) for g in own]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("part").take(row), pa.array(np.concatenate(own).view(np.int64)), batch.column("n").take(row),
             batch.column("passage").take(row)], ["part", "run", "n", "passage"])


def _spread_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Some evenly spread windows of each text."""
    for batch in batches:
        halves, out = [], []
        for half, text in zip(batch.column("half").to_pylist(), map(lowered, batch.column("text").to_pylist())):
            step = max(8 * TRAINING_BYTES, -(-len(text) // TRAINING_WINDOWS))
            own = [text[i:i + TRAINING_BYTES] for i in range(0, len(text), step)]
            out.extend(own)
            halves.extend([half] * len(own))
        yield pa.RecordBatch.from_arrays([pa.array(halves, pa.int32()), pa.array(out, pa.binary())], ["half", "window"])


def _trained(windows: list[bytes]) -> bytes:
    """Content of a dictionary trained on the windows, or their end if they are too few to train on."""
    windows = sorted(windows)
    try:
        content = zstandard.train_dictionary(ORDINARY_BYTES + 4000, windows).as_bytes()
    except zstandard.ZstdError:
        content = b"".join(windows)
    return content[-ORDINARY_BYTES:].rjust(LEAD)


def _toxic_content(passages: list[tuple[int, bytes]]) -> bytes:
    """All typical runs within their passages; the most frequent passages stand last, where they are cheapest to refer to."""
    seen: set[int] = set()
    content: list[bytes] = []
    for _, passage in sorted(passages, key=lambda p: (-p[0], p[1])):
        new = set(grams(passage).tolist()) - seen
        if new:
            content.append(passage)
            seen |= new
    return b"\0".join(reversed(content))


def _calibrated(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty that keeps weights finite."""
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], 0.1)
    penalty[0] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        weights = weights + np.linalg.solve(curve, slope)
    return weights
