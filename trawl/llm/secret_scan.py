"""Find secrets in texts: fixed patterns, and a character convolutional network for the rest."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawl.llm.common import stored
from trawl.session import in_small_batches, materialize

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# What the network judges: runs of 16 or more characters of an encoded value, a digit among them.
# An equals sign only ends a value, so the name before one is part of the context.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}={0,2}")
# Order of kinds at the same start; "model" marks what only the network finds.
KINDS = ("assign", "access", "hex", "model")
# The network reads windows of a candidate with this many characters before them; the windows of a
# long one overlap, and the last reaches into the text behind it.
BEFORE, LENGTH, STEP, BEHIND = 24, 72, 32, 8
# Candidates that one task learns from before more tasks share the work, and tasks at most.
SHARE, TASKS = 4000, 64
FILTERS, WIDTH = 16, 5
EPOCHS, BATCH, RATE = 12, 64, 0.01
# Share of the labelled findings set aside that the threshold must let through.
RECALL = 0.98

SPAN = "struct<kind:string,start:int,end:int>"


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the fixed patterns as (kind, start, end), by start and then kind."""
    spans = []
    if "=" in text or ":" in text:
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def windows(text: str, start: int, end: int) -> list[str]:
    """A candidate with its surroundings, in as many windows as it takes to read all of it."""
    out = []
    while not out or start + LENGTH - BEFORE - STEP < end + BEHIND:
        out.append(text[max(0, start - BEFORE):start].rjust(BEFORE) + text[start:start + LENGTH - BEFORE])
        start += STEP
    return out


def _scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = []
        for text in texts:
            text = text or ""
            spans = base_spans(text)
            others = []
            for m in CANDIDATE.finditer(text):
                known = any(a < m.end() and m.start() < b for _, a, b in spans)
                others.append((m.start(), m.end(), windows(text, *m.span()), known))
            rows.append((spans, others))
        yield pd.DataFrame(rows, columns=["base", "candidates"])


def _codes(texts: list[str]) -> np.ndarray:
    """Characters as classes: letters a-z by case, digits, ASCII signs, and one class for others."""
    out = np.zeros((len(texts), LENGTH), dtype=np.int64)
    for row, window in zip(out, texts):
        own = np.frombuffer(window.encode("utf-32-le", "replace"), dtype=np.uint32)
        row[:len(own)] = np.where(own < 127, own, 127)
    return out


class CharacterNetwork:
    """One convolution over characters, the maximum of each filter and a logistic output."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.filters = draw.normal(0, 0.3, (WIDTH, 128, FILTERS))
        self.bias = np.zeros(FILTERS)
        self.out = draw.normal(0, 0.3, FILTERS)
        self.shift = 0.0
        self.scale, self.threshold = 1.0, 0.5
        # Candidates that a pass learns from.
        self.learnt_from = 0

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        steps = LENGTH - WIDTH + 1
        maps = self.bias + sum(self.filters[k][codes[:, k:k + steps]] for k in range(WIDTH))
        at = maps.argmax(axis=1)
        top = np.maximum(np.take_along_axis(maps, at[:, None], axis=1)[:, 0], 0)
        return top @ self.out + self.shift, top, at

    def learn(self, codes: np.ndarray, labels: np.ndarray, draw: np.random.Generator) -> None:
        """One pass of gradient descent on the logistic loss."""
        for rows in np.array_split(draw.permutation(len(codes)), len(codes) // BATCH + 1):
            own = codes[rows]
            logit, top, at = self._forward(own)
            slope = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[rows]
            inner = slope[:, None] * self.out * (top > 0)
            self.out -= RATE * slope @ top
            self.shift -= RATE * slope.sum()
            self.bias -= RATE * inner.sum(axis=0)
            for k in range(WIDTH):
                seen = np.take_along_axis(own, at + k, axis=1)
                np.subtract.at(self.filters[k], (seen, np.arange(FILTERS)), RATE * inner)

    def weights(self) -> np.ndarray:
        return np.concatenate([self.filters.ravel(), self.bias, self.out, [self.shift]])

    def set_weights(self, weights: np.ndarray) -> None:
        filters, self.bias, self.out, shift = np.split(weights, np.cumsum([self.filters.size, FILTERS, FILTERS]))
        self.filters, self.shift = filters.reshape(self.filters.shape), float(shift[0])

    def logit(self, codes: np.ndarray) -> np.ndarray:
        return self._forward(codes)[0]

    def probability(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probability that a candidate is a secret."""
        return 1 / (1 + np.exp(-np.clip(self._forward(codes)[0] * self.scale, -30, 30)))


def _shown(rows: pd.DataFrame, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Each candidate as it stands and behind the words before another one, with its label."""
    codes = _codes(rows["window"].tolist())
    moved = codes.copy()
    moved[:, :BEFORE] = codes[draw.permutation(len(codes)), :BEFORE]
    return np.concatenate([codes, moved]), np.tile(rows["known"].to_numpy(dtype=float), 2)


def train(scanned: DataFrame) -> CharacterNetwork | None:
    """A network from all candidates, labelled by whether a fixed pattern found them.

    Each is also shown behind the words before another one, so the network does not lean on them
    alone. In every pass each task learns from its share of the candidates, and the networks of all
    tasks are averaged. A quarter of the candidates is set aside and sets the scale and the threshold.
    Without candidates of both labels there is no network.
    """
    each = scanned.select("doc_id", F.explode("candidates").alias("one")).select(
        F.xxhash64("doc_id", "one.start").alias("place"), F.col("one.windows")[0].alias("window"),
        F.col("one.known").cast("int").alias("known"))
    count, labels = each.agg(F.count("*"), F.count_distinct("known")).first()
    if labels < 2:
        return None
    tasks = min(TASKS, -(-count // SHARE))
    each = materialize(each.repartition(tasks, "place").sortWithinPartitions("place", "window"))
    aside = F.pmod("place", F.lit(4)) == 3
    network = CharacterNetwork()

    def one_pass(batches: Iterator[pd.DataFrame], number: int) -> Iterator[pd.DataFrame]:
        draw, seen = np.random.default_rng(number), 0
        for rows in batches:
            if len(rows):
                network.learn(*_shown(rows, draw), draw)
                seen += len(rows)
        if seen:
            yield pd.DataFrame({"seen": [seen], "weights": [network.weights()]})

    for number in range(EPOCHS):
        learnt = each.where(~aside).mapInPandas(
            lambda batches, number=number: one_pass(batches, number), "seen long, weights array<double>").toPandas()
        network.learnt_from = int(learnt["seen"].sum())
        if len(learnt):
            network.set_weights(np.average(np.stack(learnt["weights"]), axis=0, weights=learnt["seen"]))

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        draw = np.random.default_rng(EPOCHS)
        for rows in batches:
            if len(rows):
                codes, known = _shown(rows, draw)
                yield pd.DataFrame({"logit": network.logit(codes), "known": known})

    logits = materialize(each.where(aside).mapInPandas(judged, "logit double, known double"))
    scales = [2.0 ** power for power in range(-6, 3)]
    # Rounded down, so that few different values are left to order.
    low = F.percentile(F.when(F.col("known") > 0, F.floor(F.col("logit") * 1000) / 1000), F.lit(1 - RECALL))
    *losses, least = logits.agg(*[F.avg(
        F.greatest(F.lit(0.0), s * F.col("logit")) + F.log1p(F.exp(-F.abs(s * F.col("logit"))))
        - F.col("known") * s * F.col("logit")) for s in scales], low).first()
    if losses[0] is not None:
        network.scale = scales[int(np.argmin(losses))]
    if least is not None:
        network.threshold = float(1 / (1 + np.exp(-np.clip(least * network.scale, -30, 30))))
    return network


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` with ``base`` and ``spans``: arrays of kind, start and end in code points.

    ``base`` holds what the fixed patterns match; ``spans`` adds candidates of kind ``model`` that
    the network finds and no pattern touches. Both are ordered by start. The whole text is read
    once; null and empty texts have no spans.
    """
    scan = F.pandas_udf(_scan, f"base array<{SPAN}>, candidates array<struct<start:int,end:int,windows:array<string>,known:boolean>>")
    scanned = stored(in_small_batches(docs).select("doc_id", scan.asNondeterministic()("text").alias("found")).select(
        "doc_id", "found.*"), "secret_candidates")
    network = scanned.sparkSession.sparkContext.broadcast(train(scanned))

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            read = [w for row in rows for c in row for w in c["windows"]]
            sure = np.zeros(len(read), dtype=bool)
            if network.value:
                for start in range(0, len(read), 1000):
                    sure[start:start + 1000] = network.value.probability(
                        _codes(read[start:start + 1000])) >= network.value.threshold
            hits = iter(sure.tolist())
            # A candidate counts if any of its windows does.
            yield pd.Series([[("model", c["start"], c["end"]) for c in row
                              if any([next(hits) for _ in c["windows"]]) and not c["known"]] for row in rows])

    # Marked so that a filter on the spans does not judge all candidates once more, in a second Python worker.
    added = F.pandas_udf(judge, f"array<{SPAN}>").asNondeterministic()("candidates")
    by_start = F.array_sort(F.concat("base", "added"), lambda a, b: F.when(
        a["start"] != b["start"], a["start"] - b["start"]).otherwise(_rank(a) - _rank(b)))
    return scanned.withColumn("added", added).select("doc_id", "base", by_start.alias("spans"))


def _rank(span: Column) -> Column:
    return F.array_position(F.array(*map(F.lit, KINDS)), span["kind"]).cast("int")


def redacted(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping spans become one."""
    text = F.xxhash64("text").alias("__text_hash")
    found = stored(find_secrets(docs.select(F.struct("doc_id", text).alias("doc_id"), "text"))
                   .where(F.size("spans") > 0).select("doc_id.*", "spans")
                   .dropDuplicates(["doc_id", "__text_hash"]).toDF("__id", "__hash", "__spans"), "secrets")
    joined = docs.select("*", text).join(
        found, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text_hash") == F.col("__hash")), "left")

    def step(done: Column, span: Column) -> Column:
        gap = F.substring("text", done["at"] + 1, span["start"] - done["at"])
        return F.struct(
            F.when(span["start"] >= done["at"], F.concat(done["out"], gap, F.lit(mask)))
            .otherwise(done["out"]).alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    clean = F.aggregate("__spans", start, step, lambda done: F.concat(
        done["out"], F.substring("text", done["at"] + 1, F.length("text"))))
    return joined.withColumn("text", F.coalesce(clean, "text")).select(*docs.columns)
