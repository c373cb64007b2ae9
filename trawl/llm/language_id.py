"""Language identification with interpolated Kneser-Ney character models."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawl.llm.common import sample_of_each, stored
from trawl.llm.shingles import mix
from trawl.session import in_small_batches

UNKNOWN = "und"
ORDER = 4
DISCOUNT = 0.75
# Texts per language that the models are fitted on.
SAMPLE = 400
# Probability of a character that no language has shown.
FLOOR = 1e-6
# A text is rejected if its characters cost this many times those of its language's worst known text.
MARGIN = 1.1
# Factors of the costs that the confidence is chosen from.
SCALES = 2.0 ** np.arange(-2, 7)
# Texts whose new words are costed together.
TOGETHER = 200
# Distinct words whose costs one Python worker remembers before the table starts anew.
REMEMBERED = 150_000
# Languages whose values share one table; more would leave most of its cells empty.
BLOCK = 8
# Costs, of all languages together, that are worked out at once; ten times as many are remembered.
CELLS = 1_000_000


def _grams(words: list[str], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every character with its 0 to ``order`` - 1 predecessors in its word.

    Returns (contexts, grams), both ``order`` x characters, and the number of characters per word.
    Words start with ``order`` - 1 marks and end with one.
    """
    pad = "\x02" * (order - 1)
    codes = np.frombuffer("".join([pad + w + "\x03" for w in words]).encode("utf-32-le", "replace"),
                          dtype=np.uint32).astype(np.uint64)
    sizes = np.array([len(w) + 1 for w in words])
    starts = np.cumsum(sizes + order - 1) - sizes
    at = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    context = np.zeros(len(at), dtype=np.uint64)
    contexts, grams = [], []
    for k in range(order):
        if k:
            context = mix(context + codes[at - k] + np.uint64(k))
        contexts.append(context)
        grams.append(mix(context ^ mix(codes[at] + np.uint64(77))))
    return np.array(contexts), np.array(grams), sizes


Parts = list[tuple[np.ndarray, np.ndarray]]


class _Table:
    """Values per language in arrays sorted by hash, one for each block of languages."""

    def __init__(self, parts: Parts, missing: float):
        self.blocks = []
        for start in range(0, len(parts), BLOCK):
            block = parts[start:start + BLOCK]
            keys = np.unique(np.concatenate([k for k, _ in block]))
            values = np.full((len(keys) + 1, len(block)), missing)
            for language, (own, found) in enumerate(block):
                values[np.searchsorted(keys, own), language] = found
            self.blocks.append((keys, values))

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        found = []
        for keys, values in self.blocks:
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            found.append(values[np.where(keys[at] == hashes, at, len(keys))])
        return found[0] if len(found) == 1 else np.concatenate(found, axis=1)


def fit(texts: list[str]) -> tuple[Parts, Parts]:
    """The character model of one language: per order, chances of grams and weights of contexts."""
    seen, weights = [], []
    words, times = np.unique(np.concatenate(
        [np.array(t.lower().split() or [""], dtype=object) for t in texts]), return_counts=True)
    contexts, grams, sizes = _grams(words.tolist(), ORDER)
    times = np.repeat(times, sizes).astype(float)
    for k in range(ORDER):
        keys, first, back = np.unique(grams[k], return_index=True, return_inverse=True)
        if k == ORDER - 1:
            counts = np.bincount(back, times)
        else:  # lower orders count in how many longer grams a gram continues
            longer = np.unique(grams[k + 1], return_index=True)[1]
            counts = np.bincount(back[longer], minlength=len(keys)).astype(float)
        around, where = np.unique(contexts[k][first], return_inverse=True)
        total = np.bincount(where, counts)
        kinds = np.bincount(where)
        seen.append((keys, np.maximum(counts - DISCOUNT, 0) / total[where]))
        weights.append((around, DISCOUNT * kinds / total))
    return seen, weights


class LanguageModel:
    """The character models of all languages, in shared tables."""

    def __init__(self, fitted: dict[str, tuple[Parts, Parts]]):
        self.languages = sorted(fitted)
        n = len(self.languages)
        self.seen = [_Table([fitted[x][0][k] for x in self.languages], 0.0) for k in range(ORDER)]
        self.weights = [_Table([fitted[x][1][k] for x in self.languages], 1.0) for k in range(ORDER)]
        self.scale, self.limits = 1.0, np.full(n, np.inf)
        self.remembered = max(4, min(REMEMBERED, 10 * CELLS // n))
        self.forget()

    def forget(self) -> None:
        """Empty the table of known words; the next text starts a new one."""
        self.words: dict[str, int] = {}
        self.costs = np.zeros((0, len(self.languages) + 1), dtype=np.float32)

    def _learn_words(self, words: list[str]) -> None:
        """Put the cost of each word in every language into the table of known words."""
        at = len(self.words)
        if at + len(words) > len(self.costs):
            self.costs = np.resize(self.costs, (max(self.remembered, at + len(words)), self.costs.shape[1]))
        step = max(1, CELLS // len(self.languages))
        for start in range(0, len(words), step):
            contexts, grams, sizes = _grams(words[start:start + step], ORDER)
            chance = np.full((grams.shape[1], len(self.languages)), FLOOR)
            for k in range(ORDER):
                chance = self.seen[k](grams[k]) + self.weights[k](contexts[k]) * chance
            rows = self.costs[at + start:at + start + len(sizes)]
            rows[:, :-1] = np.add.reduceat(-np.log(np.maximum(chance, FLOOR)), np.cumsum(sizes) - sizes)
            rows[:, -1] = sizes
        self.words.update(zip(words, range(at, at + len(words))))

    def prepare(self, texts: list[str]) -> None:
        """Learn the costs of all new words of several texts together."""
        new = {w for t in texts for w in t.lower().split() if w not in self.words}
        if len(self.words) + len(new) > self.remembered:
            self.words.clear()
        elif new:
            self._learn_words(list(new))

    def entropies(self, text: str) -> np.ndarray:
        """Cost per character in each language, over the whole text."""
        words = text.lower().split()
        total = np.zeros(len(self.languages) + 1)
        for start in range(0, len(words), self.remembered // 4):
            part = words[start:start + self.remembered // 4]
            if not self.words.keys() >= (kinds := set(part)):
                new = [w for w in kinds if w not in self.words]
                if len(self.words) + len(new) > self.remembered:
                    self.words.clear()
                    new = list(kinds)
                self._learn_words(new)
            total += self.costs[list(map(self.words.__getitem__, part))].sum(axis=0, dtype=float)
        return total[:-1] / max(total[-1], 1)

    def judge(self, text: str, truth: str) -> tuple[float, bool, list[float]]:
        """Cost of a labelled text in its language, whether none is cheaper, and the loss at each of ``SCALES``."""
        costs, right = self.entropies(text), self.languages.index(truth)
        odds = np.exp(-SCALES[:, None] * (costs - costs.min())).sum(axis=1)
        return (float(costs[right]), bool(costs.argmin() == right),
                (SCALES * (costs[right] - costs.min()) + np.log(odds)).tolist())

    def calibrate(self, judged: pd.DataFrame) -> None:
        """Fit the confidence's scale and each language's rejection limit on judged texts.

        Texts that fit another language better than their label do not count for a limit. A
        language without any text here gets the highest limit of the others.
        """
        self.scale = float(SCALES[np.argmin(np.mean(judged["loss"].tolist(), axis=0))])
        worst = judged[judged["fits"]].groupby("lang")["cost"].max().reindex(self.languages)
        self.limits = MARGIN * worst.fillna(worst.max()).fillna(np.inf).to_numpy()

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1 and whether the text is accepted."""
        if not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        costs = self.entropies(text)
        best = int(np.argmin(costs))
        odds = np.exp(-self.scale * (costs - costs[best]))
        return self.languages[best], float(1 / odds.sum()), bool(costs[best] <= self.limits[best])


def train(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Models from ``doc_id``, ``text`` and ``lang``: about ``sample`` texts of each language.

    Each language is fitted in a Spark task of its own, so there may be any number of them. A quarter
    of each sample calibrates the confidence and the rejection limits. Null texts and null languages
    are left out; without any labelled text there is no model.
    """
    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", kind="stable")
        aside = np.arange(len(rows)) % 4 == 3
        check = rows["text"][aside if aside.any() else ~aside]
        return pd.DataFrame({
            "lang": rows["lang"].iloc[:1], "model": [pickle.dumps(fit(rows["text"][~aside].tolist()))],
            "texts": [check[check.str.contains(r"[^\W\d_]")].tolist()]})

    texts = labelled.where("text IS NOT NULL").select("doc_id", "text", "lang")
    fitted = stored(sample_of_each(texts, "lang", sample).groupBy("lang").applyInPandas(
        learn, "lang string, model binary, texts array<string>"), "languages")
    # One part after the other, as all together can exceed what Spark sends to its driver at once.
    models = {r.lang: pickle.loads(r.model) for r in fitted.select("lang", "model").toLocalIterator()}
    if not models:
        return None
    model = LanguageModel(models)
    held = labelled.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [(x, *held.value.judge(t, x)) for x, t in zip(rows["lang"], rows["text"])]
            yield pd.DataFrame(found, columns=["lang", "cost", "fits", "loss"])
        held.value.forget()

    judged = fitted.select("lang", F.explode("texts").alias("text")).mapInPandas(
        judge, "lang string, cost double, fits boolean, loss array<double>").toPandas()
    held.unpersist()
    if len(judged):
        model.calibrate(judged)
    return model


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred``, ``lang_score`` and ``lang_accepted``.

    The language with the lowest cost per character over the whole text wins, ties going to the
    first by name. Null texts, texts without a letter and all texts if there is no model are
    ``und`` with a score of 0 and are rejected, and so are texts that cost more than
    their language's limit.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for start in range(0, len(texts), TOGETHER):
                part = texts.iloc[start:start + TOGETHER]
                if held.value:
                    held.value.prepare([t for t in part if t])
                found += [held.value.predict(t) if held.value else (UNKNOWN, 0.0, False) for t in part]
            yield pd.DataFrame(found, columns=["lang_pred", "lang_score", "lang_accepted"])
        if held.value:
            held.value.forget()

    guessed = F.pandas_udf(guess, "lang_pred string, lang_score double, lang_accepted boolean")
    found = in_small_batches(docs).withColumn("__lang", guessed.asNondeterministic()("text"))
    return found.select(*[docs[c] for c in docs.columns], "__lang.*")
