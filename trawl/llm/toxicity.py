"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawl.llm.common import sample_of_each
from trawl.llm.shingles import shingle_set
from trawl.session import in_small_batches

# Insults that count without any labelled text, all of the same weight.
INSULTS = ("bastard", "clown", "cretin", "disgusting", "dumbass", "filth", "idiot", "imbecile",
           "jerk", "loser", "moron", "pathetic", "scum", "scumbag", "stupid", "trash", "vermin",
           "worthless")
# Phrases in which such words insult nobody.
EXCEPTIONS = ("clown fish", "clownfish", "class clown", "trash can", "trash bin", "trash bag",
              "trash collection", "take out the trash", "sore loser", "circus clown")
# Look-alikes of Latin letters, and digits and signs used in their place.
HOMOGLYPHS = str.maketrans("аеіорсухѕјԁһκοαερνι013457@$", "aeiopcyxsjdhkoaepvioieastas")
# Labelled texts of each label that the lexicon is learned from.
SAMPLE = 3000
STEM_LENGTHS = range(3, 13)
WORD = re.compile(r"[^\W\d_]+")


def folded(text: str) -> str:
    """Lower case with look-alike characters replaced by the letters they imitate."""
    return text.lower().translate(HOMOGLYPHS)


def learned_terms(texts: list[str], toxic: list[bool]) -> dict[str, float]:
    """Word beginnings that give toxic texts away, with weights from 0 to 1.

    A beginning counts if chance would hardly put it into that many toxic texts among those that
    have it. Of beginnings found in the same texts the longest stays, and of nested ones that are
    as sure the shortest. Near copies, which share their smallest shingle, count once.
    """
    found, everywhere, copies = Counter(), Counter(), set()
    for text, label in zip(texts, toxic):
        shingles = shingle_set(text.encode("utf-8", "replace"), 3)
        if not len(shingles) or int(shingles[0]) in copies:
            continue
        copies.add(int(shingles[0]))
        words = set(WORD.findall(folded(text)))
        stems = {w[:k] for w in words for k in STEM_LENGTHS if k <= len(w)}
        everywhere.update(stems)
        if label:
            found.update(stems)
    share = sum(toxic) / max(len(toxic), 1)
    if not 0 < share < 1:
        return {}
    needed = math.log(len(everywhere) + 1) + 3
    sure = {stem: hits / everywhere[stem] for stem, hits in found.items()
            if hits >= 0.95 * everywhere[stem] and hits * math.log(1 / share) > needed}
    longer = {(s[:-1], everywhere[s]) for s in everywhere if len(s) > STEM_LENGTHS[0] and s[:-1] in sure}
    closed = {s: rate for s, rate in sure.items() if (s, everywhere[s]) not in longer}
    return {s: rate for s, rate in closed.items()
            if not any(closed.get(s[:k], 0) >= rate - 0.02 for k in range(3, len(s)))}


class Lexicon:
    """Weighted terms and exception phrases, and the curve from their density to a score."""

    def __init__(self, terms: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS):
        self.terms, self.exceptions = terms, exceptions
        self.slope, self.middle = 1.0, math.log(1e-4)
        self._build()

    def _build(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            self.automaton.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            self.automaton.add_word(phrase, (len(phrase), None))
        self.automaton.make_automaton()

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._build()

    def density(self, text: str | None) -> float:
        """Weight of the terms that begin a word outside exception phrases, per word."""
        text = folded(text or "")
        hits, excused = {}, []
        for end, (length, weight) in self.automaton.iter(text):
            start = end - length + 1
            if start and text[start - 1].isalpha():
                continue
            if weight is None:
                excused.append((start, end))
            else:
                hits[start] = max(weight, hits.get(start, 0.0))
        # Terms and phrases are walked together by where they start.
        total, reach, phrases = 0.0, -1, iter(sorted(excused))
        phrase = next(phrases, None)
        for at in sorted(hits):
            while phrase and phrase[0] <= at:
                reach, phrase = max(reach, phrase[1]), next(phrases, None)
            if at > reach:
                total += hits[at]
        return total / max(len(text.split()), 1)

    def score(self, text: str | None) -> float:
        """From 0 to 1; 0.5 at the density that separates labelled texts best."""
        density = self.density(text)
        if not density:
            return 0.0
        return 1 / (1 + math.exp(-self.slope * (math.log(density) - self.middle)))

    def calibrate(self, texts: list[str], toxic: list[bool]) -> None:
        """Put the middle of the curve between the densities of clean and toxic texts."""
        densities = np.array([self.density(t) for t in texts])
        labels = np.array(toxic)
        levels = np.unique(densities[densities > 0])
        if not len(levels):
            return
        right = [np.sum((densities >= x) == labels) for x in levels]
        low = float(levels[int(np.argmax(right))])
        under = densities[(densities < low) & ~labels].max(initial=0.0)
        self.middle, self.slope = math.log(max(low / 10, math.sqrt(low * under))) - 0.6, 1.5


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Lexicon:
    """A lexicon from texts (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    About ``sample`` documents of each label are chosen from the labels alone, so only their ids are
    sent to the texts and no text moves. The built-in insults stay in the lexicon. Null texts and
    labels other than 0 and 1 are left out.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    chosen = F.broadcast(sample_of_each(known, "toxic", sample))
    rows = (docs.where("text IS NOT NULL").select("doc_id", "text").join(chosen, "doc_id")
            .dropDuplicates(["doc_id"]).orderBy("toxic", "doc_id").toPandas())
    texts, toxic = rows["text"].tolist(), (rows["toxic"] == 1).tolist()
    learned = {term: weight for term, weight in learned_terms(texts, toxic).items()
               if not any(word.startswith(term) for word in INSULTS)}
    lexicon = Lexicon(dict.fromkeys(INSULTS, 1.0) | learned)
    lexicon.calibrate(texts, toxic)
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """All columns of ``docs`` with ``toxicity``, from 0 to 1, of the whole text.

    Null and empty texts and texts without any listed term score 0.
    """
    held = docs.sparkSession.sparkContext.broadcast(lexicon)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([held.value.score(t) for t in texts], dtype="float64")

    return in_small_batches(docs).select("*", F.pandas_udf(score, "double")("text").alias("toxicity"))
