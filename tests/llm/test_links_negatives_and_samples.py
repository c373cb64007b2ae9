"""Vector links, hard negatives and resampling against brute force, on rows made up for the tests."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from trawl.llm import hard_negatives, hilbert, importance, lattice_links
from trawl.llm import vectors as V

BAD = [(9000, None), (9001, []), (9002, [1.0, None]), (9003, [math.inf] * 6), (9004, [math.nan] * 6), (None, [1.0] * 6)]


def _clusters(width=24, seed=5):
    """Vectors with groups of copies, near copies and pairs just above and below a cosine of 0.95."""
    draw = np.random.default_rng(seed)
    rows = [draw.normal(size=width) for _ in range(300)]
    rows += [rows[7]] * 40
    rows += [rows[8] + draw.normal(0, 0.05, width) for _ in range(60)]
    for cosine in (0.94, 0.96):
        for k in range(20, 60):
            base, other = rows[k] / np.linalg.norm(rows[k]), draw.normal(size=width)
            other -= other @ base * base
            rows.append(cosine * base + math.sqrt(1 - cosine**2) * other / np.linalg.norm(other))
    return [(1000 - i, row.tolist()) for i, row in enumerate(rows)]


def test_vector_links_equal_brute_force(spark):
    rows = _clusters()
    bad = [*BAD, (9005, [0.0] * 24)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in lattice_links.near_duplicates(
        spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")).collect()}
    ids = [i for i, _ in rows]
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    lowest = {}
    for start in sorted(range(len(ids)), key=ids.__getitem__):
        reached = [start] if ids[start] not in lowest else []
        while reached:
            at = reached.pop()
            if ids[at] not in lowest:
                lowest[ids[at]] = ids[start]
                reached += np.flatnonzero(near[at]).tolist()
    assert {i: got[i] for i in ids} == {
        i: (int(near[k].sum()) - 1, lowest[i], lowest[i] == i) for k, i in enumerate(ids)}
    assert {got[i] for i, _ in bad if i} == {(0, i, True) for i, _ in bad if i}
    assert got[None] == (0, None, True)


def test_vector_links_of_an_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert lattice_links.near_duplicates(none).count() == 0


def test_vectors_at_the_limit_share_a_cell():
    draw = np.random.default_rng(3)
    a, noise = draw.normal(size=(2, 4000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    noise -= (noise * a).sum(axis=1, keepdims=True) * a
    b = 0.95 * a + math.sqrt(1 - 0.95**2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    found = [(lattice_links._cells(x, 0.95)) for x in (a, b)]
    missed = [not set(x) & set(y) for x, y in zip(*map(np.ndarray.tolist, found))]
    assert np.mean(missed) < 0.002


def test_unlike_vectors_hardly_ever_share_a_cell():
    x = np.random.default_rng(6).normal(size=(2000, 64))
    _, sizes = np.unique(lattice_links._cells(x / np.linalg.norm(x, axis=1, keepdims=True), 0.95), return_counts=True)
    assert (sizes * (sizes - 1) / 2).sum() < 0.002 * len(x) * (len(x) - 1) / 2


def test_lattice_points_are_the_nearest():
    assert len({tuple(s) for s in lattice_links.STEPS.tolist()}) == 240
    x = np.random.default_rng(4).normal(size=(200, 8))
    points = lattice_links.decode(x)
    away = ((x - points)**2).sum(axis=1)
    around = points[:, None] + lattice_links.STEPS / 2
    assert (((x[:, None] - around)**2).sum(axis=2) >= away[:, None] - 1e-9).all()


def _mined(rows, every, percent=80, k=5):
    """Negatives by comparing every anchor with every row."""
    whole = {i: [math.floor(256 * x) for x in v] for i, _, v in rows}
    label, out = {i: own for i, own, _ in rows}, set()
    for anchor in [i for i in whole if i % every == 0]:
        score = {i: sum(a * b for a, b in zip(whole[anchor], v)) for i, v in whole.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if label[i] == label[anchor]][:k]:
            top = score[positive]
            fits = [i for i in order if label[i] != label[anchor] and percent * top <= 100 * score[i] <= 100 * top]
            out |= {(anchor, positive, n, i, top, score[i]) for n, i in enumerate(fits[:k], 1)}
    return out


@pytest.mark.parametrize("block", [8, 1024])
def test_hard_negatives_equal_brute_force(spark, block):
    # Small blocks are skipped by their bounds; one large block is always read.
    draw = random.Random(2)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, draw.randrange(4), [x + draw.gauss(0, 0.2) for x in draw.choice(centres)]) for i in range(300)]
    rows += [(i, i % 3, rows[20][2]) for i in range(300, 340)]  # ties
    odd = [(i, 1, v) for i, v in BAD] + [(9100, None, [1.0] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")
    got = [tuple(r) for r in hard_negatives.mine(vectors, every=20, block=block).collect()]
    assert len(got) == len(set(got)) and set(got) == _mined(rows, 20)
    assert hard_negatives.mine(vectors.limit(0)).count() == 0


def test_bounds_hold_and_leave_blocks_out():
    draw = np.random.default_rng(6)
    blocks = [draw.normal(size=6) * 5 + draw.normal(0, 0.3, (50, 6)) for _ in range(30)]
    anchors = draw.normal(size=(40, 6))
    low, high = (np.array([f(b, axis=0) for b in blocks]) for f in (np.min, np.max))
    least, most = hard_negatives.reach(anchors, low, high)
    for k, block in enumerate(blocks):
        scores = anchors @ block.T
        assert (least[:, k] <= scores.min(axis=1)).all() and (most[:, k] >= scores.max(axis=1)).all()
    best = np.max([(anchors @ b.T).min(axis=1) for b in blocks], axis=0)
    assert (most < best[:, None]).mean() > 0.5


@pytest.mark.parametrize("dimensions, bits", [(2, 3), (3, 2), (4, 2)])
def test_hilbert_neighbours_touch(dimensions, bits):
    grid = np.array(list(itertools.product(range(2**bits), repeat=dimensions)), dtype=np.uint8)
    places = hilbert.positions(grid, bits)
    walk = grid[sorted(range(len(grid)), key=places.__getitem__)].astype(int)
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_products_of_large_numbers_are_exact():
    a = np.array([[2.0**60, 3.0], [5.0, -7.0], [1e200, 1.0]])
    b = np.array([[7.0, 1.0], [-(2.0**60), 11.0]])
    assert V.products(a, b).tolist() == [[7 * 2**60 + 3, -2**63], [28, -5 * 2**60 - 77], [2**63 - 1, -2**63]]


def _sampled(docs, target, percent=25, buckets=10_000):
    """Weights, scores and ranks by plain counting."""
    def read(text):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
        return len(words), [crc32(f) % buckets for f in words + [a + b" " + b for a, b in zip(words, words[1:])]]
    read_docs = {i: read(t) for i, t in docs}
    own, wanted = Counter(), Counter()
    for _, found in read_docs.values():
        own.update(found)
    for text in target:
        wanted.update(read(text)[1])
    gain = [math.floor(1000 * math.log((wanted[k] + 1) * (own.total() + buckets) / ((own[k] + 1) * (wanted.total() + buckets))))
            for k in range(buckets)]
    out = {}
    for i, (_, found) in read_docs.items():
        weight = sum(gain[k] for k in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i in out if read_docs[i][0] >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(able[:percent * len(able) // 100], 1):
        out[i][3] = rank
    return out


def test_slices_hold_all_texts(monkeypatch):
    monkeypatch.setattr(importance, "SLICE", 10)
    texts = pa.array(["abc", None, "defgh", "i" * 30, "", "j"])
    assert [part.to_pylist() for part in importance._slices(texts)] == [["abc", None, "defgh"], ["i" * 30, ""], ["j"]] or [
        part.to_pylist() for part in importance._slices(texts)] == [["abc", None, "defgh"], ["i" * 30], ["", "j"]]
    assert list(importance._slices(pa.array([], pa.string()))) == []


def test_resampling_equals_plain_counting(spark):
    draw = random.Random(8)
    words = ["Straße", "a1", "zeta", "x", "ÉCOLE", "no", "7", "word", "日本"]
    docs = [(i, draw.choice(["", "--", " "]) + draw.choice([" ", ", ", "\x00", "\n"]).join(
        draw.choices(words, k=draw.choice([1, 2, 19, 20, 60])))) for i in range(400)]
    docs += [(500, None), (501, ""), (502, " ,;\x7f"), (503, "long word " * 20_000)]
    target = ["zeta x no, word", None, "", "a1 ZETA x"]
    got = {r.doc_id: list(r)[1:] for r in importance.resample(
        spark.createDataFrame([(*d, "extra") for d in docs], "doc_id long, text string, score string"),
        spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    assert got == _sampled(docs, target)


def test_resampling_of_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    twice = spark.createDataFrame([(None, "w " * 30), (1, "w " * 30), (1, "w " * 30), (2, "v " * 30)], none.schema)
    assert importance.resample(none, none).count() == 0
    got = importance.resample(twice, none, percent=100).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert [r.score for r in got if r.doc_id is None] == [None]
