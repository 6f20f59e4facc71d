"""Exact copies, spelling variants and whitened embeddings on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from gemline.llm import exact_dedup, spelling, whitening
from tests.llm.conftest import ODD, prose, table

UPPER = {c: c + 32 for c in range(65, 91)}


def _copies():
    draw = random.Random(4)
    texts = [prose(k, 8) for k in range(40)] + ["É", "é", "straße", "STRASSE"]
    rows = [(k, draw.choice((str, str.upper, str.title))(draw.choice(texts))) for k in range(300)]
    return ODD + rows + [(1000 + k, "the same again") for k in range(200)]


@pytest.mark.parametrize("hot_share", [1e-4, 0.2, 1.0])
def test_one_of_equal_texts_stays(spark, hot_share):
    rows = _copies()
    groups = defaultdict(list)
    for r in rows:
        groups[(r[1] or "").translate(UPPER)].append(r[0])
    want = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        last = len(ids) - 1 - ids[::-1].index(keep)
        want.update((i, keep, len(ids), k == last, sha) for k, i in enumerate(ids))
    got = exact_dedup.find_copies(table(spark, rows), hot_share)
    assert Counter(map(tuple, got.collect())) == want


def test_unique_documents_keep_their_columns(spark, odd, none, monkeypatch):
    rows = _copies()
    monkeypatch.setattr(exact_dedup, "BROADCAST_WORDS", 0)
    left = exact_dedup.unique_documents(table(spark, rows))
    assert left.columns == odd.columns
    left = left.collect()
    keep = {}
    for i, text, *_ in rows:
        t = (text or "").translate(UPPER)
        keep[t] = max(keep.get(t, -1), -1 if i is None else i)
    assert Counter((r.text or "").translate(UPPER) for r in left) == Counter(keep.keys())
    assert all((-1 if r.doc_id is None else r.doc_id) == keep[(r.text or "").translate(UPPER)] for r in left)
    assert exact_dedup.unique_documents(none).count() == exact_dedup.find_copies(none).count() == 0


def test_filter_keeps_unique_texts_out_of_the_shuffle(spark):
    digests = table(spark, [(k, f"text {k % 900}") for k in range(1000)]).select(exact_dedup.text_digest().alias("digest"))
    tested = exact_dedup.possibly_repeated(digests, digests)
    assert 200 <= tested.where("repeated").count() < 260


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_all_pairs(spark):
    draw = random.Random(8)
    words = {}
    for _ in range(60):
        base = "".join(draw.choice("abé") for _ in range(draw.randint(7, 9)))
        words[base] = draw.choice((3, 40, 500, 6000))
        for _ in range(8):
            at, new = draw.randrange(len(base)), draw.choice("abé")
            base = draw.choice((base[:at] + base[at + 1:], base[:at] + new + base[at:], base[:at] + new + base[at + 1:]))
            words.setdefault(base, draw.choice((2, 3, 20, 300)))
    form, near = {}, {}
    for w, n in words.items():
        near[w] = sorted((-words[x], x) for x in words if _one_edit(w, x))
        form[w] = near[w][0][1] if near[w] and -near[w][0][0] >= 10 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    want = {(w, n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}
    got = spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(got) == len(words) and set(map(tuple, got)) == want
    assert any(form[w] and form[form[w]] for w in words)


def test_words_of_odd_texts(spark, odd, none):
    text = "Receive receive " * 10 + "recieve RECIEVE receve receve ÉCLAIRS éclairs x"
    found = {r.word: r for r in spelling.find_variants(table(spark, [(1, text), (None, "Receive"), (2, None), (3, "")])).collect()}
    assert {w: r.n for w, r in found.items()} == {"receive": 21, "recieve": 2}
    assert found["recieve"].n_near == 0 and found["recieve"].root == "recieve"
    assert spelling.find_variants(none).count() == 0
    assert spelling.find_variants(odd).count() > 0


def _vectors(spark, rows):
    return spark.createDataFrame([(i, v, "a", 1.0) for i, v in rows], "vec_id long, embedding array<float>, x string, n double")


def test_whitened_vectors_have_unit_covariance(spark):
    draw = np.random.default_rng(3)
    data = (draw.standard_normal((400, 12)) * np.linspace(2, 0.1, 12) + 3).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(data)] + [(7, data[7].tolist())]
    bad = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, [1.0]), (905, [])]
    got = whitening.whiten(_vectors(spark, rows + bad)).toPandas()
    x = np.floor(1024 * np.vstack([data, data[7]]).astype(float)).astype(int) + 100_000
    n, s = len(x), x.sum(axis=0)
    assert len(got) == 8 * n and set(got.n) == {n} and got.identity_error.max() < 1e-9
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in range(8):
        part = got[got.component == k + 1].groupby("vec_id").first()
        want = (x - s / n) @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        assert min(np.abs(part.whitened - sign * want[:400]).max() for sign in (1, -1)) < 1e-7
        assert abs(part.explained.iloc[0] - values[-1 - k] / values.sum()) < 1e-10
        assert list(part.deviation) == [int(d) for d in ((n * x[:400] - s) ** 2).sum(axis=1)]


def test_vectors_without_variance(spark):
    same = [(k, [1.0, 2.0, 3.0]) for k in range(5)]
    assert whitening.whiten(_vectors(spark, same)).count() == 0
    assert whitening.whiten(_vectors(spark, [(1, None)])).count() == 0
    assert whitening.whiten(_vectors(spark, [])).count() == 0
    line = whitening.whiten(_vectors(spark, [*same, (9, [1.0, 2.0, 4.0]), (10, [1.0, 1e30, 3.0])])).toPandas()
    assert set(line.component) <= {1, 2} and line.deviation.isna().sum() > 0


def test_slicing_numbers_every_eigenvalue():
    draw = np.random.default_rng(5)
    for values in ([9, 5, 5, 5, 2, 1, 1, 0.5], [4, 4 - 1e-9, 1, 1e-3, 0, 0], [1], [7] * 6, [1e12, 1, 1e-2]):
        q = np.linalg.qr(draw.standard_normal((len(values), len(values))))[0]
        v = (q * np.array(values, float)) @ q.T
        v = (v + v.T) / 2
        assert whitening.count_above(v, 0.7) == sum(x > 0.7 for x in values)
        found, vectors = whitening.leading_components(v, 5)
        want = [x for x in values if x > 6e-13 * max(values)][:5]
        assert np.allclose(found, want, rtol=1e-6, atol=1e-9 * max(values))
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-9)
