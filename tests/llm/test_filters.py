"""Near duplicates, benchmark leaks, toxicity and mixing against brute force and planted cases."""

from __future__ import annotations

import random
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gemline.llm import decontamination, mixing, simhash, toxicity
from gemline.llm.components import smallest_reachable
from tests.llm.conftest import ODD, prose, table


def slow_fingerprint(text: str | None) -> int:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in low).split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(fps: dict[int, int], radius: int) -> dict[int, int]:
    root = {i: i for i in fps}
    for _ in fps:
        for a in fps:
            for b in fps:
                if (fps[a] ^ fps[b]).bit_count() <= radius:
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_match_brute_force(spark):
    base = prose(1, 300).split(" ")
    rows = [(i, prose(i, 60)) for i in range(10, 20)] + [(3, None), (4, ""), (5, "A b"), (6, "a  B")]
    for i in range(30, 42):  # near copies with one word changed, and an exact one
        copy = list(base)
        copy[i * 5] = "other"
        rows.append((i, " ".join(copy)))
    rows.append((50, " ".join(base)))
    got = {r.doc_id: r for r in simhash.near_duplicates(table(spark, rows)).collect()}
    fps = {i: slow_fingerprint(t) for i, t in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == fps
    assert {i: r.component_id for i, r in got.items()} == slow_groups(fps, 4)


def test_bit_sliced_distances_and_cells(spark):
    draw = random.Random(2)
    fps = [draw.getrandbits(64) for _ in range(150)]
    for _ in range(250):
        near = draw.choice(fps)
        for bit in draw.sample(range(64), draw.randint(1, 6)):
            near ^= 1 << bit
        fps.append(near)
    fps = np.unique(np.array(fps, np.uint64))
    want = np.bitwise_count(fps[:, None] ^ fps[None, :]) <= 4
    got = np.unpackbits(simhash.near(fps, 4).view(np.uint8), axis=1, bitorder="little")[:, :len(fps)].astype(bool)
    assert (got == want).all()
    signed = spark.createDataFrame([(int(x),) for x in fps.view(np.int64)], "fp long")
    roots = {r.node: r.root for r in smallest_reachable(simhash.fingerprint_links(signed, 4, cell_rows=64)).collect()}
    group = np.arange(len(fps))
    for _ in range(len(fps)):
        group = np.where(want, group[None, :], len(fps)).min(axis=1)
    cut = fps.view(np.int64)
    for g in np.unique(group):
        members = cut[group == g]
        assert {roots.get(int(m), int(m)) for m in members} == {int(members.min())}


def test_one_document_of_each_group_stays(spark, odd, none):
    kept = simhash.one_per_group(odd)
    assert kept.columns == odd.columns
    ids = sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect())
    # null, empty and blank texts are one group, and the repeated row counts once
    assert ids == [(False, i) for i in (1, 4, 5, 6, 7, 8)] + [(True, 0)]
    assert simhash.near_duplicates(none).count() == 0


def slow_tiles(item, text, least):
    free, found = [[x >= 0 for x in item], [x >= 0 for x in text]], []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                k = 0
                while (i + k < len(item) and j + k < len(text) and free[0][i + k] and free[1][j + k]
                       and item[i + k] == text[j + k]):
                    k += 1
                best = (i, j, k) if k > best[2] else best
        if best[2] < least:
            return found
        found.append(best)
        for k in range(best[2]):
            free[0][best[0] + k] = free[1][best[1] + k] = False


def test_tiles_match_brute_force():
    draw = random.Random(4)
    for _ in range(150):
        item, text = (np.array([draw.randint(-1, 3) for _ in range(draw.randint(0, n))], np.int64) for n in (25, 40))
        assert decontamination.tiles(item, text, 3) == slow_tiles(item, text, 3)


def test_leaks_are_found_in_any_order(spark, odd, none):
    item = prose(100, 60).split(" ")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None), (4, prose(101, 50))], "item_id long, text string")
    around = prose(102, 200)
    rows = [(1, f"{around} {' '.join(item).upper()} {around}"), (2, f"{' '.join(item[30:])}, {around} {' '.join(item[:30])}"),
            (3, f"{around} {' '.join(item[:30])}"), (4, around), (5, "too short"), (6, None)]
    got = {(r.doc_id, r.item_id): r.tiles for r in decontamination.find_leaks(table(spark, rows), benchmark).collect()}
    assert got == {(1, 1): 1, (2, 1): 2}
    left = decontamination.without_leaks(odd, benchmark)
    assert left.columns == odd.columns and left.count() == len(ODD)
    assert decontamination.find_leaks(none, benchmark).count() == 0
    assert decontamination.find_leaks(odd, benchmark.where("false")).count() == 0


def test_leaks_with_short_sentences_moved(spark):
    """Sentences of 3, 2, 4 and 7 words, and an item that has only short ones."""
    def cut(words, lengths):
        return [" ".join(words.pop(0) for _ in range(n)) + "." for n in lengths]

    mixed = cut(prose(110, 16).replace(".", "").split(" "), [3, 2, 4, 7])
    short = cut(prose(111, 17).replace(".", "").split(" "), [4, 3, 4, 2, 4])
    benchmark = spark.createDataFrame([(1, " ".join(mixed)), (2, " ".join(short))], "item_id long, text string")
    around = prose(112, 200)
    moved = [" ".join(parts[k] for k in order) for parts, order in ((mixed, [1, 3, 0, 2]), (short, [4, 2, 0, 3, 1]))]
    rows = [(k, f"{around} {text} {around}") for k, text in enumerate(moved, 1)] + [(3, f"{around} {mixed[3]} {around}"), (4, around)]
    got = {(r.doc_id, r.item_id): r.coverage for r in decontamination.find_leaks(table(spark, rows), benchmark).collect()}
    assert got == {(1, 1): 1.0, (2, 2): 1.0}


def test_moved_sentences_are_found_however_far_apart(spark):
    """An item of four sentences with 0 to 200 words between them; half of it, or its words in another order, is no leak."""
    words = prose(130, 16).replace(".", "").split(" ")
    parts = [" ".join(words[a:b]) + "." for a, b in ((0, 7), (7, 10), (10, 13), (13, 16))]
    benchmark = spark.createDataFrame([(1, " ".join(parts))], "item_id long, text string")
    rows = []
    for gap in range(0, 201, 10):
        between = [prose(1000 + gap * 5 + k, gap) for k in range(5)]
        rows.append((gap, " ".join(x for k, i in enumerate((2, 0, 3, 1)) for x in (between[k], ".", parts[i])) + between[4]))
        rows.append((1000 + gap, " ".join(x for k, i in enumerate((2, 0)) for x in (between[k], parts[i])) + between[4]))
        rows.append((2000 + gap, " ".join(sorted(words)) + between[4]))
    docs = table(spark, rows)
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert sorted(r.doc_id for r in found) == list(range(0, 201, 10)) and all(r.coverage == 1 for r in found)
    assert all(r.doc_id >= 1000 for r in decontamination.without_leaks(docs, benchmark).collect())


def test_candidates_miss_no_leak():
    """Every item whose tiles over the whole text cover enough, sentence by sentence, is also found by way of its seeds."""
    draw = random.Random(9)
    vocabulary = [w for w in prose(131, 30).replace(".", "").split(" ")]
    texts = [". ".join(" ".join(draw.choices(vocabulary, k=draw.randint(2, 6))) for _ in range(4)) for _ in range(60)]
    items = decontamination.Items(list(enumerate(texts)), 5, 0.8)
    for _ in range(60):
        sentences = texts[draw.randrange(60)].split(". ")
        draw.shuffle(sentences)
        doc = " xx ".join(x for s in sentences for x in (s, " ".join(draw.choices(vocabulary, k=draw.choice((0, 3, 60))))))
        want = set()
        for k, text in enumerate(texts):
            own = [decontamination.words_of(s) for s in text.split(". ")]
            held = sum(len(s) for s in own if b" " + b" ".join(s) + b" " in b" " + b" ".join(decontamination.words_of(doc)) + b" ")
            if held >= 0.8 * sum(map(len, own)) and sum(map(len, own)) >= 5:
                want.add(k)
        found = {k for k, *_ in items.leaks(decontamination.words_of(doc))}
        assert want and want <= found


def test_several_benchmark_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 400)
    items = [(k, prose(140 + k, 30)) for k in range(9)]
    docs = table(spark, [*items, (20, prose(160, 50))])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()) == [(k, k) for k in range(9)]
    assert [r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()] == [20]


def test_items_without_id_leak_too(spark):
    benchmark = spark.createDataFrame([(None, prose(120, 30)), (2**60 + 1, prose(121, 30))], "item_id long, text string")
    docs = table(spark, [(1, f"{prose(120, 30)} {prose(121, 30)}"), (2, prose(122, 60))])
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(1, None), (1, 2**60 + 1)}
    assert [r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()] == [2]


def test_segments_are_maximal():
    draw = random.Random(5)

    def slow(scores, low, high):
        """All maximal segments by their definition: the best segment first, then the same to its left and right."""
        best = max(((sum(scores[a:b]), a - b, -a, a, b) for a in range(low, high) for b in range(a + 1, high + 1)), default=(0,))
        if best[0] <= 0:
            return []
        return slow(scores, low, best[3]) + [(best[3], best[4], best[0])] + slow(scores, best[4], high)

    for _ in range(200):
        scores = [draw.choice([-1, 3, 5, -4, 2]) + draw.random() / 8 for _ in range(draw.randint(0, 14))]
        got = toxicity.segments(enumerate(scores), len(scores), -1.0)
        want = slow(scores, 0, len(scores))
        assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in want]
        assert [s for *_, s in got] == pytest.approx([s for *_, s in want])


def test_scattered_words_take_linear_time():
    scores = [(20 * k, 5.0) for k in range(100_000)]
    start = time.perf_counter()
    assert len(toxicity.segments(scores, 2_000_000, -0.5)) == 100_000
    assert len(toxicity.segments(scores, 2_000_000, -0.1)) == 1
    assert time.perf_counter() - start < 2


def test_toxicity_on_held_out_rows(spark, odd, none):
    """Mild insults stand for toxic words here."""
    insults = ["blockhead", "nitwit", "dimwit"]
    rows, labels = [], []
    for i in range(400):
        words = prose(i, 80).split(" ")
        if i % 4 == 0:
            for k in (10, 20, 30):
                words[k] = insults[(i + k) % 3]
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    marks = spark.createDataFrame(labels + [(None, 1), (3, None)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(table(spark, rows), marks).where("held_out").collect()
    assert len(got) > 50
    assert all(r.predicted == (r.doc_id % 4 == 0) and 0 <= r.score <= 1 for r in got)
    clean = toxicity.clean_documents(table(spark, rows), marks).collect()
    assert sorted(r.doc_id for r in clean) == [i for i in range(400) if i % 4]
    kept = toxicity.clean_documents(odd, marks)
    assert kept.columns == odd.columns and kept.count() == len(ODD)
    assert toxicity.score_toxicity(odd, marks.where("false")).where("predicted = 0").count() == len(ODD)
    assert toxicity.score_toxicity(none, marks).count() == 0


def test_mix_meets_targets(spark, odd, none):
    draw = random.Random(6)
    rows = [(i, "w " * draw.randint(0, 90), draw.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(900)]
    got = mixing.mix(table(spark, rows), slice_rows=100).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in got:
        assert r.size == len(rows[r.doc_id][1].split()) and 0 <= r.times <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.times
        targets[r.source] = r.target
    weights, total = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2])), sum(sizes.values())
    want, rest = {}, dict(weights)
    while rest:  # the excess above three times a source goes to the others
        share = (total - sum(want.values())) / sum(rest.values())
        full = [s for s in rest if share * rest[s] > 3 * sizes[s]]
        want |= {s: 3 * sizes[s] if full else share * rest[s] for s in full or list(rest)}
        rest = {s: w for s, w in rest.items() if s not in want}
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 5 for s in want)
    mixed = mixing.mixed_documents(odd)
    assert mixed.columns == odd.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter(
        {i: n for i, n in Counter(r.doc_id for r in mixing.mix(odd).collect() for _ in range(r.times)).items()})
    assert mixing.mix(none).count() == 0


def test_many_slices_meet_targets_too(spark):
    draw = random.Random(7)
    rows = [(i, "w " * draw.randint(0, 90), draw.choice(["a", "a", "a", "b", "c"])) for i in range(700)]
    got = mixing.mix(table(spark, rows), slice_rows=20).collect()
    assert sorted(r.doc_id for r in got) == list(range(700)) and {r.times for r in got} <= {0, 1, 2, 3}
    for source in "abc":
        own = [r for r in got if r.source == source]
        assert abs(sum(r.size * r.times for r in own) - own[0].target) <= 5


def test_rows_that_differ_in_any_column_stay_apart(spark):
    docs = table(spark, [(1, "one text"), (1, "one text"), (1, "one text"), (2, None), (None, "two")])
    docs = docs.unionByName(docs.withColumn("lang", F.lit("de")))
    # a single source takes every row once
    assert Counter(map(tuple, mixing.mixed_documents(docs).collect())) == Counter(map(tuple, docs.collect()))


def test_equal_hashes_join_no_other_rows(spark, monkeypatch):
    for module in (mixing, simhash):
        monkeypatch.setattr(module, "row_key", lambda *_: F.lit(1).cast("long"))
    docs = table(spark, [(i, prose(i % 3, 50)) for i in range(6)])
    assert sorted(r.doc_id for r in simhash.one_per_group(docs).collect()) == [0, 1, 2]
    assert sorted(r.doc_id for r in mixing.mixed_documents(docs).collect()) == list(range(6))
