"""Greedy string tiling against its plain definition, and benchmark items planted in documents."""

from __future__ import annotations

import random

import numpy as np

from reelspark.llm.decontaminate import contaminated_documents, drop_contaminated, tiles


def plain_tiling(item, doc, least):
    """Lengths of greedy tiles, by comparing every pair of positions again for each tile."""
    item, doc, lengths = list(item), list(doc), []
    while True:
        best = (0, 0, 0)
        for q in range(len(doc)):
            for p in range(len(item)):
                n = 0
                while p + n < len(item) and q + n < len(doc) and item[p + n] == doc[q + n] and item[p + n] is not None:
                    n += 1
                best = max(best, (n, -q, -p))
        n, q, p = best[0], -best[1], -best[2]
        if n < least:
            return lengths
        item[p:p + n], doc[q:q + n] = [None] * n, [None] * n
        lengths.append(n)


def test_tiles_equal_the_definition():
    rng = random.Random(1)
    for _ in range(60):
        item = [rng.randrange(6) for _ in range(rng.randrange(1, 25))]
        doc = [rng.randrange(6) for _ in range(rng.randrange(0, 40))] + item[8:] + item[:8]
        found = tiles(np.array(item, dtype=np.uint64), np.array(doc, dtype=np.uint64), 3)
        assert [n for *_, n in found] == plain_tiling(item, doc, 3)
        assert all(item[p:p + n] == doc[q:q + n] for p, q, n in found)


def test_finds_whole_and_reordered_items_only(spark):
    rng = random.Random(4)
    say = lambda n: [f"word{rng.randrange(5000)}" for _ in range(n)]
    items = [say(30), say(40), say(3), []]
    one, two = items[:2]
    texts = {
        1: say(50) + one + say(10), 2: one[15:] + say(4) + one[:15], 3: say(60), 4: one[:20] + say(30), 5: [w.upper() + "," for w in two],
        6: one + two, 7: items[2], 8: [], 10: (one[:6] + ["x"]) * 30, 11: say(30_000) + two,
    }
    docs = [(i, " ".join(t), "p") for i, t in texts.items()] + [(9, None, None), (6, " ".join(one + two), None), (None, " ".join(two), None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None)], "item_id long, text string")
    want = sorted([(1, 0), (2, 0), (5, 1), (6, 0), (6, 1), (6, 0), (6, 1), (11, 1), (-1, 1)])
    for size in (16_000_000, 200):
        found = contaminated_documents(table, benchmark, block_bytes=size).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, r.item_id) for r in found) == want
        kept = drop_contaminated(table, benchmark, block_bytes=size)
        assert kept.columns == table.columns
        assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 7, 8, 9, 10]
    assert {r.n_tiles for r in found if r.doc_id == 2} == {2}
    assert contaminated_documents(table.limit(0), benchmark).collect() == []
    assert contaminated_documents(table, benchmark.limit(0)).collect() == []
