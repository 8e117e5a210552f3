"""Corpus operators against plain restatements that compare everything with everything. All texts are made up."""

import random

import numpy as np
import xxhash

from epochal.llm.decontaminate import find_benchmark_passages
from epochal.llm.passage_dedup import shared_passages
from epochal.llm.quality import smallest_hashes
from epochal.llm.simhash_dedup import keep_one_of_each_group, simhash_groups
from epochal.llm.url_trust import DAMPING, SETTLED, rank_from
from epochal.session import Scratch

DOCS = "doc_id long, text string, number string, row string, order string"


def plain_passages(docs, width=50):
    holders = {}
    for doc, text in docs:
        words = text.lower().split()
        for i in range(len(words) - width + 1):
            holders.setdefault(" ".join(words[i : i + width]), set()).add(doc)
    found = set()
    for doc, text in docs:
        words, end = text.lower().split(), None
        for i in range(len(words) - width + 1):
            if len(holders[" ".join(words[i : i + width])]) > 1:
                if end is None or i > end:
                    begin = i
                else:
                    found.discard((doc, begin, end))
                end = i + width
                found.add((doc, begin, end))
    return found


def test_shared_passages_equal_all_stretches_compared(spark):
    rng = random.Random(4)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    common = [fresh(rng.randint(20, 150)) for _ in range(12)]
    license = fresh(70)
    docs = []
    for i in range(400):
        words = fresh(rng.randint(0, 30))
        for _ in range(rng.randint(0, 4)):
            part = rng.choice(common)
            start = rng.randrange(len(part) - 10)
            words += part[start : start + rng.randint(10, 150)] + fresh(rng.choice([0, 0, 9]))
        docs.append((i, " ".join(words + (license if i % 3 == 0 else []))))
    docs += [(500, " ".join(["a"] * 300)), (501, " ".join(["a"] * 120)), (502, " ".join(["b"] * 120))]
    got = shared_passages(spark.createDataFrame([(*d, "x", "y", "z") for d in docs], DOCS))
    assert {tuple(r) for r in got.collect()} == plain_passages(docs)


def plain_fingerprint(text, shingle=3):
    words = (text or "").lower().split()
    if not words:
        return 0
    parts = [" ".join(words[i : i + shingle]) for i in range(max(len(words) - shingle + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_copies(rng, n):
    texts = []
    for _ in range(n):
        if texts and rng.random() < 0.6:
            words = rng.choice(texts).split()
            for _ in range(rng.choice([0, 1, 1, 2, 5])):
                words[rng.randrange(len(words))] = f"x{rng.randrange(1000)}"
        else:
            words = [f"w{rng.randrange(3000)}" for _ in range(rng.randint(100, 400))]
        texts.append(" ".join(words))
    return texts


def test_simhash_groups_equal_all_pairs_compared(spark):
    docs = list(enumerate(near_copies(random.Random(5), 250))) + [(900, None), (901, " \n"), (902, "one"), (903, "one two")]
    prints = {d: plain_fingerprint(t) for d, t in docs}
    smallest = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(smallest[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
            changed |= least < smallest[a]
            smallest[a] = min(smallest[a], least)
    rows = spark.createDataFrame([(*d, "x", "y", "z") for d in docs], DOCS)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(rows).collect()}
    assert got == {d: (f"{prints[d]:016x}", smallest[d]) for d in prints}
    assert len(set(smallest.values())) < 200


def test_one_row_of_each_group_stays(spark):
    text = "a text that stands in several rows of this table"
    rows = [(5, text), (2, text), (2, text), (None, text), (7, "another text altogether, in one row"), (None, "no one else says this"), (None, "no one else says this"), (8, None), (9, "")]
    kept = keep_one_of_each_group(spark.createDataFrame([(*r, "x", "y", "z") for r in rows], DOCS))
    assert kept.columns == ["doc_id", "text", "number", "row", "order"]
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "no one else says this"), (2, text), (7, rows[4][1]), (8, None)]
    assert keep_one_of_each_group(kept.limit(0)).count() == 0


def plain_benchmark_passages(docs, items):
    """Every item laid at every word of every document."""
    found = set()
    for item, text in items:
        words = text.lower().split()
        width = min(13, len(words))
        least = len(words) if len(words) < 10 else 0.8 * width
        for doc, body in docs if width >= 5 else []:
            held = body.lower().split()
            for shift in range(-len(words), len(held)):
                same = [0 <= shift + i < len(held) and held[shift + i] == w for i, w in enumerate(words)]
                inside = [i for i in range(len(words) - width + 1) if 0 <= shift + i and shift + i + width <= len(held)]
                if any(sum(same[i : i + width]) >= least for i in inside):
                    found.add((doc, item))
    return found


def test_benchmark_passages_equal_every_place_compared(spark):
    rng = random.Random(6)
    fresh = lambda n: [f"w{rng.randrange(10**5)}" for _ in range(n)]
    items = [(i, " ".join(fresh(length))) for i, length in enumerate([1, 4, 5, 6, 9, 10, 11, 12, 13, 14, 30] * 3)]
    docs = []
    for item, text in items:
        for replaced in (0, 1, 2, 2, 2, 2, 3):
            words = text.split()
            for at in rng.sample(range(len(words)), min(replaced, len(words))):
                words[at] = "other"
            docs.append((len(docs), " ".join(fresh(rng.randrange(20)) + words + fresh(rng.randrange(20)))))
    want = plain_benchmark_passages(docs, items)
    got = find_benchmark_passages(spark.createDataFrame([(*d, "x", "y", "z") for d in docs], DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want and len(want) > 100


def test_rank_equals_a_dense_pagerank(spark):
    rng = random.Random(7)
    pairs = {(a, b) for a, b in ((rng.randrange(60), int(60 * rng.random() ** 3)) for _ in range(200)) if a != b}
    links, seeds = sorted(pairs | {(b, a) for a, b in pairs}), [0, 5, 17, 99]
    move = np.zeros((60, 60))
    for a, b in links:
        move[b, a] = 1
    degree = move.sum(axis=0)
    start = np.array([degree[i] if i in seeds else 0.0 for i in range(60)])
    move = move / np.maximum(degree, 1) * DAMPING
    move[[s for s in seeds if s < 60]] = 0
    exact = (np.linalg.solve(np.eye(60) - move, start) - start) / np.maximum(degree, 1)
    with Scratch(spark) as scratch:
        hosts = spark.createDataFrame([(str(s),) for s in seeds], "host string")
        edges = spark.createDataFrame([(str(a), str(b)) for a, b in links], "source string, target string")
        got = {int(r.host): r["rank"] for r in rank_from(hosts, edges, scratch).collect()}
        assert rank_from(hosts.limit(0), edges, scratch).where("rank > 0").isEmpty() and rank_from(hosts, edges.limit(0), scratch).isEmpty()
    assert set(got) == {a for a, _ in links}
    # what is never passed on is at most SETTLED a link, and would fade by DAMPING at each step
    assert all(-1e-9 <= exact[h] - r <= SETTLED * DAMPING / (1 - DAMPING) for h, r in got.items())


def test_a_sample_is_bounded_and_the_same_in_any_order(spark):
    rows = spark.range(5000).select("id")
    some = {r.id for r in smallest_hashes(rows, 300).collect()}
    assert 250 < len(some) <= 300 and some == {r.id for r in smallest_hashes(rows.repartition(7), 300).collect()}
    assert smallest_hashes(rows, 5000).count() == 5000 and smallest_hashes(rows.limit(0), 10).count() == 0
    assert smallest_hashes(spark.createDataFrame([(1,)] * 50, "id long"), 20).count() == 20
