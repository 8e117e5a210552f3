"""The corpus operators on small rows, against plain restatements. All texts and credentials are made up."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from epochal.llm.bpe import SPLIT, decode, encode, encoder_of, parse_ranks
from epochal.llm.components import connected_components
from epochal.llm.decontaminate import find_benchmark_passages
from epochal.llm.embedding_dedup import embedding_groups
from epochal.llm.language_model import score_documents
from epochal.llm.line_dedup import dedup_lines
from epochal.llm.passage_dedup import shared_passages
from epochal.llm.quality import fit_quality_model
from epochal.llm.secrets import scan_secrets
from epochal.llm.simhash_dedup import covering_masks, simhash_groups
from epochal.llm.url_trust import judge_urls
from epochal.session import Scratch

DOCS = "doc_id long, text string, line string, n string"


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_lines_stay_in_the_smallest_document_only(spark, empty):
    rows = [(1, "A shared line \nshort\nown one here"), (2, "\ta shared LINE\nshort"), (2, "a shared line"), (3, None), (None, "a shared line"), (4, "")]
    got = dedup_lines(spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS))
    assert sorted((r.doc_id or 0, r.text, r.n_lines, r.n_dropped, r.line) for r in got.collect()) == [
        (0, "", 1, 1, "x"), (1, rows[0][1], 3, 0, "x"), (2, "", 1, 1, "x"), (2, "short", 2, 1, "x"), (3, "", 1, 0, "x"), (4, "", 1, 0, "x"),
    ]
    assert dedup_lines(empty).count() == 0


def test_masks_cover_every_pair_within_the_radius():
    masks, rng = covering_masks(3), random.Random(1)
    for _ in range(2000):
        differ = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(m & differ == 0 for m in masks)


def test_near_duplicates_share_a_component(spark, empty):
    text = words(1, 400)
    rows = [(5, text), (2, text), (9, words(2, 400)), (7, None), (8, ""), (2, text), (None, words(3, 50))]
    got = simhash_groups(spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got if r.doc_id) == [(2, 2), (2, 2), (5, 2), (7, 7), (8, 7), (9, 9)]
    assert len(got) == 7 and simhash_groups(empty).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(5, 5)]
    with Scratch(spark) as scratch:
        got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long"), scratch).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 140)}}


def test_byte_pairs_equal_the_library_and_come_back(spark):
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=parse_ranks(vocabulary), special_tokens={})
    rng = random.Random(2)
    texts = ["", "a" * 5000, "the " * 50 + "  \n", *("".join(rng.choices("abthe  \n'sX9é中<|>", k=200)) for _ in range(50))]
    for t in texts:
        assert np.frombuffer(encoder_of(vocabulary).encode(t), np.int32).tolist() == library.encode_ordinary(t)
    docs = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in decode(encode(docs, vocabulary), vocabulary).collect())


def test_weak_secrets_need_a_partner(spark, empty):
    random_value = "aB3" + "xY9z" * 10
    rows = [(1, f"user=alice {random_value}"), (2, random_value), (3, "password: abcdefghijkl"), (4, None), (5, f"user=bob {'. ' * 300}{random_value}")]
    got = {r.doc_id: r for r in scan_secrets(spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)).collect()}
    assert [s.kind for s in got[1].weak] == ["identifier", "secret_value"]
    assert not got[2].weak and not got[4].weak and not got[5].weak
    assert [(s.start, s.end, s.kind) for s in got[3].strong] == [(0, 22, "assign")]
    assert scan_secrets(empty).count() == 0


def test_long_parts_of_a_credential_are_whole_and_linked(spark):
    # made up for the test
    key = "aB3" + "xY9z" * 20 + "Qw1=="
    address, account = "https://" + "long.example/" * 30, "account=" + "name" * 30
    rows = [(1, f"{account} {key}"), (2, f"{address} {key}"), (3, f"{address} {'. ' * 101}{key}"), (4, f"{key} {'. ' * 90}{address}")]
    got = {r.doc_id: [(s.start, s.end, s.kind) for s in r.weak] for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for doc, kind, part in ((1, "identifier", account), (2, "endpoint", address)):
        assert got[doc] == [(0, len(part), kind), (len(part) + 1, len(part) + 1 + len(key), "secret_value")]
    assert got[3] == [] and [kind for _, _, kind in got[4]] == ["secret_value", "endpoint"]


def test_benchmark_passages_are_found_despite_replaced_words(spark, empty):
    item = words(4, 30).split()
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    docs = [(1, f"{words(5, 40)} {' '.join(changed)} {words(6, 40)}"), (2, words(7, 100)), (3, None), (None, " ".join(item).upper())]
    benchmark = spark.createDataFrame([(8, " ".join(item)), (9, " ".join(item)), (7, None), (6, "too short")], "item_id long, text string")
    found = find_benchmark_passages(spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS), benchmark)
    assert {(r.doc_id, r.item_id, r.word) for r in found.collect()} == {(1, 8, 40), (None, 8, 0)}
    assert find_benchmark_passages(empty, benchmark).count() == 0


def test_shared_passages_are_whole(spark, empty):
    passage = words(8, 80)
    docs = [(1, f"{words(9, 60)} {passage} {words(10, 60)}"), (2, f"{passage} {words(11, 90)}"), (3, words(12, 200)), (4, None), (5, " ".join(passage.split()[:40]))]
    got = shared_passages(spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS)).collect()
    assert sorted(map(tuple, got)) == [(1, 60, 140), (2, 0, 80)]
    assert shared_passages(empty).count() == 0


def test_passages_are_found_among_holders_of_their_parts(spark):
    docs = []
    for p in range(20):
        passage = words(1000 + p, 60).split()
        held = [passage, passage, *[passage[15:]] * 20, *[passage[:45]] * 20]
        docs += [(100 * p + i, f"{words(9000 + 100 * p + i, 30)} {' '.join(part)} {words(50_000 + 100 * p + i, 30)}") for i, part in enumerate(held)]
    got = shared_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(100 * p + i, 30, 90) for p in range(20) for i in (0, 1)]


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 16))
    near = base[:20] + rng.standard_normal((20, 16)) * 0.01
    rows = [(i, v.tolist(), i % 2 if i < 60 else (i - 60) % 2) for i, v in enumerate(np.concatenate((base, near)))]
    rows += [(90, None, 1), (91, [0.0] * 16, 1), (92, rows[0][1], None), (93, rows[0][1], 0), (94, [float("nan")] * 16, 0)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    want = {i: (0, i) for i, _, _ in rows} | {i: (1, i) for i in range(20)} | {i + 60: (1, i) for i in range(20)}
    assert got == want | {0: (2, 0), 60: (2, 0), 93: (2, 0)}


def test_a_large_group_of_distinct_vectors_keeps_its_links(spark):
    rng = np.random.default_rng(5)
    centre, others = rng.standard_normal(64), rng.standard_normal((2000, 64))
    group = centre + rng.standard_normal((1000, 64)) * 0.1
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate((group, others)))]
    unit = group / np.linalg.norm(group, axis=1, keepdims=True)
    links = int((unit @ unit.T >= 0.98).sum()) - len(group)
    for part in (rows, rows[:1000]):
        got = embedding_groups(spark.createDataFrame(part, "vec_id long, embedding array<double>, label int")).collect()
        assert links > 500_000 and 0.99 * links <= sum(r.n_links for r in got) <= links


def test_quality_model_tells_shouting_from_prose(spark, empty):
    rows = [(i, words(i, 40) if i % 3 else words(i, 40).upper().replace(" ", "!! ")) for i in range(120)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(80)] + [(200, None)], "doc_id long, quality int")
    scores = docs.select("doc_id", fit_quality_model(docs, labels).score("text").alias("score")).where("doc_id >= 80").collect()
    assert all((r.score > 0.5) == (r.doc_id % 3 > 0) for r in scores)
    assert docs.select(fit_quality_model(empty, labels).score("text").alias("s")).first().s == 0.5


def test_rules_and_links_judge_urls(spark):
    rules = {"good.com/": "allow", "bad.net/": "block"}
    pages = [(1, "http://GOOD.com/x?q", None), (2, "https://bad.net/", ""), (3, "http://linker.org/a#b", '<a href="http://bad.net/x">'), (4, None, None), (5, "http://calm.org/", "")]
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert got == {
        1: ("good.com", "/x", "good.com/", "allow"), 2: ("bad.net", "/", "bad.net/", "block"), 3: ("linker.org", "/a", None, "block"),
        4: ("", "", None, "allow"), 5: ("calm.org", "/", None, "allow"),
    }


def test_all_hosts_that_link_to_a_blocked_one_are_blocked(spark):
    link = '<a href="http://bad.net/x"> <a href="http://calm.org/">'
    pages = [(0, "http://bad.net/", ""), (1, "http://calm.org/", ""), *[(i, f"http://linker{i}.org/", link) for i in range(2, 14)]]
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), {"bad.net/": "block"}).collect()}
    assert got == {i: "allow" if i == 1 else "block" for i in range(14)}


def test_a_suffix_that_many_share_links_nobody(spark):
    """The hosts are made up for the test."""
    hosts = ["bad.co.uk", "www.bad.co.uk", "fine.co.uk", "other.co.uk"]
    pages = spark.createDataFrame([(i, f"http://{h}/", "") for i, h in enumerate(hosts)], "page_id long, url string, html string")
    got = {r.host: r.verdict for r in judge_urls(pages, {"bad.co.uk/": "block"}).collect()}
    assert got == {"bad.co.uk": "block", "www.bad.co.uk": "block", "fine.co.uk": "allow", "other.co.uk": "allow"}


def test_every_training_document_teaches(spark):
    from pyspark.sql import functions as F

    for i in range(3):
        got = score_documents(spark.createDataFrame([(i, "a b " * 4000)], "doc_id long, text string"), F.lit(True)).first()
        assert got.score > 0.8 * got.base_score


def test_unknown_words_are_less_likely_than_rare_ones(spark):
    from pyspark.sql import functions as F

    known = sorted(set(words(20, 6000).split()))
    rows = [(1, " ".join(known)), (2, " ".join(known[-20:])), (3, words(21, 20))]
    got = {r.doc_id: r.score for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") == 1).collect()}
    assert got[3] < got[2]


def test_base_scores_and_a_model_that_beats_them(spark, empty):
    from pyspark.sql import functions as F

    rows = [(1, "a b A"), (2, "b c"), (3, None), (4, "a z")]
    got = {r.doc_id: r for r in score_documents(spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS), F.col("doc_id") < 4).collect()}
    # a 2, b 2, c 1 and three ends: 8 tokens, 4 of them distinct
    assert (got[4].n_tokens, got[4].n_known, got[4].train_tokens) == (3, 2, 8)
    assert got[4].base_score == pytest.approx(np.log10(3 / 13) + np.log10(1 / 13) + np.log10(4 / 13))
    assert all(np.isfinite(r.score) and r.score < 0 for r in got.values())
    assert score_documents(empty, F.lit(True)).count() == 0
