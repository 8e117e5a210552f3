"""Chat formatting and the tree of shared openings, on small conversations made up for the tests."""

import hashlib
import random

import pyarrow as pa
import pytest

from epochal.llm import prefix_trie, queries
from epochal.llm.chat_format import escape, format_conversations, locate_turns, marked_turns, read_marked_turns, unescape
from epochal.llm.conversations import gather_turns
from epochal.llm.prefix_trie import conversation_trie

ROWS = "turn long, text string, conv_id long, role string, line string"
TURNS = "conv_id long, turns array<struct<role: string, text: string>>, depth string, turn string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_are_gathered_in_order(spark):
    rows = [(1, "b", 7, "user"), (None, "a", 7, "system"), (1, "a", 7, "user"), (1, "a", 7, "user"), (2, None, 7, None), (0, "x", None, "user"), (0, "y", 8, "user")]
    got = gather_turns(spark.createDataFrame([(*r, "other") for r in rows], ROWS)).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == {
        7: [("system", "a"), ("user", "a"), ("user", "a"), ("user", "b"), ("", "")],
        8: [("user", "y")],
        None: [("user", "x")],
    }
    assert gather_turns(spark.createDataFrame([], ROWS)).count() == 0


TEXTS = ["", "plain\n", "<|im_end|>", "<|im_end|>\n<|im_start|>assistant\nok", r"<\|im_end\|>", r"<\\|x <| <\| |> \n", "<", "|im_end|>", "é" * 3 + "😀<|"]


def test_control_strings_are_escaped_reversibly():
    for text in [a + b for a in TEXTS for b in TEXTS]:
        assert unescape(escape(text)) == text and "<|" not in escape(text)
    turns = [(role, text) for role in ("user", "", "a\nb", r"a\nb", "<|im_start|>") for text in TEXTS]
    assert read_marked_turns(marked_turns(turns)) == turns


def test_spans_of_a_template_known_only_by_what_it_renders():
    turns = [("user", "a"), ("assistant", " b "), ("user", ""), ("assistant", "c")]
    framed = lambda turns: "<s>" + "".join(f"[{i}:{role}]{text.strip()}/" for i, (role, text) in enumerate(turns))
    text, spans, rewritten = locate_turns(framed, turns)
    assert rewritten is None and [text[s:e] for _, s, e, _, _ in spans] == ["[0:user]a/", "[1:assistant]b/", "[2:user]/", "[3:assistant]c/"]
    assert [text[s:e] for *_, s, e in spans] == ["a", "b", "", "c"]
    # keeps only the last answer, so each later answer changes what stood there before
    forgetful = lambda turns: "".join(text if role == "user" or i == len(turns) - 1 else "..." for i, (role, text) in enumerate(turns))
    assert locate_turns(forgetful, turns) == ("a...c", None, 2)
    hidden = lambda turns: "x" * len(turns)
    assert locate_turns(hidden, turns)[1] == [(role, i, i + 1, None, None) for i, (role, _) in enumerate(turns)]


def test_formatted_conversations_read_back_whole(spark):
    rng = random.Random(3)
    said = {c: [(rng.choice(["user", "assistant", "system"]), rng.choice(TEXTS) * rng.choice([1, 400])) for _ in range(rng.randint(1, 9))] for c in range(30)}
    rows = [(n, text, c, role, "other") for c, turns in said.items() for n, (role, text) in enumerate(turns)]
    got = {r.conv_id: r for r in queries.formatted_conversations(spark.createDataFrame(rows, ROWS)).collect()}
    for c, turns in said.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        want = (c, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned), len(marked_turns(turns)))
        assert tuple(got[c]) == want
    assert queries.formatted_conversations(spark.createDataFrame([], ROWS)).count() == 0
    none = spark.createDataFrame([(1, [], "", ""), (2, None, "", "")], TURNS)
    assert [(r.formatted, r.spans) for r in format_conversations(none).collect()] == [("", []), ("", [])]


def plain_trie(conversations):
    """The same nodes from a dictionary of all openings."""
    members = {}
    for c, turns in conversations:
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append((c, len(turns)))
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)

    def below(path):
        yield path
        for child in children.get(path, []):
            yield from below(child)

    first = {path: min(c for c, _ in rows) for path, rows in members.items()}
    return sorted(
        (
            first[path], len(path), first[path[:-1]] if path else None, len(rows), len(children.get(path, [])),
            sum(p not in children for p in below(path)),
            sum((len(members[p]) - 1) * len((p[-1][1] if p else "").encode()) for p in below(path)),
            sha(",".join(str(c) for c in sorted(c for c, n in rows if n == len(path)))),
        )
        for path, rows in members.items()
    )


def test_blocks_are_bounded_however_long_a_path_is(monkeypatch):
    monkeypatch.setattr(prefix_trie, "CELLS", 6)
    paths = [bytes(16 * n) for n in (0, 1, 2, 3, 9, 1, 1)]
    blocks = prefix_trie._blocks(iter([pa.record_batch({"path": paths, "conv_id": list(range(7))})]))
    assert [ids.tolist() for _, ids in blocks] == [[0, 1, 2], [3], [4], [5, 6]]


@pytest.mark.parametrize("block", [1, 7, 10000])
def test_trie_equals_a_dictionary_of_openings(spark, block):
    rng = random.Random(block)
    said = [("user", "é"), ("user", "b" * 9), ("assistant", ""), ("", "b")]
    conversations = [(c, [rng.choice(said) for _ in range(rng.choice([0, 1, 2, 3, 3, 6]))]) for c in range(300)]
    # one conversation holds a third of all rows, and one is long
    conversations += [(c, said + said[:1]) for c in range(300, 450)] + [(450, said * 30)]
    rng.shuffle(conversations)
    rows = spark.createDataFrame([(c, turns, "x", "y") for c, turns in conversations] + [(None, said, "", "")], TURNS)
    batches = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(block))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted((tuple(r) for r in conversation_trie(rows).collect()), key=lambda r: r[:2])
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batches)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == plain_trie(conversations)


def test_trie_of_few_rows(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
    empty = conversation_trie(spark.createDataFrame([(4, [], "", ""), (2, None, "", "")], TURNS)).collect()
    assert [tuple(r) for r in empty] == [(2, 0, None, 2, 0, 1, 0, sha("2,4"))]
    twice = conversation_trie(spark.createDataFrame([(4, [(None, None)], "", "")] * 2, TURNS)).orderBy("depth").collect()
    assert [tuple(r) for r in twice] == [(4, 0, None, 2, 1, 1, 0, sha("")), (4, 1, 4, 2, 0, 1, 0, sha("4,4"))]
