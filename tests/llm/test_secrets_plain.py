"""The secret scan against Python's own search. Every credential here is made up for the tests."""

import random
import re
import time

from epochal.llm.secrets import SCOPE, WEAK, scan_secrets

DOCS = "doc_id long, text string, row string, strong string"
PLAIN = {
    "assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
ROLE = {"assign": "secret", "hex": "secret", "access": "identifier"} | {n: r for n, r, _ in WEAK}


def plain_strong(text):
    return sorted((m.start(), m.end(), kind) for kind, (pattern, group, least) in PLAIN.items() for m in re.finditer(pattern, text) if len(m[group]) >= least)


def plain_weak(text, strong):
    weak = [(m.start(), m.end(), name) for name, _, pattern in WEAK for m in re.finditer(pattern, text)]

    def partner(a, b):
        secrets = (ROLE[a[2]] == "secret") + (ROLE[b[2]] == "secret")
        return secrets == 1 and (0 <= a[0] - b[1] <= SCOPE or 0 <= b[0] - a[1] <= SCOPE)

    return sorted(a for a in weak if any(partner(a, b) for b in strong + weak))


def scan(spark, texts):
    found = scan_secrets(spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)).collect()
    return {r.doc_id: ([tuple(s) for s in r.strong], [tuple(s) for s in r.weak]) for r in found}


def test_all_spans_equal_a_plain_search(spark):
    rng = random.Random(6)
    chars = "abcdefABCDEFGHIJ0123456789+/-_"
    parts = [
        lambda: "".join(rng.choices(chars, k=rng.choice([8, 15, 32, 60]))),
        lambda: "AKIA" + "".join(rng.choices("ABCDEFGH0123", k=rng.choice([5, 14, 16, 40]))),
        lambda: "".join(rng.choices("0123456789abcdef", k=rng.choice([15, 16, 64]))),
        lambda: rng.choice(["password", "Token:", "api_key", "secret"]) + rng.choice(["=", ": ", "", " = '"]),
        lambda: rng.choice(["account=team.one", "https://example.com/" + "".join(rng.choices(chars, k=50)), "host: db.example", "user: me"]),
        lambda: "ünï 😀 word " * rng.choice([1, 3, 12, 30]),
        lambda: rng.choice([" ", "\n", "'", '"', ";"]),
    ]
    texts = ["".join(rng.choice(parts)() + rng.choice(["", " "]) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    want = {i: (plain_strong(t), plain_weak(t, plain_strong(t))) for i, t in enumerate(texts)}
    assert scan(spark, texts) == want
    assert sum(bool(weak) for _, weak in want.values()) > 20


def test_no_part_completes_itself(spark):
    path = "aB3" * 20
    texts = [f"see https://example.com/{path} there", f"AKIA{'Z9' * 30}a", f"https://example.com/{path} account=team"]
    got = scan(spark, texts)
    assert got[0] == ([], []) and got[1][1] == []
    assert {kind for _, _, kind in got[2][1]} == {"secret_value", "identifier"}


def test_time_grows_with_the_text(spark):
    scan(spark, ["token=abcdefghijklmnop"])
    text = "a decade of faded prose, token=abcdefghijklmnop and deadbeefdeadbeef0 " * 14000
    started = time.monotonic()
    (strong, _), = scan(spark, [text]).values()
    assert len(strong) == 28000 and time.monotonic() - started < 60
