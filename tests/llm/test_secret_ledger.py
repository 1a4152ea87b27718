"""Secrets found through the ledger, against Python's own matching. All credentials here are made up for the test."""

import random
import re

from hubspan.llm.secret_ledger import BASE_RULES, RULES, Rule, find_secrets

PATTERNS = {
    "assign": (r"""(?:(?i:(?a:password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
PARTS = ["password", "ToKen", "API_key", " ", ":", "=", '"', "'", "secret", "AKIA", "Q7" * 8, "AKIA" + "Z9" * 7, "0af3" * 4,
         "0af3" * 3, "é日𝄞", "\n", "abcdefghijkl", "x-y", "passwd=", "-----BEGIN RSA PRIVATE KEY-----", "://me:pw@host"]


def expected(text):
    spans = []
    for n, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        spans += [(m.start(), n, kind, m.end()) for m in re.finditer(pattern, text) if len(m.group(group)) >= least]
    return [(start, kind, end) for start, _, kind, end in sorted(spans)]


def test_spans_equal_a_plain_scan(frame):
    rng = random.Random(3)
    rows = [(1, None), (2, ""), (3, "token: secret: abcdefghijklmnop"), (3, "another version of path 3"), (4, "a" * 100_000)]
    rows += [(10 + i, "".join(rng.choices(PARTS, k=rng.randrange(40)))) for i in range(300)]
    rows += rows[-3:]  # copies
    found = find_secrets(frame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    base = {r.kind for r in BASE_RULES}
    plain = lambda r: [tuple(s) for s in r.secrets if s["kind"] in base]
    assert sorted((r.doc_id, plain(r)) for r in found) == sorted((i, expected(t or "")) for i, t in rows)
    assert any(s["kind"] == "private_key" for r in found for s in r.secrets)


def test_only_new_content_and_new_rules_are_scanned(spark, frame, tmp_path):
    ledger = str(tmp_path / "ledger")
    pairs = lambda: spark.read.parquet(ledger).count()
    first = [("a.txt", 1, "password = hunter2hunter2"), ("b.txt", 1, "password = hunter2hunter2"), ("c.txt", 1, "clean")]
    schema = "path string, version int, text string"
    find_secrets(frame(first, schema), ledger, BASE_RULES)
    assert pairs() == 2 * 3  # two contents, three rules
    more = first + [("c.txt", 2, "now with AKIA" + "A1" * 8)]
    found = find_secrets(frame(more, schema), ledger, BASE_RULES).collect()
    assert pairs() == 3 * 3
    kinds = {(r.path, r.version): [s["kind"] for s in r.secrets] for r in found}
    assert kinds == {("a.txt", 1): ["assign"], ("b.txt", 1): ["assign"], ("c.txt", 1): [], ("c.txt", 2): ["access"]}
    changed = (Rule("assign", 2, "hunter2"), *BASE_RULES[1:])
    found = find_secrets(frame(more, schema), ledger, changed).collect()
    assert pairs() == 3 * 4
    assert sorted(len(r.secrets) for r in found) == [0, 1, 2, 2]


def test_empty_table_and_clashing_columns(frame):
    assert find_secrets(frame([], "doc_id long, text string"), rules=RULES).collect() == []
    row = find_secrets(frame([(1, "x", 2, "no secret here", 3)], "kind int, spans string, blob int, text string, nth int")).first()
    assert row.asDict() == {"kind": 1, "spans": "x", "nth": 3, "secrets": []}
