"""Secret spans against the patterns run over every text.  All credentials here are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from playmart.llm.secret_scan import RULES, candidates, find_secrets, redact, trigram_query


def plain_spans(text):
    spans = []
    for k, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern, text or ""):
            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                spans.append((m.start(), k, m.end()))
    return [(RULES[k].kind, a, b) for a, k, b in sorted(spans)]


def test_equals_full_scan(spark):
    rng = random.Random(3)
    parts = ["PassWord", "token", "api_key", "apikey", "secret", ": ", "=", '"', "'", " ", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "xyz-12_9", "é😀", "\n", "ghp_" + "a1" * 20, "ſecret=abcdefgh1", "-----BEGIN RSA PRIVATE KEY-----"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(400)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r[0]: [tuple(s) for s in r[1]] for r in find_secrets(docs).select("row.doc_id", "found").collect()}
    assert [got[i] for i in range(len(texts))] == [plain_spans(t) for t in texts]


def test_private_keys_are_found_whole():
    pattern = re.compile(next(r.pattern for r in RULES if r.kind == "private_key"))
    lines = ["MIIEowIBAAKCAQEA" + "b3/+" * 12, "Zx9/" * 16, "Ab3="]
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B2C", ""]
    for label in ("RSA PRIVATE KEY", "PRIVATE KEY", "PGP PRIVATE KEY BLOCK"):
        for body in (lines, headers + lines):
            for end in ("\n", "\r\n", "\\n", "\\\\n", '\\n" +\n  "'):
                for last in ([f"-----END {label}-----"], []):
                    key = end.join([f"-----BEGIN {label}-----", *body, *last])
                    for after in ('", "id": 1', "\nThe next words stay.", "\n\nNext\n"):
                        found = pattern.search("x " + key + after)
                        assert found and found[0] == key, (key, found)
    begin = "-----BEGIN PRIVATE KEY-----"
    for prose in (" is the first line\nNote: it has no key", "\nThe file ends here"):
        assert pattern.search(begin + prose)[0] == begin
    assert [m[0] for m in pattern.finditer(f"{begin} or {begin}\nAb3=\n-----END PRIVATE KEY-----")] == [begin, f"{begin}\nAb3=\n-----END PRIVATE KEY-----"]


def test_queries_ask_for_what_a_match_must_hold():
    assert trigram_query("abcd") == ("and", ("abc", "bcd"))
    assert trigram_query("abc|xyz") == ("or", ("abc", "xyz"))
    assert trigram_query("(abc)?[0-9]+") is None
    assert candidates(None, {}, 2).all()


def test_redaction_covers_overlaps(spark):
    docs = spark.createDataFrame([(1, "é key token=" + "0a" * 20 + " end", "x"), (2, None, "x"), (3, "clean", "x")], "doc_id bigint, text string, found string")
    rows = find_secrets(docs, docs.columns).select("row.doc_id", F.col("row.text").alias("text"), "found")
    got = {r.doc_id: r.t for r in rows.select("doc_id", redact("text", "found").alias("t")).collect()}
    assert got == {1: "é key [secret] end", 2: None, 3: "clean"}


def test_odd_rows(odd_docs, no_docs):
    assert find_secrets(odd_docs).count() == odd_docs.count()
    assert find_secrets(no_docs).count() == 0
