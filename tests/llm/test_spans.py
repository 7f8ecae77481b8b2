"""Personal data and secrets against plain regular expressions; all addresses, numbers and keys are made up."""

import random
import re
import time

from pyspark.sql import functions as F

from loanfeed.llm import personal_data, secret_scan

PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d // 10 + d % 10 for d in twice)) % 10 == 0


def _personal(text):
    found = []
    for kind, pattern in PERSONAL.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and _luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                found.append((kind, m.start(), m.end()))
    return found


TEXTS = [
    None, "", "a@b.c..d@e.f x@y", "a@b.c+d@e.f.", "1.2.3.4.5.6.7.8.9", "000.001.0255.256 1.1.1.1", "4111 1111-1111 1111",
    "4111  1111 1111 1111", "+1 (234) 567-8901 +49", "x" * 60_000, "1" * 60_000, "a.a" * 20_000 + "@b.c", "é 🙂 a@b.co",
    "a@b." + "c." * 20_000 + "x", " ".join(f"u{i}@x.org" for i in range(500)),
]


def test_fixed_formats_match_plain_expressions(spark):
    rnd = random.Random(4)
    texts = TEXTS + ["".join(rnd.choice("a@.1 4-+(2é") for _ in range(60)) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [tuple(s) for s in r["s"]] for r in docs.select("doc_id", personal_data.fixed_spans(F.coalesce("text", F.lit(""))).alias("s")).collect()}
    assert got == {k: _personal(t) for k, t in enumerate(texts)}


def test_names_in_context_are_added_and_other_numbers_are_not(spark):
    texts = ["Ask Dr. Anna Weber, phone 555-123-4567, today"] * 30 + ["isbn 9783161484100 and part 12345678"] * 30 + ["a@b.org"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, spans int")
    found = personal_data.personal_spans(docs, personal_data.learn_spans(docs))
    red = {r["doc_id"]: r["t"] for r in found.select("doc_id", personal_data.redact(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert red[0] == "Ask [NAME], phone [NUMBER], today"
    assert red[30] == texts[30] and red[60] == "[EMAIL]"


def test_numbers_are_found_before_a_word(spark):
    texts = ["phone 555-123-4567 today", "phone 555-123-4567 24h a day", "phone 555-123-4567x", "phone 5551234567" + "1" * 12 + " today"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts * 30)], "doc_id long, text string")
    found = personal_data.personal_spans(docs, personal_data.learn_spans(docs))
    red = {r["doc_id"]: r["t"] for r in found.select("doc_id", personal_data.redact(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert [red[k] for k in range(4)] == ["phone [NUMBER] today", "phone [NUMBER] 24h a day", *texts[2:]]


def test_names_without_a_title_are_found(spark):
    # Made-up people.
    texts = ["please contact Maria Garcia today", "then Hans-Peter von Weber left", "and María García López came", "Ask Dr. Anna Maria Schmidt, please",
             "the John Brown University opened", "in Paul Street", "Maria went to Berlin", "Annabel Lee"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts * 30)], "doc_id long, text string")
    found = personal_data.personal_spans(docs, personal_data.learn_spans(docs))
    red = {r["doc_id"]: r["t"] for r in found.select("doc_id", personal_data.redact(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert [red[k] for k in range(8)] == ["please contact [NAME] today", "then [NAME] left", "and [NAME] came", "Ask [NAME], please", *texts[4:]]


def test_names_outside_the_lists_are_found_by_what_comes_before_them(spark):
    # Made-up people, and places, offices and brands with capitals.
    people = ["call Wei Zhang now", "ask Priya Raghunathan today", "Dear Oluwaseun Adeyemi, we", "please contact Yuki O'Hara-Tanaka by noon",
              "Regards,\nNguyễn Thảo", "bitte Kontaktieren Mehmet Yıldız heute", "named Omar bin Khalid who"]
    others = ["Saint Thomas Aquinas", "call Customer Service now", "contact Human Resources today", "Dear Hiring Manager, we", "in Elm Street near Grand Plaza",
              "the Apache License and the General Public License", "recall Blue Ocean waves", "Sankt Peter Ording", "call Berlin today"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate((people + others) * 30)], "doc_id long, text string")
    found = personal_data.personal_spans(docs, personal_data.learn_spans(docs))
    red = {r["doc_id"]: r["t"] for r in found.select("doc_id", personal_data.redact(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert [red[k] for k in range(len(people))] == ["call [NAME] now", "ask [NAME] today", "Dear [NAME], we", "please contact [NAME] by noon",
                                                    "Regards,\n[NAME]", "bitte Kontaktieren [NAME] heute", "named [NAME] who"]
    assert [red[k + len(people)] for k in range(len(others))] == others


def test_redaction_joins_overlapping_spans(spark):
    spans = "array<struct<kind: string, start: int, end: int>>"
    rows = [(1, "é23456789", [("ip", 4, 6), ("card", 1, 5), ("phone", 6, 7)]), (2, "abc", []), (3, None, [])]
    got = spark.createDataFrame(rows, f"id int, text string, spans {spans}").select("id", personal_data.redact(F.col("text"), F.col("spans")).alias("t"))
    assert {r["id"]: r["t"] for r in got.collect()} == {1: "é[CARD][PHONE]89", 2: "abc", 3: None}


def test_redaction_equals_a_loop_over_spans(spark):
    rnd = random.Random(11)
    rows = []
    for k in range(60):
        text = "".join(rnd.choice("aé🙂 \n") for _ in range(rnd.choice([5, 1023, 1024, 1025, 5000])))
        spans = sorted((b := rnd.randrange(len(text)), min(len(text), b + rnd.choice([1, 3, 700, 2500])), rnd.choice(["ip", "card"])) for _ in range(rnd.choice([0, 1, 6, 600])))
        rows.append((k, text, [(kind, a, b) for a, b, kind in rnd.sample(spans, len(spans))]))
    expected = {}
    for k, text, spans in rows:
        out, at = "", 0
        for a, b, kind in sorted((a, b, kind) for kind, a, b in spans):
            out += text[at:a] + f"[{kind.upper()}]" if a >= at else ""
            at = max(at, b)
        expected[k] = out + text[at:]
    docs = spark.createDataFrame(rows, "id int, text string, spans array<struct<kind: string, start: int, end: int>>")
    assert {r["id"]: r["t"] for r in docs.select("id", personal_data.redact(F.col("text"), F.col("spans")).alias("t")).collect()} == expected


def test_time_grows_in_proportion_to_matches(spark):
    def seconds(n):
        docs = spark.createDataFrame([(1, " ".join(f"10.{i % 250}.7.{i % 99} call 555-123-{i % 9000 + 1000}," for i in range(n)))], "doc_id long, text string")
        began = time.monotonic()
        found = personal_data.personal_spans(docs, personal_data.SpanClassifier(5.0, {"0:1": 1.0}))
        row = found.select(F.size("spans").alias("n"), personal_data.redact(F.col("text"), F.col("spans")).alias("t")).first()
        assert row["n"] == 2 * n and row["t"] == " ".join(["[IP] call [NUMBER],"] * n)
        return time.monotonic() - began

    seconds(100)
    few, many = seconds(10_000), seconds(100_000)
    assert many < 20 * few + 5, (few, many)


def test_no_documents_no_spans(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.personal_spans(docs, personal_data.learn_spans(docs)).collect() == []


ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def _secrets(text):
    found = [("assign", m.start(), m.end()) for m in re.finditer(ASSIGN, text, re.ASCII) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: s[1])


def test_known_secret_formats_match_plain_expressions():
    rnd = random.Random(8)
    bits = ["token", "Api_Key", "PASSWD", "secret", "ſecret", " ", "=", ":", "'", '"', "AKIA", "AB12CD34EF56GH78", "deadbeef01", "xyz", "\n", "a", "-"]
    for _ in range(3000):
        text = "".join(rnd.choice(bits) for _ in range(rnd.randint(0, 14)))
        assert [s for s in secret_scan.find(text) if s[0] != "entropy"] == _secrets(text), text


def test_random_strings_are_secrets_and_words_are_not(spark):
    rnd = random.Random(9)
    keys = ["".join(rnd.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(40)) for _ in range(200)]
    assert sum(secret_scan.is_random(k) for k in keys) > 190
    plain = ["thanredingtionalityandmore", "some-file-name-that-is-long", "123456789012345678901234", "123e4567-e89b-12d3-a456-426614174000", "release-notes-2024-12-01", "a1" * 20]
    assert not any(secret_scan.is_random(t) for t in plain)
    docs = spark.createDataFrame([(1, f"key {keys[0]} end"), (2, None), (3, ""), (4, "A1b2" * 100_000)], "doc_id long, text string")
    got = {r["doc_id"]: [tuple(s) for s in r["s"]] for r in docs.select("doc_id", secret_scan.secrets(F.col("text")).alias("s")).collect()}
    assert got == {1: [("entropy", 4, 44)], 2: [], 3: [], 4: []}


def test_short_keys_of_one_letter_case_are_secrets():
    # Made-up keys.
    rnd = random.Random(10)
    for letters, shares in (("abcdefghijklmnopqrstuvwxyz0123456789", (0.93, 0.97, 0.99)), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", (0.83, 0.91, 0.97))):
        for size, share in zip((20, 24, 32), shares, strict=True):
            keys = ["".join(rnd.choices(letters, k=size)) for _ in range(1000)]
            assert sum(map(secret_scan.is_random, keys)) > 1000 * share, (letters, size)
    plain = ["internationalization2024", "version12release3version4", "aaaa1111bbbb2222cccc3333", "20240131t120000z20240201"]
    assert not any(secret_scan.is_random(t) for t in plain)


def test_window_entropy_equals_a_count_of_each_window():
    from collections import Counter
    from math import log2

    text, letters = "aab1bcaX0cab2accab9d", frozenset("abc0129d")
    windows = [text[i : i + 6] for i in range(len(text) - 5) if set(text[i : i + 6]) <= letters]
    expected = max(-sum(n / 6 * log2(n / 6) for n in Counter(w).values()) for w in windows)
    assert abs(secret_scan.most_random_window(text, letters, 6) - expected) < 1e-9
