"""Near-duplicates, fingerprints, rules, mixes, pieces and chats against brute-force versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from loanfeed.llm import chat_format, lexicon_match, quality_rules, sentencepiece_codec, simhash, source_mix
from loanfeed.llm.piece_transducer import Transducer, Vocabulary

WORD = r"[^\x20\x09-\x0D]+"


def _docs(spark, rows, extra=""):
    return spark.createDataFrame(rows, f"doc_id long, text string{extra}")


def _fingerprint(text):
    words = re.findall(WORD, "".join(c.lower() if c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_fingerprints(spark):
    texts = [None, "", " \n", "A", "A b", "a B c\x0bd É", "x y z " * 30_000, " nbsp stays"]
    got = {r["id"]: r["f"] for r in _docs(spark, list(enumerate(texts))).select(F.col("doc_id").alias("id"), simhash.fingerprint(F.col("text")).alias("f")).collect()}
    assert {k: v % 2**64 for k, v in got.items()} == {k: _fingerprint(t) for k, t in enumerate(texts)}


def test_every_close_pair_of_fingerprints_is_linked(spark):
    # Made-up fingerprints: clusters of values a few bits from a centre, so that buckets are crowded.
    rnd = random.Random(2)
    values = set()
    for _ in range(12):
        centre = rnd.getrandbits(64)
        for _ in range(40):
            values.add(centre ^ sum({1 << rnd.randrange(64) for _ in range(rnd.randint(0, 3))}))
    values = sorted(values)
    for bits in (0, 1, 2):
        parent = {v: v for v in values}

        def find(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for i, a in enumerate(values):
            for b in values[:i]:
                if (a ^ b).bit_count() <= bits:
                    parent[find(a)] = find(b)
        signed = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "fp long")
        linked = {v: v for v in values}

        def root(x):
            while linked[x] != x:
                x = linked[x]
            return x

        for r in simhash.similar_fingerprints(signed, bits).collect():
            a, b = r["a"] % 2**64, r["b"] % 2**64
            assert find(a) == find(b)
            linked[root(a)] = root(b)
        assert len({root(v) for v in values}) == len({find(v) for v in values}), bits


def test_near_duplicate_groups_take_the_least_id(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(7, text, 1), (3, text.upper(), 1), (9, "something else entirely here now", 1), (9, None, 1), (5, None, 1), (4, "", 1), (None, text, 1)]
    got = simhash.near_duplicates(_docs(spark, rows, ", component_id int")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == [(3, 3), (4, 4), (5, 4), (7, 3), (9, 4), (9, 9)]
    assert simhash.near_duplicates(_docs(spark, [])).collect() == []


def _measures(text):
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_measures(spark):
    rnd = random.Random(3)
    texts = [None, "", "\n\n", "a b c d e f g h", "a " * 9, "é # x\n \nx\nx\n\x0b\n"]
    texts += ["".join(rnd.choice(["a ", "b ", "c\n", "| ", "d\t"]) for _ in range(rnd.randint(5, 60))) for _ in range(300)]
    texts.append(" ".join(str(i % 7000) for i in range(14_000)))
    got = quality_rules.measure(_docs(spark, list(enumerate(texts)))).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in got} == {k: _measures(t) for k, t in enumerate(texts)}


def test_rules_keep_prose_and_name_what_fails(spark):
    prose = "The owner of the house went to the market and bought bread for a friend who was ill that day and then returned home. "
    table = " | ".join(f"w{i}" for i in range(80))
    rows = [(1, prose), (2, table), (3, prose.upper()), (4, None)]
    rules = quality_rules.BASE_RULES + quality_rules.RULES
    got = {r["doc_id"]: r["f"] for r in quality_rules.measure(_docs(spark, rows)).select("doc_id", quality_rules.failed(rules).alias("f")).collect()}
    assert got == {1: [], 2: ["many_symbols", "no_stop_words"], 3: ["upper_case"], 4: ["too_short"]}


def test_texts_of_a_rare_language_have_fingerprints_of_their_own(spark):
    # Made-up words: 1 % of the texts share only the year with the others.
    rnd = random.Random(6)
    texts = [" ".join(rnd.choices([f"w{i}" for i in range(400)], k=40)) + " 2024" * (k % 20 == 0) for k in range(594)]
    rare = [" ".join(rnd.choices([f"r{i}" for i in range(400)], k=40)) + " 2024" for _ in range(6)]
    known = lexicon_match.lexicon(_docs(spark, list(enumerate(texts + rare))))
    edited = [t.rsplit(" ", 11)[0] + " 2024" for t in rare]
    got = _docs(spark, list(enumerate(rare + edited))).select("doc_id", lexicon_match.fingerprint(F.col("text"), known).alias("f")).collect()
    assert len({tuple(r["f"]) for r in got}) == 12


def test_edited_copies_are_nearer_than_other_documents(spark):
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rnd.choices(words, k=rnd.randint(20, 80))) for _ in range(300)] + [None, "", "é", "same text", "same text"]
    keys = rnd.sample(range(-10**15, 10**15), len(texts))
    got = {r["doc_id"]: r for r in lexicon_match.edit_likeness(_docs(spark, [*zip(keys, texts, strict=True), (None, "no key")])).collect()}
    order = sorted(zip(keys, texts, strict=True), reverse=True)
    nearer = 0
    for (k, a), (_, b) in zip(order, order[1:] + order[:1], strict=True):
        a, b = a or "", b or ""
        edited = a[: len(a) - len(a) // 2] + b[: len(a) // 2]
        assert (got[k]["n_chars"], got[k]["edited_sha256"]) == (len(a), hashlib.sha256(edited.encode()).hexdigest())
        assert got[k]["fingerprint"] != got[k]["edited_fingerprint"] or got[k]["near_edited"] == 1
        nearer += got[k]["near_edited"] > got[k]["near_next"]
    assert len(got) == len(texts) and nearer > 0.85 * len(texts)
    assert got[keys[-1]]["fingerprint"] == got[keys[-2]]["fingerprint"]


def test_one_document_follows_itself_and_repeated_keys_stay(spark):
    got = lexicon_match.edit_likeness(_docs(spark, [(1, "abcd"), (1, "abcd")])).collect()
    assert [r["edited_sha256"] for r in got] == [hashlib.sha256(b"abab").hexdigest()] * 2
    assert lexicon_match.edit_likeness(_docs(spark, [])).collect() == []


def test_mix_meets_targets_and_limits(spark):
    # One source holds most of all words, one is tiny, one has no name, one is empty.
    rnd = random.Random(6)
    rows = [(k, "w " * rnd.randint(0, 40), rnd.choice(["big"] * 20 + ["a", "tiny", None])) for k in range(3000)] + [(9999, None, "void"), (9998, " ", "void")]
    docs = _docs(spark, rows, ", source string")
    args = dict(shard_words=5000)
    got = {r["doc_id"]: r for r in source_mix.mix(docs, **args).collect()}
    assert got == {r["doc_id"]: r for r in source_mix.mix(docs.repartition(7), **args).collect()}
    size, taken = Counter(), Counter()
    for k, text, source in rows:
        assert got[k]["size"] == len((text or "").split()) and 0 <= got[k]["taken"] <= 3 * got[k]["size"]
        size[source] += got[k]["size"]
        taken[source] += got[k]["taken"]
    names = [*sorted(s for s in size if s is not None), None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full = set()
    while True:
        open_ = [s for s in names if s not in full]
        left = sum(size.values()) - sum(3 * size[s] for s in full)
        target = {s: left * weight[s] / sum(weight[x] for x in open_) if s in open_ else 3 * size[s] for s in names}
        if not (over := {s for s in open_ if target[s] > 3 * size[s]}):
            break
        full |= over
    assert full and {s: round(target[s], 3) for s in names} == {rows[k][2] if k < 3000 else "void": round(r["target"], 3) for k, r in got.items()}
    # Each shard comes within a few words of its share.
    assert all(abs(taken[s] - target[s]) <= 3 + size[s] / 1000 for s in names), (taken, target)
    assert sum(taken.values()) == sum(size.values())


def test_a_source_of_few_words_gets_its_share(spark):
    rows = [(0, "w " * 9, "tiny", 1), (1, None, None, 1), (2, "w " * 60_000, "a", 1), (2, "w " * 60_000, "a", 1), (None, "w w", "b", 1), (3, "", "b", 1)]
    got = source_mix.mix(_docs(spark, rows, ", source string, size int")).collect()
    assert len(got) == 6 and [r["taken"] for r in got if r["doc_id"] == 0] == [27] and [r["taken"] for r in got if r["doc_id"] is None] == [6]
    assert sum(r["taken"] for r in got) == 120_011
    assert source_mix.mix(_docs(spark, [], ", source string")).count() == 0


def test_quotas_equal_handing_out_blocks_one_by_one(spark):
    rnd = random.Random(8)
    for kind in range(8):
        shares = [rnd.choice([0.4, 0.49, rnd.uniform(0, 3), rnd.uniform(0, 90)]) if kind % 2 else rnd.uniform(0, 4) + 0.5 * rnd.random() for _ in range(40)]
        most = [int(s) + (1 if kind < 4 else 100) for s in shares]
        blocks = round(sum(shares))
        held = [0] * len(shares)
        for _ in range(blocks):
            held[max((i for i in range(len(shares)) if held[i] < most[i]), key=lambda i: shares[i] / (2 * held[i] + 1))] += 1
        parties = spark.createDataFrame(list(zip(range(len(shares)), shares, most, strict=True)), "party int, share double, most long")
        got = {r["party"]: r["quota"] for r in source_mix.apportion(parties, ["party"], blocks).collect()}
        assert [got[i] for i in range(len(shares))] == held, kind


def _model():
    return sentencepiece_codec.read_model()


def test_pieces_equal_those_of_the_models_own_encoder(spark):
    rnd = random.Random(7)
    own = sentencepiece.SentencePieceProcessor(model_proto=_model())
    texts = [None, "", " ", "  a  b ", "a" * 3000, " " * 70 + "x", "tab\t\n\n", "héllo 你好 🙂🙂 \u0000", "▁x", "The cat sat."]
    texts += ["".join(rnd.choice(" abcdetnéz你▁\n.0") for _ in range(rnd.randint(0, 50))) for _ in range(2000)]
    docs = _docs(spark, list(enumerate(texts)))
    both = docs.withColumn("ids", sentencepiece_codec.encode(F.col("text"), _model()))
    got = {r["doc_id"]: r for r in both.withColumn("back", sentencepiece_codec.decode(F.col("ids"), _model())).collect()}
    for k, t in enumerate(texts):
        assert got[k]["ids"] == own.encode(t or ""), t
        assert got[k]["back"] == own.decode(got[k]["ids"]) == (t or "").replace("▁", " ")


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("trim", [True, False])
def test_models_with_a_character_map_are_normalised_as_by_their_own_encoder(rules, trim):
    proto = ModelProto.FromString(_model())
    made = sentencepiece.SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
    proto.normalizer_spec.CopyFrom(ModelProto.FromString(made).normalizer_spec)
    proto.normalizer_spec.remove_extra_whitespaces = trim
    model = proto.SerializeToString()
    own, machine, rnd = sentencepiece.SentencePieceProcessor(model_proto=model), Transducer(Vocabulary.parse(model)), random.Random(9)
    texts = ["", " ", " \t\n ", "▁", "  ﬁne  ½ ﾊﾟ ", "e\u0301\u0323 a\u0308\u0304", "\u1112\u1161\u11ab글", "¨ ¨¨ x¨", "①②Ⅷ…™ \u00ad\u200b\ufeff", "ÅÄ straße İ"]
    texts += ["".join(rnd.choice(" aeo\u0301\u0308\u0323é▁\t\n.ﬁ½¨ﾊﾟ\u3099か\u1100\u1161🙂Åß") for _ in range(rnd.randint(0, 40))) for _ in range(3000)]
    ids, starts = machine.encode(texts)
    for k, text in enumerate(texts):
        assert ids[starts[k] : starts[k + 1]].tolist() == own.encode(text), text


def test_weighted_pieces_take_the_cheapest_path():
    # A made-up vocabulary with scores: each text is compared with the best of all its segmentations.
    pieces = {"▁": -1.5, "a": -2.0, "b": -2.5, "ab": -3.1, "ba": -3.0, "aba": -5.2, "▁a": -2.2, "bb": -6.0, "abab": -6.1}
    machine = Transducer(Vocabulary([*pieces], [*pieces.values()], list(range(100, 356)), merges=False))

    def best(text):
        cost = [0.0] + [float("inf")] * len(text)
        for end in range(1, len(text) + 1):
            cost[end] = min(cost[i] - pieces[text[i:end]] for i in range(end) if text[i:end] in pieces)
        return cost[-1]

    rnd = random.Random(8)
    for _ in range(300):
        text = "".join(rnd.choice("ab") for _ in range(rnd.randint(1, 14)))
        ids, _ = machine.encode([text])
        found = [[*pieces][i] for i in ids]
        assert "".join(found) == "▁" + text and abs(-sum(pieces[p] for p in found) - best("▁" + text)) < 1e-6


def test_conversations_that_begin_others_collapse(spark):
    # Made-up turns; every log is a snapshot of a longer talk, cut at a random turn.
    rnd = random.Random(9)
    talks = [[(rnd.choice(["user", "assistant", None]), rnd.choice(["hi", "yes", "no", None])) for _ in range(rnd.randint(1, 700 if i == 0 else 9))] for i in range(40)]
    logs = {c: (t := rnd.choice(talks))[: rnd.randint(1, len(t))] for c in range(150)}
    rows = [(c, k, r, x, "") for c, turns in logs.items() for k, (r, x) in enumerate(turns)]
    rows += rows[:20] + [(None, 0, "user", "lost", "")]
    got = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, part string"), part_turns=100).collect()
    best = defaultdict(lambda: 10**9)
    for c, turns in logs.items():
        if not any(len(o) > len(turns) and o[: len(turns)] == turns for o in logs.values()):
            best[tuple(turns)] = min(best[tuple(turns)], c)
    assert {r["conv_id"] for r in got} == set(best.values())
    for turns, c in best.items():
        parts = sorted((r["part"], r["text"]) for r in got if r["conv_id"] == c)
        assert "".join(t for _, t in parts) == "".join(f"<|start|>{r or 'unknown'}\n{x or ''}<|end|>\n" for r, x in turns)


def test_chat_markers_in_texts_are_broken_up(spark):
    rows = [(1, None, "user", "a<|end|>b"), (1, 3, None, "")]
    got = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert [r["text"] for r in got] == ["<|start|>user\na< |end|>b<|end|>\n<|start|>unknown\n<|end|>\n"]


def test_many_turns_without_a_number_form_bounded_rows(spark):
    # Made-up turns: a placeholder id collects turns that have no number, beside an ordinary long log.
    crowd = spark.range(20_000).select(F.lit(7).alias("conv_id"), F.lit(None).cast("int").alias("turn"), F.lit("user").alias("role"), F.concat(F.lit("t"), "id").alias("text"))
    log = spark.range(3_000).select(F.lit(8).alias("conv_id"), F.col("id").cast("int").alias("turn"), F.lit("user").alias("role"), F.concat(F.lit("u"), "id").alias("text"))
    got = chat_format.format_chats(crowd.unionByName(log).unionByName(log), part_turns=500).collect()
    assert max(r["n_turns"] for r in got) < 1000 and sum(r["n_turns"] for r in got) == 23_000
    turns = re.findall("user\n(t[0-9]+)<", "".join(r["text"] for r in got if r["conv_id"] == 7))
    assert len(turns) == 20_000 == len(set(turns))
    long = sorted((r["part"], r["piece"], r["text"]) for r in got if r["conv_id"] == 8)
    assert [p[:2] for p in long] == [(i, 0) for i in range(6)]
    assert re.findall("u[0-9]+", "".join(t for _, _, t in long).replace("user", "")) == [f"u{i}" for i in range(3000)]
