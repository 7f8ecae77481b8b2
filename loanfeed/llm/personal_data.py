"""Personal data in texts: fixed formats, and doubtful spans judged by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers in international form are found by
pattern and arithmetic alone. Names after a title, frequent given names with a surname, capitalised words
after one that addresses or introduces a person, and other long numbers are candidates: three labelers (a
pattern, a gazetteer and the words before the span) each vote personal, not personal, or nothing.
Expectation-maximisation estimates from the votes' agreement how reliable each labeler is, and with the
estimated labels trains a small classifier over each span's votes and shape, which has the last word.

All texts are read with Spark's own functions. What reaches the driver is one count for each combination
of votes and shape, a few thousand rows at most.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame, functions as F

from loanfeed.llm.spans import between, blocks, let, matches, replace_spans

KINDS = ("email", "ip", "card", "phone", "name", "number")

#: Frequent given names and surnames, in lower case.
GIVEN_NAMES = """
alejandro alexander alice amélie ana andrea andreas andrew angela anna anne anthony antoine antonio barbara beatriz ben benjamin birgit
brigitte camille carlos carmen caroline catherine charles christina christine christoph christopher claire claudia cristina céline daniel
daniela david deborah diego dieter dominique donald edward elena elizabeth emily emma eric eva fernando florian francisco franz
francois françois françoise frédéric gabriel george gérard günther hannah hans heike heinz helen helga helmut henri inés isabel isabelle
jacques james jan jane javier jean jennifer jessica jürgen joan johann johannes john jonas jonathan jorge jose joseph josé juan julia
julie julien karen karin karl katharina kenneth kevin klaus laura laurent lena linda lisa louis louise luca lucas lucía luis lukas manfred
manuel marco margaret maria marie mario mark markus marta martin martina mary maría matthew matthias max michael michel michelle miguel
monika nancy nathalie nicolas nicole olivier pablo pascal patricia patrick paul paula pedro peter petra philippe pierre rafael raquel
rebecca richard robert ronald ruth sabine samuel sandra sara sarah sebastian sergio simon sofía sophie stefan stephanie stephen steven
stéphane susan susanne sylvie thierry thomas timothy ursula uwe valérie véronique walter werner william wolfgang álvaro ángel élodie éric
""".split()
SURNAMES = """
anderson bauer becker bernard brown davis dubois durand fernández fischer garcia garcía gonzalez gonzález gómez hernández hoffmann johnson
jones koch laurent lefebvre leroy lopez lópez martin martinez martín martínez meyer miller moreau moreno mueller muller muñoz müller perez
petit pérez richter rodriguez rodríguez romero roux ruiz sanchez schmidt schneider schulz schäfer simon smith sánchez taylor thomas torres
wagner weber williams wilson wolf álvarez
""".split()


def _any_of(names: list[str]) -> str:
    """An expression for the capitalised names that looks at each first letter once."""
    rests: dict[str, list[str]] = defaultdict(list)
    for name in sorted(set(names), reverse=True):  # a longer name comes before its own beginning
        rests[name[0].upper()].append(name[1:])
    return "(?:" + "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in rests.items()) + r")(?!\p{L})"


TITLE = r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Mlle|Sr|Sra)\.?\x20"
GIVEN = _any_of(GIVEN_NAMES)
#: Words that address or introduce a person, in English, German, French and Spanish.
PERSON_CUES = """
ask asked call called contact dear email hello hi meet met named phone regards signed sincerely tell text thank
frag frage fragen gruß grüße hallo kontaktieren liebe lieber namens anrufen
appelez bonjour cher chère contacter contactez cordialement demandez nommé nommée
atentamente contactar contacte estimada estimado hola llamada llamado llame pregunte querida querido saludos
""".split()
AFTER_CUE = rf"(?<=(?<!\p{{L}})(?i:{'|'.join(PERSON_CUES)})[,:]?\s)"
#: A name begins with a capital. That of a saint belongs to a church, a town or a day more often than to a person.
NAME_START = r"(?=\p{Lu})(?<![\p{L}\p{N}_])(?<!(?<!\p{L})(?:Saint|Sainte|Sankt|San|Santa|Santo|St\.?)[ -])"
#: Given names, perhaps initials and words such as "von", a surname that may be a double one, and a second surname if it is frequent.
FULL_NAME = (rf"{GIVEN}(?:[ -]{GIVEN}){{0,3}}(?:\x20\p{{Lu}}\.){{0,2}}\x20(?:(?:da|de|del|der|di|du|la|le|van|von|zu)\x20){{0,2}}"
             rf"(?:\p{{Lu}}['’])?\p{{Lu}}\p{{L}}{{1,30}}+(?:-\p{{Lu}}\p{{L}}{{1,30}}+)?+(?:\x20(?:y\x20)?{_any_of(SURNAMES)})?+")
NAME_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?+(?!\p{L})"
#: Two or three capitalised words, listed or not.
CUED_NAME = rf"{AFTER_CUE}{NAME_WORD}(?:\x20\p{{Lu}}\.){{0,2}}(?:\x20(?:(?:al|bin|da|de|del|der|di|du|la|le|van|von|zu)\x20){{0,2}}{NAME_WORD}){{1,2}}+"
# Atomic groups and look-behinds keep the time linear on long runs of one kind of character: a match can
# only begin where such a run begins, or where the last match ended (\G).
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-][A-Za-z0-9.-]*?(?![A-Za-z0-9-]|\.[A-Za-z0-9-])",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "name": rf"{NAME_START}(?:(?:{TITLE})?{FULL_NAME}|{TITLE}\p{{Lu}}\p{{Ll}}{{1,30}}(?: \p{{Lu}}\p{{Ll}}{{1,30}})?+|{CUED_NAME})",
    "number": r"(?<![0-9A-Za-z.+-])[0-9](?:[ .-]?[0-9]){6,18}(?![0-9A-Za-z]|[.-][0-9]|\x20[0-9]++(?![A-Za-z]))",
}
#: What a text must hold to have a match of the kind at all. Most texts lack it, and finding that out is cheap.
MARKS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+", "name": rf"{NAME_START}(?:{TITLE}|{GIVEN}[ -]|{AFTER_CUE})", "number": "[0-9]"}
SPAN_FIELDS = "kind: string, start: int, end: int"
BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2}|(?<=0))"

#: What turns a name into that of a place, an organisation or an office, as its last word or the next one.
NAMED_AFTER = (r"(?i:agency|airport|allee|avenida|avenue|bank|board|bridge|calle|center|centre|church|city|club|college|committee|company|corp|"
               r"customer|customers|department|desk|foundation|fundación|gmbh|group|hospital|hotel|inc|institut|institute|kirche|kundendienst|"
               r"license|line|ltd|madam|manager|members|museum|office|park|platz|police|resources|road|sales|school|schule|service|services|"
               r"sir|square|station|stiftung|strasse|straße|street|support|team|universidad|universität|university)(?!\p{L})")
PERSONAL_CONTEXT = r"(?i)(?:account|call|card|cell|contact|fax|iban|konto|mobile|m[oó]vil|passport|phone|ssn|tel[eé]?\w*|handy)\W*(?:\w+\W+)?$"
OTHER_CONTEXT = r"(?i)(?:article|build|chapter|isbn|issn|item|lot|model|order|page|part|release|serial|sku|version|vol\w*)\W*(?:\w+\W+)?$"
CONTEXT_CHARS = 32


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    """Whether a match of a fixed format passes its checks."""
    n = F.length(_digits(match))
    return {"email": F.lit(True), "ip": match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
            "card": n.between(16, 19) & F.call_function("luhn_check", _digits(match)), "phone": n.between(8, 15)}[kind]


def fixed_spans(text: Column) -> Column:
    """Spans (`kind`, `start`, `end`) of the four fixed formats, by kind as listed, then start. Kinds may overlap."""
    def of(kind: str) -> Column:
        valid = F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["match"]))
        spans = F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
        return F.when(text.rlike(MARKS[kind]), spans).otherwise(none)

    none = F.array().cast(f"array<struct<{SPAN_FIELDS}>>")
    return F.when(text.rlike("[0-9@]"), F.concat(*[of(kind) for kind in KINDS[:4]])).otherwise(none)


def candidates(text: Column, fixed: Column) -> Column:
    """Doubtful spans outside the fixed ones, with `shape` and the labelers' votes: 1 personal, 0 not, -1 none."""
    def judged(kind: str, parts: Column, m: Column) -> Column:
        before = between(parts, F.greatest(m["start"] - CONTEXT_CHARS, F.lit(0)), m["start"])
        context = F.when(before.rlike(f"{AFTER_CUE}$" if kind == "name" else PERSONAL_CONTEXT), 1).when(before.rlike(OTHER_CONTEXT), 0).otherwise(-1)
        digits = _digits(m["match"])
        if kind == "name":
            known = F.exists(F.split(F.lower(m["match"]), "[ .-]+"), lambda w: w.isin(*GIVEN_NAMES, *SURNAMES))
            after = between(parts, m["end"], m["end"] + CONTEXT_CHARS)
            other = ~m["match"].rlike(f"^{TITLE}") & (m["match"].rlike(f"[ -]{NAMED_AFTER}$") | after.rlike(f"^[ -]{NAMED_AFTER}"))
            votes = (F.when(other, 0).otherwise(1), F.when(other, 0).when(known, 1).otherwise(-1), context)
            shape = F.concat(F.lit("name "), F.size(F.split(m["match"], " ")).cast("string"))
        else:
            grouped = m["match"].rlike(r"^(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{3}[-. ][0-9]{3}[-. ][0-9]{4}|0[0-9]{1,4}[ -][0-9 -]{5,})$")
            card = F.call_function("luhn_check", digits) & F.length(digits).between(13, 19)
            votes = (F.when(grouped | card, 1).otherwise(0), F.when(card & digits.rlike("^(?:3[47]|4|5[1-5]|6)"), 1).when(F.length(digits) > 12, 0).otherwise(-1), context)
            marks = F.array_join(F.array_sort(F.array_distinct(F.split(F.regexp_replace(m["match"], "[0-9]", ""), ""))), "")
            shape = F.concat(F.lit("number "), F.length(digits).cast("string"), marks)
        return F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), shape.alias("shape"), F.array(*[v.cast("int") for v in votes]).alias("votes"))

    def of(kind: str, rest: Column) -> Column:
        found = let(blocks(text), lambda parts: F.transform(matches(rest, PATTERNS[kind]), lambda m: judged(kind, parts, m)))
        return F.when(rest.rlike(MARKS[kind]), found).otherwise(F.array().cast(f"array<struct<{SPAN_FIELDS}, shape: string, votes: array<int>>>"))

    # Letters in place of the fixed spans keep candidates out of them.
    rest = replace_spans(text, fixed, lambda s, apart, size: F.repeat(F.lit("x"), size))
    return let(rest, lambda rest: F.concat(*[of(kind, rest) for kind in KINDS[4:]]))


@dataclass(frozen=True)
class SpanClassifier:
    """Log-odds that a span is personal: a bias and one weight for each value of each feature."""

    bias: float
    weights: dict[str, float]

    def score(self, candidate: Column) -> Column:
        """The probability that a candidate is personal data."""
        if not self.weights:
            return F.lit(0.0)
        table = F.create_map(*[F.lit(x) for item in self.weights.items() for x in item])
        names = F.concat(F.array(candidate["shape"]), F.transform(candidate["votes"], lambda v, i: F.concat_ws(":", i.cast("string"), v.cast("string"))))
        odds = F.aggregate(names, F.lit(self.bias), lambda s, n: s + F.coalesce(F.try_element_at(table, n), F.lit(0.0)))
        return 1 / (1 + F.exp(-odds))


def estimate(rows: list[tuple[tuple[int, ...], str, int]], rounds: int = 30, doubt: float = 4.0) -> SpanClassifier:
    """Fit labeler reliabilities by expectation-maximisation, then the classifier on the estimated labels.

    `rows`: votes, shape and how many spans have them. `doubt` is the weight, in spans, of the assumption
    that a labeler is right in four of five votes; it carries the estimate where votes are few.
    """
    if not rows:
        return SpanClassifier(0.0, {})
    n = len(rows[0][0])
    right = [[0.8, 0.8] for _ in range(n)]  # by labeler and true class
    share, label = 0.5, [0.5] * len(rows)
    for _ in range(rounds):
        for k, (votes, _, _) in enumerate(rows):
            odds = log(share / (1 - share))
            for (r0, r1), v in zip(right, votes, strict=True):
                odds += 0.0 if v < 0 else log(r1 / (1 - r0)) if v else log((1 - r1) / r0)
            label[k] = 1 / (1 + exp(-odds))
        total = sum(c for _, _, c in rows)
        share = (sum(p * c for p, (_, _, c) in zip(label, rows, strict=True)) + doubt / 2) / (total + doubt)
        for j in range(n):
            for y in (0, 1):
                of = [(c * (p if y else 1 - p), votes[j]) for p, (votes, _, c) in zip(label, rows, strict=True) if votes[j] >= 0]
                found = (sum(w for w, v in of if v == y) + 0.8 * doubt) / (sum(w for w, _ in of) + doubt)
                right[j][y] = min(max(found, 0.55), 0.99)  # a labeler is never taken to be worse than chance
    # Features are independent given the class; their counts are the estimated labels.
    seen: dict[str, list[float]] = defaultdict(lambda: [1.0, 1.0])
    classes = [1.0, 1.0]
    for p, (votes, shape, c) in zip(label, rows, strict=True):
        for y, w in enumerate((c * (1 - p), c * p)):
            classes[y] += w
            for name in (shape, *(f"{i}:{v}" for i, v in enumerate(votes))):
                seen[name][y] += w
    return SpanClassifier(log(classes[1] / classes[0]), {k: log(b / classes[1]) - log(a / classes[0]) for k, (a, b) in seen.items()})


def learn_spans(docs: DataFrame, text: str = "text") -> SpanClassifier:
    """Count the candidates of all texts by votes and shape, and fit the classifier to the counts."""
    read = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    # A plain explode would first filter on the array's size, and so search every text twice.
    found = read.select("text", fixed_spans(F.col("text")).alias("fixed")).select(F.explode_outer(candidates(F.col("text"), F.col("fixed"))).alias("c"))
    counts = found.where("c IS NOT NULL").groupBy("c.votes", "c.shape").count().collect()
    return estimate(sorted((tuple(r["votes"]), r["shape"], r["count"]) for r in counts))


def personal_spans(docs: DataFrame, model: SpanClassifier, text: str = "text", least_score: float = 0.9, into: str = "spans") -> DataFrame:
    """Add `into`: an array of `kind`, `start`, `end` (code points, end exclusive), by kind as listed, then start.

    Candidates are added from a score of `least_score`. A null text has no spans. A column that already has the
    name `into` is replaced; all others stay.
    """
    read = F.coalesce(F.col(text), F.lit(""))
    fixed = docs.withColumn(into, fixed_spans(read))
    more = F.filter(candidates(read, F.col(into)), lambda c: model.score(c) >= least_score)
    return fixed.withColumn(into, F.concat(F.col(into), F.transform(more, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in square brackets; of overlapping spans the first to begin names all."""
    return replace_spans(text, spans, lambda s, apart, size: F.when(apart, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(""))
