"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is lower-cased and read as runs of letters; every subword of three or four bytes (word edges
count as a byte) has an embedding, found by hashing. The mean embedding goes through a linear
softmax. Both layers are trained together by stochastic gradient descent. For scoring they are
multiplied out once, so that a subword costs one look-up of its score for each language.

Calibration: the evidence is scaled by a factor that grows with the number of subwords, fitted on
labelled texts held back from training, so that a score of 0.8 means right in about 80 % of cases.

Rejection: among the learned languages one always looks best, also to a text in none of them. So each subword
also has its log frequency in each language, and the mean of these tells how usual a text is for the language found. The
texts held back show how far that mean strays for texts of any length; those that stray further are rejected, as
are texts scored below `min_score`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from loanfeed.llm.text_arrays import WINDOW, text_bytes

SIZES = (3, 4)
NONE = "und"
#: A byte of a letter stands for itself; anything else in ASCII is a word edge, 0.
LETTER = np.array([b if b >= 0x80 or chr(b).isalpha() else 0 for b in range(256)], np.uint32)


def subwords(data: np.ndarray, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size: positions where subwords begin, and their buckets. `data`: bytes in lower case."""
    b = LETTER[data]
    for size in SIZES:
        n = len(b) - size + 1
        if n <= 0:
            continue
        code, inside = b[:n].copy(), np.ones(n, bool)
        for k in range(1, size):
            code = (code << 8) | b[k : n + k]
            if k < size - 1:
                inside &= b[k : n + k] > 0
        at = np.flatnonzero(inside)
        code = (code[at] + np.uint32(size)) * np.uint32(2654435769)
        yield at, ((code ^ (code >> 15)) % np.uint32(buckets)).astype(np.int32)


def count_subwords(text: str, buckets: int) -> np.ndarray:
    """The buckets of a whole text's subwords, and how often each occurs, as two rows."""
    data, found = np.frombuffer(f" {text.lower()} ".encode(errors="replace"), np.uint8), np.zeros(buckets, np.int32)
    for lo in range(0, len(data), WINDOW):
        for at, bucket in subwords(data[lo : lo + WINDOW + max(SIZES) - 1], buckets):
            found += np.bincount(bucket[: np.searchsorted(at, WINDOW)], minlength=buckets).astype(np.int32)
    some = np.flatnonzero(found)
    return np.stack([some.astype(np.int32), found[some]])


def whole_and_part(text: str, place: float, length: float, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Subwords of a text and of a short fragment of it, so that a model learns short texts too."""
    start = int(place * len(text))
    return count_subwords(text, buckets), count_subwords(text[start : start + 8 + int(length * 60)], buckets)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # by bucket: evidence for each language, then log frequency in each
    scale: float = 1.0
    half: float = 1.0  # the number of subwords that gives half of the full scale
    usual: np.ndarray | None = None  # by language: mean log frequency, its variance between long texts and for each subword
    least: float = 0.0  # how many deviations below the mean a text may lie

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean of all scores by text, and the number of subwords of each text."""
        # A blank before and after each text keeps subwords within it.
        data, starts = text_bytes(pc.binary_join_element_wise(" ", pc.utf8_lower(texts.fill_null("")), " ", ""))
        total, count = np.zeros((len(texts), self.scores.shape[1])), np.zeros(len(texts))
        for lo in range(0, len(data), WINDOW):
            inner = np.searchsorted(starts, [lo, min(lo + WINDOW, len(data)) - 1], side="right")
            rows = np.arange(inner[0] - 1, inner[1])
            edges = np.maximum(starts[rows] - lo, 0)
            for at, bucket in subwords(data[lo : lo + WINDOW + max(SIZES) - 1], len(self.scores)):
                keep = np.searchsorted(at, WINDOW)
                bound = np.searchsorted(at[:keep], np.append(edges, WINDOW))
                some = np.diff(bound) > 0
                if some.any():
                    total[rows[some]] += np.add.reduceat(self.scores[bucket[:keep]], bound[:-1][some], axis=0)
                    count[rows[some]] += np.diff(bound)[some]
        return total / np.maximum(count, 1)[:, None], count

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the best language, its calibrated probability, and whether the text is usual for that language."""
        return self.judge(*self.evidence(texts))

    def judge(self, mean: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n, rows = len(self.languages), np.arange(len(mean))
        p = softmax(mean[:, :n] * calibration(count, self.scale, self.half))
        best = p.argmax(axis=1)
        return best, p[rows, best], self.deviation(mean[rows, n + best], count, best) >= self.least

    def deviation(self, familiar: np.ndarray, count: np.ndarray, language: np.ndarray) -> np.ndarray:
        middle, between, within = self.usual[language].T
        return (familiar - middle) / np.sqrt(between + within / np.maximum(count, 1))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def calibration(count: np.ndarray, scale: float, half: float) -> np.ndarray:
    return (scale * count / (count + half))[:, None]


def train(examples: list[np.ndarray], labels: list[str], buckets: int = 1 << 15, dimensions: int = 16, epochs: int = 4,
          rate: float = 0.5, lost: float = 0.005, seed: int = 0) -> LanguageModel:
    """Fit embeddings and softmax on four fifths of the examples, and the calibration and rejection on the rest.

    `examples`: subword counts of the whole texts, then of a fragment of each; `labels`: of the texts. Texts are rejected that
    stray twice as far from the usual as all but the part `lost` of those held back.
    """
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([NONE], np.zeros((1, 2), np.float32), usual=np.array([[0.0, 1.0, 1.0]]))
    y = np.array([languages.index(x) for x in labels] * 2)
    held = np.tile(random.random(len(labels)) < 0.2, 2) if len(labels) > 20 else np.zeros(len(y), bool)
    sizes = np.array([x[1].sum() for x in examples], float)
    embedding = random.uniform(-1 / dimensions, 1 / dimensions, (buckets, dimensions)).astype(np.float32)
    weights = np.zeros((dimensions, len(languages)), np.float32)
    used = np.flatnonzero(~held & (sizes > 0))
    steps = max(1, epochs * -(-len(used) // 32))
    step = 0
    for _ in range(epochs):
        for part in np.array_split(random.permutation(used), max(1, -(-len(used) // 32))):
            if not len(part):
                continue
            found, which = np.unique(np.concatenate([examples[i][0] for i in part]), return_inverse=True)
            row = np.repeat(np.arange(len(part)), [examples[i].shape[1] for i in part])
            weight = np.concatenate([examples[i][1] for i in part]) / sizes[part][row]
            mean = np.bincount(row * len(found) + which, weight, len(part) * len(found)).reshape(len(part), -1).astype(np.float32)
            hidden = mean @ embedding[found]
            error = softmax(hidden @ weights)
            error[np.arange(len(part)), y[part]] -= 1
            now = rate * (1 - step / steps)
            back = error @ weights.T
            weights -= now * hidden.T @ error
            embedding[found] -= now * mean.T @ back
            step += 1
    seen = np.full((buckets, len(languages)), 0.5)
    for i in np.flatnonzero(~held[: len(labels)]):
        seen[examples[i][0], y[i]] += examples[i][1]
    share = seen / seen.sum(axis=0)
    scores = np.hstack([embedding @ weights, np.log(share)]).astype(np.float32)
    check = np.flatnonzero((held if held.any() else np.ones(len(y), bool)) & (sizes > 0))
    if not len(check):
        return LanguageModel(languages, scores, usual=np.tile([0.0, 1.0, 1.0], (len(languages), 1)), least=-np.inf)
    mean, count, right = np.array([examples[i][1] @ scores[examples[i][0]] / sizes[i] for i in check]), sizes[check], y[check]

    def loss(scale: float, half: float) -> float:
        p = softmax(mean[:, : len(languages)] * calibration(count, scale, half))
        return -np.log(p[np.arange(len(p)), right] + 1e-6).mean()

    scale, half = min(((s, h) for s in 2.0 ** np.arange(-1, 6, 0.5) for h in (0.5, 2, 8, 32, 128)), key=lambda x: loss(*x))
    familiar, usual = mean[np.arange(len(mean)), len(languages) + right], np.ones((len(languages), 3))
    for k in range(len(languages)):
        own = right == k
        within = share[:, k] @ (np.log(share[:, k]) - share[:, k] @ np.log(share[:, k])) ** 2
        middle = np.median(familiar[own]) if own.any() else share[:, k] @ np.log(share[:, k])
        long = own & (count >= np.median(count))
        usual[k] = middle, np.median((familiar[long] - middle) ** 2) * 2 + 1e-3 if long.any() else 1.0, within
    model = LanguageModel(languages, scores, float(scale), float(half), usual)
    return replace(model, least=2 * float(np.quantile(model.deviation(familiar, count, right), lost)))


def learn_languages(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", texts_per_language: int = 1500,
                    buckets: int = 1 << 15) -> LanguageModel:
    """Train on a bounded sample of labelled rows: about `texts_per_language` of each language, picked by a
    hash of `key`. Their whole texts are counted by subword where they lie, so that even a very long text reaches the
    driver as at most `buckets` counts. Rows without a text or a label teach nothing.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).alias("lang"), F.xxhash64(F.col(key).cast("string"), F.lit("language sample")).alias("pick"))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return train([], [])
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts_per_language / n))]), F.col("lang"))

    @F.arrow_udf("whole binary, part binary")
    def counted(texts: pa.Array, picks: pa.Array) -> pa.Array:
        found = [whole_and_part(t, p % 997 / 997, p % 991 / 991, buckets) for t, p in zip(texts.to_pylist(), picks.to_pylist(), strict=True)]
        return pa.StructArray.from_arrays([pa.array([x[i].tobytes() for x in found], pa.binary()) for i in (0, 1)], ["whole", "part"])

    picked = known.where(F.pmod("pick", F.lit(1 << 40)) < share * (1 << 40)).select("lang", "pick", counted("text", "pick").alias("seen")).collect()
    picked.sort(key=lambda r: (r["pick"], r["lang"], r["seen"]["whole"]))
    return train([np.frombuffer(r["seen"][part], np.int32).reshape(2, -1) for part in ("whole", "part") for r in picked], [r["lang"] for r in picked], buckets)


def identify(text: Column, model: LanguageModel, min_score: float = 0.5) -> Column:
    """A struct of `lang`, `score` (0 to 1) and `accepted` for a text column.

    A null text, or one without any letter, is of language `und` with score 0 and is not accepted. Texts in a language that
    was not learned keep the best language and its score, but are not accepted.
    """

    @F.arrow_udf("lang string, score double, accepted boolean")
    def languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array([*model.languages, NONE])
        for texts in batches:
            best, score, usual = model.predict(texts)
            lettered = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
            score = np.where(lettered, np.clip(score, 0, 1), 0.0)
            yield pa.StructArray.from_arrays(
                [names.take(pa.array(np.where(lettered, best, len(model.languages)))), pa.array(score),
                 pa.array(lettered & usual & (score >= min_score))], ["lang", "score", "accepted"])

    return languages(text)
