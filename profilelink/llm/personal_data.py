"""Personal data in whole texts: e-mail and IP addresses, card and phone numbers.

Exact patterns with their checks (address parts, Luhn sum, digit counts) find the
plain cases, and these always stand.  A semi-Markov conditional random field adds
spans that the patterns miss, such as phone numbers without a country code or two
card numbers written side by side.  It scores whole candidate spans by features of
the entire span and its surroundings; dynamic programming over spans of bounded
length then chooses boundaries and kinds jointly.  Its weights are learned from the
pattern matches in a bounded sample of texts, with variants in which phone numbers
lose their plus sign or country code.

Only stretches of text around digits and @ signs can hold such data, so only these
are decoded.  Null and empty texts have no spans; an empty table gives an empty
result; repeated rows are searched each on their own; columns other than the id and
the text are not looked at.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Texts that the weights are learned from, at most, and characters of each around its candidates.
SAMPLE_TEXTS = 300
#: Longest span in tokens; a stretch of candidates is decoded in overlapping pieces of at most this many tokens.
LONGEST_SPAN, STRETCH_TOKENS = 14, 400

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_HOT = re.compile(r"[0-9@]+")
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\s|.", re.S)

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the digits pass the check sum of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses from left to right: the longest local part that reaches an @ with a dotted domain."""
    free = at = 0
    while (at := text.find("@", at)) >= 0:
        domain = _DOMAIN.match(text, at)
        start = at
        while domain and start > free and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < at:
            free = at = domain.end()
            yield start, free, "email"
        else:
            at += 1


def pattern_spans(text: str) -> list[Span]:
    """All spans that the patterns and their checks accept, by start, then kind."""
    found = list(emails(text))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), m.end(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def stretches(text: str) -> list[tuple[int, int]]:
    """Parts of the text around digits and @ signs; those at most 4 characters apart are one part."""
    parts: list[list[int]] = []
    for m in _HOT.finditer(text):
        if parts and m.start() - parts[-1][1] <= 4:
            parts[-1][1] = m.end()
        else:
            parts.append([m.start(), m.end()])
    return [(a, b) for a, b in parts if b - a >= 7 or "@" in text[a:b]]


FEATURES = ("any", "digits<7", "digits 7-8", "digits 9-11", "digits 12-15", "digits 16-19", "digits>19", "plus first", "one @", "many @",
            "dotted domain", "four parts", "part>255", "luhn", "number characters only", "letters", "other signs", "blank at an edge",
            "sign at the end", "letter or digit before", "letter or digit after", "number goes on before", "number goes on after",
            "grouped", "groups of 3-4", "one run of digits")


def features(text: str, start: int, end: int) -> list[int]:
    """Features of the whole span ``text[start:end]`` and of what touches it, as places in FEATURES."""
    s = text[start:end]
    groups = [g for g in _NOT_DIGIT.split(s) if g]
    digits = "".join(groups)
    n, ats = len(digits), s.count("@")
    before, after = text[max(0, start - 2):start], text[end:end + 2]
    quad = len(groups) == 4 and s.count(".") == 3 and n + 3 == len(s)
    letters = any(map(str.isalpha, s))
    on = (True, n < 7, 7 <= n <= 8, 9 <= n <= 11, 12 <= n <= 15, 16 <= n <= 19, n > 19, s[0] == "+", ats == 1, ats > 1,
          ats == 1 and _DOMAIN.search(s) is not None, quad, quad and max(map(int, (g[-4:] for g in groups))) > 255, 12 <= n <= 19 and luhn(digits),
          not letters and not ats and all(c in " ().-+" or c.isdigit() for c in s), letters, any(c in "\"'=<>|/\\,;:!?*#$&" for c in s),
          s[0].isspace() or s[-1].isspace(), not s[-1].isalnum(), before[-1:].isalnum(), after[:1].isalnum(),
          any(map(str.isdigit, before)), any(map(str.isdigit, after)), len(groups) > 1, len(groups) > 1 and all(3 <= len(g) <= 4 for g in groups[1:]),
          len(groups) == 1 and n == len(s))
    return [i for i, x in enumerate(on) if x]


class Stretch:
    """Tokens of a part of a text and all candidate spans of bounded length over them."""

    def __init__(self, text: str, start: int, end: int, goes_on: bool = False):
        """``goes_on``: the part starts where an earlier piece left off, and not before."""
        while not goes_on and start > 0 and not text[start - 1].isspace() and end - start < 200:
            start -= 1
        while end < len(text) and not text[end].isspace() and end - start < 300:
            end += 1
        self.cuts = [m.start() for m in islice(_TOKEN.finditer(text, start, end), STRETCH_TOKENS + 1)]
        self.more = len(self.cuts) > STRETCH_TOKENS
        if not self.more:
            self.cuts.append(end)
        self.spans = [(i, j) for j in range(1, len(self.cuts)) for i in range(max(0, j - LONGEST_SPAN), j)
                      if not text[self.cuts[i]].isspace() and not text[self.cuts[j] - 1].isspace()
                      and (self.cuts[j] - self.cuts[i] >= 7)]
        self.on = np.zeros((len(self.spans), len(FEATURES)))
        for k, (i, j) in enumerate(self.spans):
            self.on[k, features(text, self.cuts[i], self.cuts[j])] = 1

    def best(self, weights: np.ndarray) -> list[Span]:
        """The highest-scoring choice of disjoint spans and kinds; a token outside of all spans scores 0."""
        scores = self.on @ weights.T
        kinds, tops = scores.argmax(axis=1), scores.max(axis=1)
        ending: dict[int, list[int]] = {}
        for k, (_, j) in enumerate(self.spans):
            ending.setdefault(j, []).append(k)
        total, via = [0.0], [-1]
        for j in range(1, len(self.cuts)):
            top, by = total[j - 1], -1
            for k in ending.get(j, ()):
                if (score := total[self.spans[k][0]] + tops[k]) > top:
                    top, by = score, k
            total.append(top)
            via.append(by)
        found, j = [], len(self.cuts) - 1
        while j > 0:
            if via[j] < 0:
                j -= 1
            else:
                i = self.spans[via[j]][0]
                found.append((self.cuts[i], self.cuts[j], KINDS[kinds[via[j]]]))
                j = i
        return found[::-1]

    def gradient(self, weights: np.ndarray, gold: dict[tuple[int, int], str]) -> np.ndarray:
        """Gradient of the log-likelihood: features of the true spans less those expected under the model."""
        scores = self.on @ weights.T
        n = len(self.cuts)
        whole = np.logaddexp.reduce(scores, axis=1) if len(scores) else np.zeros(0)
        forward, backward = np.full(n, -np.inf), np.full(n, -np.inf)
        forward[0] = backward[-1] = 0
        at = 0
        for j in range(1, n):
            ways = [forward[j - 1]]
            while at < len(self.spans) and self.spans[at][1] == j:
                ways.append(forward[self.spans[at][0]] + whole[at])
                at += 1
            forward[j] = np.logaddexp.reduce(ways)
        starting: dict[int, list[int]] = {}
        for k, (i, _) in enumerate(self.spans):
            starting.setdefault(i, []).append(k)
        for i in range(n - 2, -1, -1):
            backward[i] = np.logaddexp.reduce([backward[i + 1], *(backward[self.spans[k][1]] + whole[k] for k in starting.get(i, ()))])
        if not len(scores):
            return np.zeros_like(weights)
        ends = np.array(self.spans)
        chance = np.exp(scores + (forward[ends[:, 0]] + backward[ends[:, 1]] - forward[-1])[:, None])
        for k, (i, j) in enumerate(self.spans):
            if kind := gold.get((self.cuts[i], self.cuts[j])):
                chance[k, KINDS.index(kind)] -= 1
        return -(chance.T @ self.on)


def learn(texts: list[str], epochs: int = 12, rate: float = 0.3, decay: float = 0.002) -> np.ndarray:
    """Weights (kind, feature) from the pattern matches in some texts; without any match nothing is ever added."""
    examples = []
    for text in texts:
        spans = pattern_spans(text)
        for variant in range(3):
            if variant and not (phones := [s for s in spans if s[2] == "phone"]):
                continue
            changed, gold = text, spans
            if variant:  # as written at home: without the plus sign, or without the country code
                a, b, _ = phones[0]
                drop = 1 if variant == 1 else len(re.match(r"\+[0-9]+[ .-]*", text[a:b])[0])
                if len(_NOT_DIGIT.sub("", text[a + drop:b])) < 9:
                    continue
                changed = text[max(0, a - 20):a] + text[a + drop:b + 20]
                gold = [(min(a, 20), min(a, 20) + b - a - drop, "phone")]
            for a, b in stretches(changed):
                examples.append((Stretch(changed, a, b), {(s, e): k for s, e, k in gold}))
    weights = np.zeros((len(KINDS), len(FEATURES)))
    weights[:, 0] = -4
    weights[KINDS.index("ip"), FEATURES.index("part>255")] = -8
    if not any(gold for _, gold in examples):
        return weights
    seen = np.full_like(weights, 1e-6)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            stretch, gold = examples[k]
            step = stretch.gradient(weights, gold) - decay * weights
            seen += step * step
            weights += rate * step / np.sqrt(seen)
    return weights


def decoded(text: str, start: int, end: int, weights: np.ndarray) -> Iterator[Span]:
    """Spans that the model finds in a stretch.  Those near the end of a piece are left to the next one, which starts before them."""
    stretch = Stretch(text, start, end)
    while stretch.more:
        overlap = start = stretch.cuts[-1 - LONGEST_SPAN]
        for span in stretch.best(weights):
            if span[1] <= overlap:
                yield span
            else:
                start = min(start, span[0])
        stretch = Stretch(text, start, end, goes_on=True)
    yield from stretch.best(weights)


def all_spans(text: str | None, weights: np.ndarray) -> list[tuple[int, int, str, bool]]:
    """(start, end, kind, found by a pattern) of a whole text, by start, then kind."""
    if not text:
        return []
    base = pattern_spans(text)
    taken, reach = [s[0] for s in base], [0]
    for s in base:
        reach.append(max(reach[-1], s[1]))
    found = [(*s, True) for s in base]
    for a, b in stretches(text):
        found += [(*s, False) for s in decoded(text, a, b, weights) if reach[bisect_left(taken, s[1])] <= s[0]]
    return sorted(set(found), key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def learn_from(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Weights learned from at most SAMPLE_TEXTS texts that hold numbers or addresses."""
    likely = docs.filter(F.col(text_col).rlike(r"\+[0-9]|[0-9]@|[0-9]{12}|[0-9]\.[0-9]+\.[0-9]"))
    ranked = likely.select(F.xxhash64(F.col(id_col).cast("string")).alias("rank"), F.col(text_col).alias("text"))
    first = ranked.select("rank").orderBy("rank").limit(SAMPLE_TEXTS).collect()
    if not first:
        return learn([])
    drawn = ranked.filter(F.col("rank") <= first[-1]["rank"]).limit(SAMPLE_TEXTS).collect()
    return learn([r["text"] for r in sorted(drawn, key=lambda r: (r["rank"], r["text"]))])


def find_personal_data(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) of every row; spans hold start and end in code points, the kind, and whether a pattern found it."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("exact", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("start", "end", "kind", "exact")
        for batch in batches:
            spans = [[dict(zip(names, s)) for s in all_spans(t.as_py(), weights)] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, span)], ["id", "spans"])

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, spans array<struct<start:int,end:int,kind:string,exact:boolean>>"
    return rows.mapInArrow(find, schema).withColumnRenamed("id", id_col)


def masked(text: str | None, weights: np.ndarray) -> str | None:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    if not text:
        return text
    out, end = [], 0
    for a, b, kind, _ in all_spans(text, weights):
        if a >= end:
            out += [text[end:a], f"<{kind}>"]
        end = max(end, b)
    return "".join(out) + text[end:]


def mask_personal_data(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with personal data in the text replaced."""
    place = docs.columns.index(text_col)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = pa.array([masked(t.as_py(), weights) for t in batch.column(place)], batch.schema.field(place).type)
            yield batch.set_column(place, batch.schema.field(place), new)

    return docs.mapInArrow(mask, docs.schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_personal_data(docs, learn_from(docs))
    exact = F.filter("spans", lambda s: s["exact"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(exact), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
