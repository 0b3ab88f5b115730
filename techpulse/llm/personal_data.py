"""Personal data in texts: fixed rules, widened by weak supervision.

Rules find well-formed email and IP addresses, card and phone numbers. Broader
patterns propose further candidates (spelled-out addresses, numbers in national
style, access keys, numbers with a wrong check digit). Three labelers vote on
every candidate: its form, a gazetteer and the words around it. The corpus is
counted by kind and vote, expectation-maximisation learns from those counts how
far to trust each labeler, and a logistic classifier is trained on the resulting
soft labels and the surface of the spans; what the rules found counts as certain.
Candidates it accepts are added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Kinds in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "secret")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPELLED = re.compile(r"(?<![\w.+-])[\w.+-]++ ?[(\[]at[)\]] ?[\w-]++(?: ?[(\[]dot[)\]] ?[\w-]++)+", re.I)
_NATIONAL = re.compile(r"(?<![\w+(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])")
_KEY = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?![A-Za-z0-9+/_-])")
_MIXED = re.compile(r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")  # random keys mix letters and digits, words do not

#: Words that announce each kind, in the languages of the corpus, and known parts of its values.
CONTEXT = {
    "email": re.compile(r"mail|contact|write to|kontakt|correo|courriel", re.I),
    "ip": re.compile(r"\bip\b|server|host|address|login", re.I),
    "card": re.compile(r"card|visa|master|credit|karte|tarjeta|carte|payment", re.I),
    "phone": re.compile(r"phone|\btel|call|mobile|fax|telefon|llame|appele", re.I),
    "secret": re.compile(r"(token|key|secret|password|passwd|auth|bearer)\W{0,4}$", re.I),
}
GAZETTEER = {
    "email": re.compile(r"(com|org|net|edu|gov|de|fr|es|io|info)$", re.I),
    "ip": re.compile(r"(10\.|127\.|172\.|192\.168\.)"),
    "card": re.compile(r"(3[47]|4|5[1-5]|6)"),
    "phone": re.compile(r"\+?(1|33|34|44|49)\b"),
    "secret": re.compile(r"(sk|pk|rk)[-_]|gh[opsu]_|github_pat_|glpat-|xox[abeprs]-|A[KS]IA|AIza|eyJ|hf_|npm_|pypi-|dop_v1_"),
}
#: Digests and commit ids in hexadecimal, and UUIDs: public unless something announces a secret.
PUBLIC_IDS = re.compile(r"[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.I)
_PIECE = re.compile(r"[A-Za-z0-9+]{16,}")  # links, paths and names with hyphens have shorter pieces


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        head = text[done:at]
        start = done + len(head.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def _in_range(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) < 256


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """Well-formed values as (start, kind, end), in code points."""
    spans = [(s, 0, e) for s, e in _emails(text)]
    if not _DIGIT.search(text):
        return spans
    if "." in text:
        spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(map(_in_range, m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() > 13 else ""
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(spans)


def _proposals(text: str) -> Iterator[tuple[int, int, int]]:
    low = text.lower() if "(" in text or "[" in text else ""
    if "(at)" in low or "[at]" in low:
        yield from ((m.start(), 0, m.end()) for m in _SPELLED.finditer(text))
    if _DIGIT.search(text):
        yield from ((m.start(), 2, m.end()) for m in _CARD.finditer(text)
                    if m.end() - m.start() > 13 and 14 <= len(_DIGIT.findall(m[0])) <= 19
                    and not text[max(0, m.start() - 1):m.start()].isalnum() and not text[m.end():m.end() + 1].isalnum())
        yield from ((m.start(), 3, m.end()) for m in _NATIONAL.finditer(text))
        yield from ((m.start(), 4, m.end()) for m in _KEY.finditer(text)
                    if _DIGIT.search(m[0]) and re.search("[A-Za-z]", m[0]))


def further_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Candidates that overlap no span in ``known``."""
    found, taken, i = [], sorted((s, e) for s, _, e in known), 0
    for start, kind, end in sorted(_proposals(text)):
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if i == len(taken) or taken[i][0] >= end:
            found.append((start, kind, end))
    return found


def describe(text: str, span: tuple[int, int, int], well_formed: bool) -> tuple[int, ...]:
    """Kind, the three votes (0 no, 1 unsure, 2 yes) and surface marks of a span."""
    start, kind, end = span
    value, name = text[start:end], KINDS[kind]
    listed = 2 if GAZETTEER[name].search(value if name == "email" else value[:12]) else 1
    near = 2 if CONTEXT[name].search(text[max(0, start - 24):start].rstrip(" \"'")) else 1
    if name == "secret":  # random text alone proves nothing, so here all labelers can vote no
        form = 2 if any(len(_MIXED.findall(piece)) > 1 for piece in _PIECE.findall(value)) else 0
        listed = 2 if GAZETTEER[name].match(value) else 0 if PUBLIC_IDS.fullmatch(value) else 1
        near = 2 if near == 2 else 0
    else:
        form = 2 if well_formed else 0 if name == "card" else 1
    quoted = int(start > 0 and text[start - 1] in "\"'<(")
    return kind, form, listed, near, quoted, min(3, (end - start) // 12)


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic weights over the one-hot marks of ``describe``, and labeler reliabilities."""

    weights: dict[tuple[int, int], float]
    reliabilities: dict[str, float]

    def accepts(self, marks: tuple[int, ...]) -> bool:
        return sum(self.weights.get(m, 0.0) for m in enumerate(marks)) > 0


def fit_classifier(counts: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> SpanClassifier:
    """Estimate labeler reliabilities by expectation-maximisation over counted
    marks and train the span classifier on the expected labels."""
    if not counts:
        return SpanClassifier({}, {})
    marks, n = np.array([m for m, _ in counts]), np.array([c for _, c in counts], float)
    votes = marks[:, 1:4]
    truth = np.clip(0.5 + 0.2 * (votes - 1).sum(1), 0.05, 0.95)
    secret = marks[:, 0] == KINDS.index("secret")
    certain = np.where(secret, marks[:, 2] == 2, marks[:, 1] == 2)  # found by the rules, or by a key's known prefix
    harmless = secret & (marks[:, 3] == 0) & ((marks[:, 1] == 0) | (marks[:, 2] == 0))  # links, names and ids that nothing announces
    for _ in range(rounds):
        truth[certain], truth[harmless & ~certain] = 0.99, 0.01
        logit = np.zeros(len(n))
        for kind in np.unique(marks[:, 0]):
            own = marks[:, 0] == kind
            yes = (n * truth)[own].sum()
            logit[own] = np.log((yes + 1) / ((n * (1 - truth))[own].sum() + 1))
        table = np.ones((3, 2, 2))  # labeler, vote, truth; one pseudo-count each, two where vote and truth agree
        table[:, 0, 0] = table[:, 1, 1] = 2
        for labeler in range(3):
            cast = votes[:, labeler] != 1  # an unsure labeler says nothing
            vote = votes[cast, labeler] // 2
            np.add.at(table[labeler, :, 1], vote, (n * truth)[cast])
            np.add.at(table[labeler, :, 0], vote, (n * (1 - truth))[cast])
            share = table[labeler] / table[labeler].sum(0)
            agrees = 2 * vote - 1
            logit[cast] += agrees * np.maximum(0, agrees * np.log(share[vote, 1] / share[vote, 0]))  # no labeler is worse than chance
        truth = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    truth[certain], truth[harmless & ~certain] = 0.99, 0.01
    columns = sorted({(i, int(v)) for row in marks for i, v in enumerate(row)})
    x = np.array([[row[i] == v for i, v in columns] for row in marks], float)
    w, share = np.zeros(len(columns)), np.log1p(n) / np.log1p(n).sum()  # rare forms must be told apart too
    for _ in range(500):
        error = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) - truth
        w -= 2.0 * (x.T @ (share * error) + 1e-4 * w)
    right = {name: float((table[i, 1, 1] + table[i, 0, 0]) / table[i].sum())
             for i, name in enumerate(("form", "gazetteer", "context"))}
    return SpanClassifier(dict(zip(columns, w.tolist())), right)


def learn_classifier(docs: DataFrame) -> SpanClassifier:
    """Count the marks of all candidates in ``docs`` and fit the classifier to
    them. The counts have at most a few thousand rows, whatever the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[int, ...], int] = {}
        for batch in batches:
            for value in batch.column(0):
                text = value.as_py() or ""
                known = rule_spans(text)
                for spans, good in ((known, True), (further_spans(text, known), False)):
                    for span in spans:
                        marks = describe(text, span, good)
                        seen[marks] = seen.get(marks, 0) + 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.list_(pa.int32())), pa.array(list(seen.values()), pa.int64())], names=["marks", "n"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "marks array<int>, n bigint")
    return fit_classifier(sorted((tuple(r.marks), r.n) for r in rows.groupBy("marks").agg(F.sum("n").alias("n")).collect()))


def all_spans(text: str, classifier: SpanClassifier) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The spans of the rules, and those with the accepted candidates."""
    known = rule_spans(text)
    more = [s for s in further_spans(text, known) if classifier.accepts(describe(text, s, False))]
    return known, sorted(known + more)


def find_personal_data(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``rule_spans`` and ``spans``, arrays of
    (kind, start, end) in code points with an exclusive end.

    Null and empty texts have no spans. Without a classifier, one is learned
    from ``docs``. Rows are judged one by one, so repeats give equal results.
    """
    classifier = classifier or learn_classifier(docs)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [all_spans(t.as_py() or "", classifier) for t in batch.column(1)]
            columns = [pa.array([[(KINDS[k], s, e) for s, k, e in pair[i]] for pair in both], pa.list_(span)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "rule_spans", "spans"])

    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        find, f"doc_id bigint, rule_spans {spans}, spans {spans}")


def masked(text: Column, classifier: SpanClassifier) -> Column:
    """``text`` with every span replaced by its kind in brackets, as in ``[email]``. Null stays null."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            whole, parts, done = value.as_py(), [], 0
            for start, kind, end in all_spans(whole, classifier)[1] if whole else ():
                if end > done:
                    parts += [whole[done:max(done, start)], f"[{KINDS[kind]}]" if start >= done else ""]
                    done = end
            out.append("".join([*parts, whole[done:]]) if parts else whole)
        return pa.array(out, pa.string())

    return mask(text)
