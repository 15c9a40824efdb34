"""Personal data: sure patterns, and a semi-Markov conditional random field for the rest."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from tabspark.llm.common import map_texts, span_digest
from tabspark.workers import ship_by_value

ship_by_value(__name__)

KINDS = {"email": 0, "ip": 1, "card": 2, "phone": 3}
SCHEMA = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, so no start inside a run is tried.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
TRIGGER = re.compile(r"[0-9@]")
SPACE = re.compile(r"\s")

MAX_ATOMS = 5   # white-space separated parts of an entity, at most
MARGIN = 2.0    # log odds by which an entity must beat no entity
HINTS = [  # words before a span that speak for a kind, in the order of KINDS
    re.compile(r"\b(?:mail|e-mail|email|contact|write)\W*$", re.I),
    re.compile(r"\b(?:ip|address|host|server|client)\W*$", re.I),
    re.compile(r"\b(?:card|visa|mastercard|credit|debit|amex)\W*(?:no|number|nr)?\W*$", re.I),
    re.compile(r"\b(?:phone|tel|telephone|call|mobile|cell|fax|whatsapp)\W*(?:no|number|nr)?\W*$", re.I),
]


def digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def luhn(number: str) -> bool:
    """Whether the check digit of ``number`` is right."""
    odd, even = number[-1::-2], number[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> list[tuple[str, int, int]]:
    """Leftmost addresses, found from each ``@``, which no part of an address can hold."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        free = at + 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            found.append(("email", start, m.end()))
            free = m.end()
        at = text.find("@", free)
    return found


def sure_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans that are personal data by their form alone."""
    found = emails(text)
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
        found += [("card", *m.span()) for m in CARD.finditer(text) if 14 <= len(d := digits(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(digits(m[0])) <= 15]
    return found


def features(before: str, span: str) -> np.ndarray:
    """What a whole candidate span looks like, with the words before it."""
    number = digits(span)
    n = len(number)
    groups = re.findall(r"[0-9]+", span)
    return np.array([
        1, "@" in span, bool(re.fullmatch(r"[^@\s]+@[^@\s]+\.[A-Za-z]{2,}", span)), bool(re.search(r"[^\W\d_]", span)),
        n < 7, 7 <= n <= 9, 10 <= n <= 12, 13 <= n <= 15, n == 16, n > 16,
        n >= 13 and luhn(number), span.startswith(("+", "00")), bool(re.search(r"\([0-9]{2,4}\)", span)),
        bool(re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", span)), len(groups) == 1, len(groups) == 4 and len({*map(len, groups)}) == 1,
        3 <= len(groups) <= 5, bool(re.search(r"[,:;/=$€%]", span)), *(bool(h.search(before)) for h in HINTS),
    ], float)


def atoms(text: str) -> list[list[tuple[int, int]]]:
    """Runs of white-space separated parts that hold a digit or an ``@``, without the punctuation around them."""
    runs: list[list[tuple[int, int]]] = []
    at = 0
    while m := TRIGGER.search(text, at):
        start = m.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        end = (stop := SPACE.search(text, m.end())) and stop.start() or len(text)
        piece = text[start:end]
        left = len(piece) - len(piece.lstrip("\"'<[{*#.,;:!?-"))
        right = len(piece.rstrip("\"'>]}*#.,;:!?-$%&"))
        atom = (start + left, start + max(right, left + 1))
        if runs and text[runs[-1][-1][1]:atom[0]] in (" ", "  "):
            runs[-1].append(atom)
        else:
            runs.append([atom])
        at = end
    return runs


def candidates(text: str, run: list[tuple[int, int]], start: int) -> np.ndarray:
    """Features of every span that begins with atom ``start`` of ``run``, by length."""
    before = text[max(0, run[start][0] - 30):run[start][0]]
    return np.array([features(before, text[run[start][0]:run[end][1]]) for end in range(start, min(len(run), start + MAX_ATOMS))])


def gradient(weights: np.ndarray, spans: list[np.ndarray], gold: dict[int, tuple[int, int]]) -> np.ndarray:
    """Gradient of the log-likelihood of ``gold`` (start: length, kind) over all segmentations."""
    n = len(spans)
    scores = [s @ weights.T for s in spans]
    ahead = np.zeros(n + 1)   # log-sum of all ways to go on from an atom
    for i in range(n - 1, -1, -1):
        ahead[i] = np.logaddexp.reduce([ahead[i + 1], *(scores[i] + ahead[i + 1:i + 1 + len(scores[i]), None]).ravel()])
    reach = np.full(n + 1, -np.inf)
    reach[0] = 0
    out = np.zeros_like(weights)
    for i in range(n):
        reach[i + 1] = np.logaddexp(reach[i + 1], reach[i])
        here = reach[i] + scores[i]
        for k in range(len(here)):
            reach[i + 1 + k] = np.logaddexp(reach[i + 1 + k], np.logaddexp.reduce(here[k]))
        share = np.exp(here + ahead[i + 1:i + 1 + len(here), None] - ahead[0])
        out -= share.T @ spans[i]
        if i in gold:
            out[gold[i][1]] += spans[i][gold[i][0] - 1]
    return out


def training_lines(seed: int = 0, rounds: int = 25) -> list[tuple[str, str, str | None]]:
    """Made-up labelled lines (words before, span, kind) in the formats people write, and look-alikes without a kind."""
    rng = random.Random(seed)
    number = lambda n: "".join(rng.choices("0123456789", k=n))

    def card() -> str:
        start = rng.choice("3456") + number(14)
        return next(start + d for d in "0123456789" if luhn(start + d))

    lines: list[tuple[str, str, str | None]] = []
    for _ in range(rounds):
        c, a, b, d = card(), number(3), number(3), number(4)
        ip = ".".join(str(rng.randrange(256)) for _ in range(4))
        lines += [
            ("reach me at", f"user{number(2)}@mail.example", "email"), ("on", f"user{number(2)}@localhost", None),
            ("from", ip, "ip"), ("server", ip, "ip"), ("version", ".".join(number(1) for _ in range(3)), None),
            ("the", c, "card"), ("card", " ".join(c[i:i + 4] for i in range(0, 16, 4)), "card"), ("visa", c[:4] + "." + c[4:8] + "." + c[8:12] + "." + c[12:], "card"),
            ("order", number(16), None), ("id", number(rng.randrange(5, 20)), None), ("sum", f"{number(3)} {number(3)} {number(3)}", None),
            ("and", f"+{number(1)} ({a}) {b}-{d}", "phone"), ("call", f"({a}) {b}-{d}", "phone"), ("the", f"({a}) {b}-{d}", "phone"), ("phone", f"{a}-{b}-{d}", "phone"), ("tel", f"{a}.{b}.{d}", "phone"), ("tel", f"{a} {b} {d}", "phone"),
            ("on", f"20{number(2)}-{number(2)}-{number(2)}", None), ("in", f"19{number(2)}", None), ("for", f"${number(2)},{number(3)}", None), ("at", f"{number(2)}:{number(2)}", None), ("rows", f"{number(4)} {number(4)} {number(2)}", None), ("with", number(10), None),
        ]
    return lines


@lru_cache
def trained_weights(steps: int = 60, rate: float = 0.5, ridge: float = 0.002) -> np.ndarray:
    """Weights of each kind's features, fitted to :func:`training_lines` by gradient ascent."""
    cases = []
    for before, span, kind in training_lines():
        text = f"{before} {span} then"
        run = atoms(text)[0]
        spans = [candidates(text, run, i) for i in range(len(run))]
        cases.append((spans, {0: (len(run), KINDS[kind])} if kind else {}))
    weights = np.zeros((len(KINDS), cases[0][0][0].shape[1]))
    speed = np.full_like(weights, 1e-8)
    for _ in range(steps):
        step = sum(gradient(weights, *case) for case in cases) / len(cases) - ridge * weights
        speed += step ** 2
        weights += rate * step / np.sqrt(speed)
    return weights


def best_spans(weights: np.ndarray, text: str) -> list[tuple[str, int, int]]:
    """The best segmentation of every run of atoms: boundaries and kinds chosen together."""
    names, found = list(KINDS), []
    for run in atoms(text):
        n = len(run)
        best: list[tuple[float, int, int]] = [(0.0, 1, -1)] * (n + 1)  # score from an atom on, atoms taken, kind
        for i in range(n - 1, -1, -1):
            scores = candidates(text, run, i) @ weights.T - MARGIN
            k, kind = np.unravel_index(np.argmax(scores + np.array([best[i + 1 + k][0] for k in range(len(scores))])[:, None]), scores.shape)
            best[i] = max((best[i + 1][0], 1, -1), (float(scores[k, kind]) + best[i + 1 + k][0], int(k) + 1, int(kind)))
        i = 0
        while i < n:
            _, length, kind = best[i]
            if kind >= 0:
                found.append((names[kind], run[i][0], run[i + length - 1][1]))
            i += length
    return found


def scan_text(weights: np.ndarray, text: str) -> tuple:
    base = sure_spans(text)
    covered = sorted((a, b) for _, a, b in base)
    added, at, reached = [], 0, 0
    for span in best_spans(weights, text):  # by start, none overlapping
        while at < len(covered) and covered[at][0] < span[2]:
            reached = max(reached, covered[at][1])
            at += 1
        if reached <= span[1]:
            added.append(span)
    count = [sum(s[0] == kind for s in base) for kind in KINDS]
    return *count, hashlib.sha256(span_digest(base, KINDS).encode()).hexdigest(), span_digest(base + added, KINDS)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in the whole text of every row of ``docs`` (``doc_id``, ``text``).

    Spans of a sure form always count. The random field adds spans that touch
    none of them. Returns one row per row: counts of each sure kind, a digest
    of the sure spans, and all spans as ``kind:start:end`` in code points.
    Null and empty texts have no spans. Repeated rows are judged alike, and
    other columns are ignored.
    """
    weights = trained_weights()
    return map_texts(docs, SCHEMA, lambda text: scan_text(weights, text))
