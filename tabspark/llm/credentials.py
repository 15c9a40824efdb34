"""Secret scans: sure patterns, and weak parts that only count together."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left

from pyspark.sql import DataFrame

from tabspark.llm.common import map_texts, span_digest
from tabspark.workers import ship_by_value

ship_by_value(__name__)

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

# Parts of a credential that are too common to report alone. Their names may follow a prefix such as ``DB_``.
NAME = r"(?<![A-Za-z0-9])"
VALUE = r"""["']?\x20*[:=]\x20*["']?([^\s"',;<>]{3,}+)"""
PARTS = {
    "identifier": re.compile(NAME + r"(?:user|user_?name|login|account|client_?id|access_?key_?id)" + VALUE, re.I | re.A),
    "weak_secret": re.compile(NAME + r"(?:pass|passwd|password|secret|token|api_?key|pwd|pw|pin|auth|credential|client_?key|private_?key|(?:secret_?)?access_?key)" + VALUE, re.I | re.A),
    # A web link is one only with a login, or as the value of a setting.
    "endpoint": re.compile(NAME + r"""(?:(?!https?://)[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]{3,}+|https?://[^\s"'<>/@]+@[^\s"'<>]+|(?:host|host_?name|server|endpoint|url|uri)""" + VALUE + ")", re.I | re.A),
}

KINDS = {kind: rank for rank, kind in enumerate(["assign", "access", "hex", *PARTS])}
SCHEMA = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_linked long"


def sure_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans that are secrets by their form alone."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def scopes(text: str) -> list[int]:
    """Where the text's scopes end: at blank lines."""
    return [m.start() for m in re.finditer(r"\n[ \t\r]*\n", text)]


def linked_spans(text: str, sure: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Weak parts that belong together.

    A part reaches as far as its scope. So a weak secret joins every identifier
    and endpoint of its scope, and all parts of such a scope are reported.
    Among the ``sure`` spans, assignments serve as secrets and access ids as identifiers, but are not reported again.
    """
    if "=" not in text and ":" not in text:
        return []
    assigned = [(start, end) for kind, start, end in sure if kind == "assign"]
    starts = [start for start, _ in assigned]

    def is_assigned(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and assigned[before - 1][1] > start

    secrets = [m.span() for m in PARTS["weak_secret"].finditer(text) if not is_assigned(*m.span())]
    if not secrets and not assigned:
        return []
    ends = scopes(text)
    secret_scopes = {bisect_left(ends, start) for start, _ in secrets + assigned}
    others = [(kind, *m.span()) for kind in ("identifier", "endpoint") for m in PARTS[kind].finditer(text)]
    joined = [part for part in others if bisect_left(ends, part[1]) in secret_scopes]
    complete = {bisect_left(ends, start) for _, start, _ in joined + [s for s in sure if s[0] == "access"]}
    return joined + [("weak_secret", *span) for span in secrets if bisect_left(ends, span[0]) in complete]


def scan_text(text: str) -> tuple:
    base = sure_spans(text)
    linked = linked_spans(text, base)
    count = [sum(s[0] == kind for s in base) for kind in ("assign", "access", "hex")]
    return *count, hashlib.sha256(span_digest(base, KINDS).encode()).hexdigest(), span_digest(base + linked, KINDS), len(linked)


def find_credentials(docs: DataFrame) -> DataFrame:
    """Secrets in the whole text of every row of ``docs`` (``doc_id``, ``text``).

    Returns one row per row: counts of each sure kind, a digest of the sure
    spans, all spans as ``kind:start:end`` in code points, and the number of linked parts.
    Null and empty texts have no spans. Repeated rows are judged alike, and
    other columns are ignored.
    """
    return map_texts(docs, SCHEMA, scan_text)
