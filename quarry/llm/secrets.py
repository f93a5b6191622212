"""Secret scanning, with weak finds reported only where complementary parts of a credential meet."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import small_batches

#: Order in which kinds with an equal start are listed; the first three are reported by themselves.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Parts that mean little alone: who signs in, with what, and where.
WEAK = {
    "identifier": re.compile(
        r"""\b(?:user(?:name)?|login|account|client_id|(?:aws_)?access_key(?:_id)?)["']?\x20*[:=]\x20*["']?([\w.@+-]{3,})""",
        re.ASCII | re.IGNORECASE),
    "secret": re.compile(
        r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}={0,2}"),
    "endpoint": re.compile(r"""\b[a-z][a-z0-9+.-]{1,15}://([A-Za-z0-9.-]+(?::[0-9]+)?)""", re.ASCII),
}
#: Identifiers that programs sign in with; people's names are also found where nobody signs in.
KEY_NAME = re.compile("(?:aws_)?access_key|client_id", re.IGNORECASE)
SCOPE_CHARS = 300

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """Assigned values of 6+ characters, access identifiers of 20+, hexadecimal runs of 24+."""
    low = text.lower()
    spans = []
    if any(word in low for word in ("password", "passwd", "secret", "token", "api")):
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return spans + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def linked_spans(text: str, base: list[Span], scope: int = SCOPE_CHARS) -> list[Span]:
    """Weak parts that have complementary parts within ``scope`` characters.

    A credential has an identifier and a secret.  An access identifier or the
    name of a key is enough beside a secret; a person's name needs an endpoint
    as well.  Base finds take part: an access identifier as identifier, the
    others as secrets.  The join looks up, for each weak part, the nearest part
    of another role.
    """
    named = [(m.start(), m.end(), "identifier") for m in WEAK["identifier"].finditer(text)]
    if not named and not any(kind == "access" for _, _, kind in base):
        return []  # Every credential has an identifier.
    weak = named + [(m.start(), m.end(), kind) for kind in ("secret", "endpoint") for m in WEAK[kind].finditer(text)]
    covered = merged(base)
    role = {"access": "identifier", "assign": "secret", "hex": "secret"}
    parts: dict[str, list[Span]] = {"identifier": [], "secret": [], "endpoint": []}
    for span in sorted(weak + base):
        parts[role.get(span[2], span[2])].append(span)
    keys = [s for s in parts["identifier"] if s[2] == "access" or KEY_NAME.match(text, s[0])]
    beside = merged(keys)
    # The value of a key's name may look like a secret, but is none to go with it.
    beside_keys = {"identifier": [s for s in parts["secret"] if not overlaps(s, beside)], "secret": keys}

    def meets(span: Span, others: list[Span]) -> bool:
        at = bisect_left(others, span)
        return any(max(o[0] - span[1], span[0] - o[1]) <= scope for o in others[max(0, at - 1):at + 1])

    def is_linked(span: Span) -> bool:
        kind = span[2]
        fits_key = kind == "secret" and not overlaps(span, beside) or kind == "identifier" and KEY_NAME.match(text, span[0])
        return bool(fits_key) and meets(span, beside_keys[kind]) or all(
            meets(span, parts[other]) for other in parts if other != kind)

    return [s for s in weak if not overlaps(s, covered) and is_linked(s)]


def merged(spans: list[Span]) -> list[Span]:
    """The parts of the text that ``spans`` cover, in order and apart from each other."""
    covered: list[Span] = []
    for start, end, kind in sorted(spans):
        if covered and start < covered[-1][1]:
            covered[-1] = (covered[-1][0], max(end, covered[-1][1]), kind)
        else:
            covered.append((start, end, kind))
    return covered


def overlaps(span: Span, covered: list[Span]) -> bool:
    """Whether ``span`` shares characters with one of the ``merged`` spans: only the last that begins before its end can."""
    at = bisect_left(covered, (span[1], 0, ""))
    return at > 0 and covered[at - 1][1] > span[0]


def in_order(spans: list[Span]) -> str:
    """``kind:start:end`` by start and kind, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in
                    sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``n_assign``, ``n_access``, ``n_hex``, ``base_spans`` and ``spans``.

    Spans count code points, the end exclusive.  A null text is empty and has
    none.  Every text is read whole by the task that holds it; only the short
    lists of spans leave the task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for value in batch.column(1).to_pylist():
                base = base_spans(value or "")
                kinds = [s[2] for s in base]
                rows.append((*map(kinds.count, KINDS[:3]), in_order(base), in_order(base + linked_spans(value or "", base))))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in columns[:3]],
                 *[pa.array(c, pa.string()) for c in columns[3:]]],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_spans", "spans"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, n_assign long, n_access long, n_hex long, "
             "base_spans string, spans string")
