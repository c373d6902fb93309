"""Secret scan: credential formats, and strings that do not compress.

Formats find assignments, access keys and long hexadecimal strings. Beyond
them, a string near a sensitive word is measured by zstandard, primed with a
dictionary of common identifiers: the bytes that it adds to its compressed
surroundings. Names and words shrink to little; random keys do not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.tables import whole_text
from wattline.sources.tables import read_table

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
SHORTEST = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
#: The last line of a key block, which may be shorter than a candidate.
LAST_LINE = re.compile(rf"\s+([A-Za-z0-9+/=]{{1,{SHORTEST - 1}}})\s+-----END")
NAMED = ("password", "passwd", "secret", "token", "apikey", "api_key")
SENSITIVE = re.compile(r"(?ia)password|passwd|pwd|secret|token|api[_ -]?key|credential|"
                       r"authori[sz]ation|bearer|private[_ -]key|access[_ -]key|signature")
CONTEXT = 64
#: Added compressed bytes per character from which a string counts as random.
NOVELTY = 0.55
#: Common identifiers of configuration and code, to prime the compressor.
IDENTIFIERS = (
    "password passwd secret token api_key apikey access_key private_key client_secret "
    "authorization bearer credential signature username user_name email address config "
    "configuration environment production development staging default localhost database "
    "connection string integer boolean return function class public private static import "
    "export const let var self this null none true false value name key index length size "
    "http https www com org net json xml yaml html request response header content type "
    "application service client server session cookie user account example test sample "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 ").encode()

SPANS = "array<struct<kind: string, start: int, end: int>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


class Novelty:
    """Measures how many compressed bytes a string adds to its surroundings.

    Words that neither they nor `identifiers` have count nearly as much as
    random letters, so code with names of its own should pass its own list."""

    def __init__(self, identifiers: bytes = IDENTIFIERS):
        primed = zstandard.ZstdCompressionDict(
            identifiers, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=9, dict_data=primed)

    def of(self, text: str, start: int, end: int) -> float:
        around = f"{text[max(0, start - CONTEXT):start]}\n{text[end:end + CONTEXT]}\n".encode()
        size = len(self.compressor.compress(around + text[start:end].encode()))
        return (size - len(self.compressor.compress(around))) / (end - start)


def _novel(text: str, taken: list[tuple[int, int]], novelty: Novelty) -> list[tuple[str, int, int]]:
    """Random strings near a sensitive word, on either side, or near a string
    found before them, as the lines of a long key are. `taken`, sorted, has the
    spans that formats have found."""
    words = [m.span() for m in SENSITIVE.finditer(text)]
    found, reach, word, at = [], -1, 0, 0
    for m in CANDIDATE.finditer(text) if words else ():
        start, end = m.span()
        while word < len(words) and words[word][1] <= start:
            reach = max(reach, words[word][1] + CONTEXT)
            word += 1
        first, last = words[word] if word < len(words) else (len(text) + CONTEXT, 0)
        if start > reach and first < end:  # the word is a part of the string
            parts = [(start, first), (last, end)]
        else:
            parts = [(start, end)] if start <= reach or first <= end + CONTEXT else []
        for low, high in parts:
            if high - low < SHORTEST:
                continue
            while at < len(taken) and taken[at][1] <= low:
                at += 1
            if at == len(taken) or taken[at][0] >= high:
                if novelty.of(text, low, high) < NOVELTY:
                    continue
                found.append(("novel", low, high))
                if rest := LAST_LINE.match(text, high):
                    found.append(("novel", *rest.span(1)))
            reach = max(reach, high + CONTEXT)
    return found


def find_secrets(text: str, novelty: Novelty) -> list[dict]:
    """All spans of one text, by start and kind."""
    lower = text.lower()
    spans = [("hex", *m.span()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    if any(name in lower for name in NAMED):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += _novel(text, sorted((start, end) for _, start, end in spans), novelty)
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [{"kind": k, "start": s, "end": e} for k, s, e in spans]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Each document's doc_id and spans: kind, start and end in code points,
    the end exclusive. A null or empty text has none."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty()
        for batch in batches:
            found = [find_secrets(t, novelty) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found, _SPAN_TYPE)], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        scan, f"doc_id long, spans {SPANS}")


def listed(spans: Column) -> Column:
    """Spans as text, kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by format, a digest of the format
    spans, and all spans."""
    found = scan_secrets(read_table(spark, sf_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
