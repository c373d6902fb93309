"""URL allow and block rules in a sorted digest array.

Rules are keyed by host and path prefix, such as `example.com/en/`. Their
64-bit xxhash digests are stored sorted in one file, beside the full keys.
Every executor maps the file into memory, so its workers share one copy and
load only the pages that they touch. A URL asks for each of its parent hosts
and each prefix length in use; one vectorised binary search answers a whole
batch, and the stored key confirms a hit, so colliding digests never decide.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
MAX_INDEX_BYTES = 4 << 30
SITE_RULES = [("com/", ALLOW), ("example.com/en/", BLOCK), ("www.example.com/en/", ALLOW),
              ("net/es/", BLOCK), ("net/fr/", BLOCK)]


def write_index(rules: Iterable[tuple[str, str]], path: str,
                digest: Callable[[bytes], int] = xxhash.xxh64_intdigest) -> None:
    """Write rules, (host and path prefix, verdict), as a sorted digest array.

    Of two rules with one key the later counts. Raises if the file would be
    larger than `MAX_INDEX_BYTES`: it is copied to every executor's disk.
    """
    keys = {f"{key.partition('/')[0].lower()}/{key.partition('/')[2]}".encode(): verdict
            for key, verdict in rules}
    order = sorted(keys, key=lambda k: (digest(k), k))
    ends = np.cumsum([0, *map(len, order)], dtype=np.uint64)
    lengths = np.unique([len(k) - k.index(b"/") for k in order]).astype(np.uint64)
    parts = [np.array([len(order), len(lengths)], np.uint64), lengths,
             np.array([digest(k) for k in order], np.uint64), ends,
             np.array([keys[k] == BLOCK for k in order], np.uint8),
             np.frombuffer(b"".join(order), np.uint8)]
    if sum(p.nbytes for p in parts) > MAX_INDEX_BYTES:
        raise ValueError(f"the rules take more than {MAX_INDEX_BYTES} bytes")
    with open(path, "wb") as out:
        for part in parts:
            out.write(part.tobytes())


class Index:
    """A rule file, mapped into memory."""

    def __init__(self, path: str, digest: Callable[[bytes], int] = xxhash.xxh64_intdigest):
        raw = np.memmap(path, np.uint8, "r")
        n, m = (int(x) for x in raw[:16].view(np.uint64))
        at = 16
        self.lengths = raw[at:at + 8 * m].view(np.uint64).tolist()
        at += 8 * m
        self.digests = raw[at:at + 8 * n].view(np.uint64)
        at += 8 * n
        self.ends = raw[at:at + 8 * n + 8].view(np.uint64)
        at += 8 * n + 8
        self.block, self.keys = raw[at:at + n], raw[at + n:]
        self.digest = digest

    def find(self, wanted: list[bytes]) -> np.ndarray:
        """Each key's position among the rules, or -1."""
        digests = np.array([self.digest(k) for k in wanted], np.uint64)
        found = np.full(len(wanted), -1)
        low = np.searchsorted(self.digests, digests)
        open_ = np.flatnonzero(low < len(self.digests))
        while len(open_ := open_[self.digests[low[open_]] == digests[open_]]):
            for i in open_.tolist():
                at = int(low[i])
                if self.keys[int(self.ends[at]):int(self.ends[at + 1])].tobytes() == wanted[i]:
                    found[i] = at
            low[open_] += 1
            open_ = open_[(found[open_] < 0) & (low[open_] < len(self.digests))]
        return found

    def judge(self, hosts: list[str], paths: list[str]) -> tuple[list[str | None], list[str | None]]:
        """The longest fitting rule and its verdict for each URL, or nulls."""
        wanted, owner = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            labels, path = host.encode().split(b"."), path.encode()
            for cut in range(len(labels)):
                parent = b".".join(labels[cut:])
                for length in self.lengths:
                    if len(path) >= length:
                        wanted.append(parent + path[:length])
                        owner.append(i)
        rules: list[str | None] = [None] * len(hosts)
        verdicts: list[str | None] = [None] * len(hosts)
        for k in np.flatnonzero((found := self.find(wanted)) >= 0).tolist():
            i, key = owner[k], wanted[k].decode()
            if rules[i] is None or len(key) > len(rules[i]):
                rules[i], verdicts[i] = key, BLOCK if self.block[found[k]] else ALLOW
        return rules, verdicts


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a URL; both empty without `://`."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(urls: DataFrame, rules: Iterable[tuple[str, str]],
               otherwise: str = ALLOW) -> DataFrame:
    """Add columns rule and verdict to rows with columns host and path.

    A rule fits its host and all subdomains when the path starts with the
    rule's path. The longest fitting rule decides; a URL that no rule covers
    gets a null rule and the verdict `otherwise`.
    """
    folder = tempfile.mkdtemp(prefix="url-rules-")
    name = f"{os.path.basename(folder)}.bin"
    write_index(rules, os.path.join(folder, name))
    urls.sparkSession.sparkContext.addFile(os.path.join(folder, name))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(SparkFiles.get(name))
        for batch in batches:
            rule, verdict = index.judge(batch["host"].to_pylist(), batch["path"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rule, pa.string()),
                 pa.array([v or otherwise for v in verdict], pa.string())],
                names=[*batch.schema.names, "rule", "verdict"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in urls.schema)
    return urls.mapInArrow(probe, f"{fields}, rule string, verdict string")


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the URL of every page by the site rules. A null URL has an empty
    host and path, and so no rule."""
    host, path = host_and_path(F.col("url"))
    pages = read_table(spark, sf_dir, "pages").select(
        "page_id", host.alias("host"), path.alias("path"))
    return judge_urls(pages, SITE_RULES)
