"""Allow and block verdicts for urls from a sorted array of rule digests.

A rule is a host and a path prefix, `example.com/en/`. The 64-bit xxhash keys of
all rules lie in one sorted array that every task maps from a file. A url asks for
each of its host's suffixes with each rule-length prefix of its path, all urls of
a batch in one binary search; hits are confirmed on the stored rule text.
"""

from __future__ import annotations

import os
import re
import tempfile
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_RULES = 20_000_000  # about 1 GB of digests and text on each machine
_LOWER = {c: c + 32 for c in range(65, 91)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case and path; both empty for null or when there is no `://`."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    return host.translate(_LOWER), re.match(r"[^?#]*", rest[len(host):])[0]


def write_rules(rules: Sequence[tuple[str, str]], path: str) -> None:
    """Save (rule, verdict) pairs as one structured array in digest order, and their text beside it."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} fit on one machine")
    digests = np.array([xxhash.xxh64_intdigest(rule.encode()) for rule, _ in rules], np.uint64)
    order = np.argsort(digests, kind="stable")
    texts = [rules[i][0].encode() for i in order]
    table = np.zeros(len(rules), [("digest", "u8"), ("start", "u8"), ("size", "u4"), ("block", "?")])
    table["digest"] = digests[order]
    table["size"] = [len(x) for x in texts]
    table["start"] = np.cumsum(table["size"], dtype=np.uint64) - table["size"]
    table["block"] = [rules[i][1] == "block" for i in order]
    np.save(f"{path}.npy", table)
    np.save(f"{path}.text.npy", np.frombuffer(b"".join(texts), np.uint8))


class RuleTable:
    """The saved rules, mapped into memory."""

    def __init__(self, path: str) -> None:
        self.table = np.load(f"{path}.npy", mmap_mode="r")
        self.text = np.load(f"{path}.text.npy", mmap_mode="r")
        self.digests = self.table["digest"]

    def find(self, keys: list[bytes]) -> np.ndarray:
        """Position of each key's rule, or -1."""
        wanted = np.array([xxhash.xxh64_intdigest(key) for key in keys], np.uint64)
        at = np.searchsorted(self.digests, wanted)
        found = np.full(len(keys), -1)
        for i in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == wanted):
            for j in range(at[i], len(self.digests)):  # rules of one digest lie together
                if self.digests[j] != wanted[i]:
                    break
                start, size = int(self.table["start"][j]), int(self.table["size"][j])
                if self.text[start: start + size].tobytes() == keys[i]:
                    found[i] = j
                    break
        return found


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], default: str = "allow") -> DataFrame:
    """`pages` (page_id, url) with host, path, rule and verdict.

    The longest fitting rule decides; without one, rule is null and the verdict is
    `default`. Null urls and texts without `://` have an empty host, which no rule fits.
    """
    folder = tempfile.mkdtemp(prefix="url-rules-")
    name = os.path.basename(folder)
    write_rules(rules, os.path.join(folder, name))
    for part in (f"{name}.npy", f"{name}.text.npy"):
        pages.sparkSession.sparkContext.addFile(os.path.join(folder, part))
    path_sizes = sorted({len(rule) - rule.index("/") for rule, _ in rules})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = RuleTable(SparkFiles.get(name))
        for batch in batches:
            hosts, paths = zip(*map(split_url, batch.column(1).to_pylist())) if len(batch) else ((), ())
            keys, owner = [], []
            for i, (host, path) in enumerate(zip(hosts, paths)):
                labels = host.split(".") if host else []
                for k in range(len(labels)):
                    suffix = ".".join(labels[k:])
                    for size in path_sizes:
                        if size <= len(path):
                            keys.append((suffix + path[:size]).encode("utf-8", "surrogatepass"))
                            owner.append(i)
            rule, block = [None] * len(batch), [default == "block"] * len(batch)
            for i, key, at in zip(owner, keys, table.find(keys) if keys else ()):
                if at >= 0 and (rule[i] is None or len(key) > len(rule[i].encode())):
                    rule[i], block[i] = key.decode(), bool(table.table["block"][at])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(rule, pa.string()),
                 pa.array(["block" if x else "allow" for x in block], pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url").mapInArrow(
        run, "page_id long, host string, path string, rule string, verdict string")
