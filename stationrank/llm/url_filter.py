"""Allows or blocks urls by a rule list kept as a sorted array of digests.

A rule is a host followed by the start of a path, such as ``example.org/files/``.
It fits that host and its subdomains where the url's path starts with the
rule's; of several that fit, the longest wins.  The list is stored as 64-bit
xxhash digests in ascending order, cut into segments by their leading bits, and
as the full strings in the same order.  Tasks map the segments into memory, find
digests by vectorised binary search and compare the strings of those found, so
that two keys with one digest cannot be mixed up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationrank.llm.storage import new_folder, open_folder

# Rules that one segment holds on average.
SEGMENT_RULES = 4_000_000
ROW = np.dtype([("digest", "<u8"), ("start", "<u8"), ("size", "<u4"), ("blocks", "<u4")])


def url_parts(url: str | None) -> tuple[str, str]:
    """Host in lower case and path of a url, both empty if it is null or has no ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    ends = [rest.find(c) for c in "/?#"]
    host = rest[: min([e for e in ends if e >= 0], default=len(rest))]
    path = rest[len(host) :].partition("#")[0].partition("?")[0]
    return host.translate({c: c + 32 for c in range(65, 91)}), path


class DigestArray:
    """The segments of a stored rule list, opened when first needed."""

    def __init__(self, folder: str, segments: int):
        self._folder, self._segments, self._open = folder, segments, {}

    def _segment(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        if number not in self._open:
            system, path = open_folder(self._folder)
            files = [f"{path}/{number}.{kind}" for kind in ("digests", "strings")]
            if system.get_file_info(files[0]).size in (None, 0):
                self._open[number] = np.zeros(0, ROW), np.zeros(0, "u1")
            elif system.type_name == "local":
                self._open[number] = np.memmap(files[0], ROW, "r"), np.memmap(files[1], "u1", "r")
            else:
                self._open[number] = tuple(np.frombuffer(system.open_input_file(f).readall(), t) for f, t in zip(files, (ROW, "u1")))
        return self._open[number]

    def find(self, keys: list[str]) -> np.ndarray:
        """For each key 1 if its rule blocks, 0 if it allows and -1 without a rule of just that text."""
        packed = [k.encode() for k in keys]
        digests = np.array([xxhash.xxh64_intdigest(k) for k in packed], np.uint64)
        owner, found = segment_of(digests, self._segments), np.full(len(keys), -1)
        for number in np.unique(owner).tolist():
            rows, strings = self._segment(number)
            asked = np.flatnonzero(owner == number)
            low, high = (np.searchsorted(rows["digest"], digests[asked], side) for side in ("left", "right"))
            for i, a, b in zip(asked[high > low], low[high > low], high[high > low]):
                for row in rows[a:b]:
                    if strings[int(row["start"]) : int(row["start"]) + int(row["size"])].tobytes() == packed[i]:
                        found[i] = int(row["blocks"])
        return found


def segment_of(digests: np.ndarray, segments: int) -> np.ndarray:
    """Number of the segment of each digest; segments follow each other in digest order."""
    return ((digests >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(int)


def write_rules(rules: DataFrame, folder: str) -> tuple[int, list[int]]:
    """Stores ``rules`` (``rule``, ``verdict``); returns the number of segments and the path lengths in use.

    Null and empty rules are left out.  A rule that is both allowed and blocked blocks.
    Path lengths are few, since a url's path is short.
    """
    clean = rules.where("length(rule) > 0").groupBy("rule").agg(F.max((F.col("verdict") == "block").cast("int")).alias("blocks"))
    path = F.when(F.instr("rule", "/") > 0, F.length("rule") - F.instr("rule", "/") + 1).otherwise(0)
    lengths = sorted(r[0] for r in clean.select(path.cast("int")).distinct().collect())
    segments = max(1, -(-clean.count() // SEGMENT_RULES))

    @F.pandas_udf("int")
    def owner(rule: pd.Series) -> pd.Series:
        return pd.Series(segment_of(np.array([xxhash.xxh64_intdigest(r) for r in rule], np.uint64), segments))

    def write(rows: pd.DataFrame) -> pd.DataFrame:
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        packed = sorted((xxhash.xxh64_intdigest(r), r.encode(), b) for r, b in zip(rows["rule"], rows["blocks"]))
        table, start = np.zeros(len(packed), ROW), 0
        for i, (digest, text, blocks) in enumerate(packed):
            table[i], start = (digest, start, len(text), blocks), start + len(text)
        for kind, content in (("digests", table.tobytes()), ("strings", b"".join(p[1] for p in packed))):
            with system.open_output_stream(f"{path}/{rows['segment'].iloc[0]}.{kind}") as f:
                f.write(content)
        return pd.DataFrame({"rules": [len(packed)]})

    clean.withColumn("segment", owner("rule")).groupBy("segment").applyInPandas(write, "rules long").agg(F.sum("rules")).collect()
    return segments, lengths


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the winning ``rule`` and the ``verdict`` of every page.

    A url without a fitting rule has a null ``rule`` and the ``default`` verdict;
    so does a null url, whose host and path are empty.  Only the two columns
    ``page_id`` and ``url`` are read.
    """
    folder = new_folder(pages.sparkSession, "url-rules")
    segments, lengths = write_rules(rules, folder)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        array = DigestArray(folder, segments)
        for batch in batches:
            parts = [url_parts(u if isinstance(u, str) else None) for u in batch["url"]]
            asked: dict[str, list[int]] = defaultdict(list)
            for i, (host, path) in enumerate(parts):
                labels = host.split(".")
                for n in lengths:
                    if n <= len(path) and host:
                        for k in range(len(labels)):
                            asked[".".join(labels[k:]) + path[:n]].append(i)
            found, rule, verdict = array.find(list(asked)), [None] * len(parts), [default] * len(parts)
            for (key, rows), blocks in zip(asked.items(), found.tolist()):
                for i in rows if blocks >= 0 else ():
                    if rule[i] is None or len(key) > len(rule[i]):
                        rule[i], verdict[i] = key, "block" if blocks else "allow"
            yield pd.DataFrame({"page_id": batch["page_id"], "host": [p[0] for p in parts], "path": [p[1] for p in parts], "rule": pd.Series(rule, dtype=object), "verdict": verdict})

    urls = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"))
    return urls.mapInPandas(judge, "page_id long, host string, path string, rule string, verdict string")
