"""URL rules with exact answers from cascades of Bloom filters.

The keys that the corpus asks about, its whole key universe, are known before
any is judged.  The first filter of a cascade encodes the listed keys.  The
second one encodes the keys of the universe that pass the first although they
are not listed, the third the listed keys that pass the second, and so on
until none is left.  The level at which a key first fails then tells exactly
whether it is listed.  Sized for the universe, the first filter lets fewer
false keys pass than there are listed ones, so a cascade grows with the list
and not with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains and for paths that start with ``path``."""

    action: str
    host: str
    path: str = "/"

    @property
    def key(self) -> str:
        return self.host + self.path


class Bloom:
    """A Bloom filter over strings for ``count`` keys at a false-positive ``rate``; levels hash differently."""

    def __init__(self, keys: Sequence[str], rate: float, level: int):
        self.size = max(64, math.ceil(len(keys) * -math.log(rate) / math.log(2) ** 2))
        self.hashes, self.level = max(1, round(-math.log2(rate))), level
        self.bits = np.zeros(self.size, bool)
        for key in keys:
            self.bits[self.places(key)] = True
        self.bits = np.packbits(self.bits)

    def places(self, key: str) -> list[int]:
        digest = xxhash.xxh3_128_intdigest(key.encode("utf-8", "replace"), self.level)
        first, step = digest >> 64, digest & (1 << 64) - 1 | 1
        return [(first + k * step) % self.size for k in range(self.hashes)]

    def __contains__(self, key: str) -> bool:
        return all(self.bits[p >> 3] & 128 >> (p & 7) for p in self.places(key))


class Cascade:
    """Exact membership for the keys of a known universe."""

    def __init__(self, levels: list[Bloom]):
        self.levels = levels

    def __contains__(self, key: str) -> bool:
        failed = next((k for k, level in enumerate(self.levels) if key not in level), len(self.levels))
        return failed % 2 == 1


def build_cascade(listed: Iterable[str], universe: DataFrame, size: int) -> Cascade:
    """A cascade for ``listed`` over the distinct strings in the column ``key`` of ``universe``, ``size`` in number.

    Spark tests the whole universe against the first filter.  Only what
    passes wrongly comes back: by the filter's size, fewer keys than are
    listed can be expected.
    """
    inside = sorted(set(listed))
    if not inside:
        return Cascade([])
    first = Bloom(inside, min(0.5, 0.7 * len(inside) / max(1, size)), 0)
    known = frozenset(inside)

    @F.pandas_udf("boolean")
    def passes_wrongly(keys: pd.Series) -> pd.Series:
        return keys.map(lambda key: key in first and key not in known).astype(bool)

    outside = [r["key"] for r in universe.where(passes_wrongly("key")).collect()]
    levels = [first]
    while outside:
        levels.append(Bloom(outside, 0.5, len(levels)))
        inside, outside = outside, [key for key in inside if key in levels[-1]]
    return Cascade(levels)


def host_of(url: str | Column) -> Column:
    """Lower-cased host of a url; empty for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str | Column) -> Column:
    """Path of a url, without query and fragment; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def candidate_keys(host: str, path: str, lengths: Sequence[int]) -> list[str]:
    """Keys of all rules that could fit: the host's suffixes by label with the path's starts of the given lengths.

    Longest first, so the first listed one is the rule that wins.
    """
    labels = host.split(".")
    hosts = [".".join(labels[k:]) for k in range(len(labels))]
    return sorted({h + path[:n] for h in hosts for n in lengths if n <= len(path)}, key=lambda key: (-len(key), key))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict; columns of these names are replaced.

    The longest rule that fits wins.  A url that no rule fits is on no list
    and allowed.  If two rules have the same key, the one given last counts.
    """
    listed = {rule.key: rule.action for rule in rules}
    lengths = sorted({len(rule.path) for rule in rules})
    parsed = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    if not rules:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(ALLOW)})

    @F.pandas_udf("array<string>")
    def asked(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([candidate_keys(h, p, lengths) for h, p in zip(hosts, paths)], dtype=object)

    universe = parsed.select(F.explode(asked("host", "path")).alias("key")).distinct()
    size = universe.count()
    cascades = {action: build_cascade([k for k, v in listed.items() if v == action], universe, size)
                for action in (BLOCK, ALLOW)}

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [next(((key, action) for key in candidate_keys(h, p, lengths)
                       for action, cascade in cascades.items() if key in cascade), (None, ALLOW))
                 for h, p in zip(hosts, paths)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    others = [c for c in parsed.columns if c not in ("rule", "verdict")]
    return (parsed.select(F.struct(*others).alias("page"), judge("host", "path").alias("judged"))
            .select("page.*", "judged.rule", "judged.verdict"))
