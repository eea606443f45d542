"""URL rules looked up in a cascade of Bloom filters.

A rule names a host, which stands for its subdomains too, and the start of a
path.  Every host suffix and path start of a URL that a rule could name is a
key.  The first filter of a cascade holds the listed keys, the second those
other keys of the corpus that the first lets pass, the third the listed keys
that the second lets pass, and so on until none is left.  Over the keys it was
built for, a cascade therefore answers exactly, and without a join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.session import stored

#: A filter is sent to every task, so this bounds the list of rules (to 11 million), not the pages.
MOST_WORDS = 1 << 22
_BITS_PER_KEY, _BITS_SET = 24, 8
#: The first filter has at least one word for so many keys of the universe.  As
#: few words are in use then, fewer keys pass wrongly than are listed, however
#: large the universe is, and later filters stay small.
_KEYS_PER_WORD = 1 << 20

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def parsed(url: str = "url") -> dict[str, Column]:
    """``host`` and ``path`` of a URL; both empty for null or where ``://`` is missing."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    small = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return {"host": small, "path": F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))}


def rule_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """All keys of a URL, longest first: its host's suffixes with path starts of the given lengths."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(starts, lambda n: F.concat(s, F.substring(path, F.lit(1), n)))))
    by_length = F.transform(F.when(host != "", keys).otherwise(F.array().cast("array<string>")), lambda k: F.struct(-F.length(k), k.alias("key")))
    return F.transform(F.array_sort(by_length), lambda k: k["key"])


@dataclass
class Cascade:
    """Filters as arrays of 64-bit words; a key sets eight bits of one word in each."""

    levels: list[np.ndarray]

    def holds(self, key: Column) -> Column:
        """Whether the key is listed: the first filter without it tells, by its turn."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in range(len(self.levels) - 1, -1, -1):
            word, bits = _place(key, level, len(self.levels[level]))
            passes = F.lit(self.levels[level])[word.cast("int")].bitwiseAND(bits) == bits
            answer = F.when(~passes, F.lit(level % 2 == 1)).otherwise(answer)
        return answer


def _place(key: Column, level: int, words: int) -> tuple[Column, Column]:
    h = F.xxhash64(F.lit(level), key)
    bits = [F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(h, 6 * k).bitwiseAND(63).cast("int")) for k in range(_BITS_SET)]
    return F.pmod(F.xxhash64(key, F.lit(level)), F.lit(words)), reduce(Column.bitwiseOR, bits)


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade exact for every ``key`` of ``universe``; listed keys outside of it are left out."""
    inside = stored(universe.join(listed, "key", "semi"), "url-rules")
    outside = universe.join(listed, "key", "anti")
    levels: list[np.ndarray] = []
    least = min(universe.count() // _KEYS_PER_WORD, MOST_WORDS)
    while (count := inside.count()) or not levels:
        words = max(1, -(-count * _BITS_PER_KEY // 64), 0 if levels else least)
        if words > MOST_WORDS:
            raise ValueError(f"{count} keys need a larger filter than may be sent to every task")
        word, bits = _place(F.col("key"), len(levels), words)
        filled = np.zeros(words, np.int64)
        for row in inside.groupBy(word.alias("word")).agg(F.bit_or(bits).alias("bits")).toLocalIterator():
            filled[row["word"]] = row["bits"]
        levels.append(filled)
        passes = F.lit(filled)[word.cast("int")].bitwiseAND(bits) == bits
        # What wrongly passes is the next filter's content, to be told from this one's.
        inside, outside = stored(outside.where(passes), "url-rules"), inside
    return Cascade(levels)


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest fitting ``rule`` and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block); of
    equal ones with both verdicts, block wins.  A URL that no rule fits is
    allowed and has a null rule.  Columns that already have these names are
    replaced.
    """
    rules = rules.select(F.concat("host", "path").alias("key"), F.length("path").alias("length"), "verdict")
    lengths = sorted(r["length"] for r in rules.select("length").distinct().toLocalIterator())
    pages = pages.withColumns(parsed())
    keys = rule_keys(F.col("host"), F.col("path"), lengths)
    universe = stored(pages.select("host", "path").distinct().select(F.explode(keys).alias("key")).distinct(), "url-rules")
    blocked = build_cascade(rules.where("verdict = 'block'").select("key"), universe)
    allowed = build_cascade(rules.where("verdict = 'allow'").select("key"), universe)
    pages = pages.withColumn("rule", F.filter(keys, lambda k: blocked.holds(k) | allowed.holds(k)))
    pages = pages.withColumn("rule", F.get("rule", F.lit(0)))
    return pages.withColumn("verdict", F.when(F.coalesce(blocked.holds(F.col("rule")), F.lit(False)) & F.col("rule").isNotNull(), "block").otherwise("allow"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Judges every page's URL by the rules above."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url")
    return judge(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).drop("url")
