"""Verdicts on web addresses by nested host and path rules, as a range join in sorted order.

A rule names a host and the beginning of a path, and holds for the host's
subdomains too.  Its key is the host with its labels reversed, then the path:
``com.example//en/``.  All addresses that fit lie in the interval of keys that
begin so.  An address has one key for each domain its host belongs to, as far
up as rules have labels.  Rules and addresses are sorted together, and one sweep
keeps the stack of rules whose interval is open: the innermost one fits best.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.sweep import batches_of, choose_cuts, rows_of, sorted_ranges
from cardlens.sources.tables import staged

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z as a-z, and path, of a column of addresses; both empty without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.char_length(url))).otherwise("")
    parts = "^([^/?#]*)([^?#]*)"
    return (F.translate(F.regexp_extract(rest, parts, 1), CAPITALS, CAPITALS.lower()),
            F.regexp_extract(rest, parts, 2))


def _labels(host: str) -> Column:
    return F.reverse(F.split(F.col(host), r"\.", -1))


def _key(labels: Column, path: str) -> Column:
    # A host holds no slash, so the first one ends it.
    return F.concat(F.array_join(labels, "."), F.lit("/"), F.col(path))


def best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """(place, rule, verdict) for each stored address (place, host, path) that a rule fits."""
    rules = rules.select(F.translate("host", CAPITALS, CAPITALS.lower()).alias("host"),
                         F.coalesce("path", F.lit("")).alias("path"), "verdict")
    rules = rules.where((F.col("host") != "") & ~F.col("path").rlike("[?#]"))  # the others fit nothing
    deepest = rules.agg(F.max(F.size(_labels("host")))).first()[0] or 0
    keyed = rules.select(_key(_labels("host"), "path").alias("key"), F.concat("host", "path").alias("rule"), "verdict")
    keyed = keyed.groupBy("key", "rule").agg(F.max("verdict").alias("verdict"))
    # The place keeps keys of equal addresses apart, so that a cut can fall between them.
    domains = F.transform(F.slice(F.sequence(F.lit(1), F.size("labels")), 1, deepest),
                          lambda n: F.concat(_key(F.slice("labels", 1, n), "path"), F.lit("?"), F.col("place")))
    asked = addresses.withColumn("labels", _labels("host")).select("place", F.explode(domains).alias("key"))
    stream = staged(asked.unionByName(keyed, allowMissingColumns=True), "addresses_and_rules")

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fitting() -> Iterator[tuple]:
            active, within = [], None
            for row in rows_of(batches):
                if row["range"] != within:
                    active, within = [], row["range"]
                while active and not row["key"].startswith(active[-1]["key"]):
                    active.pop()
                if row["place"] is None:
                    active.append(row)
                elif active:
                    yield row["place"], active[-1]["rule"], active[-1]["verdict"]

        yield from batches_of(fitting(), pa.schema([("place", pa.int64()), ("rule", pa.string()),
                                                    ("verdict", pa.string())]))

    ordered = sorted_ranges(stream, "key", choose_cuts(stream, "key"), visits=F.col("place").isNull())
    found = ordered.mapInArrow(sweep, "place long, rule string, verdict string")
    longest = F.max(F.struct(F.char_length("rule").alias("length"), "rule", "verdict"))
    return found.groupBy("place").agg(longest.alias("best")).select("place", "best.rule", "best.verdict")


def judge_addresses(pages: DataFrame, rules: DataFrame, url: str = "url", carry: list[str] | None = None,
                    default: str = "allow") -> DataFrame:
    """One row per page: ``row`` with its ``carry`` columns, host, path, rule and verdict.

    ``rules`` has columns host, path and verdict (allow or block).  Of all rules
    that fit, the longest text of host and path decides; where the same rule has
    both verdicts, it blocks.  A rule without a host fits nothing.  Without a fitting rule, ``rule`` is null and the
    verdict is ``default``.  A null address, and one without ``://``, has an empty
    host and path.  Repeated rows are judged each; without rules all get ``default``.
    """
    host, path = host_and_path(F.coalesce(F.col(url), F.lit("")))
    stored = staged(pages.select(F.struct(*(carry or ["*"])).alias("row"), host.alias("host"), path.alias("path"),
                                 F.monotonically_increasing_id().alias("place")), "addresses")
    best = best_rules(stored.select("place", "host", "path"), rules)
    return stored.join(best, "place", "left").select(
        "row", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
