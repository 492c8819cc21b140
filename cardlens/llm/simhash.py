"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, cut into three segments.  Two fingerprints that
differ in at most four bits differ in at most one bit of the first or the
second segment, or agree in the third.  So each fingerprint looks up its
segments in a table of all of them: in the first two also every value one bit
away, in the third its own.  Full distances confirm the matches.

Equal fingerprints count as one throughout, and only distinct ones are
looked up.  Where many similar ones share a segment value, those near the
smallest of them link to it alone instead of to each other; the groups stay
the same and the links do not grow with the square of their number.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.components import components
from cardlens.sources.tables import staged

SHINGLE = 4
DISTANCE = 4
#: Bits of the three segments, lowest first.
SEGMENTS = (21, 21, 22)
KEY_BITS = 22
#: Shingle hashes whose bits are counted at a time.
HASHES_AT_ONCE = 1 << 16


def fingerprint_of(text: str | None, shingle: int = SHINGLE, seed: int = 42) -> int:
    """The fingerprint of a whole text as an unsigned number; 0 if it has no words.

    A-Z count as a-z, ASCII white space parts words, and every shingle
    counts as often as it occurs.  A text shorter than a shingle is one.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), seed)
                           for i in range(start, min(n, start + HASHES_AT_ONCE))], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprint(text: str, shingle: int = SHINGLE) -> Column:
    """Fingerprint of a text column as a signed 64-bit number of the same bits."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return of(F.col(text))


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def near_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``p`` within ``distance`` bits, four at most."""
    if distance > DISTANCE:
        raise ValueError(f"three segments find distances up to {DISTANCE}")
    low, middle, _ = SEGMENTS
    p = F.col("p")
    keys = (p.bitwiseAND(F.lit((1 << low) - 1)),
            F.shiftrightunsigned(p, low).bitwiseAND(F.lit((1 << middle) - 1)) + (1 << KEY_BITS),
            F.shiftrightunsigned(p, low + middle) + (2 << KEY_BITS))
    members = prints.select("p", F.explode(F.array(*keys)).alias("bucket"))
    table = members.join(members.groupBy("bucket").agg(F.min("p").alias("hub")), "bucket")
    # Of two values one bit apart, the one without the bit looks up the other.
    one_more_bit = F.array(*(
        F.when(F.col("bucket").bitwiseAND(F.lit(1 << i)) == 0, F.col("bucket") + (1 << i)) for i in range(low)))
    looked_up = F.when(F.col("bucket") < (2 << KEY_BITS),
                       F.concat(F.array("bucket"), F.array_compact(one_more_bit))).otherwise(F.array("bucket"))
    probes = table.select(F.col("p").alias("q"), F.col("hub").alias("q_hub"), F.col("bucket").alias("home"),
                          F.explode(looked_up).alias("bucket"))
    same = F.col("home") == F.col("bucket")
    around_hubs = ((_distance("p", "hub") <= distance) & (_distance("q", "q_hub") <= distance)
                   & (_distance("hub", "q_hub") <= distance))
    of_hubs = (F.col("q") == F.col("q_hub")) & (same | (F.col("p") == F.col("hub")))
    matched = probes.join(table.withColumnRenamed("bucket", "there"), (F.col("bucket") == F.col("there"))
                          & (~same | (F.col("q") < F.col("p"))) & (_distance("p", "q") <= distance)
                          & (~around_hubs | of_hubs))
    return matched.select(F.col("q").alias("a"), F.col("p").alias("b"))


def group_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", carry: list[str] | None = None,
                          shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row per document: ``row`` with its ``carry`` columns, fingerprint and group.

    ``fingerprint`` has 16 hexadecimal digits.  ``component_id`` is the
    smallest ``doc_id`` that the document reaches over links, its own
    included, and ``stays`` is true for one document of each group, the one
    with that id.  Null, empty and blank texts have fingerprint 0 and link
    like any other; rows without an id take part, and one of them stays only
    in a group without ids; rows that repeat an id are told apart.
    """
    printed = staged(docs.select(F.struct(*(carry or ["*"])).alias("row"), F.col(doc_id).alias("id"),
                                 fingerprint(text, shingle).alias("p"),
                                 F.monotonically_increasing_id().alias("place")), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "place"))
    prints = printed.groupBy("p").agg(first.alias("first"))
    rooted = components(near_links(staged(prints.select("p"), "distinct_fingerprints"), distance))
    placed = staged(prints.join(rooted, prints["p"] == rooted["node"], "left")
                    .select("p", "first", F.coalesce("root", "p").alias("root")), "rooted_fingerprints")
    firsts = placed.groupBy("root").agg(F.min("first").alias("least"))
    groups = placed.join(firsts, "root").select("p", "least")
    return printed.join(groups, "p").select(
        "row", F.lower(F.lpad(F.hex("p"), 16, "0")).alias("fingerprint"), F.col("least.id").alias("component_id"),
        (F.col("place") == F.col("least.place")).alias("stays"))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """One document of each group of near duplicates, with its own columns."""
    return group_near_duplicates(docs, **options).where("stays").select("row.*")
