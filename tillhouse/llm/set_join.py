"""The parts of an exact Jaccard self-join, in built-in functions.

`sets` have a `node` id and distinct 64-bit `tokens`; `pairs` have `node` and `other`. With the tokens of
all sets in one order, two similar sets share a token near the start of both (the prefix filter), early
enough to leave room for the overlap that they need (the positional filter; Xiao et al., 2008). Parity
sketches bound their difference from below (Sandes et al., 2020). No filter ever loses a similar pair.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import prepare_for_skew_join

# A set larger than these sizes gets a sketch of so many 64-bit words.
SKETCH_WIDTHS = {0: 1, 40: 2, 100: 4}
SKETCH = [f"sketch{word}" for word in range(max(SKETCH_WIDTHS.values()))]


@dataclass(frozen=True)
class Jaccard:
    """Sets are similar if 100 * intersection >= `percent` * union. All arithmetic is in whole numbers."""

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be a percentage from 1 to 100")

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap.cast("long") * (100 + self.percent)
            >= (size.cast("long") + other_size) * self.percent
        )

    def prefix_length(self, size: Column) -> Column:
        return (
            F.call_function(
                "div", size.cast("long") * (100 - self.percent), F.lit(100)
            ).cast("int")
            + 1
        )

    def length_band(self, size: Column) -> Column:
        """Sizes are partitioned so that similar sets lie in the same band or in neighboring ones."""
        return F.floor(F.log(size) / math.log(101 / self.percent))

    def reach(self, size: Column, position: Column) -> Column:
        """The largest size of a similar set with which the first common token is at this position, from 0.

        At position 0 that is the length filter, and further on the stricter positional filter.
        """
        return (
            F.call_function(
                "div",
                (size.cast("long") - position) * (100 + self.percent),
                F.lit(self.percent),
            )
            - size
        )

    def may_match(self, one: str = "", other: str = "other_") -> Column:
        """The filters on two index entries of one token, whose column names begin with `one` and `other`."""
        size = F.col(f"{one}size")
        other_size = F.col(f"{other}size")
        smaller = F.least(size, other_size)
        both = size.cast("long") + other_size
        within_reach = (size <= F.col(f"{other}reach")) & (
            other_size <= F.col(f"{one}reach")
        )
        flipped = [F.col(one + name).bitwiseXOR(F.col(other + name)) for name in SKETCH]
        by_sketch = [
            (smaller <= above)
            | (
                _count_sketch_bits(flipped[:width]) * (100 + self.percent)
                <= both * (100 - self.percent)
            )
            for above, width in SKETCH_WIDTHS.items()
        ]
        return reduce(and_, [within_reach, *by_sketch])


def sketch_columns(tokens: Column) -> list[Column]:
    """Each token flips one bit of a sketch, so sets differ in at least as many tokens as sketch bits.

    Word w takes the tokens whose hash has all bits of w set, above the six that choose the bit. A narrow
    sketch is then the start of a wider one, and sets of different widths can be compared.
    """

    def word(mask: int) -> Column:
        def flip(bits: Column, token: Column) -> Column:
            flipped = bits.bitwiseXOR(
                F.call_function("shiftleft", one, token.bitwiseAND(63).cast("int"))
            )
            return (
                F.when(token.bitwiseAND(mask << 6) == mask << 6, flipped).otherwise(
                    bits
                )
                if mask
                else flipped
            )

        above = min(size for size, width in SKETCH_WIDTHS.items() if width > mask)
        return F.when(
            F.size(tokens) > above, F.aggregate(tokens, one - 1, flip)
        ).otherwise(0)

    one = F.lit(1).cast("long")
    return [word(mask).alias(name) for mask, name in enumerate(SKETCH)]


def with_short_sketch(sets: DataFrame, tokens: str) -> DataFrame:
    """Add sketches like those of `sketch_columns` for 32-bit `tokens`, visiting each once whatever the width.

    Three marks cut the sorted tokens into quarters of their range. Word w takes the quarters with all bits of w set.
    """

    def parity(quarter: str) -> Column:
        flipped = F.aggregate(
            quarter,
            one - 1,
            lambda bits, by: bits.bitwiseXOR(F.call_function("shiftleft", one, by)),
        )
        return F.when(F.size(quarter) > 0, flipped).otherwise(0)

    def word(mask: int) -> Column:
        taken = [
            F.col(quarter)
            for number, quarter in enumerate(SKETCH)
            if number & mask == mask
        ]
        above = min(size for size, width in SKETCH_WIDTHS.items() if width > mask)
        return F.when(
            F.size(tokens) > above,
            reduce(lambda bits, more: bits.bitwiseXOR(more), taken),
        ).otherwise(0)

    one = F.lit(1).cast("long")
    marks = [-(2**30), 0, 2**30]
    marked = sets.withColumn("_marked", F.sort_array(F.concat(tokens, F.lit(marks))))
    cuts = [
        F.lit(0),
        *[F.array_position("_marked", mark).cast("int") for mark in marks],
        F.size("_marked") + 1,
    ]
    quarters = {
        name: F.slice("_marked", low + 1, high - low - 1)
        for name, (low, high) in zip(SKETCH, pairwise(cuts))
    }
    parities = (
        marked.withColumns(quarters)
        .drop("_marked")
        .withColumns({name: parity(name) for name in SKETCH})
    )
    return parities.withColumns({name: word(mask) for mask, name in enumerate(SKETCH)})


def _count_sketch_bits(parts: list[Column]) -> Column:
    """Each word first loses the tokens of the narrower words, so that every token counts in exactly one."""
    for bit in (1 << place for place in range(len(parts).bit_length() - 1)):
        parts = [
            part if mask & bit else part.bitwiseXOR(parts[mask | bit])
            for mask, part in enumerate(parts)
        ]
    return reduce(add, map(F.bit_count, parts))


def _with_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.toDF(
        *["other" if name == "node" else f"other_{name}" for name in rows.columns]
    )


def build_prefix_index(sets: DataFrame, jaccard: Jaccard) -> DataFrame:
    """An entry for each `token` in a set's prefix, with tokens ordered by their exact counts, rarest first.

    Tokens that no other set has take up a position but need no entry, so most sets have none.
    `centrality` is high for a set whose rarest tokens are common, like the original of many near copies.
    """
    members = sets.select("node", F.explode("tokens").alias("token"))
    shared = members.join(
        prepare_for_skew_join(
            members.groupBy("token").count().filter(F.col("count") > 1)
        ),
        "token",
    )
    summaries = sets.select(
        "node", F.size("tokens").alias("size"), *sketch_columns(F.col("tokens"))
    )

    by_set = Window.partitionBy("node")
    prefix_length = jaccard.prefix_length(F.col("size"))
    position = F.col("size") - F.row_number().over(
        by_set.orderBy(F.desc("count"), F.desc("token"))
    )
    entries = (
        shared.join(summaries, "node")
        .withColumn("position", position)
        .filter(F.col("position") < prefix_length)
    )
    centrality = F.sum(F.log("count")).over(by_set) / prefix_length
    reach = jaccard.reach(F.col("size"), F.col("position"))
    return entries.withColumns({"centrality": centrality, "reach": reach}).drop(
        "count", "position"
    )


def candidate_pairs(
    probes: DataFrame, index: DataFrame, jaccard: Jaccard, wanted: Column
) -> DataFrame:
    """The `wanted` pairs of a probing and an indexed set that share a prefix token and pass all filters."""
    band = jaccard.length_band(F.col("size"))
    asked = probes.withColumn("band", F.explode(F.sequence(band - 1, band + 1)))
    meet = (F.col("token") == F.col("other_token")) & (
        F.col("band") == F.col("other_band")
    )
    joined = asked.join(
        _with_other_prefix(index.withColumn("band", band)),
        meet & wanted & jaccard.may_match(),
    )
    return joined.select("node", "other").distinct()


def confirm(pairs: DataFrame, sets: DataFrame, jaccard: Jaccard) -> DataFrame:
    """The rows of `pairs` whose full sets are similar."""
    tokens = sets.select("node", "tokens")
    overlap = F.size(F.array_intersect("tokens", "other_tokens"))
    similar = jaccard.is_reached(overlap, F.size("tokens"), F.size("other_tokens"))
    return (
        pairs.join(tokens, "node")
        .join(_with_other_prefix(tokens), "other")
        .filter(similar)
        .select(*pairs.columns)
    )
