"""SimHash of word windows (Charikar, 2002) and multi-index Hamming search (Norouzi, Punjani and Fleet, 2012).

Both use only native column expressions. A fingerprint's 64 vote counters are bit-sliced: column ``digit_k`` holds
bit ``k`` of every counter, so adding a word's hash to all counters takes only a few bitwise operations.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_BLOCKS = 4
_BLOCK_BITS = 64 // NUM_BLOCKS


def _vote_threshold_sql(digit_cols: Sequence[str], min_votes: int) -> str:
    """Build a SQL expression for the bitmask of counters that have at least ``min_votes`` votes."""

    def compare_bit(acc: str, bit: int) -> str:
        return f"({digit_cols[bit]} {'&' if min_votes >> bit & 1 else '|'} {acc})"

    return reduce(compare_bit, range(len(digit_cols)), "-1L")


def with_fingerprints(windows: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Add ``width`` and ``fingerprint``, with one row per width that fits in ``words`` starting at ``position``.

    Widths must be odd. Each fingerprint bit is the majority vote of the window's word hashes, so word order does not
    matter. Counters are updated incrementally from narrower to wider windows.
    """

    def hash_word(offset: int) -> Column:
        return F.xxhash64(F.get("words", F.col("position") + offset))

    digit_cols = ["digit_0"]
    counters = windows.withColumn("digit_0", hash_word(0))
    for width in range(1, max(widths) + 1, 2):
        if width > 1:
            sum_exprs, carry = {
                "digit_0": "digit_0 ^ one ^ other"
            }, "(one & other | digit_0 & (one | other))"
            for digit_col in digit_cols[1:]:
                sum_exprs[digit_col], carry = (
                    f"{digit_col} ^ {carry}",
                    f"({digit_col} & {carry})",
                )
            if width.bit_length() > len(digit_cols):
                sum_exprs[f"digit_{len(digit_cols)}"] = carry
            digit_cols = list(sum_exprs)
            counters = counters.withColumns(
                {"one": hash_word(width - 2), "other": hash_word(width - 1)}
            )
            counters = counters.withColumns(
                {digit_col: F.expr(expr) for digit_col, expr in sum_exprs.items()}
            )
        if width in widths:
            counters = counters.withColumn(
                f"majority_{width}",
                F.expr(_vote_threshold_sql(digit_cols, width // 2 + 1)),
            )

    fingerprint = F.coalesce(
        *(
            F.when(F.col("width") == width, F.col(f"majority_{width}"))
            for width in widths
        )
    )
    exploded = counters.select("*", F.explode(F.lit(list(widths))).alias("width"))
    valid_windows = exploded.filter(
        F.col("position") + F.col("width") <= F.size("words")
    )
    return valid_windows.select(
        *windows.columns, "width", fingerprint.alias("fingerprint")
    )


def with_block_keys(fingerprints: DataFrame) -> DataFrame:
    """Explode to one row per fingerprint block, with a join ``key`` packing the width, block index and block bits."""
    block_sql = f"shiftrightunsigned(fingerprint, block * {_BLOCK_BITS}) & {(1 << _BLOCK_BITS) - 1}"
    key = F.expr(
        f"shiftleft(width * {NUM_BLOCKS} + block, {_BLOCK_BITS}) | ({block_sql})"
    )
    return (
        fingerprints.withColumn("block", F.explode(F.lit(list(range(NUM_BLOCKS)))))
        .withColumn("key", key)
        .drop("block")
    )


def block_error_masks(radius: int) -> list[int]:
    """Return all possible XOR masks for the closest block of two fingerprints within Hamming distance ``radius``."""
    bit_flips = (
        bits
        for count in range(radius // NUM_BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), count)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_flips]


def build_hamming_index(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Index each row so that any same-width fingerprint within Hamming distance ``radius`` matches one of its keys."""
    keyed = with_block_keys(fingerprints).withColumn(
        "error", F.explode(F.lit(block_error_masks(radius)))
    )
    return keyed.withColumn("key", F.col("key").bitwiseXOR(F.col("error"))).drop(
        "error"
    )
