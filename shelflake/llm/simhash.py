"""SimHash fingerprints of word windows, and blocking keys for finding all matches within a Hamming radius.

Each fingerprint bit is the majority vote of that bit across the window's word hashes (Charikar, 2002). The 64
counters are bit-sliced, with one integer per binary digit, and summed with carry-save adders. This costs five
bitwise operations per word in generated code, compared with several hundred for 64 separate sums.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_BLOCKS = 4

_BLOCK_BITS = 64 // N_BLOCKS


def with_fingerprints(windows: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return one row per input row and odd window `size`, with the `fingerprint` of `hashes[start : start + size]`.

    The `hashes` column is dropped. Each window size reuses the counts of the next smaller size.
    """
    circuit, sizes = _BitCircuit(), sorted(sizes)
    digits, majorities, prev_size = [[]], [], 0
    for size in sizes:
        digits[0] += [
            f"coalesce(get(hashes, start + {offset}), 0L)"
            for offset in range(prev_size, size)
        ]
        digits, prev_size = circuit.add_up(digits), size
        majorities.append(
            circuit.at_least([digit[0] for digit in digits], size // 2 + 1)
        )
    passthrough_cols = [name for name in windows.columns if name != "hashes"]
    return (
        circuit.apply(windows)
        .selectExpr(
            *passthrough_cols,
            f"posexplode(array({', '.join(majorities)})) AS (size, fingerprint)",
        )
        .withColumn("size", F.get(F.lit(sizes), F.col("size")))
    )


def with_block_keys(fingerprints: DataFrame) -> DataFrame:
    """Return one row per `fingerprint` block, with a `block_key` encoding the window `size`, block index and bits."""
    bits = (
        f"shiftrightunsigned(fingerprint, block * {_BLOCK_BITS}) & {2**_BLOCK_BITS - 1}"
    )
    return (
        fingerprints.withColumn("block", F.explode(F.lit(list(range(N_BLOCKS)))))
        .withColumn(
            "block_key",
            F.expr(f"shiftleft(size * {N_BLOCKS} + block, {_BLOCK_BITS}) | ({bits})"),
        )
        .drop("block")
    )


def block_variants(radius: int) -> Column:
    """Return the XOR masks that enumerate all block keys within Hamming distance `radius // N_BLOCKS` of a key.

    Fingerprints within `radius` bits have at least one block within that distance, so an index using these
    variants has no false negatives (Norouzi, Punjani and Fleet, 2012).
    """
    flips = (
        bits
        for count in range(radius // N_BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), count)
    )
    return F.from_json(
        F.lit(str([sum(1 << bit for bit in bits) for bits in flips])), "array<long>"
    )


class _BitCircuit:
    """Builds bitwise operations as named columns in layered projections, so each result is computed once."""

    def __init__(self):
        self._layers: dict[int, list[str]] = defaultdict(list)
        self._depths: dict[str, int] = {}

    def add_up(self, digits: list[list[str]]) -> list[list[str]]:
        """Reduce each binary digit to a single term with carry-save adders, least significant digit first."""
        reduced, carries = [], []
        while len(reduced) < len(digits) or carries:
            terms = [
                *(digits[len(reduced)] if len(reduced) < len(digits) else ()),
                *carries,
            ]
            carries = []
            while len(terms) > 1:
                terms.sort(key=lambda term: self._depths.get(term, 0))
                inputs, terms = terms[:3], terms[3:]
                carry = (
                    "({0} & {1}) | ({2} & ({0} ^ {1}))"
                    if len(inputs) == 3
                    else "{0} & {1}"
                )
                carries.append(self._gate(carry.format(*inputs), inputs))
                terms.append(self._gate(" ^ ".join(inputs), inputs))
            reduced.append(terms)
        return reduced

    def at_least(self, digits: Sequence[str], threshold: int) -> str:
        """Build a mask of the bits whose count is at least `threshold`. `digits` are least significant first."""
        lowest_set_bit = (threshold & -threshold).bit_length() - 1
        mask_expr = digits[lowest_set_bit]
        for bit in range(lowest_set_bit + 1, len(digits)):
            mask_expr = (
                f"{digits[bit]} {'&' if threshold >> bit & 1 else '|'} ({mask_expr})"
            )
        return self._gate(mask_expr, digits)

    def apply(self, df: DataFrame) -> DataFrame:
        for depth in sorted(self._layers):
            df = df.selectExpr("*", *self._layers[depth])
        return df

    def _gate(self, expression: str, inputs: Sequence[str]) -> str:
        name = f"gate_{len(self._depths)}"
        self._depths[name] = 1 + max(self._depths.get(term, 0) for term in inputs)
        self._layers[self._depths[name]].append(f"{expression} AS {name}")
        return name
