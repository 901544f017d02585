"""Front coding of sorted string runs, and a k-way merge using a longest common prefix (LCP) loser tree.

The merge follows Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017).
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import Any

# Each entry is (LCP length with the previous string, remaining bytes, payload).
Run = list[tuple[int, bytes, Any]]

# Sentinel LCP for an exhausted run, which makes it lose every comparison.
_EXHAUSTED = -1


def common_prefix(first: bytes, second: bytes, known: int = 0) -> int:
    """Return the LCP length. The first `known` bytes are assumed equal and are not compared."""
    end = min(len(first), len(second))
    difference = int.from_bytes(first[known:end]) ^ int.from_bytes(second[known:end])
    return end - (difference.bit_length() + 7) // 8


def front_code(entries: Iterable[tuple[bytes, Any]]) -> Run:
    """Front-code (string, payload) pairs into a run. The input must be sorted in ascending order."""
    run, previous = [], b""
    for string, payload in entries:
        lcp = common_prefix(previous, string)
        run.append((lcp, string[lcp:], payload))
        previous = string
    return run


def merge_runs(runs: Sequence[Run]) -> Iterator[tuple[int, bytes, Any]]:
    """Merge runs in ascending order, yielding (LCP with the previous string, full string, payload).

    Each tree node stores the loser of its comparison and that loser's LCP with the winner. When a string is
    emitted, its LCP with its successor and with every loser on its path is already known. The longer LCP wins
    without a string comparison; on a tie, only the bytes after the common prefix are compared.
    """
    n_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    iterators = [iter(run) for run in runs] + [iter(())] * (n_leaves - len(runs))
    heads = [b""] * n_leaves
    payloads = [None] * n_leaves
    losers = [None] * n_leaves
    loser_lcps = [_EXHAUSTED] * n_leaves

    def advance_run(run_idx: int) -> tuple[int, int]:
        """Propagate a run's next string toward the root. During initialization, stop at the first empty node."""
        lcp, tail, payloads[run_idx] = next(iterators[run_idx], (_EXHAUSTED, b"", None))
        heads[run_idx] = heads[run_idx][:lcp] + tail
        node = n_leaves + run_idx
        while node := node >> 1:
            other_idx = losers[node]
            other_lcp = loser_lcps[node]
            if other_idx is None:
                losers[node], loser_lcps[node] = run_idx, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run_idx, lcp = (
                    run_idx,
                    lcp,
                    other_idx,
                    other_lcp,
                )
            elif other_lcp == lcp != _EXHAUSTED:
                loser_lcps[node] = pos = common_prefix(
                    heads[run_idx], heads[other_idx], lcp
                )
                if heads[other_idx][pos : pos + 1] < heads[run_idx][pos : pos + 1]:
                    losers[node], run_idx = run_idx, other_idx
        return run_idx, lcp

    for leaf in range(n_leaves):
        winner, lcp = advance_run(leaf)
    while lcp != _EXHAUSTED:
        yield lcp, heads[winner], payloads[winner]
        winner, lcp = advance_run(winner)
