"""Front-coded runs of sorted strings, merged with a longest common prefix (LCP) aware loser tree.

Based on Bingmann, Eberle and Sanders, "Engineering parallel string sorting" (Algorithmica 2017).
"""

from collections.abc import Iterable, Iterator, Sequence

# (LCP length with the previous string in the run, string, payload)
Entry = tuple[int, bytes, object]

# Sentinel whose LCP is lower than any real entry's, so it loses every comparison.
_END_OF_RUN = (-1, b"", None)


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings, assuming their first ``known`` bytes match."""
    end = min(len(one), len(other))
    difference = int.from_bytes(one[known:end], "big") ^ int.from_bytes(
        other[known:end], "big"
    )
    return end - (difference.bit_length() + 7) // 8


def front_code(strings: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """Encode sorted strings as LCP lengths with their predecessors and the remaining suffixes."""
    lcps = list(map(common_prefix, [b"", *strings], strings))
    return lcps, [string[lcp:] for string, lcp in zip(strings, lcps)]


def decode(
    lcps: Iterable[int], suffixes: Iterable[bytes], payloads: Iterable
) -> Iterator[Entry]:
    """Yield the decoded entries of a front-coded run."""
    string = b""
    for lcp, suffix, payload in zip(lcps, suffixes, payloads):
        string = string[:lcp] + suffix
        yield lcp, string, payload


def merge(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs into a single sorted run.

    Each node stores the loser of its comparison and the loser's LCP with the winner. Along the path
    of the last emitted string, all LCPs are relative to that string, as is the LCP of its
    successor. The candidate with the longer LCP sorts first, so bytes are compared only on a tie,
    starting after the known prefix.
    """
    num_runs = len(runs)
    if not num_runs:
        return
    heads = [next(run, _END_OF_RUN) for run in runs]
    losers = [0] * num_runs
    loser_lcps = [0] * num_runs

    def compare_at_node(node: int, run: int, lcp: int) -> tuple[int, int]:
        stored_run = losers[node]
        stored_lcp = loser_lcps[node]
        if lcp < stored_lcp:
            losers[node], loser_lcps[node] = run, lcp
            return stored_run, stored_lcp
        if lcp == stored_lcp >= 0:
            string = heads[run][1]
            stored_string = heads[stored_run][1]
            loser_lcps[node] = end = common_prefix(string, stored_string, lcp)
            if string[end : end + 1] > stored_string[end : end + 1]:
                losers[node] = run
                return stored_run, lcp
        return run, lcp

    winners = [(0, 0)] * num_runs + [(run, head[0]) for run, head in enumerate(heads)]
    for node in range(num_runs - 1, 0, -1):
        losers[node], loser_lcps[node] = winners[2 * node + 1]
        winners[node] = compare_at_node(node, *winners[2 * node])

    run, lcp = winners[1]
    while lcp >= 0:
        yield lcp, heads[run][1], heads[run][2]
        heads[run] = next(runs[run], _END_OF_RUN)
        lcp, node = heads[run][0], (num_runs + run) // 2
        while node:
            if lcp <= loser_lcps[node]:
                run, lcp = compare_at_node(node, run, lcp)
            node //= 2
