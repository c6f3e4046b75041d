"""A semi-Markov conditional random field that finds numbers of persons in runs of digits.

A run is a row of digit groups. A segment is up to eight groups in a row, read
as a card number, a phone number or an IP address; a group in no segment
stands for itself. Features look at a whole segment (its digits, groups,
separators and checksum), and dynamic programming picks the boundaries and
kinds of all segments of a run together.
"""

from __future__ import annotations

import random
import re
from array import array
from functools import cache

import numpy as np

KINDS = ["card", "phone", "ip"]
LONGEST = 8  # digit groups in a segment
AT_ONCE = 1000  # digit groups whose segments are held at once
GROUP = re.compile("[0-9]+")


def is_octet(digits: str) -> bool:
    """A number up to 255, leading zeros allowed."""
    plain = digits.lstrip("0")
    return len(plain) < 4 and int(plain or 0) < 256


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def features(segment: str, before: str) -> list[bool]:
    """What a segment looks like as a whole; ``before`` is the character in front of it."""
    groups = GROUP.findall(segment)
    digits = "".join(groups)
    sizes = [len(g) for g in groups]
    marks = set(GROUP.sub("", segment))
    n = len(digits)
    octets = len(groups) == 4 and marks == {"."} and all(is_octet(g) for g in groups)
    return [
        True, n < 7, n == 7, 8 <= n <= 9, n == 10, n == 11, 12 <= n <= 15, n == 16, n > 16,
        len(groups) == 1, len(groups) == 2, len(groups) == 3, len(groups) == 4, len(groups) > 4,
        12 <= n <= 19 and passes_luhn(digits), octets, before == "+" or segment[0] == "(",
        sizes[-1] == 4 and 3 in sizes, set(sizes) == {4}, " " in marks, "." in marks, "-" in marks,
        bool(re.fullmatch("(19|20)[0-9]{2}[-. ][0-9]{1,2}[-. ][0-9]{1,2}", segment)),
    ]


def digit_groups(run: str) -> tuple[array, array]:
    """Where the digit groups of a run start and end."""
    starts, ends = array("q"), array("q")
    for m in GROUP.finditer(run):
        starts.append(m.start())
        ends.append(m.end())
    return starts, ends


def opening(run: str, start: int) -> int:
    """Where a segment begins whose first group begins at ``start``: a bracket in front belongs to it."""
    return start - (start > 0 and run[start - 1] == "(")


def lattice(
    run: str, before: str, starts: array, ends: array, firsts: range
) -> tuple[list[tuple[int, int]], np.ndarray]:
    """The segments as (first, last group) that begin with one of the groups ``firsts``, and their features."""
    pairs, rows = [], []
    for i in firsts:
        begin = opening(run, starts[i])
        front = run[begin - 1] if begin else before
        for j in range(i, min(i + LONGEST, len(starts))):
            pairs.append((i, j))
            rows.append(features(run[begin : ends[j]], front))
    return pairs, np.array(rows, float)


def log_sum(values: list[float]) -> float:
    top = max(values)
    return top + float(np.log(np.exp(np.array(values) - top).sum()))


def expected(n: int, pairs: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """The probability of every segment and kind, by the forward and backward sums of a run of n groups."""
    of_segment = np.logaddexp.reduce(scores, axis=1)
    ahead, behind = [0.0] * (n + 1), [0.0] * (n + 1)
    ending = [[s for s, (_, j) in enumerate(pairs) if j == e] for e in range(n)]
    for e in range(n):
        ahead[e + 1] = log_sum([ahead[e], *(ahead[pairs[s][0]] + of_segment[s] for s in ending[e])])
    starting = [[s for s, (i, _) in enumerate(pairs) if i == b] for b in range(n)]
    for b in reversed(range(n)):
        behind[b] = log_sum([behind[b + 1], *(behind[pairs[s][1] + 1] + of_segment[s] for s in starting[b])])
    context = np.array([ahead[i] + behind[j + 1] for i, j in pairs]) - ahead[n]
    return np.exp(scores + context[:, None])


def made_up_runs(count: int, seed: int = 7) -> list[tuple[str, str, list[tuple[int, int, int]]]]:
    """Invented runs for training: character before, run, and (start, end, kind) of each number in it."""
    draw = random.Random(seed)

    def digits(n: int) -> str:
        return "".join(draw.choice("0123456789") for _ in range(n))

    def card(valid: bool) -> str:
        number = next(n for n in iter(lambda: draw.choice("3456") + digits(15), "") if passes_luhn(n) == valid)
        return draw.choice(["", " ", "-"]).join(number[i : i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        area, mid, last = draw.choice("23456789") + digits(2), digits(3), digits(4)
        form = draw.choice(["{0}-{1}-{2}", "({0}) {1}-{2}", "{0} {1} {2}", "{0}.{1}.{2}", "1 {0} {1}-{2}"])
        return form.format(area, mid, last)

    makers = [
        (0, lambda: card(True)),
        (1, phone),
        (2, lambda: ".".join(str(draw.randrange(256)) for _ in range(4))),
        (None, lambda: card(False)),
        (None, lambda: f"20{digits(2)}-{draw.randrange(1, 13):02}-{draw.randrange(1, 29):02}"),
        (None, lambda: digits(draw.randrange(1, 9))),
        (None, lambda: digits(draw.randrange(9, 16))),
        (None, lambda: f"{draw.randrange(1, 999)} {digits(3)} {digits(3)}"),
        (None, lambda: ".".join(digits(draw.randrange(1, 3)) for _ in range(3))),
        (None, lambda: f"{digits(4)}-{digits(4)}"),
    ]
    runs = []
    for _ in range(count):
        text, gold = "", []
        for _ in range(draw.choice([1, 1, 2])):
            kind, make = draw.choice(makers)
            text += " " * bool(text)
            start = len(text)
            text += make()
            if kind is not None:
                gold.append((start, len(text), kind))
        runs.append((draw.choice(" +") if gold[:1] == [(0, len(text), 1)] else " ", text, gold))
    return runs


@cache
def trained(count: int = 250, rounds: int = 60, rate: float = 0.5, decay: float = 1e-3) -> np.ndarray:
    """Weights of the features (rows) for each kind, by gradient ascent on the runs' likelihood."""
    cases = []
    for before, run, gold in made_up_runs(count):
        starts, ends = digit_groups(run)
        pairs, rows = lattice(run, before, starts, ends, range(len(starts)))
        truth = np.zeros((len(pairs), len(KINDS)))
        for start, end, kind in gold:
            inside = [g for g, (a, b) in enumerate(zip(starts, ends, strict=True)) if start <= a and b <= end]
            truth[pairs.index((inside[0], inside[-1])), kind] = 1
        cases.append((len(starts), pairs, rows, truth))
    weights = np.zeros((cases[0][2].shape[1], len(KINDS)))
    squares = np.full_like(weights, 1e-6)
    for _ in range(rounds):
        slope = -decay * len(cases) * weights
        for n, pairs, rows, truth in cases:
            slope += rows.T @ (truth - expected(n, pairs, rows @ weights))
        squares += slope**2
        weights += rate * slope / np.sqrt(squares)
    return weights


def best_segments(run: str, before: str, weights: np.ndarray) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the most likely segments of a run together.

    Works through the run group by group, so that a long run, such as a table
    of numbers, only keeps its best way to each group.
    """
    starts, ends = digit_groups(run)
    count = len(starts)
    score = array("d", [0.0]) + array("d", [-np.inf]) * count  # of the best way to read the groups before each
    first, kind = array("q", [-1]) * (count + 1), array("b", [0]) * (count + 1)  # its last segment
    for chunk in range(0, count, AT_ONCE):
        pairs, rows = lattice(run, before, starts, ends, range(chunk, min(chunk + AT_ONCE, count)))
        scores = rows @ weights
        for (i, j), top, best in zip(pairs, scores.max(axis=1), scores.argmax(axis=1), strict=True):
            if i == j and score[i] >= score[i + 1]:  # the group stands for itself
                score[i + 1], first[i + 1] = score[i], -1
            if score[i] + top > score[j + 1]:
                score[j + 1], first[j + 1], kind[j + 1] = score[i] + top, i, best
    found, at = [], count
    while at:
        i = first[at]
        if i >= 0:
            found.append((opening(run, starts[i]), ends[at - 1], KINDS[kind[at]]))
        at = i if i >= 0 else at - 1
    return found[::-1]
