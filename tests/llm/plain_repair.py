"""Reference conversation repair without a lattice search: exhaustive search, with pruning for long conversations."""

import itertools
import re

VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
VALID_PREFIX_PATTERN = re.compile("s?(ua)*u?")
INSERTIONS = [
    list(roles)
    for count in range(3)
    for roles in itertools.product(["user", "assistant"], repeat=count)
]


def encode_roles(turns):
    return "".join(role[:1] or "?" for role, _ in turns)


def find_faults(turns):
    for index, (role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            yield "blank"
        elif (role, text) in turns[:index]:
            yield "duplicate"
        else:
            yield None if non_whitespace[-1] in ".!?" else "truncated"


def find_min_cost_repair(turns, try_all=False):
    """Return the cost, audit string of edit operations, and resulting turns of the minimum-cost repair."""

    def with_insertions(candidates):
        for (cost, audit, repaired), roles in itertools.product(candidates, INSERTIONS):
            yield cost + 3 * len(roles), audit + "I" * len(roles), repaired + [
                (role, "") for role in roles
            ]

    candidates = [(0, "", [])]
    for (role, text), fault in zip(turns, find_faults(turns)):
        edits, penalty = [(4, "D", [])], 3 * (fault == "truncated")
        if fault not in ("blank", "duplicate"):
            edits += [
                (penalty, "K", [(role, text)]),
                *[
                    (3 + penalty, "R", [(new_role, text)])
                    for new_role in ("user", "assistant")
                ],
            ]
        expanded = [
            tuple(map(lambda a, b: a + b, candidate, edit))
            for candidate in with_insertions(candidates)
            for edit in edits
        ]
        candidates = sorted(
            (
                candidate
                for candidate in expanded
                if VALID_PREFIX_PATTERN.fullmatch(encode_roles(candidate[2]))
            ),
            reverse=True,
        )
        if not try_all:
            candidates = list(
                {
                    encode_roles(candidate[2][-1:]): candidate
                    for candidate in candidates
                }.values()
            )
    return min(
        candidate
        for candidate in with_insertions(candidates)
        if VALID_ROLE_PATTERN.fullmatch(encode_roles(candidate[2]))
    )


def reference_reports(rows):
    """Map each conversation to its counts of gaps, faults and invalid role transitions, and its minimum-cost repair."""
    reports = {}
    for conv_id in {row[0] for row in rows}:
        conv_rows = sorted(
            (turn is not None, turn, role or "", text or "")
            for i, turn, role, text in rows
            if i == conv_id
        )
        turn_numbers, turns = {row[1] for row in conv_rows if row[0]}, [
            row[2:] for row in conv_rows
        ]
        faults = list(find_faults(turns))
        reports[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(
                a + b not in ("su", "ua", "au")
                for a, b in itertools.pairwise(encode_roles(turns))
            ),
            *find_min_cost_repair(turns, try_all=len(turns) <= 3),
        )
    return reports
