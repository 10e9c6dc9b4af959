"""Pure-Python reference implementations of name cleaning, pairwise scoring and matching."""

import functools
import re
from collections import defaultdict
from decimal import Decimal


def clean(name):
    return re.sub(r"\W+", " ", re.sub(r"\d", "", name or "")).lower().strip(" ")


def tokens(name):
    return [token for token in name.split(" ") if token]


def parse_amount(text):
    stripped = re.sub("[$, ]", "", text or "")
    if stripped[:1] + stripped[-1:] == "()" and "-" not in stripped:
        stripped = "-" + stripped[1:-1]
    return (
        Decimal(stripped)
        if re.fullmatch(r"-?[0-9]{1,15}(\.[0-9]{1,2})?", stripped)
        else None
    )


def total(raw_amounts):
    return sum((parse_amount(text) or 0 for text in raw_amounts), Decimal(0))


def parse_id(text):
    """Parse a signed 64-bit id, returning ``(id, None)`` if it is valid and ``(None, error_code)`` otherwise."""
    text = (text or "").strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None, "not_integer" if text else "missing"
    return (
        (int(text), None) if -(2**63) <= int(text) < 2**63 else (None, "out_of_range")
    )


def lcs_length_dp(a, b):
    """Compute the longest common subsequence (LCS) length with standard dynamic programming."""
    row = [0] * (len(b) + 1)
    for char_a in a:
        prev_row, row = row, [0]
        for index, char_b in enumerate(b):
            row.append(
                prev_row[index] + 1
                if char_a == char_b
                else max(prev_row[index + 1], row[index])
            )
    return row[-1]


@functools.lru_cache(maxsize=100_000)
def _build_position_masks(text):
    masks = defaultdict(int)
    for index, char in enumerate(text):
        masks[char] |= 1 << index
    return dict(masks)


def lcs(a, b):
    """Compute the LCS length with a bit-parallel algorithm, which is fast enough for all pairs of a small table."""
    masks, row = _build_position_masks(a), -1
    for char in b:
        matched = row & masks.get(char, 0)
        row = (row + matched) | (row - matched)
    return (~row & ((1 << len(a)) - 1)).bit_count()


def similarity_ratio(a, b):
    return 200 * lcs(a, b) / (len(a) + len(b)) if a or b else 100.0


def sort_score(a, b):
    return similarity_ratio(" ".join(sorted(tokens(a))), " ".join(sorted(tokens(b))))


def set_score(a, b):
    tokens_a = set(tokens(a))
    tokens_b = set(tokens(b))
    if not tokens_a or not tokens_b:
        return 0.0
    shared = sorted(tokens_a & tokens_b)
    common, full_a, full_b = (
        " ".join(shared + sorted(diff))
        for diff in ([], tokens_a - tokens_b, tokens_b - tokens_a)
    )
    return max(
        similarity_ratio(full_a, full_b),
        similarity_ratio(common, full_a),
        similarity_ratio(common, full_b),
    )


def partial_score(a, b):
    if not a or not b:
        return similarity_ratio(a, b)
    return max(
        similarity_ratio(shorter, longer[max(start, 0) : start + len(shorter)])
        for shorter, longer in ((a, b), (b, a))
        if len(shorter) <= len(longer)
        for start in range(1 - len(shorter), len(longer))
    )


def score(a, b):
    return round(
        0.4 * sort_score(a, b) + 0.4 * set_score(a, b) + 0.2 * partial_score(a, b), 6
    )


def neighbours(names, threshold):
    """Map each name to ``{other: score}`` for all scores at or above the threshold, including self-matches."""
    names = sorted(set(names))
    scores = {name: {} for name in names}
    for index, a in enumerate(names):
        for b in names[index:]:
            sort_term = 0.4 * sort_score(a, b)
            if (
                sort_term + 60.1 >= threshold
                and sort_term + 0.4 * set_score(a, b) + 20.1 >= threshold
            ):
                if (value := score(a, b)) >= threshold:
                    scores[a][b] = scores[b][a] = value
    return scores


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def match(records, neighbour_scores, threshold=85, limit=100):
    """For each ``(i, name, source)`` record, rank its candidates, apply the limit, then filter by score and id."""
    by_name = group_by(
        [record for record in records if record[1] is not None],
        lambda record: record[1],
    )
    pairs = []
    for name, group in by_name.items():
        ranking = sorted(
            (-value, row[0], other)
            for other, value in neighbour_scores[name].items()
            for row in by_name.get(other, [])
        )
        pairs += [
            (i, matched_id, name, other, -neg_score, source, "pending")
            for i, _, source in group
            for neg_score, matched_id, other in ranking[:limit]
            if -neg_score >= threshold and matched_id > i
        ]
    return pairs


def compute_hop_distances(start, graph):
    """Return the shortest hop count from ``start`` to every reachable node, using breadth-first search."""
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in graph.get(node, ()):
            if neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
    return hops


def find_connected_components(graph):
    visited = set()
    for node in graph:
        if node not in visited:
            component = set(compute_hop_distances(node, graph))
            visited |= component
            yield component
