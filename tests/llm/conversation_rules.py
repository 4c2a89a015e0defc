"""Plain restatements of what the operators on conversations compute."""

import hashlib
from collections import defaultdict


def first(value):
    return (value is not None, value or 0)


def in_order(rows):
    found = defaultdict(list)
    for conv_id, turn, role, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], first(r[1]), r[2] or "", r[3] or "")):
        found[conv_id].append((turn, role or "", text or ""))
    return found


def trie(paths):
    """Nodes as described() returns them, from each conversation's turns."""
    members = defaultdict(list)
    for conv_id, turns in paths.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for node, inside in members.items():
        children[node[:-1]] += bool(node)
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    for node in members:
        if not children[node]:
            for depth in range(len(node) + 1):
                leaves[node[:depth]] += 1
    return {
        (min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(inside) if len(paths[c]) == len(node)).encode()).hexdigest())
        for node, inside in members.items()
    }


def cheapest(rows):
    """Least cost, then least letters, over all edits; rows are (role initial, may stay, truncated).

    Lists of edits are kept whole, each with the pattern's point and the roles so far. Of long
    conversations only the best list that leads to each point is kept after each row.
    """
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}

    def with_inserts(lists):
        for _ in range(3):
            lists = lists | {(follow[point], letters + "I", out + follow[point], cost + 5) for point, letters, out, cost in lists}
        return lists

    lists = {("", "", "", 0)}
    for initial, stays, truncated in rows:
        edited = set()
        for point, letters, out, cost in with_inserts(lists):
            edited.add((point, letters + "D", out, cost + 2))
            if stays:
                cost += 5 * truncated
                edited.add((follow[point], letters + "R", out + follow[point], cost + 1))
                if initial == follow[point] or (initial == "s" and point == ""):
                    edited.add((initial, letters + "K", out + initial, cost))
        if len(rows) > 4:
            edited = {min((e for e in edited if e[0] == point), key=lambda e: (e[3], e[1])) for point in {e[0] for e in edited}}
        lists = edited
    return min((cost, letters, out) for point, letters, out, cost in with_inserts(lists) if point in ("", "a"))


def repaired(turns):
    """A conversation's report without its id."""
    seen, faults, rows = set(), [], []
    for turn, role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        rows.append((role[:1], fault in (None, "truncated"), fault == "truncated"))
    cost, letters, out = cheapest(rows)
    said, left, roles = [], list(turns), iter(out)
    for edit in letters:
        _, role, text = left.pop(0) if edit != "I" else (0, "", "")
        if edit != "D":
            initial = next(roles)
            said.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[initial]}:{text}")
    numbers = [t[0] for t in turns if t[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, letters, hashlib.sha256("\n".join(said).encode()).hexdigest())
