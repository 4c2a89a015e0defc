"""Small invented corpora with odd rows, and plain restatements of what the operators compute."""

import random
import re

LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, source string, kept string, n_chars long, size string"


def words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def documents(count=60, seed=5):
    """Rows of SCHEMA: plain texts, near copies, exact copies, shared passages, odd texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéoßю", k=rng.randint(2, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(12, 120))) for _ in range(count)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    for i in range(0, count, 5):
        near = words(texts[i])
        near[rng.randrange(len(near))] = "changed"
        texts += [" ".join(near), texts[i].replace(" ", "\n", 3).upper() + "!", f"{texts[i + 1]} {passage} {texts[i + 2]}"]
    texts += [None, "", " \t\n", "one", "one", "two words", "\x00 nul\x1fsep", "x" * 5000, " ".join(vocabulary * 20), texts[0], texts[0]]
    rng.shuffle(texts)
    return [(i * 3 % 1009, t, rng.choice(["b", "a", "a", None, "Z"]), "clash", len(t) if t else None, "clash") for i, t in enumerate(texts)]


def groups(nodes, linked):
    """The smallest node reachable from each."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least
