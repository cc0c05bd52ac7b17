"""Repeated byte strings, passages and lines against brute force."""

import random
from collections import Counter

import pytest

from delaycast.llm.byte_repeats import remove_repeated_bytes
from delaycast.llm.line_dedup import repeated_lines
from delaycast.llm.word_repeats import remove_repeated_passages


def texts(seed):
    """Made-up documents with shared passages, some changed by a word, copies and odd rows."""
    rng = random.Random(seed)
    words = lambda n: [rng.choice("ab cé de fgh ij klm no pqr stü v".split()) + str(rng.randrange(99)) for _ in range(n)]
    shared = [words(60) for _ in range(4)]
    out = []
    for i in range(40):
        parts = words(rng.randrange(0, 50))
        for _ in range(rng.randrange(3)):
            p = list(rng.choice(shared))[rng.randrange(9) :]
            if rng.random() < 0.5:
                p[rng.randrange(len(p))] = "changed"
            parts += p + words(rng.randrange(5))
        out.append(" ".join(parts).replace("7 ", "7\n"))
    return [*out, out[3], "", None, " \n\t", "x y " * 300]


def brute(sequences, n):
    """Symbols of each sequence that no repeated window covers."""
    seen = Counter(s[i : i + n] for s in sequences for i in range(len(s) - n + 1))
    for s in sequences:
        gone = {j for i in range(len(s) - n + 1) if seen[s[i : i + n]] > 1 for j in range(i, i + n)}
        yield [x for i, x in enumerate(s) if i not in gone]


@pytest.mark.parametrize("seed", [1, 2])
def test_bytes(corpus, seed):
    t = texts(seed)
    got = {r.doc_id: r for r in remove_repeated_bytes(corpus([(i, x, None) for i, x in enumerate(t)]), 80, 30).collect()}
    for i, (x, left) in enumerate(zip(t, brute([(x or "").encode() for x in t], 80))):
        whole = (x or "").encode()
        assert (got[i].n_bytes, got[i].n_removed) == (len(whole), len(whole) - len(left)), i
        assert (whole if got[i].kept is None else got[i].kept) == bytes(left)


@pytest.mark.parametrize("seed", [1, 2])
def test_passages(corpus, seed):
    t = texts(seed)
    got = {r.doc_id: r for r in remove_repeated_passages(corpus([(i, x, None) for i, x in enumerate(t)]), 12, 4, cells=1 << 10).collect()}
    split = [tuple((x or "").split()) for x in t]
    for i, (x, left) in enumerate(zip(split, brute(split, 12))):
        assert (got[i].n_words, got[i].n_removed) == (len(x), len(x) - len(left)), i
        assert (" ".join(x) if got[i].kept is None else got[i].kept) == " ".join(left)


def test_lines(corpus):
    line = "one two three four five six seven eight nine"
    rows = [
        (1, f"{line}\nshort line\nshort line", None),
        (2, line.replace("five", "FIVE") + "\n" + line.replace("five ", ""), None),
        (3, line.replace("one", "1").replace("nine", "9") + f"\n\n{line} ten", None),
        (4, None, None), (5, "", None), (None, "null ids come first of all other ids here", None),
        (6, "null ids come first of all other ids there", None), (6, "null ids come first of all other ids there", None),
    ]
    got = [(r.doc_id, r.n_lines, r.removed) for r in repeated_lines(corpus(rows)).collect()]
    want = [(1, 3, [2]), (2, 2, [0, 1]), (3, 3, [2]), (4, 1, []), (5, 1, []), (None, 1, []), (6, 1, [0]), (6, 1, [0])]
    assert sorted(got, key=str) == sorted(want, key=str)


def within_one_edit(a, b):
    """Whether one word changed, added or left out turns a into b."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a == b or any(a[same + i :] == b[same + j :] for i, j in ((1, 1), (0, 1), (1, 0)))


def test_lines_equal_brute_force(corpus):
    rng = random.Random(4)
    base = [[rng.choice("uvwxyz") + str(rng.randrange(50)) for _ in range(rng.randrange(6, 14))] for _ in range(12)]
    docs = []
    for _ in range(60):
        lines = []
        for _ in range(rng.randrange(6)):
            line = list(rng.choice(base))
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(line))
                line[at : at + rng.randrange(2)] = ["né"] * rng.randrange(2)
            lines.append(" ".join(line))
        docs.append("\n".join(lines))
    docs[7] = "filler " * 40_000 + "\n" + docs[8]  # longer than a run of texts
    seen, want = [], {}
    for i, text in enumerate(docs):
        want[i] = []
        for no, line in enumerate(text.split("\n")):
            words = line.split()
            if words:
                if any(words == s or min(len(words), len(s)) >= 8 and within_one_edit(words, s) for s in seen):
                    want[i].append(no)
                seen.append(words)
    assert sum(map(len, want.values())) > 30
    got = {r.doc_id: r.removed for r in repeated_lines(corpus([(i, t, None) for i, t in enumerate(docs)])).collect()}
    assert got == want


def test_empty_tables(corpus):
    for operator in (remove_repeated_bytes, remove_repeated_passages, repeated_lines):
        assert operator(corpus([])).count() == 0
