"""Slow, plain versions of the corpus operators, for comparison on small inputs."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

SPACE = " \t\n\x0b\x0c\r"
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def decontaminate(docs, items):
    """docs: {doc_id: text}; items: [(item_id, text)]."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(CAPITALS))
    windows = {}
    for item_id, text in items:
        ws = split(text)
        n = min(13, len(ws))
        for i in range(len(ws) - n + 1 if n else 0):
            windows.setdefault(tuple(ws[i:i + n]), set()).add("" if item_id is None else str(item_id))
    lengths = sorted({len(w) for w in windows})
    out = {}
    for doc_id, text in docs.items():
        ws, hit, found = split(text), set(), set()
        for n in lengths:
            for i in range(len(ws) - n + 1):
                ids = windows.get(tuple(ws[i:i + n]))
                if ids:
                    hit.update(range(i, i + n))
                    found |= ids
        out[doc_id] = (len(ws), len(hit), len(found), sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(ws))
    return out


def base_secrets(text):
    """Spans ``(start, rank, kind, end)`` of the patterns that count by themselves."""
    text = text or ""
    found = []
    for m in re.finditer(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.A):
        if len(m[1]) >= 12:
            found.append((m.start(), 0, "assign", m.end()))
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def statistics(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed."""
    text, ws = text or "", words(text)
    lines = [x for x in text.split("\n") if words(x)]
    runs = [tuple(ws[i:i + 5]) for i in range(len(ws) - 4)]
    count = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if count[r] > 1 for k in range(5)}
    n = len(ws)
    return (n, sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            n < 10 or 100 * len(repeated) > 20 * n)


def similar(docs):
    """{doc_id: (shingles, smallest id reachable)} by comparing every pair."""
    sets = {}
    for doc_id, text in docs.items():
        ws = words((text or "").translate(CAPITALS))
        sets[doc_id] = {tuple(ws[i:i + 5]) for i in range(max(1, len(ws) - 4))} if ws else set()
    group = {d: d for d in docs}

    def top(d):
        while group[d] != d:
            d = group[d]
        return d

    ids = sorted(docs)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 4 * min(len(x), len(y)) >= 3 * max(len(x), len(y)):
                both = len(x & y)
                if 100 * both >= 75 * (len(x) + len(y) - both):
                    one, other = sorted((top(a), top(b)))
                    group[other] = one
    return {d: (len(sets[d]), top(d)) for d in docs}


def links(texts):
    """How many other texts are linked to each of a list, by comparing every pair."""
    sets = []
    for text in texts:
        ws = words((text or "").translate(CAPITALS))
        sets.append({tuple(ws[i:i + 5]) for i in range(max(1, len(ws) - 4))} if ws else set())
    return [sum(i != j and bool(x) and 100 * len(x & y) >= 75 * len(x | y) for j, y in enumerate(sets)) for i, x in enumerate(sets)]


def in_fold(doc_id, folds, which):
    return zlib.crc32(str(doc_id).encode()) % folds == which
