"""What the corpus operators return, computed the slow and obvious way in plain Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def repeats(texts: list[str | None], width: int = 200) -> list[tuple[int, int, int, str]]:
    """Bytes, removed bytes, removed runs and digest of the rest, if all repeated windows go."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(hash(d[i:i + width]) for d in data for i in range(len(d) - width + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - width + 1):
            if seen[hash(d[i:i + width])] > 1:
                gone[i:i + width] = b"\1" * width
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    return out


def shingles(text: str | None, width: int = 5) -> frozenset[tuple[str, ...]]:
    words = SPACED.findall(text or "")
    return frozenset(tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1))))


def near_duplicates(docs: list[tuple[int, str | None]], similarity: float = 0.8) -> dict[int, tuple[int, int, int]]:
    """doc_id to (class_id, text_id, n_links), from all pairs of texts."""
    first: dict[str, int] = {}
    for i, text in sorted(docs):
        first.setdefault(text or "", i)
    sets = {i: shingles(t) for t, i in first.items() if shingles(t)}
    parent, links = {i: i for i in sets}, Counter()

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            low, high = sorted((len(sets[a]), len(sets[b])))
            if low < similarity * high:
                continue
            both = len(sets[a] & sets[b])
            if both >= similarity * (low + high - both):
                links.update((a, b))
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {i: (root(first[t]), first[t], links[first[t]]) if (t := text or "") in first and first[t] in sets else (i, i, 0)
            for i, text in docs}


def benchmark_hits(texts: list[str | None], items: list[tuple[object, str | None]], window: int = 10) -> list[tuple]:
    """Words, hit words and ids of the items with windows in each text."""
    windows: dict[tuple[str, ...], set[str]] = {}
    for item, text in items:
        words = ALPHANUMERIC.findall((text or "").translate(LOWER))
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    sizes = sorted({len(w) for w in windows})
    out = []
    for text in texts:
        words = ALPHANUMERIC.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= items_here
        out.append((len(words), len(hit), sorted(found)))
    return out


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated runs of three."""
    text = text or ""
    words = SPACED.findall(text)
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(triples)
    repeated = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if SPACED.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def host_and_path(url: str | None) -> tuple[str, str]:
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    return host.translate(LOWER), re.split("[?#]", rest[len(host):], maxsplit=1)[0]


def ranked(docs: list[tuple[int | None, str | None]], items: list[tuple[object, str | None]], size: int) -> list[tuple]:
    """(item, rank, doc_id, score) of the best documents, every document scored for every item."""
    terms = [(i, Counter(ALPHANUMERIC.findall((t or "").translate(LOWER)))) for i, t in docs]
    terms = [(i, c) for i, c in terms if c]
    n, total = len(terms), sum(c.total() for _, c in terms)
    holders = Counter(t for _, c in terms for t in c)
    wanted: dict[object, set[str]] = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(ALPHANUMERIC.findall((text or "").translate(LOWER)))
    out = []
    for item, own in wanted.items():
        scores = []
        for i, c in terms:
            m = 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) *
                        (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in own if t in c)
            if score > 0:
                scores.append((-score, i is not None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:size], 1)]
    return out
