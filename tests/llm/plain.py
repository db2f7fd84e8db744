"""Slow, plain versions of what the text operators compute, and small tables with odd rows to compare them on."""

from __future__ import annotations

import math
import re
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text: str | None) -> str:
    """A-Z in lower case, all else as it is."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def fingerprint(text: str | None, words_each: int = 3) -> int:
    words = WORD.findall(lowered(text))
    shingles = [" ".join(words[i : i + words_each]) for i in range(max(1, len(words) - words_each + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], distance: int) -> dict[int, int]:
    """Smallest id that links reach, for each id."""
    smallest, ids = {}, sorted(prints)
    for first in ids:
        reached = [] if first in smallest else [first]
        while reached:
            at = reached.pop()
            if at not in smallest:
                smallest[at] = first
                reached += [other for other in ids if (prints[other] ^ prints[at]).bit_count() <= distance]
    return smallest


def word_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, and words in three-word windows that occur again."""
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def benchmark_hits(text: str | None, items: dict, length: int = 10) -> tuple[int, int, list[str]]:
    """Words, words inside benchmark windows, and the ids of the items with such windows."""
    words, hit, found = ALPHANUMERIC_WORD.findall(lowered(text)), set(), set()
    for item, passage in items.items():
        own = ALPHANUMERIC_WORD.findall(lowered(passage))
        size = min(length, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def unigram_score(text: str | None, training: list[str | None]) -> tuple[int, int, float]:
    """Tokens, known tokens, and log10 probability with a tenth added to each count."""
    tokens = lambda t: [*WORD.findall(lowered(t)), None]
    counts = Counter(token for t in training for token in tokens(t))
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    own = tokens(text)
    return len(own), sum(token in counts for token in own), sum(math.log10((counts[token] + 0.1) / total) for token in own)


# Made-up texts: none, blank, white space of all kinds, repeated lines and words, symbols, other scripts.
ODD_TEXTS = [
    None,
    "",
    "   \t\n\x0b ",
    "one",
    "One two",
    "one  TWO\tthree",
    "a b c a b c a b c",
    "same line\nsame line\n\nsame line\n other",
    "50% #tag $5 & <b> | *x*",
    "ΟΔΟΣ'ΑΣ İstanbul ß Straße ÉCOLE é",
    "\u00a0non\u00a0breaking \u2028 separators\u0085here",
    "𝔘nicode 🙂 🙂 🙂 🙂 🙂",
    "x" * 5000,
    "word " * 3000,
]


def without_earlier_windows(rows: list[tuple], length: int) -> list[tuple]:
    """Rows (id, text) as (id, words, removed words, kept text); ids must differ."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        words, covered = WORD.findall(text or ""), set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                covered |= set(range(i, i + length))
            seen.add(window)
        results.append((doc_id, len(words), len(covered), " ".join(w for i, w in enumerate(words) if i not in covered)))
    return results


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def word_forms(words: list[str], min_length: int, min_count: int) -> list[tuple]:
    """Rows (word, form, root, n, n_near, form_n) from a comparison of all pairs."""
    counts = {w: n for w, n in Counter(words).items() if len(w) >= min_length and n >= min_count}
    near = {w: [other for other in counts if one_edit(w, other)] for w in counts}
    best = {w: min(others, key=lambda o: (-counts[o], o)) for w, others in near.items() if others}
    forms = {w: form for w, form in best.items() if counts[form] >= 2 * counts[w]}

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    return [(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()]
