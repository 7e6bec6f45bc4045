"""Insults found by a string kernel that forgives gaps and inserted letters.

A word is compared with others by the letter triples they share in order,
with up to ``SPAN`` letters from the first to the last and less weight for
each letter skipped; ``id-iot`` and ``idxiot`` thus stay close to the word
they hide.  A support vector machine is fitted on the words of labelled
sentences in the space that ``landmarks`` words span (Nystroem's method).
Its decision is a weighted sum over the landmarks, each a sum over triples,
so scoring needs only one table of triple weights.  A text's highest word
scores are calibrated to the likelihood that a reader calls it toxic.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter

import numpy as np

from depotflow.llm.calibration import fit_logistic, likelihood

SPAN, DECAY, WIDTH = 6, 0.6, 24
LONGEST = WIDTH - 2         # letters of a word between its end marks; longer words are read in parts
CACHE_WORDS = 1_000_000
TRAINING_WORDS = 25_000     # of clean texts, drawn at random; words that mark toxic texts all take part
_STEPS = [(j, k) for k in range(2, SPAN) for j in range(1, k)]
_SPACED = re.compile(r"(?<!\S)\w(?: \w){2,}(?!\S)")
_LOOKALIKE = dict(zip("013457@$", "oieastas"))
_TABLE = 32 ** 3


def _letter(c: str) -> int:
    """1 to 26 for a to z and their look-alikes, 27 for other Latin letters, 0 for the rest."""
    base = unicodedata.normalize("NFKD", _LOOKALIKE.get(c, c))[:1]
    return ord(base) - 96 if "a" <= base <= "z" else 27 if c.isalpha() else 0


_LETTERS = np.array([_letter(chr(i)) for i in range(0x250)], np.int32)
_OTHER_SCRIPTS = np.array([27, 30, 31], np.int32)           # three codes in turn; 28 and 29 mark a word's ends


def _codes(words: list[str]) -> np.ndarray:
    """Letters of each word between a start and an end mark; 0 is padding."""
    out = np.zeros((len(words), WIDTH + SPAN), np.int32)
    for row, word in zip(out, words):
        c = np.frombuffer(word[:3 * WIDTH].encode("utf-32-le", "surrogatepass"), np.uint32)
        c = np.where(c < len(_LETTERS), _LETTERS[np.minimum(c, len(_LETTERS) - 1)], _OTHER_SCRIPTS[c % 3])
        c = c[c > 0][:WIDTH - 2]
        row[0], row[1:len(c) + 1], row[len(c) + 1] = 28, c, 29
    return out


def _triples(codes: np.ndarray):
    """For each gap pattern: the triples that start at each letter, and their weights."""
    base = codes[:, :WIDTH]
    for j, k in _STEPS:
        last = codes[:, k:k + WIDTH]
        yield base * 1024 + codes[:, j:j + WIDTH] * 32 + last, (last > 0) * DECAY ** (k - 2)


def _size(codes: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((w ** 2).sum(1) for _, w in _triples(codes))) + 1e-9


def _parts(word: str) -> list[str]:
    """Overlapping parts of a very long word, or the word itself."""
    return [word] if len(word) <= LONGEST else [word[i:i + LONGEST] for i in range(0, len(word), LONGEST // 2)]


def _words(text: str | None) -> list[str]:
    text = (text or "").lower()
    words = text.split()
    words += [m.replace(" ", "") for m in _SPACED.findall(text)]
    return words if max(map(len, words), default=0) <= LONGEST else [p for w in words for p in _parts(w)]


class ToxicityModel:
    """Fitted on labelled texts; scores any text."""

    def __init__(self, texts: list[str | None], toxic: list[int], landmarks: int = 400):
        seen = {0: Counter(), 1: Counter()}
        for text, label in zip(texts[::2], toxic[::2]):
            seen[label].update({w.strip(".,;:!?") for w in _words(text)})
        self.table = self._fit(seen[0], seen[1], landmarks)
        self._cache = {}
        self.calibration = fit_logistic(self.features(texts[1::2]), np.array(toxic[1::2], float))

    @staticmethod
    def _fit(clean: Counter, toxic: Counter, landmarks: int) -> np.ndarray:
        share = sum(toxic.values()) / max(1, sum(clean.values()))
        odds = {w: n - 3 * share * clean[w] for w, n in toxic.items()}
        common = sorted(clean, key=lambda w: (-clean[w], w))
        rare = np.random.default_rng(7).permutation(len(common))[:TRAINING_WORDS]
        words = sorted({w for w in odds if odds[w] >= 3} | set(common[:TRAINING_WORDS // 5]) | {common[i] for i in rare})
        if not any(n >= 3 for n in odds.values()):           # no word tells the labels apart
            return np.append(np.zeros(_TABLE), -1).astype(np.float32)
        codes = _codes(words)
        size = _size(codes)
        marks = np.array(sorted(range(len(words)), key=lambda i: (-odds.get(words[i], 0), words[i]))[:landmarks // 2]
                         + np.random.default_rng(7).integers(0, len(words), landmarks // 2).tolist())
        marks = np.unique(marks)
        of_mark = np.zeros((_TABLE, len(marks)), np.float32)
        for at, weight in _triples(codes[marks]):
            np.add.at(of_mark, (at, np.arange(len(marks))[:, None]), weight)
        of_mark /= size[marks]
        kernel = np.zeros((len(words), len(marks)), np.float32)
        for at, weight in _triples(codes):
            for column in range(WIDTH - 2):
                row = np.flatnonzero(weight[:, column])
                kernel[row] += of_mark[at[row, column]] * weight[row, column, None].astype(np.float32)
        kernel /= size[:, None]
        values, vectors = np.linalg.eigh(kernel[marks])
        root = vectors / np.sqrt(np.maximum(values, 1e-3))
        x = np.column_stack([kernel @ root, np.ones(len(words))])
        pos = np.array([odds[w] if odds.get(w, 0) >= 3 else 0.0 for w in words])
        neg = np.array([0.0 if p else 1 + np.log1p(clean[w]) for w, p in zip(words, pos)])
        w = np.zeros(x.shape[1])
        w[-1] = -1
        for _ in range(30):                                  # squared hinge loss, Newton steps
            f = x @ w
            a, b = pos * (f < 1), neg * (f > -1)
            step = np.linalg.solve((x * (a + b)[:, None]).T @ x + np.eye(len(w)),
                                   x.T @ (a * (1 - f) - b * (1 + f)) - w)
            w += step
            if np.abs(step).max() < 1e-6:
                break
        table = of_mark @ (root @ w[:-1])
        return np.append(table, w[-1]).astype(np.float32)

    def __getstate__(self) -> dict:
        return {"table": self.table, "calibration": self.calibration, "_cache": {}}

    def word_scores(self, words: list[str]) -> np.ndarray:
        codes = _codes(words)
        total = sum((self.table[at] * weight).sum(1) for at, weight in _triples(codes))
        return total / _size(codes) + self.table[-1]

    def features(self, texts: list[str | None]) -> np.ndarray:
        words = [_words(t) for t in texts]
        cache = self._cache
        new = {w for ws in words for w in ws if w not in cache}
        if len(cache) + len(new) > CACHE_WORDS:
            cache.clear()
            new = {w for ws in words for w in ws}
        order = list(new)
        for i in range(0, len(order), 20_000):
            part = order[i:i + 20_000]
            cache.update(zip(part, self.word_scores(part).tolist()))
        out = np.zeros((len(texts), 4))
        out[:, :2] = -1
        for row, ws in zip(out, words):
            if ws:
                f = np.fromiter(map(cache.__getitem__, ws), float, len(ws))
                hits = (f > 0.3).sum()
                row[:] = min(1.0, f.max()), min(1.0, np.partition(f, -2)[-2] if len(f) > 1 else -1.0), np.log1p(hits), hits / len(ws) ** 0.5
        return out

    def score(self, texts: list[str | None]) -> np.ndarray:
        return likelihood(self.calibration, self.features(texts))
