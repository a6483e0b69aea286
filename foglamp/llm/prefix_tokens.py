"""Exact token counts for every prefix of a word, by dynamic programming over its bytes.

In byte-pair encoding a list of tokens is the encoding of its text exactly when every two neighbours encode to themselves.
So one token ends the encoding of each prefix: the one that fits the last token of the shorter prefix before it. Its count
is one more than that prefix's. A word of n bytes takes n steps, while encoding each prefix anew would take n squared.
"""

from __future__ import annotations

import json

import regex
from tokenizers import Tokenizer


def _byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next one from U+0100."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class PrefixCounter:
    """Counts for a byte-level BPE tokenizer (its JSON text) that splits by a pattern and may mark ends of words."""

    def __init__(self, tokenizer: str):
        parts = json.loads(tokenizer)
        model = parts["model"]
        self.normalizer = Tokenizer.from_str(tokenizer).normalizer
        self.pieces = regex.compile(next(p["pattern"]["Regex"] for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        added = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, added)) or r"(?!)")
        self.end = model.get("end_of_word_suffix") or ""
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): k for k, m in enumerate(model["merges"])}
        self.letters = _byte_letters()
        self.longest = max(len(t.removesuffix(self.end)) for t in model["vocab"])
        self.vocab = model["vocab"]
        self.fits: dict[tuple[str, str], bool] = {}

    def _encoded(self, letters: str, closed: bool) -> list[str]:
        tokens = list(letters)
        if closed:
            tokens[-1] += self.end
        while len(tokens) > 1:
            rank, k = min((self.ranks.get(pair, len(self.ranks)), k) for k, pair in enumerate(zip(tokens, tokens[1:])))
            if rank == len(self.ranks):
                break
            tokens[k:k + 2] = [tokens[k] + tokens[k + 1]]
        return tokens

    def _fit(self, before: str, token: str, closed: bool) -> bool:
        """Whether a token follows another one (or none) in the encoding of their common text."""
        key = (before, token)
        if key not in self.fits:
            text = before + (token.removesuffix(self.end) if closed else token)
            self.fits[key] = self._encoded(text, closed) == [t for t in key if t]
        return self.fits[key]

    def _piece(self, letters: str) -> list[int]:
        """Tokens of every prefix of a piece, the empty one included, each taken as a whole piece."""
        last, inner, whole = [""], [0], [0]
        for stop in range(1, len(letters) + 1):
            starts = range(max(0, stop - self.longest), stop)

            def ending(closed: bool) -> tuple[int, str]:
                for start in starts:
                    token = letters[start:stop] + (self.end if closed else "")
                    if token in self.vocab and self._fit(last[start], token, closed):
                        return start, token
                raise ValueError("the vocabulary lacks single bytes")

            start, token = ending(False)
            last.append(token)
            inner.append(inner[start] + 1)
            whole.append(inner[ending(True)[0]] + 1 if self.end else inner[-1])
        return whole

    def counts(self, word: str) -> list[tuple[int, int]]:
        """(code points, tokens) of every prefix of a word that ends with a whole character, marks and joiners included.

        A special string counts as one token once it is complete.
        """
        result, start, before = [], 0, 0
        for special in self.special.finditer(word):
            part = [(start + k, before + n) for k, n in self._plain(word[start:special.end() - 1])]
            before = dict(part).get(special.start(), before) + 1
            result += [*part, (special.end(), before)]
            start = special.end()
        return result + [(start + k, before + n) for k, n in self._plain(word[start:])]

    def _plain(self, word: str) -> list[tuple[int, int]]:
        ends, text = [], []
        for character in regex.finditer(r"\X", word):
            text.append(self.normalizer.normalize_str(character[0]) if self.normalizer else character[0])
            ends.append((character.end(), len(text[-1]) + (ends[-1][1] if ends else 0)))
        at, before = {0: 0}, 0
        for piece in self.pieces.finditer(normal := "".join(text)):
            sizes = [len(c.encode()) for c in piece[0]]
            # A part of a contraction such as 're is no contraction, so it falls into pieces of its own.
            parts = [list(self.pieces.finditer(piece[0][:k])) for k in range(1, len(sizes))] if piece[0][0] == "'" and len(sizes) < 4 else []
            table, byte = self._piece("".join(self.letters[b] for b in piece[0].encode())), 0
            for k, size in enumerate(sizes, 1):
                byte += size
                split = parts[k - 1] if k <= len(parts) else ()
                own = sum(self._piece("".join(self.letters[b] for b in p[0].encode()))[-1] for p in split) if len(split) > 1 else table[byte]
                at[piece.start() + k] = before + own
            before += table[-1]
        result, known = [], 0
        for points, k in ends:
            # What no piece covers adds no token.
            known = at.get(k, before if k == len(normal) else known)
            result.append((points, known))
        return result
