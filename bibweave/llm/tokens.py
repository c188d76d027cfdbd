"""Token ids of whole texts, with a cache of the words already seen.

The word-level vocabularies used here never join characters across white space,
so a text's ids are its words' ids one after another.  Each Python worker keeps
the ids of words it has met and looks repeated ones up in a table, which is many
times faster than encoding the text again.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import regex
import tiktoken

MAX_CACHED_WORDS = 100_000  # per worker, some 40 MB; the cache starts anew beyond it

# str.split() also cuts at these four, which the tokenizer takes for ordinary symbols.
_NOT_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")


class LatinWordEncoder:
    """Encode words of Latin script with ``tiktoken``, several times faster.

    It merges by one rank for each byte string.  The vocabulary marks a word's
    last character with a suffix; here a zero byte stands for it, so its
    characters keep their own ranks.  Words with other characters, zero bytes or
    a special token are not for this encoder.
    """

    END, GAP = "\0", "\n"

    def __init__(self, spec: dict):
        model, pattern = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        suffix, to_byte = model["end_of_word_suffix"], _byte_characters()
        vocab = model["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        ranked = sorted((t for t in vocab if len(t.removesuffix(suffix)) == 1), key=vocab.get) + ["".join(m) for m in merges]
        ranks, self.id_of = {}, []
        for token in ranked:
            raw = bytes(to_byte[c] for c in token.removesuffix(suffix)) + b"\0" * token.endswith(suffix)
            if raw not in ranks and raw.strip(b"\0"):
                ranks[raw] = len(self.id_of)
                self.id_of.append(vocab[token])
        self.gap = ranks[b"\n"]
        self.id_of = np.array(self.id_of, np.uint32)
        self.piece = regex.compile(pattern)
        self.other = re.compile(r"[^\x01-\u024f]|<\|")
        self.encoding = tiktoken.Encoding("words", pat_str=r"[^\x00\n]+\x00|\n", mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each has."""
        text = self.piece.sub("\\g<0>" + self.END, self.GAP.join(words).lower())
        ranks = np.array(self.encoding.encode_ordinary(text), np.int64)
        gaps = np.flatnonzero(ranks == self.gap)
        count = np.diff(np.concatenate([[-1], gaps, [len(ranks)]])) - 1
        return self.id_of[np.delete(ranks, gaps)], count


def _byte_characters() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for the 256 bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Numbering(dict):
    """Numbers words in the order they are first looked up, and keeps the new ones."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        self.new.append(word)
        return n


class WordCachedTokenizer:
    """Encode texts with a ``tokenizers`` file that drops white space."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.latin = LatinWordEncoder(json.loads(self.tokenizer.to_str()))
        self._clear()

    def _clear(self) -> None:
        self.index = _Numbering()
        self.ids = np.empty(1 << 16, np.uint32)
        self.n_ids = 0
        self.first = np.empty(1 << 16, np.int64)
        self.count = np.empty(1 << 16, np.int64)

    def _learn(self) -> None:
        """Store the ids of the words met since the last call."""
        words, self.index.new = self.index.new, []
        ids, count = self.latin.encode(words)
        if other := [i for i, w in enumerate(words) if self.latin.other.search(w)]:
            found = self.tokenizer.encode_batch_fast([words[i] for i in other], add_special_tokens=False)
            parts = np.split(ids, np.cumsum(count)[:-1])
            for i, e in zip(other, found, strict=True):
                parts[i] = np.array(e.ids, np.uint32)
            ids, count = np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))
        end, total = len(self.index), self.n_ids + len(ids)
        if total > len(self.ids):
            self.ids = np.resize(self.ids, 2 * total)
        if end > len(self.first):
            self.first, self.count = np.resize(self.first, 2 * end), np.resize(self.count, 2 * end)
        self.ids[self.n_ids : total] = ids
        self.count[end - len(words) : end] = count
        self.first[end - len(words) : end] = self.n_ids + np.cumsum(count) - count
        self.n_ids = total

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words one after another, and how many each word has."""
        at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        if self.index.new:
            self._learn()
        count = self.count[at]
        ends = np.cumsum(count)
        ids = self.ids[np.repeat(self.first[at] - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)]
        if len(self.index) > MAX_CACHED_WORDS:  # now, as a worker that waits for its next task keeps its memory
            self._clear()
        return ids, count

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, without special tokens around them."""
        split = [[] if any(c in t for c in _NOT_SPACE) else t.split() for t in texts]
        ids, count = self._words([w for words in split for w in words])
        ends = np.concatenate([[0], np.cumsum(count)])[np.cumsum([len(words) for words in split])]
        out = np.split(ids, ends[:-1])
        for i, (text, words) in enumerate(zip(texts, split, strict=True)):
            if not words and text:
                out[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return out


_OPEN: dict[str, WordCachedTokenizer] = {}


def tokenizer(path: str) -> WordCachedTokenizer:
    """The worker's tokenizer for ``path``, opened once per Python process."""
    if path not in _OPEN:
        _OPEN[path] = WordCachedTokenizer(path)
    return _OPEN[path]
