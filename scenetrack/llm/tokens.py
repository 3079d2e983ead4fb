"""Token ids of whole texts with a tokenizer file, at the speed of a word lookup."""

from __future__ import annotations

import functools
from itertools import chain
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

#: Words whose ids a worker remembers, about 200 MB. When half as many are new, those not met since are forgotten.
KNOWN_WORDS = 800_000
SMALL = "abcdefghijklmnopqrstuvwxyz"
#: Signs that may follow a word. Apostrophes can be part of it.
SIGNS = ",.;:!?*$%&#+=-/)"


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


class Letters(dict):
    """What the tokenizer's model sees of each letter; a blank if it may part or change words with that letter."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.seen = lambda text: [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))]

    def __missing__(self, code: int) -> str:
        parts, within = self.seen(chr(code)), self.seen(f"a{chr(code)}a")
        self[code] = parts[0] if len(parts) == 1 and within == [f"a{parts[0]}a"] else " "
        return self[code]


class Encoder:
    """Encodes texts exactly as the tokenizer does, but each different word once.

    Tokenizers that drop white space encode every word between blanks by itself, so a text's ids are
    those of its words in turn. Others, found by a trial, get the whole text.

    Most of the time goes into new words. If trials show that the tokenizer takes letters one by one
    and parts signs from them, a word of letters goes straight to the tokenizer's model, and signs
    after it are encoded apart.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = self._ids("a a") == 2 * self._ids("a")
        added = self.tokenizer.get_added_tokens_decoder().values()
        special = [t for t in added if t.special and not (t.lstrip or t.rstrip or t.single_word)]
        self.mark = special[0].content if special else None
        self.plain = None not in (self.tokenizer.normalizer, self.tokenizer.pre_tokenizer) and not any(t.content.isalpha() for t in added)
        if self.plain:
            self.letters = Letters(self.tokenizer)
            self.plain = self._ids(SMALL) == self._model(SMALL) and all(
                self._ids(f"{SMALL}{sign}{sign}") == self._ids(SMALL) + self._ids(2 * sign) for sign in SIGNS)
        self.packed = [_packed([i]) for i in range(self.tokenizer.get_vocab_size())] if self.plain else []
        self.signs: dict[str, bytes] = {"": b""}
        self.known: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _model(self, word: str) -> list[int]:
        return [token.id for token in self.tokenizer.model.tokenize(word)]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words."""
        known, old, rest = self.known, self.old, []
        for word in words:
            if word in old:
                known[word] = old[word]
                continue
            letters = word.rstrip(SIGNS)
            # Words of letters that would be composed with others differ from their normal form.
            seen = letters.translate(self.letters) if self.plain and letters.isalpha() and is_normalized("NFC", letters) else " "
            if " " in seen:
                rest.append(word)
                continue
            ids = known.get(seen) or old.get(seen) if letters.isascii() else None
            if ids is None:
                ids = b"".join([self.packed[i] for i in self._model(seen)])
                if letters.isascii():
                    known[seen] = ids
            signs = word[len(letters):]
            if signs not in self.signs:
                self.signs[signs] = _packed(self._ids(signs))
            known[word] = ids + self.signs[signs] if signs else ids
        self._learn_together(rest)

    def _learn_together(self, words: list[str]) -> None:
        """Encode many words in one call with a special token between them."""
        alone = [w for w in words if self.mark is None or self.mark in w]
        rest = sorted(set(words).difference(alone))
        chunks = [rest[i:i + 100] for i in range(0, len(rest), 100)]
        stop = self.tokenizer.token_to_id(self.mark) if self.mark else None
        for chunk, found in zip(chunks, self.tokenizer.encode_batch_fast([self.mark.join(c) for c in chunks], add_special_tokens=False) if chunks else []):
            ids = np.array(found.ids, dtype="<u4")
            ends = np.flatnonzero(ids == stop)
            data, at = ids.tobytes(), 0
            for word, end in zip(chunk, [*ends.tolist(), len(ids)]):
                self.known[word] = data[4 * at:4 * end]
                at = end + 1
        for word in alone:
            self.known[word] = _packed(self._ids(word))

    def encode(self, texts: list[str | None], end: int) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text, with ``end`` after them; null is empty."""
        last = np.array([end], dtype="<u4").tobytes()
        if not self.by_word:
            return [np.array([*self._ids(t or ""), end], dtype="<u4").tobytes() for t in texts]
        out = []
        for at in range(0, len(texts), 500):
            # Only blanks and line breaks part words here; the tokenizer sees any other white space.
            words = [(t or "").replace("\n", " ").split(" ") for t in texts[at:at + 500]]
            met = set(chain.from_iterable(words))
            if len(self.known) + len(met) > KNOWN_WORDS // 2:
                self.old, self.known = self.known, {}
            self._learn(met.difference(self.known))
            out += [b"".join(map(self.known.__getitem__, w)) + last for w in words]
        return out


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and file, kept between tasks."""
    return Encoder(path)
