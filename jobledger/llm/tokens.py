"""Exact token ids of whole texts, encoding each distinct word about once per worker process.

Byte-pair tokenizers first cut a text into pieces that never reach from a visible
character into the white space after it, nor from a letter into the punctuation after it.  A
text's ids are therefore the ids of its words (each with the white space before it) and
punctuation marks in a row, and these repeat a lot: each is encoded by the ``tokenizers`` library
when it is first met and then looked up.  Arrow finds the distinct words of a batch of texts, so
that Python handles only those.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer


def _endings(characters: Iterable[str]) -> np.ndarray:
    """For each two bytes of UTF-8, taken as one number: can they end in one of ``characters``?"""
    found = np.zeros(1 << 16, bool)
    for code in map(str.encode, characters):
        if len(code) == 1:
            found[code[0]::256] = True
        else:
            found[int.from_bytes(code[-2:])] = True
    return found


#: White space, to Python or to the tokenizers' patterns.
_SPACE = _endings(c for c in map(chr, range(0x3001)) if c.isspace())
#: Latin letters; words of other scripts keep the punctuation after them.
_LETTER = _endings(c for c in map(chr, range(0x250)) if c.isalpha())
#: Letters of the words that need no preparation but a change of letters.
_LATIN = "".join(c for c in map(chr, range(0x100)) if c.isalpha())
_PLAIN = re.compile(f" ?[{_LATIN}]+").fullmatch
#: Bytes that a text may be cut before: 1 for white space, 2 for punctuation.
_KIND = np.array([1 if c in b" \n\r\t" else 2 if 32 < c < 127 and not chr(c).isalnum() else 0 for c in range(256)], np.uint8)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids; holds about ``remember`` words."""

    def __init__(self, path: str, remember: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # a marker's name inside a text is plain text
        self.remember = remember
        self.known: dict[str, bytes] = {}
        self.letters = self._letters()

    def _letters(self) -> dict[int, str]:
        """What the tokenizer makes of a space and of each Latin letter before it looks for tokens.

        Empty if it cuts words of letters, changes letters by their place in the word, or has
        added tokens, which it looks for first.
        """
        added = self.tokenizer.get_added_tokens_decoder().values()
        if self.tokenizer.pre_tokenizer is None or not all(token.special for token in added):
            return {}

        def prepare(text: str) -> list[str]:
            normalizer = self.tokenizer.normalizer
            text = normalizer.normalize_str(text) if normalizer else text
            return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

        made = {ord(c): "".join(prepare(c)) for c in _LATIN}
        made[ord(" ")] = prepare(" a")[0].removesuffix(made[ord("a")])
        sample = [" " + _LATIN, _LATIN, _LATIN[::-1]]
        return made if all(prepare(text) == [text.translate(made)] for text in sample) else {}

    def _codes(self, words: list[str]) -> list[bytes]:
        """The ids of each word; new words are encoded first."""
        if len(self.known) > self.remember:
            self.known.clear()
        new = [word for word in words if word not in self.known]
        if self.letters:  # the tokenizer spends most of its time on preparing words
            tokens = self.tokenizer.model.tokenize
            for word in filter(_PLAIN, new):
                self.known[word] = array("I", [token.id for token in tokens(word.translate(self.letters))]).tobytes()
            new = [word for word in new if word not in self.known]
        for at in range(0, len(new), 1000):
            part = new[at:at + 1000]
            codes = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update(zip(part, [array("I", code.ids).tobytes() for code in codes]))
        return list(map(self.known.__getitem__, words))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        starts, words = _words(pa.array([text or "" for text in texts], pa.large_string()))
        words = words.dictionary_encode()
        codes = pa.array(self._codes(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        in_texts = pa.ListArray.from_arrays(starts, codes.take(words.indices))
        return pc.binary_join(in_texts, pa.scalar(b"", pa.large_binary())).to_pylist()


def _words(texts: pa.LargeStringArray) -> tuple[pa.Array, pa.LargeStringArray]:
    """Words, cut where no token can lie across the cut, after the number of each text's first one."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    codes = np.frombuffer(data or b"", np.uint8, offsets[-1])
    kinds = _KIND[codes]
    at = np.flatnonzero(kinds)
    before = codes.take(at - 2, mode="wrap").astype(np.uint16) << 8 | codes.take(at - 1, mode="wrap")
    cut = np.zeros(len(codes) + 1, bool)
    cut[at] = np.where(kinds[at] == 1, ~_SPACE[before], _LETTER[before])
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), data)
    return pa.array(np.searchsorted(cuts, offsets), pa.int32()), words


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This process's encoder, which the tasks that it runs one after the other share."""
    return Encoder(path)
