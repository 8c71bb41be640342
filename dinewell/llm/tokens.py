"""Token ids of texts by a tokenizer file that splits at white space.

A tokenizer that drops white space and never joins characters across it gives
a text the ids of its words, one after another.  Frequent words then need the
tokenizer once per Python process rather than once per occurrence.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"
#: Stands between words that are encoded together; words that hold it are encoded alone.
_BETWEEN = "\x01"
#: Words encoded at once; the tokenizer needs much memory for each.
_TOGETHER = 5_000
#: Marks that may follow a word's letters.
_MARKS = "!#$%&()*+,-./:;=?@[]^_`{|}~"
#: Letters that Python and the tokenizer lower-case differently.
_OWN_LOWER = frozenset("İΣ")


def tokenizer_path(name: str = WORD_TOKENIZER, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _parts(words: pa.StringArray) -> pa.StringArray:
    """Two parts of each word: its letters and the marks behind them, or the whole word and nothing.

    The tokenizer keeps letters and marks apart, so their ids just follow each other.
    """
    letters = pc.utf8_rtrim(words, _MARKS)
    cut = pc.if_else(pc.utf8_is_alpha(letters), pc.binary_length(letters), pc.binary_length(words)).to_numpy()
    _, places, data = words.buffers()
    places = np.frombuffer(places, np.int32)[words.offset : words.offset + len(words) + 1]
    both = np.empty(2 * len(words) + 1, np.int32)
    both[::2] = places
    both[1::2] = places[:-1] + cut
    return pa.StringArray.from_buffers(2 * len(words), pa.py_buffer(both), data)


class WordEncoder:
    """Encodes texts and remembers the ids of up to ``limit`` parts of words.

    A part is a word's letters, the marks behind them, or a whole word of
    another make.  Arrow cuts the texts and numbers their parts, so Python
    handles each different part once a call.
    """

    def __init__(self, path: str, limit: int = 600_000):
        self._tokenizer = Tokenizer.from_file(path)
        (self._between,) = self._ids(_BETWEEN)
        self._limit = limit
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers; none for null."""
        words = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        ends = np.cumsum([0, *pc.list_value_length(words).to_numpy()])
        parts = _parts(words.flatten()).dictionary_encode()
        ids = pa.array(self._ids_of(parts.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(parts.indices)
        _, places, data = ids.buffers()
        places = np.frombuffer(places, np.int64)[2 * ends]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(places), data]).to_pylist()

    def _ids_of(self, parts: list[str]) -> list[bytes]:
        new = [part for part in parts if part not in self._known]
        if len(self._known) + len(new) > self._limit:
            self._known, new = {}, parts
        known = self._known
        capital = {part: part.lower() for part in new if part.isalpha() and not part.islower() and _OWN_LOWER.isdisjoint(part)}
        known |= self._encoded([part for part in new if part not in capital])
        known |= self._encoded(list(set(capital.values()).difference(known)))
        known |= {part: known[lower] for part, lower in capital.items()}
        return [known[part] for part in parts]

    def _encoded(self, words: list[str]) -> dict[str, bytes]:
        alone = [word for word in words if _BETWEEN in word or "<|" in word]
        together = list(set(words).difference(alone)) if alone else words
        found = {}
        for first in range(0, len(together), _TOGETHER):
            some = together[first : first + _TOGETHER]
            ids = self._ids(f" {_BETWEEN} ".join([*some, ""]))
            ends = (4 * np.flatnonzero(ids == self._between)).tolist()
            data = ids.tobytes()
            found.update(zip(some, [data[start:end] for start, end in zip([0, *(end + 4 for end in ends)], ends, strict=False)], strict=True))
        return found | {word: self._ids(word).tobytes() for word in alone}

    def _ids(self, text: str) -> np.ndarray:
        return np.asarray(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")


@functools.lru_cache(maxsize=4)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python process and tokenizer file."""
    return WordEncoder(path)
