"""Token ids of many texts, by a word-splitting tokenizer file and a cache of words.

A tokenizer that drops white space encodes each word on its own, so a text's
ids are its words' ids in a row. Every distinct word of a batch is looked up
once and encoded at most once per worker process.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose ids a process keeps, at some 200 bytes each; fewer take more time.
KEPT_WORDS = 1_200_000
#: Words encoded in one call; the tokenizer needs some hundred bytes a token while it works.
WORDS_AT_ONCE = 20_000
_SEPARATORS = "[\x1c-\x1f]"


def _plain(stem: str) -> bool:
    """Whether a word is all letters, also as the tokenizer sees it: in lower case, where İ becomes i and a mark."""
    return stem.isalpha() and (stem.isascii() or stem.lower().isalpha())


class WordTokenizer:
    """Ids as ``encode(text, add_special_tokens=False)`` gives them, for tokenizers that mark word ends with ``</w>``."""

    def __init__(self, path: str, kept_words: int = KEPT_WORDS):
        self._kept_words = kept_words
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        size = max(vocabulary.values()) + 1
        self.ends_word = np.zeros(size, bool)
        self.ends_sentence = np.zeros(size, bool)
        for token, number in vocabulary.items():
            self.ends_word[number] = token.endswith("</w>")
            self.ends_sentence[number] = token.endswith("</w>") and token[:-4].endswith((".", "!", "?"))
        self._words: dict[str, bytes] = {"": b""}

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Add words to the cache. Plain words are encoded together and told apart by their last tokens."""
        known = self._words
        stems = {word: word.rstrip(".,") for word in words}
        plain = [stem for stem in set(stems.values()) if _plain(stem) and stem not in known]
        if plain:
            ids = np.array(self._tokenizer.encode(" ".join(plain), add_special_tokens=False).ids, "<u4")
            ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
            data, begin = ids.tobytes(), 0
            if len(ends) == len(plain):
                for stem, end in zip(plain, ends.tolist()):
                    known[stem] = data[begin:end]
                    begin = end
        for word, stem in stems.items():
            if word not in known:
                rest = word[len(stem) :]
                if _plain(stem) and stem in known and rest:
                    if rest not in known:
                        known[rest] = self._encode(rest)
                    known[word] = known[stem] + known[rest]
                else:
                    known[word] = self._encode(word)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has; a null text has none."""
        texts = pc.ascii_lower(texts.fill_null(""))
        odd = pc.match_substring_regex(texts, _SEPARATORS)
        if pc.any(odd).as_py():  # characters that count as white space here but not for the tokenizer
            each = [np.frombuffer(self._encode(text), "<u4") for text in texts.to_pylist()]
            return np.concatenate(each), np.array([len(ids) for ids in each])
        split = pc.utf8_split_whitespace(texts)
        offsets = split.offsets.to_numpy()
        coded = split.values[offsets[0] : offsets[-1]].dictionary_encode()
        words = coded.dictionary.to_pylist()
        found = list(map(self._words.get, words))
        if None in found:
            if len(self._words) > self._kept_words:
                self._words = {"": b""}
                unknown = words
            else:
                unknown = [word for word, ids in zip(words, found) if ids is None]
            for begin in range(0, len(unknown), WORDS_AT_ONCE):
                self._learn(unknown[begin : begin + WORDS_AT_ONCE])
            found = list(map(self._words.__getitem__, words))
        counted = offsets - offsets[0]
        at = coded.indices.to_numpy()
        del texts, split, coded, words
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins = np.cumsum(lengths) - lengths
        counts = lengths[at]
        ends = np.concatenate(([0], np.cumsum(counts)))
        ids = np.frombuffer(b"".join(found), "<u4")
        place = np.int32 if max(ends[-1], len(ids)) < 1 << 31 else np.int64
        taken = np.repeat((begins[at] - ends[:-1]).astype(place), counts)
        taken += np.arange(ends[-1], dtype=place)
        return ids[taken], np.diff(ends[counted])


@functools.lru_cache(maxsize=2)
def word_tokenizer(path: str, kept_words: int = KEPT_WORDS) -> WordTokenizer:
    """The tokenizer of ``path``, loaded once per worker process."""
    return WordTokenizer(path, kept_words)
