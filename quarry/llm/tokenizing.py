"""Encoding texts with the public tokenizer libraries inside Spark tasks."""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from itertools import islice

import numpy as np

# Words whose ids a worker keeps; it drops the older half when there are more.
KEPT_WORDS = 600_000
CLOSING = ".,!?;:"
# Words that nothing but their parts in the vocabulary decides on.
SIMPLE_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
SIMPLE = re.compile(f"[{SIMPLE_LETTERS}]+")
# Python's split() also splits at these, which are no white space to the tokenizer libraries.
SEPARATORS = re.compile("[\x1c-\x1f]")


def tokenizer_digest(path: str) -> str:
    """A digest of the vocabulary file, which changes with every version of the tokenizer."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def vocabulary_size(path: str) -> int:
    """Number of ids the tokenizer can return, those of added tokens included."""
    if path.endswith(".model"):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_file=path).get_piece_size()
    from tokenizers import Tokenizer

    return max(Tokenizer.from_file(path).get_vocab(with_added_tokens=True).values()) + 1


def _encoder(path: str) -> Callable[[Sequence[str]], Iterable[list[int]]]:
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: model.encode(list(texts), num_threads=1)
    tokenizer = _tokenizer(path)
    return lambda texts: (x.ids for x in tokenizer.encode_batch_fast(list(texts), add_special_tokens=False))


def _tokenizer(path: str):
    # One thread a task: Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _WordIds(dict[str, bytes]):
    """The ids of single words, encoded when first asked for."""

    def __init__(self, path: str) -> None:
        self._tokenizer = _tokenizer(path)
        # How the vocabulary writes each letter; byte-level ones write some as two signs.
        self._written = str.maketrans({c: self._tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in SIMPLE_LETTERS})
        self._parts = self._tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        core, closing = _without_closing(word)
        if core != word:
            ids = self[core] + self[closing] if closing else self[core]
        elif SIMPLE.fullmatch(word):
            # Simple words go straight to the vocabulary, which takes a third of the time.
            ids = array("I", [part.id for part in self._parts(word.translate(self._written))]).tobytes()
        else:
            ids = array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def forget_older(self) -> None:
        """Drop the half that was added first if there are more than ``KEPT_WORDS``."""
        if len(self) > KEPT_WORDS:
            for word in list(islice(self, len(self) // 2)):
                del self[word]


class TextEncoder:
    """Ids of whole texts, without begin, end or other added special tokens.

    With ``by_word`` each white-space separated word is encoded once and its ids are reused. This
    is exact for tokenizers of the tokenizers library that drop white space, lower-case letters, take
    a run of letters as one word, and never join what stands on both sides of white space or a word
    with the punctuation that closes it.
    """

    def __init__(self, path: str, by_word: bool) -> None:
        self._words = _WordIds(path) if by_word else None
        self._encode = None if by_word else _encoder(path)

    def ids(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if self._words is None:
            return [np.asarray(x, "<u4").tobytes() for x in self._encode(texts)]
        found = []
        for text in texts:
            words = [text] if SEPARATORS.search(text) else text.split()
            found.append(b"".join(map(self._words.__getitem__, words)))
            self._words.forget_older()
        return found


def _without_closing(word: str) -> tuple[str, str]:
    """A word in the form in which it is encoded, and the punctuation that closes it."""
    core = word.rstrip(CLOSING)
    # Other letters may end in a combining mark once normalised, which is grouped with the punctuation.
    if not core or not (core[-1].isascii() and core[-1].isalnum()):
        return word, ""
    lowered = core.lower()
    return lowered if SIMPLE.fullmatch(lowered) else core, word[len(core) :]


@lru_cache(maxsize=2)
def text_encoder(path: str, by_word: bool) -> TextEncoder:
    """The worker's encoder for this vocabulary file, loaded once."""
    return TextEncoder(path, by_word)
