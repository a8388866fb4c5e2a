"""A serializable wrapper that ships a public tokenizer's vocabulary file to executors for token counting."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from importlib import metadata
from pathlib import Path

import sentencepiece
import tokenizers

TokenCounter = Callable[[list[str]], list[int]]

_LIBRARY_BY_EXTENSION = {".model": "sentencepiece", ".json": "tokenizers"}
# Caching token counts per word is several times faster than encoding whole texts.
_REMEMBERED_WORDS = 1_000_000
_LONGEST_REMEMBERED = 64
# Matches the space that starts a word: the first of a run, unless it ends the text. U+2581 is SentencePiece's space.
_WORD_START_PATTERN = re.compile(r" (?<=[^ ▁] )(?!\Z)")
# Synthetic input that detects whether a model normalises whitespace or compatibility characters before encoding.
_NORMALIZATION_PROBE = "  a  b\tc\n ﬁ é​\x01 Ａ "


@dataclass
class Tokenizer:
    library: str
    vocabulary: bytes = field(repr=False)
    _counter: TokenCounter | None = field(default=None, repr=False, compare=False)

    @classmethod
    def from_file(cls, path: str) -> Tokenizer:
        file = Path(path)
        if file.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(f"{path} is neither a .model nor a .json tokenizer")
        return cls(_LIBRARY_BY_EXTENSION[file.suffix], file.read_bytes())

    @property
    def version(self) -> str:
        """An identifier that changes whenever the vocabulary or the library version changes."""
        library_version = metadata.version(self.library).encode()
        return f"{self.library}-{hashlib.sha256(library_version + self.vocabulary).hexdigest()[:32]}"

    def count(self, texts: Sequence[bytes]) -> list[int]:
        """Return the token count of each UTF-8 text. The vocabulary is parsed lazily, inside the task."""
        if self._counter is None:
            build_counter = (
                _build_sentencepiece_counter
                if self.library == "sentencepiece"
                else _build_json_counter
            )
            self._counter = build_counter(self.vocabulary)
        return self._counter([text.decode(errors="replace") for text in texts])


def _build_json_counter(vocabulary: bytes) -> TokenCounter:
    model = tokenizers.Tokenizer.from_buffer(vocabulary)
    model.no_truncation()
    model.no_padding()
    return lambda texts: [
        len(model.encode(text, add_special_tokens=False)) for text in texts
    ]


def _build_sentencepiece_counter(vocabulary: bytes) -> TokenCounter:
    model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    if not _encodes_words_independently(model):
        return lambda texts: list(map(len, model.encode(texts, num_threads=1)))
    count_word_tokens = _TokenCountCache(model).__getitem__
    return lambda texts: [
        sum(map(count_word_tokens, _WORD_START_PATTERN.split(text))) for text in texts
    ]


class _TokenCountCache(dict):
    """A cache of token counts by word, populated on first lookup and cleared when full."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor) -> None:
        self._encode = model.encode

    def __missing__(self, word: str) -> int:
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        n_tokens = len(self._encode(word))
        if len(word) <= _LONGEST_REMEMBERED:
            self[word] = n_tokens
        return n_tokens


def _encodes_words_independently(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Check that per-word token counts sum to a text's count: text is not normalised, and no piece spans two words."""
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    return (
        model.normalize(_NORMALIZATION_PROBE)
        == f" {_NORMALIZATION_PROBE}".replace(" ", "▁")
        and "<0x00>" in pieces
        and not any("▁" in piece.lstrip("▁") or " " in piece for piece in pieces)
    )
