"""Encoders for public vocabularies, with the bytes that each token stands for."""

from __future__ import annotations

import json
import re
from functools import cached_property, lru_cache

import sentencepiece
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hhsurv.llm.byte_pairs import WORD_PATTERN

#: Characters up to which a text goes to the faster library, whose pattern matcher
#: gives up on runs of about a million spaces.
FAST_CHARS = 200_000


class ByteLevelVocabulary:
    """Byte-level BPE of a tokenizers `.json` file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        # the file writes bytes as characters: printable ones as themselves, the others in order from U+0100
        alphabet = sorted(ByteLevel.alphabet())
        plain = [ord(c) for c in alphabet if ord(c) < 256]
        code = dict(zip(alphabet, plain + sorted(set(range(256)) - set(plain)), strict=True))
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(code.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self._fast = tiktoken.Encoding(path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._path = path
        self.tokens = [b""] * (1 + max([*ranks.values(), *special.values()]))
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.tokens[i] = token

    @cached_property
    def _whole(self) -> Tokenizer:
        whole = Tokenizer.from_file(self._path)
        whole.no_truncation()
        whole.no_padding()
        return whole

    def encode(self, text: str, special: bool = True) -> list[int]:
        """Ids of a text, without special tokens around it; unless `special`, their strings inside it are plain text."""
        if len(text) <= FAST_CHARS:
            return self._fast.encode(text, allowed_special="all") if special else self._fast.encode_ordinary(text)
        self._whole.encode_special_tokens = not special
        return self._whole.encode(text, add_special_tokens=False).ids


class PieceVocabulary:
    """A sentencepiece `.model` file."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        byte = re.compile("<0x([0-9A-F]{2})>")
        self.tokens = [bytes.fromhex(m[1]) if (m := byte.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)


@lru_cache(maxsize=4)
def vocabulary(path: str) -> ByteLevelVocabulary | PieceVocabulary:
    """The vocabulary of a file, read once in each process."""
    return PieceVocabulary(path) if path.endswith(".model") else ByteLevelVocabulary(path)
