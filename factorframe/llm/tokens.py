"""Token ids of whole texts under a lower-casing BPE vocabulary with word ends.

Such a tokenizer (``tokenizers`` JSON with the end-of-word suffix ``</w>``)
drops white space and encodes each word by itself, so a text's ids are the
ids of its words in a row. Each distinct word is encoded once per task.
Words of Latin letters go through the vocabulary's merge ranks directly,
which is several times faster than the ``tokenizers`` library and gives the
same ids; that library itself encodes all other words.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

# Distinct words whose ids one task keeps; beyond it the table starts anew.
WORD_TABLE = 300_000

# Longer words, such as whole texts without spaces, are encoded each time.
KEPT_CHARACTERS = 64

_WORD_END = "</w>"
_LATIN = regex.compile(r"[!-~¡-¬®-ÿ]*")
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class WordTokens(dict):
    """Packed 32-bit ids of each word, encoded on first use."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        byte = _byte_of_character()
        # Byte 255 never occurs in UTF-8, so it can stand for the end of a word.
        ranks = {bytes(byte[c] for c in token.removesuffix(_WORD_END)) + b"\xff" * token.endswith(_WORD_END): rank
                 for token, rank in vocabulary.items() if token not in special}
        self.ranks = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
        self.special = special

    def __missing__(self, word: str) -> bytes:
        if _LATIN.fullmatch(word) and not any(token in word for token in self.special):
            ids = [i for piece in _PIECES.findall(word.lower())
                   for i in self.ranks._core_bpe.encode_single_piece(piece.encode() + b"\xff")]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        value = np.array(ids, "<u4").tobytes()
        if len(word) <= KEPT_CHARACTERS:
            if len(self) >= WORD_TABLE:
                self.clear()
            self[word] = value
        return value

    def packed(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))

    def counts(self, texts: pa.StringArray) -> np.ndarray:
        """Number of ids of each text, looked up once for each distinct word of the batch."""
        words = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        distinct = words.flatten().dictionary_encode()
        sizes = np.array([len(self[word]) // 4 for word in distinct.dictionary.to_pylist()], np.int64)
        before = np.append(0, np.cumsum(sizes[distinct.indices.to_numpy()]))
        edges = words.offsets.to_numpy() - words.offsets[0].as_py()
        return before[edges[1:]] - before[edges[:-1]]
