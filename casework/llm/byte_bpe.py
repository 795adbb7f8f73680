"""A byte-level BPE tokenizer file as a fast encoder and decoder of one text.

Gives the ids that the tokenizers library gives for the same file. The merges
become tiktoken ranks, which encode several times faster.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np

TOKENIZER_FILE = "byte_bpe_50k.json"

#: How byte-level BPE splits a text before merging; no alternative joins characters that the others part.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def default_tokenizer_path() -> str:
    """The byte-level BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the file.

    Visible Latin-1 characters stand for themselves, the remaining bytes for
    the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(rest)}


class ByteBpe:
    """Encoder and decoder of one tokenizer file."""

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of = _byte_characters()
        vocab = spec["model"]["vocab"]
        #: Special tokens and their ids; in a text their strings stand for the token.
        self.specials = {token["content"]: token["id"] for token in spec["added_tokens"]}
        merges = ["".join(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"]]
        by_rank = sorted(byte_of, key=byte_of.__getitem__) + merges
        self._id_of_rank = np.array([vocab[token] for token in by_rank] + list(self.specials.values()), np.uint32)
        self._encoding = tiktoken.Encoding(
            os.path.basename(path), pat_str=SPLIT_PATTERN,
            mergeable_ranks={bytes(byte_of[c] for c in token): rank for rank, token in enumerate(by_rank)},
            special_tokens={token: len(by_rank) + n for n, token in enumerate(self.specials)})
        words = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items() if token not in self.specials}
        words |= {i: token.encode() for token, i in self.specials.items()}
        self._lengths = np.zeros(max(words) + 1, np.int64)
        self._lengths[list(words)] = [len(word) for word in words.values()]
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(words[i] for i in sorted(words)), np.uint8)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text without added special tokens, as unsigned 32-bit integers."""
        return self._id_of_rank[self._encoding.encode_to_numpy(text, allowed_special="all")]

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        """The bytes the ids stand for, special tokens included."""
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self._bytes[np.repeat(self._starts[ids] - (ends - lengths), lengths) + np.arange(total)].tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are no UTF-8 become replacement characters."""
        return self.decode_bytes(ids).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_bpe(path: str) -> ByteBpe:
    """The tokenizer of a file, kept for the later tasks of the same Python process."""
    return ByteBpe(path)
