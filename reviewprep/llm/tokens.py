"""Token ids of whole texts by a tokenizer file of the tokenizers library.

Byte-level BPE splits a text into pieces (words with their leading space, numbers, runs of signs)
and encodes each on its own. Pieces repeat, so their ids are remembered; only new ones go through
the tokenizer. Other kinds of tokenizers encode each text whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import regex

#: The split pattern of byte-level BPE.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters that versions of Unicode class differently; texts with them are encoded whole.
UNSETTLED = re.compile("[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7cb-\ua7ff\uab6c-\uab6f\U00010780-\U0001efff\U00020000-\U0010ffff]")
#: Pieces that a Python worker remembers, about 200 bytes each. It keeps those it met first, which
#: are the frequent ones; further pieces are encoded whenever they occur.
REMEMBERED = 500_000


def default_tokenizer() -> str:
    """The byte-level BPE file with 50,257 ids in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def vocabulary_size(path: str) -> int:
    """The number of ids of the tokenizer in ``path``, added tokens included."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).get_vocab_size(with_added_tokens=True)


@lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[Sequence[str | None]], list[bytes]]:
    """A function that encodes texts: the ids of each as little-endian unsigned 32-bit integers.

    No special tokens are added; a null text has no ids.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    split = spec.get("pre_tokenizer") or {}
    by_piece = spec.get("normalizer") is None and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    added = [t["content"] for t in spec.get("added_tokens") or []]
    known: dict[str, bytes] = {}

    def direct(texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def encode(texts: Sequence[str | None]) -> list[bytes]:
        out = []
        for text in texts:
            if not text:
                out.append(b"")
            elif not by_piece or any(t in text for t in added) or not text.isascii() and UNSETTLED.search(text):
                out += direct([text])
            else:
                pieces = PIECES.findall(text)
                new = list(set(pieces).difference(known))
                full = len(known) >= REMEMBERED
                known.update(zip(new, direct(new)))
                out.append(b"".join(map(known.__getitem__, pieces)))
                if full:
                    for piece in new:
                        del known[piece]
        return out

    return encode
