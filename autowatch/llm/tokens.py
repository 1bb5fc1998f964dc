"""Token ids of texts by a tokenizer file."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level tokenizer files with ``use_regex`` split a text into the pieces that are merged.
_BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts with a longer run of one kind of characters go to the tokenizers library.
_LONG_PIECE = 20_000


def byte_symbols() -> dict[str, int]:
    """The visible character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others in turn for the
    code points from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _plain_byte_level(spec: dict) -> bool:
    """Whether ids follow the merge order and nothing but the byte-level split comes before merging."""
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    if (spec["normalizer"] or spec["post_processor"] or model["type"] != "BPE" or split.get("type") != "ByteLevel"
            or split["add_prefix_space"] or not split["use_regex"] or model.get("ignore_merges")
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])):
        return False
    pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
    ids = [model["vocab"]["".join(m)] for m in pairs]
    return ids == sorted(set(ids)) and len(ids) + 256 == len(model["vocab"])


@lru_cache(maxsize=4)
def array_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids (unsigned 32-bit), without special tokens around it.

    A plain byte-level vocabulary is run by tiktoken, which gives the same ids
    several times faster; every other file by the tokenizers library.
    """
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()

    def whole(text: str) -> np.ndarray:
        return np.array(library.encode(text, add_special_tokens=False).ids, np.uint32)

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if not _plain_byte_level(spec):
        return whole
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    code = byte_symbols()
    ranks = {bytes(code[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("file", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids(text: str) -> np.ndarray:
        if len(text) > _LONG_PIECE and max(map(len, text.split(" "))) > _LONG_PIECE or " " * _LONG_PIECE in text:
            return whole(text)
        return fast.encode_to_numpy(text, allowed_special="all")

    return ids


def encoder(path: str) -> Callable[[str], list[int]]:
    """As ``array_encoder``, with lists of ids."""
    ids = array_encoder(path)
    return lambda text: ids(text).tolist()
