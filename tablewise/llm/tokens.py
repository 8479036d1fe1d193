"""Tokenizer definitions and byte-level BPE ids for whole texts.

Ids are kept as little-endian unsigned 32-bit integers in ``bytes``.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

from pyspark.sql import SparkSession

# How the vocabulary's authors cut texts into words before merging bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# White space as WORDS understands it.  Its engine gives up on runs of a million, so runs of
# this length are taken out of the text first.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_RUN = 100_000
_LONG_RUNS = re.compile(f"(?<![{_SPACE}])[{_SPACE}]{{{LONG_RUN},}}")


def load_tokenizer_json(path: str | None = None) -> str:
    """The tokenizer definition at ``path`` (default: ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``)."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


def share_tokenizer(spark: SparkSession, path: str | None = None):
    """Broadcast a tokenizer definition (a fixed file of a few MB) to the executors."""
    return spark.sparkContext.broadcast(load_tokenizer_json(path))


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level BPE vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(definition: str) -> dict[int, bytes]:
    """The bytes each id stands for, special tokens included."""
    spec, letters = json.loads(definition), byte_alphabet()
    table = {i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items()}
    return table | {t["id"]: t["content"].encode() for t in spec["added_tokens"]}


def text_encoder(definition: str) -> Callable[[str], bytes]:
    """A fast encoder with the ids of ``definition``; special tokens are recognised in texts.

    The definition must number its merged tokens in the order of their merges, as
    byte-level vocabularies do.
    """
    import tiktoken

    spec, special = json.loads(definition), {}
    for token in spec["added_tokens"]:
        special[token["content"]] = token["id"]
    vocab = spec["model"]["vocab"]
    merged = [vocab["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("token ids don't follow the order of merges")
    ranks = {token: i for i, token in token_bytes(definition).items() if i not in special.values()}
    words = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
    spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
    ids = lambda encoding, text: encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def encode(text: str) -> bytes:
        parts, done = [], 0
        for run in _LONG_RUNS.finditer(text) if len(text) >= LONG_RUN else ():
            # The last space of a run belongs to the word after it, unless that is a special token.
            last = run.end() == len(text) or text.startswith(tuple(special), run.end())
            parts += [ids(words, text[done : run.start()]), ids(spaces, text[run.start() : run.end() - (not last)])]
            done = run.end() - (not last)
        return b"".join([*parts, ids(words, text[done:])])

    return encode
