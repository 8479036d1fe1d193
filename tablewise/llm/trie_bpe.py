"""Encode and decode whole texts with a byte-level BPE by walking a trie of their words.

The BPE encoding of a word prefix is the encoding of a shorter prefix plus one
last token, so it is enough to know the last token of every prefix.  The
distinct words of a batch form a trie; visiting it depth first (the words in
sorted order, keeping the states of the prefix shared with the previous word)
computes each shared prefix once.  A last token is right when it stays apart
from the token before it, which depends on the two tokens alone.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tablewise.llm.tokens import WORDS, byte_alphabet, share_tokenizer, token_bytes

# A space next to other white space belongs to a longer run and is not a cut.
_RUN = re.compile(r"\s (?:\s|\Z)")
_CUT = re.compile(r"(?<!\s) (?!\s|\Z)")


class PieceEncoder:
    """Encode texts piece by piece; ``encode`` gets the distinct pieces not yet known.

    A single space between two non-space characters always starts a word, so texts
    are cut there and each piece encoded once.  At most ``capacity`` pieces are remembered; a full cache starts afresh, so
    memory is bounded and results do not depend on it.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], capacity: int = 400_000):
        self._encode, self._capacity = encode, capacity
        self._inner: dict[str, bytes] = {}  # by the piece that follows a space
        self._first: dict[str, bytes] = {}  # by the piece that starts a text

    def _learn(self, known: dict[str, bytes], pieces: set[str], prefix: str) -> None:
        new = [p for p in pieces if p not in known]
        for piece, ids in zip(new, self._encode([prefix + p for p in new])):
            known[piece] = array("I", ids).tobytes()

    def encode_texts(self, texts: list[str | None]) -> Iterable[bytes]:
        """Ids of each text; null counts as empty.  Works in groups of bounded size."""
        group, size = [], 0
        for text in texts:
            text = text or ""
            group.append(_CUT.split(text) if _RUN.search(text) else text.split(" "))
            size += len(text)
            if size > 4_000_000:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[list[str]]) -> Iterable[bytes]:
        if len(self._inner) > self._capacity:
            self._inner.clear()
        if len(self._first) > self._capacity // 8:
            self._first.clear()
        self._learn(self._first, {pieces[0] for pieces in group}, "")
        inner: set[str] = set()
        for pieces in group:
            inner.update(pieces[1:])
        self._learn(self._inner, inner, " ")
        find = self._inner.__getitem__
        for pieces in group:
            yield self._first[pieces[0]] + b"".join(map(find, pieces[1:]))


class TrieEncoder:
    """Callable encoder of strings for :class:`PieceEncoder`."""

    def __init__(self, definition: str):
        import regex

        spec, letters = json.loads(definition), byte_alphabet()
        raw = lambda token: bytes(letters[c] for c in token)
        self.ids = {raw(token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._words = regex.compile(WORDS)
        self._special = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"]]
        self._rank = {(raw(a), raw(b)): rank for rank, (a, b) in enumerate(merges)}
        self._parts = {a + b: (a, b) for a, b in self._rank}
        self._edges: tuple[dict, dict] = ({}, {})
        self._apart: dict[tuple[bytes, bytes], bool] = {}
        # Lengths of the tokens with a given end of three bytes, or of two for the two-byte tokens.
        lengths: dict[bytes, set[int]] = {}
        for token in self.ids:
            if len(token) > 1:
                lengths.setdefault(token[-3:], set()).add(len(token))
        self._lengths = {end: sorted(sizes | ({2} if end[-2:] in self.ids else set()), reverse=True) for end, sizes in lengths.items()}

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The pieces at one edge of a token while it is merged, with the rank that ends each."""
        found = self._edges[side].get(token)
        if found is None:
            found, piece, ends = [], token, float("inf")
            while True:
                found.append((piece, ends))
                if piece not in self._parts:
                    break
                halves = self._parts[piece]
                ends, piece = self._rank[halves], halves[side]
            self._edges[side][token] = found
        return found

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether the bytes of two tokens in a row are encoded as these two tokens.

        They are not when some merge joins a piece at the end of ``left`` with one at
        the start of ``right`` before either is used up.  Of equal merges the leftmost
        comes first.
        """
        known = self._apart.get((left, right))
        if known is None:
            rank = self._rank.get
            known = not any(
                (joined := rank((a, b))) is not None and joined < a_ends and joined <= b_ends
                for a, a_ends in self._edge(left, 1)
                for b, b_ends in self._edge(right, 0)
            )
            if len(self._apart) > 1_000_000:
                self._apart.clear()
            self._apart[left, right] = known
        return known

    def encode_words(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Each distinct word with its ids, in sorted order."""
        ids, lengths, apart, known = self.ids, self._lengths.get, self.stay_apart, self._apart.get
        last: list[bytes] = [b""]  # last[n]: the last token of the first n bytes
        before = b""
        for word in sorted(words):
            shared, most = 0, min(len(word), len(before))
            if word[:most] == before[:most]:
                shared = most
            else:
                while word[shared] == before[shared]:
                    shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for size in lengths(word[end - 3 if end > 3 else 0 : end]) or lengths(word[end - 2 if end > 2 else 0 : end], ()):
                    if size <= end and (token := word[end - size : end]) in ids:
                        if size == end or known((last[end - size], token)) or apart(last[end - size], token):
                            break
                else:
                    token = word[end - 1 : end]
                last.append(token)
            found, end = [], len(word)
            while end:
                found.append(ids[last[end]])
                end -= len(last[end])
            yield word, found[::-1]
            before = word

    def __call__(self, texts: list[str]) -> Iterator[list[int]]:
        cut = [self._cut(text) for text in texts]
        words = {word: word.encode() for found in cut for word in found if isinstance(word, str)}
        known = dict(self.encode_words(words.values()))
        ids = {word: known[raw] for word, raw in words.items()}
        for found in cut:
            yield ids[found[0]] if len(found) == 1 and found[0] in ids else [i for word in found for i in ids.get(word, (word,))]

    def _cut(self, text: str) -> list[str | int]:
        """Words as strings, special tokens as their ids."""
        if not (self._special and self._special.search(text)):
            return self._words.findall(text)
        out: list[str | int] = []
        at = 0
        for m in self._special.finditer(text):
            out += [*self._words.findall(text[at : m.start()]), self.special[m[0]]]
            at = m.end()
        return out + self._words.findall(text[at:])


def encode_texts(docs: DataFrame, text: str = "text", ids: str = "ids", tokenizer_path: str | None = None) -> DataFrame:
    """Replace column ``text`` by ``ids`` (array<int>), the encoding of the whole text.

    Null texts count as empty and give an empty array.  Strings of special tokens
    become those tokens.  Other columns pass through; one already named ``ids`` is
    replaced.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer_path)
    rest = [c for c in docs.columns if c not in (text, ids)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(TrieEncoder(definition.value))
        for batch in batches:
            found = list(encoder.encode_texts(batch[text].to_pylist()))
            offsets = [0]
            for x in found:
                offsets.append(offsets[-1] + len(x) // 4)
            values = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(found))])
            arrays = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), arrays], [*rest, ids])

    schema = T.StructType([*(docs.schema[c] for c in rest), T.StructField(ids, T.ArrayType(T.IntegerType()))])
    return docs.select(*rest, text).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, ids: str = "ids", text: str = "text", tokenizer_path: str | None = None) -> DataFrame:
    """Add column ``text``, the decoding of ``ids`` with special tokens written out.

    Bytes that are not UTF-8 become replacement characters; null ids give an empty
    text.  A column already named ``text`` is replaced.
    """
    definition = share_tokenizer(encoded.sparkSession, tokenizer_path)
    rest = [c for c in encoded.columns if c != text]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = token_bytes(definition.value).__getitem__
        for batch in batches:
            texts = [b"".join(map(find, x.values.to_numpy(zero_copy_only=False).tolist())).decode("utf-8", "replace") if x.is_valid else "" for x in batch[ids]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), pa.array(texts, pa.string())], [*rest, text])

    return encoded.select(*rest).mapInArrow(decode, T.StructType([*(encoded.schema[c] for c in rest), T.StructField(text, T.StringType())]))
