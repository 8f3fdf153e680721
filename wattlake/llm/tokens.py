"""Token ids of whole texts by a tokenizer file.

Byte-level files with the usual split run in ``tiktoken``, which gives the same ids
from the same vocabulary in a fraction of the time.  For others, each distinct chunk
is encoded once.  A chunk is a run of white space with the run of other characters
after it, cut between a word and a stop.  No token of the supported files crosses from
other characters into white space or from a word into a stop, so the ids of a text are
the ids of its chunks in order.  Common chunks come from a cache of limited size.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

# White space as the tokenizers see it: Python's, without the four separators U+001C to U+001F.
CHUNK = re.compile(r"[^\S\x1c-\x1f]*[^\W_]+(?=[.,;:!?])|[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
WORD = re.compile(r" ?([a-zà-öø-ÿ]+)")
CACHE_BYTES = 128_000_000
#: How byte-level tokenizers split a text before they merge bytes.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_marks() -> dict[int, str]:
    """The character that stands for each byte in tokenizer files: itself if it is visible, else one from U+0100 on."""
    hidden = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
    return {b: chr(b) for b in range(256)} | {b: chr(256 + n) for n, b in enumerate(hidden)}


class ChunkEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with a ``tokenizers`` file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.cache: dict[str, bytes] = {}
        self.cached_bytes = 0
        with open(path, encoding="utf-8") as file:
            layout = json.load(file)
        #: Whether a lower-case word's ids depend on its bytes alone, without the white space before it.
        self.bare_words = layout["model"].get("end_of_word_suffix") == "</w>"
        self.marks = byte_marks()

    def _fresh(self, chunks: list[str]) -> list[tuple[str, bytes]]:
        """Ids of chunks by the tokenizer; plain words go straight to its merges."""
        words = [WORD.fullmatch(c) if self.bare_words else None for c in chunks]
        merge, marks = self.tokenizer.model.tokenize, self.marks
        out = [(w[0], array("I", [t.id for t in merge(w[1].encode().decode("latin-1").translate(marks))]).tobytes()) for w in words if w]
        rest = [c for c, w in zip(chunks, words) if not w]
        return out + [(c, array("I", found.ids).tobytes())
                      for c, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as bytes; a null text has none."""
        chunks = [CHUNK.findall(t) if t else [] for t in texts]
        for chunk, ids in self._fresh(list(set().union(*chunks).difference(self.cache))):
            self.cache[chunk] = ids
            self.cached_bytes += len(chunk) + len(ids) + 150
        out = [b"".join(map(self.cache.__getitem__, c)) for c in chunks]
        if self.cached_bytes > CACHE_BYTES:
            self.cache, self.cached_bytes = {}, 0
        return out


class ByteEncoder:
    """The same for byte-level files, by ``tiktoken``."""

    def __init__(self, path: str, layout: dict):
        from tiktoken import Encoding

        byte_of = {mark: b for b, mark in byte_marks().items()}
        special = {t["content"]: t["id"] for t in layout["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): n for token, n in layout["model"]["vocab"].items() if token not in special}
        self.path, self.encoding = path, Encoding(os.path.basename(path), pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def _ids(self, text: str) -> bytes:
        try:
            return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()
        except ValueError:  # its split can't take about a million spaces in a row
            return ChunkEncoder(self.path).encode([text])[0]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as bytes; a null text has none."""
        return [self._ids(t) if t else b"" for t in texts]


@lru_cache(maxsize=1)
def encoder(path: str) -> ChunkEncoder | ByteEncoder:
    """The encoder for a tokenizer file, kept with its cache for the later tasks of a Python worker."""
    with open(path, encoding="utf-8") as file:
        layout = json.load(file)
    split = layout["pre_tokenizer"] or {}
    plain = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not layout["normalizer"]
    return ByteEncoder(path, layout) if plain and layout["model"]["type"] == "BPE" else ChunkEncoder(path)
