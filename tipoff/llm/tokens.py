"""Token ids of texts from a tokenizer file, and token counts from a file of token ranks."""

from __future__ import annotations

import base64
import os
import re
import sys
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "byte_bpe_50k.json"

# The same vocabulary as ranks: a token in base 64 and its id on every line.
RANKS_FILE = "byte_bpe_50k.tiktoken"

# How the byte-level tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Text that the tokenizer takes as one token wherever it stands.
SPECIAL_TOKEN = "<|endoftext|>"

# How the vocabulary writes the byte of a space.
_SPACE = "\u0120"

# Pieces whose ids are remembered in one worker (some 200 bytes each), characters
# encoded at once, new pieces in one call, and new pieces that are encoded as one text.
_REMEMBERED = 600_000
_CHARS = 8_000_000
_NEW = 20_000
_JOINED = 50

# Only a space after a visible character surely starts a new token.
_OTHER_SPACES = re.compile(r"\s ")

# White space too long for the splitting pattern's backtracking, cut where that pattern would.
_LONG_SPACE_CHARS = 10_000
_LONG_SPACE = re.compile(r"([^\S\x1c-\x1f]{%d,}(?=[^\S\x1c-\x1f]|\Z))" % _LONG_SPACE_CHARS)


def read_tokenizer(path: str | None = None) -> str:
    """Content of the tokenizer file ``path`` (by default from the folder TOKENIZER_DIR)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def read_ranks(path: str | None = None) -> str:
    """Content of the rank file ``path`` (by default from the folder TOKENIZER_DIR)."""
    return read_tokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


class TokenCounter:
    """Counts tokens; faster than ``TextEncoder``, with which it agrees, where no ids are needed."""

    def __init__(self, ranks: str):
        import tiktoken

        merges = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self._split, self._whole = (
            tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=merges, special_tokens={})
            for name, pattern in (("split", SPLIT_PATTERN), ("whole", r"(?s:.+)")))

    def count(self, text: str | None) -> int:
        """Tokens of ``text``; a null text has none."""
        if not text:
            return 0
        if SPECIAL_TOKEN in text:
            parts = text.split(SPECIAL_TOKEN)
            return len(parts) - 1 + sum(map(self.count, parts))
        if len(text) < _LONG_SPACE_CHARS:
            return len(self._split.encode_ordinary(text))
        parts = _LONG_SPACE.split(text)
        return (sum(len(self._split.encode_ordinary(part)) for part in parts[::2])
                + sum(len(self._whole.encode_ordinary(space)) for space in parts[1::2]))


class TextEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces.

    The byte-level pre-tokenizer starts a new token at every single space, so a
    text's ids are those of its space-led pieces in order. Texts with longer
    runs of white space are encoded as a whole. ``dtype`` is the smallest
    little-endian integer that holds every id.
    """

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(content)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._known: dict[str, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self._after_space[[i for token, i in vocabulary.items() if token.startswith(_SPACE)]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in found]

    def _encode_after_space(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece with a space before it; joined, as a text for each costs twice the time."""
        joined = [pieces[start:start + _JOINED] for start in range(0, len(pieces), _JOINED)]
        out: list[bytes] = []
        for some, ids in zip(joined, self._encode([" " + " ".join(some) for some in joined])):
            starts = np.flatnonzero(self._after_space[np.frombuffer(ids, self.dtype)]) * self.dtype.itemsize
            if len(starts) == len(some) and "" not in some:
                cuts = [*starts.tolist(), len(ids)]
                out += [ids[a:b] for a, b in zip(cuts, cuts[1:])]
            else:
                out += self._encode([" " + p for p in some])
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as packed integers; a null text has none."""
        out: list[bytes] = []
        start = chars = 0
        for i, text in enumerate(texts):
            chars += len(text or "")
            if chars >= _CHARS or i + 1 == len(texts):
                out += self._encode_some([t or "" for t in texts[start:i + 1]])
                start, chars = i + 1, 0
        return out

    def _encode_some(self, texts: list[str]) -> list[bytes]:
        split = [not _OTHER_SPACES.search(t) for t in texts]
        whole = iter(self._encode([t for t, s in zip(texts, split) if not s]))
        by_piece = iter(self._encode_pieces([t for t, s in zip(texts, split) if s]))
        return [next(by_piece if s else whole) for s in split]

    def _encode_pieces(self, texts: list[str]) -> list[bytes]:
        if not texts:
            return []
        pieces = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        bounds = pieces.offsets.to_numpy()
        numbered = pieces.flatten().dictionary_encode()
        distinct = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = numbered.indices.to_numpy().astype(np.int64)
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        known = self._known
        new = [p for p in distinct if p not in known]
        for start in range(0, len(new), _NEW):
            some = new[start:start + _NEW]
            known.update(zip(some, self._encode_after_space(some)))
        # a text's first piece has no space before it, so it gets a number of its own
        firsts = self._encode([distinct[n] for n in numbers[bounds[:-1]]])
        numbers[bounds[:-1]] = len(distinct) + np.arange(len(texts))
        ids = [*map(known.__getitem__, distinct), *firsts]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // self.dtype.itemsize
        starts = np.cumsum(sizes) - sizes
        lengths = sizes[numbers]
        ends = np.cumsum(lengths)
        places = np.repeat(starts[numbers] - ends + lengths, lengths) + np.arange(ends[-1])
        found = np.frombuffer(b"".join(ids), self.dtype)[places]
        return [part.tobytes() for part in np.split(found, ends[bounds[1:-1] - 1])]


# A module of the worker's own, as functions that travel with a job have no lasting globals.
_KEPT = "tipoff_kept_encoder"


def text_encoder(content: str) -> TextEncoder:
    """The encoder of this process, which keeps what it remembers from task to task."""
    kept = sys.modules.setdefault(_KEPT, ModuleType(_KEPT))
    if getattr(kept, "content", None) != content:
        kept.content, kept.encoder = content, TextEncoder(content)
    return kept.encoder
