"""Exact tokenizer ids for whole texts at a fraction of the library's cost.

Natural text repeats its words, so each worker encodes a distinct piece of text
once and remembers its ids.  Texts are cut only where the tokenizer itself always
cuts, which makes the joined ids equal to those of the whole text:

* a tokenizer that drops white space (word BPE) may be cut at any ASCII white space;
* a byte-level tokenizer whose pieces may start with one space is cut before single
  spaces and line ends.

Texts in which a special token's string occurs, under a byte-level tokenizer also
texts with two white-space characters in a row, and every text under a tokenizer of
another kind go to the library whole.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

#: Distinct pieces that a worker remembers, and the longest piece worth remembering.
CACHED_PIECES = 400_000
LONGEST_PIECE = 64

_SPACES_IN_A_ROW = re.compile(r"\s\s")
#: One of these is in every text with white-space characters in a row.
_HINTS = ["  ", "\n\n", " \n", "\n ", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")]


def _pack(ids: list[int]) -> bytes:
    return np.asarray(ids, dtype="<u4").tobytes()


class TextEncoder:
    """Ids of texts as packed little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.specials = [t["content"].lower() for t in spec.get("added_tokens", [])]
        self.cut = self._kind(spec)
        self.parting = self._find_parting()
        self.first: dict = {}
        self.rest: dict = {}

    @staticmethod
    def _kind(spec: dict) -> str:
        pre, norm = spec.get("pre_tokenizer") or {}, json.dumps(spec.get("normalizer"))
        if spec.get("post_processor") or any(t.get("lstrip") or t.get("rstrip") for t in spec.get("added_tokens", [])):
            return "whole"
        if pre.get("type") == "ByteLevel" and pre.get("use_regex") and not pre.get("add_prefix_space") and norm == "null":
            return "spaces"
        split = (pre.get("pretokenizers") or [{}])[0]
        drops_space = split.get("type") == "Split" and split.get("invert") and split.get("behavior") == "Removed"
        if drops_space and "Lowercase" in norm and "[^\\s\\p{L}\\p{N}]+" in json.dumps(split.get("pattern")).replace("\\\\", "\\"):
            return "words"
        return "whole"

    def _library_ids(self, texts: list[str]) -> list[bytes]:
        if not texts:
            return []
        return [_pack(e.ids) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _find_parting(self) -> tuple[str, int] | None:
        """A word that no other text contains or joins with, and its single id."""
        mark = {"words": " \x01 ", "spaces": "\n"}.get(self.cut)
        ids = self.library.encode(mark, add_special_tokens=False).ids if mark else []
        return (mark, ids[0]) if len(ids) == 1 else None

    def _piece_ids(self, pieces: list, lead: str) -> list[bytes]:
        """Ids of each piece.  Pieces go to the library as one text, parted by a word that none of them contains."""
        texts = [p.decode("utf-8") if isinstance(p, bytes) else p if p[:1] == "\n" else lead + p for p in pieces]
        if self.parting is None:
            return self._library_ids(texts)
        mark, mark_id = self.parting
        if any(t[-1:].isspace() or not t for t in texts):
            return self._library_ids(texts)
        ids = np.asarray(self.library.encode_batch_fast([mark.join(texts)], add_special_tokens=False)[0].ids, dtype="<u4")
        cuts = np.flatnonzero(ids == mark_id)
        own = np.cumsum([t[0] == "\n" for t in texts])  # such a piece holds the mark's id once more, at its start
        if len(cuts) != len(texts) - 1 + own[-1]:
            return self._library_ids(texts)
        cuts = cuts[np.arange(len(texts) - 1) + own[:-1]]
        packed, ends = ids.tobytes(), (cuts * 4).tolist()
        return [packed[i:j] for i, j in zip([0, *(e + 4 for e in ends)], [*ends, len(packed)])]

    def encode(self, text: str | None) -> bytes:
        """Ids of one whole text; null counts as the empty text."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each whole text.  What is new in any of them goes to the library in one call."""
        cut = [self._pieces(t or "") for t in texts]
        whole = iter(self._library_ids([t for t, pieces in zip(texts, cut) if pieces is None]))
        split = [pieces for pieces in cut if pieces is not None]
        first = iter(self._ids_of(self.first, [head for head, _ in split], ""))
        rest = iter(self._ids_of(self.rest, [tail for _, tail in split], " " if self.cut == "spaces" else ""))
        return [next(whole) if pieces is None else next(first) + next(rest) for pieces in cut]

    def _pieces(self, text: str) -> tuple[list, list] | None:
        """(first piece, others) of a text, or None if only the library can encode it."""
        if not text:
            return [], []
        if self.cut == "whole" or ("<" in text and any(s in text.lower() for s in self.specials)):
            return None
        if self.cut == "words":
            return [], text.encode("utf-8").lower().split()
        if any(x in text for x in _HINTS) and _SPACES_IN_A_ROW.search(text):
            return None
        head, *tail = text.replace("\n", " \n").split(" ")
        return [head], tail

    def _ids_of(self, known: dict, texts: list[list], lead: str) -> list[bytes]:
        """The joined ids of each text's pieces."""
        found = [list(map(known.get, pieces)) for pieces in texts]
        missing = list({p for pieces, ids in zip(texts, found) if None in ids for p, v in zip(pieces, ids) if v is None})
        if missing:
            new = dict(zip(missing, self._piece_ids(missing, lead)))
            found = [[new[p] if v is None else v for p, v in zip(pieces, ids)] if None in ids else ids for pieces, ids in zip(texts, found)]
            if len(known) < CACHED_PIECES:
                known.update((p, v) for p, v in new.items() if len(p) <= LONGEST_PIECE)
        return [b"".join(ids) for ids in found]


@lru_cache(maxsize=4)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder of a tokenizer file, kept from task to task."""
    return TextEncoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
