"""Token ids of whole texts, encoded piece by piece with a bounded cache.

Byte-level and word-level BPE tokenizers never merge across white space, so a
text may be cut before every single blank or line break that stands between
two visible characters, and the pieces' ids joined.  Natural text repeats its
words, so each different piece of a batch is looked up once, most come out of the
cache, and the result equals encoding the text at once.  Texts with longer runs of
white space are cut only where that is safe, because tokenizers treat a run as one unit.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

_CUT = "\0"
_BLANK = r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_PIECES = re.compile(r"(?:\A\s+|[ \n])?\S+(?:(?:\s\s+|[^\S \n])\S+)*(?:\s+\Z)?|\A\s+\Z")  # all up to the next safe cut
CACHE_PIECES = 2_000_000   # about 60 MB in a Python worker

TEXTS_AT_ONCE = 2000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts with a tokenizer file.

    A special token's string inside a text is plain text, or with ``specials_as_text``
    off what the tokenizer makes of it by default: the special token.
    """

    def __init__(self, path: str, specials_as_text: bool = True, cache_pieces: int = CACHE_PIECES):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = specials_as_text
        self._specials = [] if specials_as_text else [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self.vocabulary = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self._room = cache_pieces
        self._forget()

    def _forget(self) -> None:
        # Of each known piece, in the order of hashes: its hash, and where its ids start and end in ``_ids``.
        self._hash, self._span, self._ids = np.empty(0, np.int64), np.empty((0, 2), np.uint32), np.empty(0, np.uint32)

    def _cut(self, texts: pa.Array) -> pa.ListArray:
        """The pieces of each text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        careful = pc.match_substring_regex(texts, f"{_BLANK}{_BLANK}|{_CUT}")
        for special in self._specials:
            careful = pc.or_(careful, pc.match_substring(texts, special))
        marked = pc.replace_substring(pc.replace_substring(texts, " ", f"{_CUT} "), "\n", f"{_CUT}\n")
        cut = pc.split_pattern(marked, _CUT)
        if not careful.true_count:
            return cut
        rows = cut.to_pylist()
        for i in np.flatnonzero(careful.to_numpy(zero_copy_only=False)).tolist():
            text = texts[i].as_py()
            rows[i] = [text] if any(s in text for s in self._specials) else _PIECES.findall(text)
        return pa.array(rows, cut.type)

    def _spans(self, pieces: list[str]) -> np.ndarray:
        """Where the ids of each piece lie; pieces are told apart by 64-bit hashes."""
        wanted = np.fromiter(map(hash, pieces), np.int64, len(pieces))
        at = np.searchsorted(self._hash, wanted)
        known = self._hash[np.minimum(at, len(self._hash) - 1)] == wanted if len(self._hash) else np.zeros(len(pieces), bool)
        new = np.flatnonzero(~known)
        if len(self._hash) + len(new) > self._room:
            self._forget()
            at, new = np.zeros(len(pieces), np.int64), np.arange(len(pieces))
        if len(new):
            new = new[np.argsort(wanted[new])]
            found = [e.ids for e in self._tokenizer.encode_batch_fast([pieces[i] for i in new.tolist()], add_special_tokens=False)]
            end = len(self._ids) + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
            spans = np.column_stack([np.append(len(self._ids), end[:-1]), end])
            self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), np.uint32)])
            self._hash, self._span = np.insert(self._hash, at[new], wanted[new]), np.insert(self._span, at[new], spans, axis=0)
            at = np.searchsorted(self._hash, wanted)
        return self._span[at].astype(np.int64)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; null counts as empty."""
        cut = self._cut(texts)
        coded = cut.flatten().dictionary_encode()
        span, piece = self._spans(coded.dictionary.to_pylist()), coded.indices.to_numpy()
        count = (span[:, 1] - span[:, 0])[piece]
        end = np.concatenate([[0], np.cumsum(count)])
        ids = self._ids[np.repeat(span[piece, 0] - end[:-1], count) + np.arange(end[-1])]
        bounds = end[cut.offsets.to_numpy() - cut.offsets[0].as_py()].tolist()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def shared_encoder(path: str, specials_as_text: bool = True) -> TextEncoder:
    """This process's encoder: what one task has put into its cache serves the next."""
    return TextEncoder(path, specials_as_text)
