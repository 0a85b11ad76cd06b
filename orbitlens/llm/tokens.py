"""Token ids of whole columns of text, encoded once per distinct word.

A BPE tokenizer that splits text at white space gives a word the same ids
wherever it stands.  So a batch of texts is cut in front of its spaces and line
breaks, the pieces are dictionary-encoded, each distinct piece is tokenized
once, and the ids are gathered back with numpy.  Cuts are made only between a
character that is not white space and a white-space character after it, where
no token can span, so the ids equal those of encoding each text whole.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MARK = "\x00"
# White space in front of a space or line break, or the mark itself: such texts are cut with _PIECES.
_IRREGULAR = (r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][ \n]"
              r"|\x{00}")
# Python counts the separators 1C to 1F as white space; tokenizers do not.
_PIECES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
_KEPT_PIECES = 700_000
_PIECES_PER_CALL = 500

_encoders: dict[str, "TextEncoder"] = {}


def encoder(path: str) -> "TextEncoder":
    """The encoder of this Python worker for a tokenizer file; it outlives a task."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


class TextEncoder:
    """Encodes text batches with a ``tokenizers`` file, remembering the ids of recent pieces.

    The memory holds up to ``_KEPT_PIECES`` pieces and starts afresh when full,
    which costs time and changes no result.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        # Control strings inside a text are ordinary text.
        self._tokenizer.encode_special_tokens = True
        #: The narrowest little-endian integers that hold every id.
        self.id_type = "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._ids = np.empty(0, np.uint32)
        self._sizes = np.empty(0, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        """Tokenize new pieces, many in one string, and share out the ids by their offsets.

        Every piece here starts with white space and ends without, so that the
        joined string is cut between them again.
        """
        ids, sizes = [self._ids], [self._sizes]
        for start in range(0, len(pieces), _PIECES_PER_CALL * 40):
            part = pieces[start:start + _PIECES_PER_CALL * 40]
            groups = [part[i:i + _PIECES_PER_CALL] for i in range(0, len(part), _PIECES_PER_CALL)]
            for group, got in zip(groups, self._tokenizer.encode_batch(["".join(g) for g in groups],
                                                                       add_special_tokens=False)):
                ends = np.cumsum(np.fromiter(map(len, group), np.int64, len(group)))
                begins = np.array(got.offsets, dtype=np.int64).reshape(-1, 2)[:, 0]
                ids.append(np.array(got.ids, dtype=np.uint32))
                sizes.append(np.bincount(np.searchsorted(ends, begins, side="right"), minlength=len(group)))
        self._number.update(zip(pieces, range(len(self._number), len(self._number) + len(pieces))))
        self._ids, self._sizes = np.concatenate(ids), np.concatenate(sizes)

    def _numbers(self, pieces: list[str]) -> np.ndarray:
        known = self._number
        new = [p for p in pieces if p not in known]
        if known and len(known) + len(new) > _KEPT_PIECES:
            self._forget()
            known, new = self._number, pieces
        # Pieces that do not start with white space could merge with the piece before them.
        joined = [p for p in new if p[:1] in (" ", "\n") and not p[-1:].isspace()]
        self._learn(joined)
        alone = [p for p in new if p not in known]
        if alone:
            got = [np.array(e.ids, dtype=np.uint32)
                   for e in self._tokenizer.encode_batch_fast(alone, add_special_tokens=False)]
            known.update(zip(alone, range(len(known), len(known) + len(alone))))
            self._ids = np.concatenate([self._ids, *got])
            self._sizes = np.concatenate([self._sizes, np.fromiter(map(len, got), np.int64, len(got))])
        return np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts in a row, and the ``len(texts) + 1`` offsets of the texts in them.

        A null text counts as empty.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        odd = pc.match_substring_regex(texts, _IRREGULAR)
        plain = pc.if_else(odd, "", texts)
        marked = pc.replace_substring(pc.replace_substring(plain, " ", _MARK + " "), "\n", _MARK + "\n")
        cut = pc.split_pattern(marked, _MARK)
        counts = pc.list_value_length(cut).to_numpy(zero_copy_only=False).astype(np.int64)
        pieces = cut.flatten()
        where = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
        if len(where):
            own = [_PIECES.findall(texts[int(i)].as_py()) for i in where]
            starts = np.concatenate([[0], np.cumsum(counts)])
            parts, last = [], 0
            for i, found in zip(where, own):
                parts += [pieces.slice(starts[last], starts[i] - starts[last]), pa.array(found, pa.large_string())]
                counts[i], last = len(found), i + 1
            parts.append(pieces.slice(starts[last]))
            pieces = pa.concat_arrays(parts)
        coded = pieces.dictionary_encode()
        numbers = self._numbers(coded.dictionary.to_pylist())[coded.indices.to_numpy(zero_copy_only=False)]
        flat, bounds = gather(self._ids, self._sizes, numbers)
        return flat, bounds[np.concatenate([[0], np.cumsum(counts)])]


def gather(pool: np.ndarray, sizes: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts ``index`` of a pool of consecutive parts of these sizes, in a row, and their bounds."""
    first = np.cumsum(sizes) - sizes
    took = sizes[index]
    bounds = np.concatenate([[0], np.cumsum(took)])
    return pool[np.repeat(first[index] - bounds[:-1], took) + np.arange(bounds[-1])], bounds
