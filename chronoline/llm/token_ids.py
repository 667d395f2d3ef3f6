"""Token ids of many texts with a tokenizer file, encoding each distinct word once.

Tokenizers cut text into words before anything else.  Texts are cut at places
where those tokenizers always cut too, each new piece is encoded by the
tokenizer, and its ids are reused wherever the piece comes back, which gives the
same ids as encoding whole texts.  Plain words go to the tokenizer's model
alone, very many at a time.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterable
from itertools import islice
from types import ModuleType

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from chronoline.shipping import ship_by_value

ship_by_value(__name__)

_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

CACHED_PIECES = 1_000_000  # about 150 MB; pieces met later are encoded again each time
CACHED_LENGTH = 100  # longer pieces hardly ever come back


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file in ``folder``, by default the one in ``TOKENIZER_DIR``.

    The text is sent along with tasks, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_forms() -> np.ndarray:
    """The printable character that byte-level tokenizers see for each byte; a line end stays one."""
    seen = np.sort([ord(char) for char in pre_tokenizers.ByteLevel.alphabet()])
    forms = np.arange(256)
    forms[np.setdiff1d(forms, seen)] = seen[seen > 255]
    forms[ord("\n")] = ord("\n")
    return forms.astype("<u4")


_BYTE_FORMS = _byte_forms()

# What a byte of UTF-8 text can be, for finding places to cut.
_SPACE, _VISIBLE, _LETTER, _ENDS_WORD, _NO_SPACE = 1, 2, 4, 8, 16


def _byte_kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    kinds[:128] = _VISIBLE | _ENDS_WORD | _NO_SPACE
    kinds[[*range(9, 14), 32]] = _SPACE | _ENDS_WORD
    kinds[[*range(65, 91), *range(97, 123)]] = _VISIBLE | _LETTER | _NO_SPACE
    kinds[ord("|")] = _VISIBLE | _NO_SPACE  # may belong to a special token in capitals
    kinds[0xC3:] = _NO_SPACE
    kinds[[0xE1, 0xE2, 0xE3]] = 0  # some characters that start with these bytes, or with 0xC2, are white space
    return kinds


_BYTE_KINDS = _byte_kinds()


def _piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces of UTF-8 texts start, and the end of the last; ``bounds`` are the same for the texts.

    A piece starts where a letter or another visible character ends before white
    space, where a letter ends before most signs and digits, at the last space
    before a word, and after a single line end.  Tokenizers cut at all these places.
    """
    kinds = _BYTE_KINDS[data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    kinds[accented[(data[accented] != 0x97) & (data[accented] != 0xB7)]] = _VISIBLE | _LETTER  # all but two signs
    space, visible, no_space = (kinds & kind != 0 for kind in (_SPACE, _VISIBLE, _NO_SPACE))
    starts = np.zeros(len(data) + 1, bool)
    starts[:-2] = (data[:-1] == 32) & no_space[1:]
    starts[bounds[1:] - 1] = False  # what follows there is another text
    starts[1:-1] |= (visible[:-1] & space[1:]) | ((kinds[:-1] & _LETTER != 0) & (kinds[1:] & _ENDS_WORD != 0))
    starts[2:-1] |= visible[:-2] & (data[1:-1] == 10) & no_space[2:]
    starts[bounds] = True
    return np.flatnonzero(starts)


def _keeps_spaces(parts: dict) -> bool | None:
    """Whether a word in the tokenizer's model starts with its space; None if words may be cut or changed in other ways.

    One kind of tokenizer leaves a space and its word together.  The other puts
    text in lower case, keeps runs of letters without white space, and marks the
    ends of words.
    """
    changes = [step["type"] for step in (parts["normalizer"] or {}).get("normalizers", [parts["normalizer"] or {"type": "none"}])]
    cuts = (parts["pre_tokenizer"] or {}).get("pretokenizers", [parts["pre_tokenizer"] or {"type": "none"}])
    last = cuts[-1]
    if last["type"] != "ByteLevel" or last["add_prefix_space"]:
        return None
    if changes == ["none"] and len(cuts) == 1 and last["use_regex"]:
        return True
    letters = len(cuts) == 2 and cuts[0]["type"] == "Split" and cuts[0]["behavior"] == "Removed" and cuts[0]["invert"]
    letters = letters and parts["model"].get("end_of_word_suffix")
    if letters and "[\\p{L}]+" in cuts[0]["pattern"].get("Regex", "").split("|") and changes == ["NFC", "Replace", "Lowercase"]:
        return False
    return None


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer does without adding special tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        parts = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._special = [token["content"] for token in parts["added_tokens"]]
        self._known: dict[str, bytes] = {}  # ids by piece
        self._spaced = _keeps_spaces(parts)
        # Bytes of text that each token stands for.
        mark = parts["model"].get("end_of_word_suffix") or ""
        vocabulary = parts["model"]["vocab"] if self._spaced is not None else {}
        self._widths = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self._widths[list(vocabulary.values())] = [len(token.removesuffix(mark)) for token in vocabulary]
        alone = {"type": "Split", "pattern": {"String": "\n"}, "behavior": "Removed", "invert": False}
        self._model = Tokenizer.from_str(
            json.dumps(parts | {"normalizer": None, "pre_tokenizer": alone, "post_processor": None, "added_tokens": []})
        )

    def encode(self, texts: list[str]) -> list[bytes]:
        whole = [self._spaced is None or any(token in text for token in self._special) for text in texts]
        found = self._encode_pieces([b"" if alone else text.encode() for text, alone in zip(texts, whole)])
        for place in np.flatnonzero(whole).tolist():
            (_, found[place]), = self._piece_ids([texts[place]])
        return found

    def _encode_pieces(self, texts: list[bytes]) -> list[bytes]:
        data = b"".join(texts)
        if not data:
            return texts
        bounds = np.cumsum([0, *map(len, texts)])
        starts = _piece_starts(np.frombuffer(data, np.uint8), bounds)
        pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)).dictionary_encode()
        known = self._known_ids(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.array(list(map(len, known))) // 4
        places = np.cumsum(sizes) - sizes
        piece = pieces.indices.to_numpy()
        ends = np.cumsum(sizes[piece])
        moves = np.repeat(places[piece] - ends + sizes[piece], sizes[piece])
        ids = np.frombuffer(b"".join(known), "<u4")[moves + np.arange(len(moves))].tobytes()
        cuts = (4 * np.concatenate(([0], ends))[np.searchsorted(starts, bounds)]).tolist()
        return [ids[start:end] for start, end in zip(cuts, cuts[1:])]

    def _known_ids(self, pieces: list[str]) -> list[bytes]:
        """The ids of each of some distinct pieces, which are learned if they are new."""
        found = list(map(self._known.get, pieces))
        new = {piece: place for place, (piece, ids) in enumerate(zip(pieces, found)) if ids is None}
        words = list(filter(_PLAIN_WORD.fullmatch, new))
        learned = dict(self._word_ids(words))
        learned.update(self._piece_ids([piece for piece in new if piece not in learned]))
        for piece, ids in learned.items():
            found[new[piece]] = ids
        short = ((piece, ids) for piece, ids in learned.items() if len(piece) <= CACHED_LENGTH)
        self._known.update(islice(short, CACHED_PIECES - len(self._known)))
        return found

    def _word_ids(self, words: list[str]) -> Iterable[tuple[str, bytes]]:
        """The ids of plain words, with or without a space before them."""
        if not words:
            return ()
        # All words are put in byte form at once; a line end, which no word holds, parts them.
        text = "\n".join(words) + "\n"
        data = np.frombuffer((text if self._spaced else text.replace(" ", "").lower()).encode(), np.uint8)
        # The fast form leaves out character offsets, which nobody needs here.
        found, = self._model.encode_batch_fast([_BYTE_FORMS[data].tobytes().decode("utf-32-le")], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        ends = np.flatnonzero(data == 10) - np.arange(len(words))
        cuts = [0, *(4 * np.searchsorted(np.cumsum(self._widths[ids]), ends) + 4).tolist()]
        return zip(words, map(ids.tobytes().__getitem__, map(slice, cuts, cuts[1:])))

    def _piece_ids(self, pieces: list[str]) -> Iterable[tuple[str, bytes]]:
        found = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return ((piece, np.array(encoding.ids, "<u4").tobytes()) for piece, encoding in zip(pieces, found))


def worker_encoder(tokenizer_json: str) -> Encoder:
    """The encoder of this Python worker process, kept between tasks with all it has learned."""
    # This module is sent along with each task, so it can't hold what should outlast one.
    holder = sys.modules.setdefault("chronoline_worker_encoder", ModuleType("chronoline_worker_encoder"))
    if getattr(holder, "source", None) != tokenizer_json:
        holder.encoder, holder.source = Encoder(tokenizer_json), tokenizer_json
    return holder.encoder
