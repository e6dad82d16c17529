"""Cached text encoding with a ``tokenizers`` file, several times faster than tokenizing each text directly."""

import os
import string
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tracetide.llm.arrays import (
    to_list_array,
    to_string_array,
    lengths_to_offsets,
    flatten_list_array,
    flatten_string_array,
)

_CACHE_BYTES = 32 << 20
_PIECES_PER_CALL = 256
# Strings that tokenizers special-case, combined with every kind of whitespace and punctuation to probe split points.
_PROBE_WORDS = (
    "The",
    "end.",
    "it's",
    "s",
    "'s",
    "42",
    "?!",
    "é",
    "\u0301",
    "語",
    "\u00a0",
)
_PROBE_TEXTS = [
    *map(
        "".join,
        product(_PROBE_WORDS, (*string.whitespace, "  ", "\n\n", "\r\n"), _PROBE_WORDS),
    ),
    *map("".join, product(["The"], string.punctuation, _PROBE_WORDS)),
]
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class CachingEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, encoding each distinct piece once.

    Texts are split into pieces where whitespace begins or punctuation follows a letter, since no pre-token crosses
    such a boundary. This assumption is checked with probe texts; if it fails, the encoder falls back to fewer
    delimiters, and ultimately to whole texts. Token ids of recurring pieces are cached up to a fixed number of bytes.
    The tokenizer file is read only in the process that constructs the encoder.
    """

    def __init__(self, path: str, memo_bytes: int = _CACHE_BYTES):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo_bytes = memo_bytes
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int32)
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        delimiter_sets = (
            string.whitespace + string.punctuation,
            string.whitespace,
            " ",
        )
        self._breaks = next(
            filter(
                self._keeps_ids,
                (set(chars) - set(added_token_chars) for chars in delimiter_sets),
            ),
            set(),
        )

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        pieces, piece_offsets = self.cut(texts)
        ids, id_offsets = flatten_list_array(self.encode_pieces(pieces))
        return ids, id_offsets[piece_offsets]

    def cut(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Split the texts and return a flat array of pieces and the offsets of each text.

        Whether a position is a split point depends only on the two adjacent characters.
        """
        return _split_before(self._breaks, texts)

    def encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each piece."""
        dict_encoded = pieces.dictionary_encode()
        dict_indices = (
            pc.index_in(self._pieces, value_set=dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_hits = np.flatnonzero(dict_indices >= 0)
        cache_indices[dict_indices[cache_hits]] = cache_hits
        new_pieces = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(new_pieces)
        )
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_each(new_pieces.to_pylist())]
        )
        self._uses = np.pad(self._uses, (0, len(new_pieces)))
        self._uses[cache_indices] += 1
        ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        while (
            len(self._pieces)
            and self._pieces.nbytes + self._ids.nbytes > self._memo_bytes
        ):
            is_reused = self._uses > 1
            self._pieces, self._ids = self._pieces.filter(is_reused), self._ids.filter(
                is_reused
            )
            self._uses = self._uses[is_reused] // 2
        return ids

    def _encode_each(self, pieces: list[str]) -> pa.ListArray:
        ids, lengths = [], []
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces[start : start + _PIECES_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return to_list_array(np.array(ids, np.uint32), lengths_to_offsets(lengths))

    def _keeps_ids(self, delimiters: set[str]) -> bool:
        pieces, _ = _split_before(delimiters, pa.array(_PROBE_TEXTS))
        expected_ids = [
            token
            for text in _PROBE_TEXTS
            for token in self._tokenizer.encode(text, add_special_tokens=False).ids
        ]
        return (
            self._encode_each(pieces.to_pylist()).flatten().to_pylist() == expected_ids
        )


def _split_before(
    delimiters: set[str], texts: pa.StringArray
) -> tuple[pa.StringArray, np.ndarray]:
    """Split before ``delimiters``: whitespace after definite non-whitespace, and punctuation after an ASCII letter."""
    data, text_offsets = flatten_string_array(texts)
    positions = np.flatnonzero(_char_mask(data[1:], delimiters)) + 1
    prev_bytes = data[positions - 1]
    may_be_space = (prev_bytes <= ord(" ")) | (prev_bytes >= 0x80) & np.isin(
        data[positions - 2], _UNICODE_SPACE_BYTES
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[positions] = np.where(
        data[positions] <= ord(" "),
        ~may_be_space,
        _char_mask(prev_bytes, set(string.ascii_letters)),
    )
    is_split[text_offsets] = True
    split_offsets = np.flatnonzero(is_split)
    return to_string_array(data, split_offsets), np.searchsorted(
        split_offsets, text_offsets
    )


def _char_mask(data: np.ndarray, chars: set[str]) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(chr(byte) in chars for byte in range(256))), bool
    )
