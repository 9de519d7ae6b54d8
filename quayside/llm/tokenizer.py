"""Tokenization that encodes each distinct word once instead of once per occurrence.

A tokenizer splits a text into pre-tokens and then encodes each one independently. When the splitting rule is
recognised, the text is segmented here with NumPy, and only distinct segments are passed to the ``tokenizers`` library.
Otherwise each text is treated as a single segment, which is slower but equally exact.
"""

import json
import os
import re
from array import array
from functools import cache, partial
from itertools import compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quayside.llm.arrays import chunk_slices
from quayside.llm.texts import Texts

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_CONTRACTION = "'s|'t|'re|'ve|'m|'ll|'d"
# Pipeline config of tokenizers that lowercase the text, drop whitespace and encode word by word.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = _CONTRACTION + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
# Lowercase Latin-1 letters, which that pipeline leaves unchanged, and the substitutes for their unprintable bytes.
_PLAIN_WORD = re.compile(rb"(?:[a-z]++|\xc3[\x9f-\xb6\xb8-\xbf])++")
_BYTE_LEVEL_SUBSTITUTES = {"\x9f": "Ł", "\xa0": "ł", "\xad": "Ń"}
_BYTES_PER_CALL = 1 << 16


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class SegmentTokenizer:
    """Splits texts into segments whose concatenated token ids equal those of the full text."""

    def __init__(self, library: Tokenizer):
        self._library = library

    def parts(self, texts: Texts) -> tuple[pa.Array, np.ndarray]:
        """Return all segments in order, and the offset of each text's first segment."""
        return texts.to_arrow(), np.arange(len(texts) + 1)

    def encode(self, segments: list[bytes]) -> list[bytes]:
        """Encode each segment as packed 32-bit token ids, without adding special tokens."""
        encoded = []
        for chunk in chunk_slices(
            np.fromiter(map(len, segments), np.int64), _BYTES_PER_CALL
        ):
            results = self._library.encode_batch_fast(
                [segment.decode() for segment in segments[chunk]],
                add_special_tokens=False,
            )
            encoded += [array("I", result.ids).tobytes() for result in results]
        return encoded


def _classify_character(library: Tokenizer, character: str) -> int:
    """Classify a character by probing the library's pre-tokenizer, whose Unicode version may differ from Python's."""
    for char_class, sample in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(library.pre_tokenizer.pre_tokenize_str(sample + character)) == 1:
            return char_class
    return _SPACE


class _ByteLevelTokenizer(SegmentTokenizer):
    """Splits into byte-level BPE pre-tokens: contractions, and runs of one character class with any leading space."""

    def __init__(self, library: Tokenizer):
        super().__init__(library)
        special_tokens = sorted(
            (token.content for token in library.get_added_tokens_decoder().values()),
            key=len,
        )
        self._special = (
            re.compile("|".join(map(re.escape, reversed(special_tokens))).encode())
            if special_tokens
            else None
        )
        self._kind = cache(partial(_classify_character, library))

    def _special_spans(self, texts: Texts) -> list[tuple[int, int]]:
        if self._special is None or not self._special.search(texts.data):
            return []
        bounds = zip(texts.offsets[:-1], texts.offsets[1:])
        return [
            match.span()
            for start, end in bounds
            for match in self._special.finditer(texts.data, start, end)
        ]

    def parts(self, texts: Texts) -> tuple[pa.Array, np.ndarray]:
        data = texts.data
        char_classes = texts.classes(self._kind)
        special_spans = self._special_spans(texts)
        # A pre-token never crosses the boundary of a text or a special token.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[texts.offsets] = is_boundary[np.array(special_spans, np.int64)] = (
            True
        )
        is_split = is_boundary.copy()
        is_split[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == _SPACE) & is_split[1:-1] & ~is_boundary[1:-1]
        )
        is_split[last_spaces + 1] = data[last_spaces] != ord(" ")
        while (is_continuation_byte := data[last_spaces] >> 6 == 0b10).any():
            last_spaces -= is_continuation_byte
        is_split[last_spaces] = True

        for match in re.finditer(_CONTRACTION.encode(), data):
            start, end = match.span()
            if is_split[start] and not (is_boundary[start + 1] or is_boundary[end - 1]):
                is_split[start + 1], is_split[end] = False, True
        for start, end in special_spans:
            is_split[start + 1 : end] = False
        bounds = np.flatnonzero(is_split)
        return Texts(data, bounds).to_arrow(), np.searchsorted(bounds, texts.offsets)


class _WordTokenizer(SegmentTokenizer):
    """Splits on spaces and line feeds, with a trailing full stop or comma as a separate segment."""

    def parts(self, texts: Texts) -> tuple[pa.Array, np.ndarray]:
        data = np.append(texts.data, np.uint8(0))
        char_classes = ((texts.data != ord(" ")) & (texts.data != ord("\n"))).view(
            np.uint8
        )
        punct_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        after_accent = (
            (data[punct_indices - 2] == 0xC3)
            & (data[punct_indices - 1] >= 0x9F)
            & (data[punct_indices - 1] != 0xB7)
        )
        after_letter = after_accent | (
            data[punct_indices - 1] - np.uint8(ord("a")) < 26
        )
        char_classes[
            punct_indices[after_letter & np.isin(data[punct_indices + 1], list(b" \n"))]
        ] = 2
        words = texts.words(char_classes)
        # Don't lowercase a capital before a combining mark: it may compose differently from its lowercase form.
        capitals = words.starts[
            (data[words.starts] - np.uint8(ord("A")) < 26)
            & (data[words.starts + 1] < 0x80)
        ]
        data[capitals] += 32
        return Texts(data, texts.offsets).cut(words), words.offsets

    def encode(self, segments: list[bytes]) -> list[bytes]:
        # Fast path: most segments are plain words, which can be passed directly to the model.
        plain_mask = [bool(_PLAIN_WORD.fullmatch(segment)) for segment in segments]
        other_ids = iter(
            super().encode(
                [
                    segment
                    for segment, is_plain in zip(segments, plain_mask)
                    if not is_plain
                ]
            )
        )
        words = b"|".join(compress(segments, plain_mask)).decode("latin-1")
        for byte, substitute in _BYTE_LEVEL_SUBSTITUTES.items():
            words = words.replace(byte, substitute)
        tokenize = self._library.model.tokenize
        plain_ids = (
            array("I", [token.id for token in tokenize(word)]).tobytes()
            for word in words.split("|")
        )
        return [next(plain_ids if is_plain else other_ids) for is_plain in plain_mask]


def load_tokenizer(config_json: str) -> SegmentTokenizer:
    """Load a tokenizer from a ``tokenizers`` JSON string, single-threaded and without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    library = Tokenizer.from_str(config_json)
    library.no_truncation()
    library.no_padding()
    config = json.loads(config_json)
    has_plain_special_tokens = all(
        re.fullmatch(r"<\|\w+\|>", token["content"])
        and not any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        for token in config["added_tokens"]
    )
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    if has_plain_special_tokens and not normalizer and pre_tokenizer == _BYTE_LEVEL:
        return _ByteLevelTokenizer(library)
    pipeline_steps = (normalizer.get("normalizers"), pre_tokenizer.get("pretokenizers"))
    if has_plain_special_tokens and pipeline_steps == (
        _WORD_NORMALIZERS,
        _WORD_PRE_TOKENIZERS,
    ):
        return _WordTokenizer(library)
    return SegmentTokenizer(library)
