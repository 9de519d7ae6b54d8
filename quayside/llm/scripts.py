"""Language-independent word segmentation and Unicode script detection."""

import unicodedata
from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.texts import Spans, Texts

# Unicode ranges as (first code point, last code point, script). Letters outside these ranges map to "other".
SCRIPT_RANGES = (
    (0x0041, 0x036F, "Latin"),
    (0x0370, 0x03FF, "Greek"),
    (0x0400, 0x052F, "Cyrillic"),
    (0x0530, 0x058F, "Armenian"),
    (0x0590, 0x05FF, "Hebrew"),
    (0x0600, 0x06FF, "Arabic"),
    (0x0750, 0x077F, "Arabic"),
    (0x0900, 0x097F, "Devanagari"),
    (0x0980, 0x09FF, "Bengali"),
    (0x0A00, 0x0A7F, "Gurmukhi"),
    (0x0A80, 0x0AFF, "Gujarati"),
    (0x0B00, 0x0B7F, "Oriya"),
    (0x0B80, 0x0BFF, "Tamil"),
    (0x0C00, 0x0C7F, "Telugu"),
    (0x0C80, 0x0CFF, "Kannada"),
    (0x0D00, 0x0D7F, "Malayalam"),
    (0x0D80, 0x0DFF, "Sinhala"),
    (0x0E00, 0x0E7F, "Thai"),
    (0x0E80, 0x0EFF, "Lao"),
    (0x0F00, 0x0FFF, "Tibetan"),
    (0x1000, 0x109F, "Myanmar"),
    (0x10A0, 0x10FF, "Georgian"),
    (0x1100, 0x11FF, "Hangul"),
    (0x1200, 0x139F, "Ethiopic"),
    (0x1780, 0x17FF, "Khmer"),
    (0x1E00, 0x1EFF, "Latin"),
    (0x1F00, 0x1FFF, "Greek"),
    (0x3040, 0x30FF, "Kana"),
    (0x3400, 0x9FFF, "Han"),
    (0xAC00, 0xD7FF, "Hangul"),
    (0xF900, 0xFAFF, "Han"),
    (0xFB50, 0xFDFF, "Arabic"),
    (0x20000, 0x323AF, "Han"),
)
SCRIPTS = ("none", *dict.fromkeys(name for _, _, name in SCRIPT_RANGES), "other")

_COMBINING_MARK_FLAG = 0x80


def _script_index(character: str) -> int:
    """Return the ``SCRIPTS`` index of a letter or mark (plus ``_COMBINING_MARK_FLAG`` for a mark), otherwise 0."""
    category = unicodedata.category(character)[0]
    if category not in "LM":
        return 0
    _, range_end, name = SCRIPT_RANGES[
        bisect_right(SCRIPT_RANGES, ord(character), key=lambda entry: entry[0]) - 1
    ]
    return SCRIPTS.index(
        name if ord(character) <= range_end else "other"
    ) + _COMBINING_MARK_FLAG * (category == "M")


@dataclass(frozen=True)
class Words:
    """Runs of same-script letters in a batch of texts. Word ``i``, lowercased, is ``distinct[number[i]]``."""

    spans: Spans
    number: np.ndarray
    distinct: pa.LargeStringArray
    script: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        """Split texts into words. Words include their combining marks, but runs of only marks are dropped."""
        classes = texts.classes(_script_index)
        scripts = classes & np.uint8(_COMBINING_MARK_FLAG - 1)
        spans = texts.words(scripts)
        if (classes[spans.starts] >= _COMBINING_MARK_FLAG).any():
            has_letter = np.logical_or.reduceat(
                (classes > 0) & (classes < _COMBINING_MARK_FLAG), spans.starts
            )
            starts = spans.starts[has_letter]
            spans = Spans(
                starts, spans.ends[has_letter], np.searchsorted(starts, texts.offsets)
            )
        encoded = texts.ascii_lower().cut(spans).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        word_scripts = np.zeros(len(encoded.dictionary), np.uint8)
        word_scripts[word_ids] = scripts[spans.starts]
        return cls(
            spans,
            word_ids,
            pc.utf8_lower(encoded.dictionary.cast(pa.large_string())),
            word_scripts,
        )
