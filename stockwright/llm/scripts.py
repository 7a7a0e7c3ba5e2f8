"""Unicode script lookup, and tokenization of text into runs of letters from the same script."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from stockwright.llm.arrays import sizes_to_bounds, flatten_bytes
from stockwright.llm.words import Words

# The Unicode blocks of each script, as inclusive ranges. Letters outside these ranges map to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02AF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFC)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Script ID 0 is reserved for non-letters.
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
NUM_SCRIPTS = OTHER_SCRIPT + 1


def script_table() -> np.ndarray:
    """Build a lookup table from code point to script ID."""
    script_lookup = np.full(sys.maxunicode + 1, OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            script_lookup[first : last + 1] = script_id
    for non_letters in regex.finditer(
        r"\P{L}+", "".join(map(chr, range(len(script_lookup))))
    ):
        script_lookup[non_letters.start() : non_letters.end()] = 0
    return script_lookup


def extract_letter_words(
    texts: pa.Array, script_lookup: np.ndarray
) -> tuple[Words, np.ndarray]:
    """Return the lowercased words, with a UTF-32 vocabulary, and the text boundaries as code point offsets."""
    data, _ = flatten_bytes(pc.utf8_lower(texts))
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    bounds = sizes_to_bounds(pc.utf8_length(texts).to_numpy())
    return Words.of_runs(code_points, script_lookup.take(code_points), bounds), bounds


def spellings(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and word boundaries of a vocabulary built by ``extract_letter_words``."""
    data, bounds = flatten_bytes(words.vocabulary)
    return data.view("<u4"), bounds // 4
