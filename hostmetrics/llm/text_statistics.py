"""Text statistics that distinguish prose from lists, all-caps text and noise in any space-delimited language."""

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from hostmetrics.llm.batches import map_values
from hostmetrics.llm.corpus import encode_utf8

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
    "non_ascii": bytes(range(128, 256)),
}
_MEMBERSHIP = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')

STATISTICS = (
    "words",
    "word_length",
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "repeated_words",
    "repeated_lines",
    "unfinished_lines",
    "compressible",
)


def text_statistics(text: Column | str = "text") -> Column:
    """Compute the ``STATISTICS`` over the full text. All are 0 if the text is null or has no words.

    Counts are log-transformed and ratios are square-root-transformed, so differences are comparable across the range.
    """
    return map_values(encode_utf8(text), _statistics, "array<double>")


def _statistics(text: bytes) -> np.ndarray:
    words = text.split()
    if not words:
        return np.zeros(len(STATISTICS))
    lengths = np.fromiter(map(len, words), np.intp, len(words))
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    ratios = [
        *(
            _MEMBERSHIP
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / len(text)
        ),
        np.count_nonzero(lengths <= 3) / len(words),
        np.count_nonzero(lengths >= 15) / len(words),
        1 - len(set(words)) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(not line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
        max(1 - len(pa.compress(text, "snappy")) / len(text), 0),
    ]
    return np.array(
        [
            math.log1p(len(words)),
            math.log1p(lengths.sum() / len(words)),
            *map(math.sqrt, ratios),
        ]
    )
