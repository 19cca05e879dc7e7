"""Dense numeric measures of whole texts, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from venuelens.llm.bytetext import distinct, shingle_hashes, text_slices, word_hashes

# What a byte is to the measures below; anything else is an ordinary sign.
_KINDS = ("small", "capital", "digit", "space", "line", "stop", "exclamation", "odd", "other", "high")
_ODD_SIGNS = b"#$%&*|~^_=+<>@\\{}[]"


def _kind(byte: int) -> str:
    char = chr(byte)
    if byte >= 128:
        return "high"
    if char.isalpha():
        return "small" if char.islower() else "capital"
    if char.isdigit():
        return "digit"
    if char == "\n":
        return "line"
    if char in " \t\r\v\f":
        return "space"
    if char in ".,;:?":
        return "stop"
    if char == "!":
        return "exclamation"
    return "odd" if byte in _ODD_SIGNS else "other"


_KIND_OF = bytes(_KINDS.index(_kind(b)) for b in range(256))

MEASURES = ("log_words", "capitals", "digits", "exclamations", "odd_signs", "stops", "lines",
            "word_length", "distinct_words", "distinct_shingles", "commonest_word", "high_bytes")


def texts_measures(column: pa.Array) -> np.ndarray:
    """One row of MEASURES per text; null and empty texts give zeros.

    Shares of signs are per word, capitals and bytes beyond ASCII per byte;
    the distinct words and five-word shingles are shares of all of them.
    """
    parts = [np.zeros((0, len(MEASURES)))]
    for start, end, data, offsets in text_slices(column):
        rows, lengths = end - start, np.diff(offsets)
        kinds = np.frombuffer(data.tobytes().translate(_KIND_OF), dtype=np.uint8)
        owner = np.repeat(np.arange(rows) * len(_KINDS), lengths)
        counts = np.bincount(owner + kinds, minlength=rows * len(_KINDS)).reshape(rows, -1)
        per = dict(zip(_KINDS, counts.T.astype(float)))
        words, bounds = word_hashes(data, offsets)
        shingles, places = shingle_hashes(words, bounds)
        number = np.diff(bounds)
        some, letters = np.maximum(number, 1), np.maximum(per["small"] + per["capital"], 1)
        different, commonest, new = np.zeros(rows), np.zeros(rows), np.zeros(rows)
        for i in np.flatnonzero(number):
            ordered = np.sort(words[bounds[i]:bounds[i + 1]])
            runs = np.diff(np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])))
            different[i], commonest[i] = len(runs) / number[i], runs.max() / number[i]
            own = shingles[places[i]:places[i + 1]]
            new[i] = len(distinct(own)) / len(own)
        signs = lengths - per["space"] - per["line"]
        parts.append(np.column_stack([
            np.log1p(number), per["capital"] / letters, per["digit"] / some, per["exclamation"] / some,
            per["odd"] / some, per["stop"] / some, per["line"] / some, signs / some, different, new,
            commonest, per["high"] / np.maximum(lengths, 1)]))
    return np.concatenate(parts)
