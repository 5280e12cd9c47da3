"""Vectorised n-gram extraction over text chunks of a few megabytes."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from hostmetrics.llm.shingles import run_hashes

_CHUNK_BYTES = 4 * 2**20
_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_WORD_END = re.compile(b"[ \t%b]" % _SEGMENT_DELIMITERS)
_BLANK, _BREAK = b" \n"
_NORMALIZATION_TABLE = bytes.maketrans(
    b"\t" + _SEGMENT_DELIMITERS, bytes([_BLANK] + [_BREAK] * len(_SEGMENT_DELIMITERS))
).lower()


class Chunk:
    """Texts of one language as a flat array of words. The first ``n_overlap`` words overlap the previous chunk."""

    def __init__(self, lang: bytes, texts: Sequence[bytes], n_overlap: int = 0):
        data = np.frombuffer(
            b"\n".join([b"", *texts, b""]).translate(_NORMALIZATION_TABLE), np.uint8
        )
        in_word = (data != _BLANK) & (data != _BREAK)
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        buffers = [
            None,
            pa.py_buffer(np.append(0, np.cumsum(ends - starts))),
            pa.py_buffer(data[in_word]),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        self.lang = lang
        self.seed = xxh3_64_intdigest(lang) >> 1
        self.n_words = len(words) - n_overlap
        self._carried = n_overlap
        self._vocabulary = words.dictionary.cast(pa.binary())
        self._words = words.indices.to_numpy()
        self._pieces = np.flatnonzero(data == _BREAK).searchsorted(starts)
        hashes = [
            xxh3_64_intdigest(word, self.seed)
            for word in self._vocabulary.to_numpy(zero_copy_only=False)
        ]
        self._hashes = np.array(hashes, np.uint64)[self._words]

    def phrases(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and language-seeded 63-bit hash of each n-gram.

        N-grams that cross a segment boundary or lie entirely within the overlap are skipped.
        """
        if len(self._words) < ngram_size:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        hashes = (run_hashes(self._hashes, ngram_size) >> np.uint64(1)).view(np.int64)
        starts = np.flatnonzero(
            self._pieces[: len(hashes)] == self._pieces[ngram_size - 1 :]
        )
        starts = starts[starts.searchsorted(self._carried - ngram_size, "right") :]
        return starts, hashes[starts]

    def count(self, ngram_size: int, starts: np.ndarray, keys: np.ndarray) -> pa.Table:
        """Return ``key``, ``phrase`` and ``count`` for the given n-grams, comparing words to resolve collisions."""
        word_columns = {
            str(offset): self._words[starts + offset] for offset in range(ngram_size)
        }
        ngrams = pa.table({"key": keys, **word_columns})
        counts = ngrams.group_by(ngrams.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        phrases = pc.binary_join_element_wise(
            *(self._vocabulary.take(counts[offset]) for offset in word_columns), b" "
        )
        return pa.table(
            {"key": counts["key"], "phrase": phrases, "count": counts["count_all"]}
        )


def iter_chunks(
    batches: Iterator[pa.RecordBatch], max_words: int, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[Chunk]:
    """Group a task's (language, text) rows into per-language chunks, buffering about ``chunk_bytes`` at a time.

    Each occurrence of an n-gram of up to ``max_words`` words is counted in exactly one chunk.
    """
    texts_by_lang = defaultdict(list)
    overlap_by_lang = {}
    buffered_bytes = 0
    for lang, text in (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    ):
        for part, n_overlap in _split_with_overlap(
            text, chunk_bytes, overlap=max_words - 1
        ):
            texts_by_lang[lang].append(part)
            # Every part but a text's last triggers a flush, so a part with overlap always starts a new chunk.
            overlap_by_lang.setdefault(lang, n_overlap)
            buffered_bytes += len(part) + 1
            if buffered_bytes >= chunk_bytes:
                yield from map(
                    Chunk,
                    texts_by_lang,
                    texts_by_lang.values(),
                    overlap_by_lang.values(),
                )
                texts_by_lang = defaultdict(list)
                overlap_by_lang = {}
                buffered_bytes = 0
    yield from map(
        Chunk, texts_by_lang, texts_by_lang.values(), overlap_by_lang.values()
    )


def _split_with_overlap(
    text: bytes, target_bytes: int, overlap: int
) -> Iterator[tuple[bytes, int]]:
    """Split a long text at word boundaries, yielding each part and its number of leading overlap words.

    If a split falls inside a segment, the next part repeats up to ``overlap`` preceding words of that segment.
    """
    start, overlap_words = 0, []
    while boundary := _WORD_END.search(text, start + target_bytes):
        part = b" ".join([*overlap_words, text[start : boundary.start()]])
        yield part, len(overlap_words)
        last_segment = part.translate(_NORMALIZATION_TABLE).rpartition(b"\n")[2]
        start = boundary.start()
        overlap_words = (
            last_segment.rsplit(maxsplit=overlap)[-overlap:] if overlap else []
        )
    yield b" ".join([*overlap_words, text[start:]]), len(overlap_words)
