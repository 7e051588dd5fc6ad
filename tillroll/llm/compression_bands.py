"""Quality rules from compressibility: text that repeats itself, or that is noise, falls outside a band."""

from __future__ import annotations

from collections import Counter

import zstandard
from pyspark.sql import DataFrame

from tillroll.llm.texts import code_points, map_texts

#: Up to so many bytes (exclusive): the lowest and highest zstd ratio of ordinary prose.
#: Short texts compress less, so each length has limits of its own.  The limits lie just
#: outside what prose labelled as good reaches in four languages.  From about 1 MB on the
#: ratio no longer falls, as the compressor looks back no further.
BANDS = (
    (500, 0.50, 0.90),
    (1_000, 0.49, 0.80),
    (2_000, 0.455, 0.68),
    (4_000, 0.44, 0.60),
    (8_000, 0.42, 0.54),
    (16_000, 0.40, 0.50),
    (64_000, 0.38, 0.48),
    (128_000, 0.35, 0.48),
    (None, 0.33, 0.48),
)

#: The same for every chunk of a text, which finds a bad stretch within a good text.
CHUNK_BYTES = 4_096
CHUNK_BAND = (0.30, 0.65)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

RESULT = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, ratio double, chunk_low double, chunk_high double, kept boolean"""


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total, covered = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def compression_bands(
    docs: DataFrame,
    text_col: str = "text",
    carry: list[str] | None = None,
    bands: tuple = BANDS,
    chunk_bytes: int = CHUNK_BYTES,
    chunk_band: tuple[float, float] = CHUNK_BAND,
    level: int = 3,
    name: str = "quality",
) -> DataFrame:
    """``docs`` with a struct column ``name``: word counts, zstd ratios and the verdict ``kept``.

    The whole text and each of its chunks are compressed on their own; the last
    chunk ends with the text and may overlap the one before.
    ``ratio`` is compressed over original bytes; a text is kept when it passes
    the word rules (at least 50 words, at most half of them in repeated
    three-word windows) and its ratios lie inside the bands.  NULL and empty
    texts have no words, NULL ratios and fail.  Texts shorter than a chunk have
    NULL chunk ratios.  Repeated rows each get their own, equal verdict.
    """

    def begin():
        packer = zstandard.ZstdCompressor(level=level)

        def judge(text: bytes | None) -> tuple:
            text = text or b""
            words = text.split()
            lines = [x for x in text.split(b"\n") if x.strip()]
            again = repeated_words(words)
            failed = len(words) < MIN_WORDS or 100 * again > MAX_REPEATED_PERCENT * len(words)
            ratio = len(packer.compress(text)) / len(text) if text else None
            starts = [*range(0, len(text) - chunk_bytes, chunk_bytes), len(text) - chunk_bytes] if len(text) >= chunk_bytes else []
            chunks = [len(packer.compress(text[i : i + chunk_bytes])) / chunk_bytes for i in starts]
            low, high = next((lo, hi) for most, lo, hi in bands if most is None or len(text) < most)
            fits = ratio is not None and low <= ratio <= high
            fits = fits and all(chunk_band[0] <= x <= chunk_band[1] for x in chunks)
            symbols = len(text) - len(text.translate(None, b"#*$%&|<>"))
            return (
                len(words), code_points(b"".join(words)), symbols, len(lines) - len(set(lines)), again,
                failed, ratio, min(chunks, default=None), max(chunks, default=None), fits and not failed,
            )

        return lambda texts: list(map(judge, texts))

    return map_texts(docs, begin, RESULT, text_col, carry, name)
