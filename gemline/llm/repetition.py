"""Quality rules on repetition: how much of a text lies inside repeated word runs and lines.

Rolling hashes find every run of 5, 8 and 10 words that occurs twice or more in its
text.  A document fails when too many of its characters lie in such runs or
in repeated lines, when it is very short, or when symbols crowd out words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemline.llm.hashing import spread, windows

#: Largest share of word characters inside repeated runs, by words in a run, and inside repeated lines.
RUN_SHARES = {5: 0.45, 8: 0.4, 10: 0.35}
LINE_SHARE = 0.4
#: Largest number of symbols for each word.
SYMBOLS_A_WORD = 1.0
MIN_WORDS = 20
_SPACE = b" \t\n\r\x0b\x0c"
_INNER = bytes(range(0x80, 0xC0))  # the bytes of a UTF-8 character after its first
_NOT_SYMBOLS = bytes(set(range(256)) - set(b"#*$%&|<>"))
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, " \
           "line_share double, run_shares map<int,double>"


def repeated(words: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a run of ``size`` words that occurs twice or more; ``words`` are 64-bit hashes."""
    inside = np.zeros(len(words) + 1, np.int32)
    runs = windows(words, size)
    if len(runs):
        order = np.argsort(runs)
        same = runs[order[1:]] == runs[order[:-1]]
        at = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
        inside[at] += 1
        inside += np.concatenate((np.zeros(size, np.int32), -inside[:-size]))
    return np.cumsum(inside)[:-1] > 0


def measure(text: bytes | None) -> tuple:
    """The ``MEASURES`` of UTF-8 ``text``; zeros and no shares for null or a text without words."""
    text = text or b""
    words = text.split()
    chars = len(text.translate(None, _SPACE + _INNER))
    symbols = len(text.translate(None, _NOT_SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip(_SPACE)]
    seen: set[bytes] = set()
    again = [line for line in lines if line in seen or seen.add(line)]
    if not words:
        return 0, 0, symbols, 0, 0, 0.0, {}
    in_lines = sum(len(line.translate(None, _SPACE + _INNER)) for line in again) / chars
    hashes = spread(np.fromiter(map(hash, words), np.int64, len(words)))
    shares, repeats, sizes = dict.fromkeys(RUN_SHARES, 0.0), 0, None
    for size in RUN_SHARES:
        inside = repeated(hashes, size)
        if not inside.any():
            break  # nor does any longer run repeat
        sizes = np.fromiter(map(len, words), np.int64, len(words)) if sizes is None else sizes
        shares[size] = float(sizes[inside].sum() / sizes.sum())
        repeats = int(inside.sum()) if size == 8 else repeats
    return len(words), chars, symbols, len(again), repeats, in_lines, shares


def check_repetition(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, the counts, the shares, ``base_failed`` and ``kept``.

    ``base_failed`` is true under 20 words or when over 30% of the words lie in repeated runs of 8.  Null and
    empty texts have no words, so they fail.  Repeated rows stay repeated.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in MEASURES.split(", ")]
        for batch in batches:
            found = pd.DataFrame([measure(t) for t in batch["body"]], columns=names)
            yield pd.concat([batch[["doc_id"]], found], axis=1)

    measured = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("body"))
                .mapInPandas(scan, f"doc_id long, {MEASURES}"))
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    fine = (F.col("line_share") <= LINE_SHARE) & (F.col("n_symbols") <= SYMBOLS_A_WORD * F.col("n_words"))
    for size, most in RUN_SHARES.items():
        fine &= F.coalesce(F.col("run_shares")[size], F.lit(0.0)) <= most
    return measured.withColumn("base_failed", base).withColumn("kept", ~base & fine)
