"""MinHash signatures by which texts that share most of their word shingles are recognized.

Two texts agree in one of their ``BANDS`` signatures with a probability that
rises steeply with the share of shingles they have in common (Jaccard): it is
0.06 at a share of 0.3, and 0.9999 at 0.8.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BANDS = 25
BAND_ROWS = 5
PIECE_SHINGLES = 512
# Odd factors: each one puts the hashes into another order.
FACTORS = np.array([xxhash.xxh64_intdigest(b"%d" % i) | 1 for i in range(BANDS * BAND_ROWS)], dtype=np.uint64)[:, None]


def band_signatures(text: str | None) -> list[int]:
    """One signed 64-bit integer per band; none for a text without a word.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return []
    shingles = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS)))) if len(words) >= SHINGLE_WORDS else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles), dtype=np.uint64)
    pieces = [(FACTORS * hashes[i : i + PIECE_SHINGLES]).min(axis=1) for i in range(0, len(hashes), PIECE_SHINGLES)]
    bands = np.minimum.reduce(pieces).reshape(BANDS, BAND_ROWS)
    digests = [xxhash.xxh64_intdigest(band.tobytes(), seed=i) for i, band in enumerate(bands)]
    return np.array(digests, dtype=np.uint64).view(np.int64).tolist()


def signatures(text: Column) -> Column:
    """Array column of each text's band signatures."""

    @F.pandas_udf("array<long>")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series([band_signatures(t) for t in texts], dtype=object)

    return signed(text)
