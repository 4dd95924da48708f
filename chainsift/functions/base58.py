"""Base58 (bitcoin alphabet) text <-> bytes as Arrow-batched pandas UDFs.

Spark has no base58 built-in and a 256-bit base conversion does not fit in
decimal arithmetic, so keys, signatures and instruction data are converted
in batches on the executors: characters become numbers of ten digits for the
whole batch at once, and only these numbers are added up per value.  Each
leading ``1`` stands for one leading zero byte.  Invalid text (a character
outside the alphabet) gives null.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, StringType

# The bitcoin base58 alphabet (no 0, O, I, l), in digit order.
ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
# Whole-text match: \A and \z so a trailing newline cannot slip through.
BASE58_KEY_PATTERN = r"\A[1-9A-HJ-NP-Za-km-z]{32,44}\z"

_LETTERS = np.frombuffer(ALPHABET.encode(), np.uint8)
_DIGITS = np.full(256, -1, np.int64)
_DIGITS[_LETTERS] = np.arange(58)
# Ten digits are the most that fit in 64 bits.
GROUP = 10
_GROUP_VALUE = 58**GROUP
_PLACES = 58 ** np.arange(GROUP - 1, -1, -1, dtype=np.int64)


def b58decode_batch(texts: Iterable[str | None]) -> list[bytes | None]:
    texts = list(texts)
    padded = ["" if t is None else t.rjust(-(-len(t) // GROUP) * GROUP, "1") for t in texts]
    digits = _DIGITS[np.frombuffer("".join(padded).encode("ascii", "replace"), np.uint8)].reshape(-1, GROUP)
    groups = np.where((digits < 0).any(axis=1), -1, digits @ _PLACES).tolist()
    out: list[bytes | None] = []
    at = 0
    for text, pad in zip(texts, padded, strict=True):
        own = groups[at : at + len(pad) // GROUP]
        at += len(own)
        if text is None or -1 in own:
            out.append(None)
            continue
        value = 0
        for group in own:
            value = value * _GROUP_VALUE + group
        zeros = len(text) - len(text.lstrip("1"))
        out.append(bytes(zeros) + value.to_bytes((value.bit_length() + 7) // 8, "big"))
    return out


def b58encode_batch(blobs: Iterable[bytes | None]) -> list[str | None]:
    blobs = [None if b is None else bytes(b) for b in blobs]
    groups: list[int] = []
    ends = []
    for blob in blobs:
        value = int.from_bytes(blob or b"", "big")
        own = []
        while value:
            value, group = divmod(value, _GROUP_VALUE)
            own.append(group)
        groups += reversed(own)
        ends.append(len(groups) * GROUP)
    digits = np.array(groups, np.int64)[:, None] // _PLACES % 58
    text = _LETTERS[digits].tobytes().decode()
    return [
        None if blob is None else "1" * (len(blob) - len(blob.lstrip(b"\x00"))) + text[start:end].lstrip("1")
        for blob, start, end in zip(blobs, [0, *ends], ends, strict=False)
    ]


def b58decode_text(text: str | None) -> bytes | None:
    return b58decode_batch([text])[0]


def b58encode_bytes(data: bytes | None) -> str | None:
    return b58encode_batch([data])[0]


def _decode_series(texts: pd.Series) -> pd.Series:
    return pd.Series(b58decode_batch(texts), dtype=object)


def _encode_series(blobs: pd.Series) -> pd.Series:
    return pd.Series(b58encode_batch(blobs), dtype=object)


# Spark computes a deterministic function anew in each filter and projection
# that uses it; decoding is too dear for that.
_b58decode_udf = pandas_udf(_decode_series, BinaryType()).asNondeterministic()
_b58encode_udf = pandas_udf(_encode_series, StringType())


def b58decode(col: Column) -> Column:
    """base58 text -> bytes (null for null or invalid text)."""
    return _b58decode_udf(col)


def b58encode(col: Column) -> Column:
    """bytes -> base58 text."""
    return _b58encode_udf(col)


def is_base58_key(col: Column) -> Column:
    """Shape check of a key text: 32 to 44 base58 characters, nothing else."""
    return F.coalesce(col.rlike(BASE58_KEY_PATTERN), F.lit(False))
