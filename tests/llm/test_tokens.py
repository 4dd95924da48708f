"""Token counts and packed sequences, against the tokenizer library."""

from __future__ import annotations

import os
import struct

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainsift.llm.packing import CAPACITY, pack, tokenize
from chainsift.llm.token_counts import count_tokens


def _file(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, name), encoding="utf-8") as file:
        return file.read()


def test_count_tokens(documents, texts, nothing):
    tokenizer = _file("byte_bpe_50k.json")
    library = Tokenizer.from_str(tokenizer)
    rows = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents, tokenizer).collect()}
    assert rows == {k: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for k, t in texts.items()}
    assert count_tokens(nothing, tokenizer).count() == 0


def test_packed_sequences_hold_all_tokens(documents, texts, nothing):
    tokenizer = _file("word_bpe_49k.json")
    library = Tokenizer.from_str(tokenizer)
    packed = pack(tokenize(documents, tokenizer)).collect()
    ids: dict[int, list[int]] = {}
    for row in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        own = ids.setdefault(row.doc_id, [])
        assert (row.start, row.length) == (len(own), len(row.ids) // 4)
        assert row.start % CAPACITY == 0
        own.extend(struct.unpack(f"<{row.length}I", row.ids))
    assert ids == {k: [*library.encode(t or "", add_special_tokens=False).ids, 1] for k, t in texts.items()}
    sequences: dict[int, int] = {}
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= CAPACITY
    assert len(sequences) <= sum(sequences.values()) // CAPACITY + 2
    assert pack(tokenize(nothing, tokenizer)).count() == 0


def test_repeated_pieces_are_all_packed(spark):
    pieces = spark.range(30).select(F.lit(7).cast("long").alias("doc_id"), F.lit(0).alias("piece"), F.lit(1500).cast("long").alias("length"))
    packed = pack(pieces)
    assert (packed.count(), packed.select("sequence_id").distinct().count()) == (30, 15)
