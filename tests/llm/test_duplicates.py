"""Exact copies, repeated passages, near copies and benchmark passages,
against brute force."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import combinations

from chainsift.llm import jaccard_join
from chainsift.llm.decontamination import benchmark_passages
from chainsift.llm.exact_dedup import equal_texts
from chainsift.llm.jaccard_join import similar_groups
from chainsift.llm.repeats import WINDOW, without_repeats


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_equal_texts(documents, texts, nothing):
    same: dict[str, list[int]] = {}
    for k, text in texts.items():
        same.setdefault(text or "", []).append(k)
    rows = equal_texts(documents.union(documents.limit(5))).collect()  # repeated rows count once
    assert len(rows) == len(texts)
    for row in rows:
        group = same[texts[row.doc_id] or ""]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), row.doc_id == max(group))
        assert row.text_sha256 == sha256((texts[row.doc_id] or "").encode()).hexdigest()
    assert equal_texts(nothing).count() == 0


def test_without_repeats(documents, texts, nothing):
    seen, expected = set(), {}
    for k in sorted(texts):
        words = _words(texts[k])
        removed = [False] * len(words)
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i : i + WINDOW])
            if window in seen:
                removed[i : i + WINDOW] = [True] * WINDOW
            seen.add(window)
        expected[k] = (len(words), sum(removed), " ".join(w for w, gone in zip(words, removed, strict=True) if not gone))
    for size in (5_000, 1 << 23):  # many groups of texts, and one
        rows = without_repeats(documents, group_bytes=size).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == expected
    assert without_repeats(nothing).count() == 0


def test_similar_groups(documents, texts, nothing):
    def shingles(text: str | None) -> set:
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {k: shingles(t) for k, t in texts.items()}
    component = {k: k for k in sets}
    links = [(a, b) for a, b in combinations(sorted(sets), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in links:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    rows = similar_groups(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(sets[k]), component[k]) for k in sets}
    assert len({component[k] for k in range(48, 60)}) < 12
    assert similar_groups(nothing).count() == 0


def test_shared_passages_are_told_from_near_copies_by_sketches(documents, monkeypatch):
    compared, texts_of = set(), jaccard_join._texts_of

    def noted(ids, texts):
        compared.update(r.doc_id for r in ids.collect())
        return texts_of(ids, texts)

    monkeypatch.setattr(jaccard_join, "_texts_of", noted)
    similar_groups(documents)
    assert {48, 50, 51, 52} <= compared <= {*range(48, 60)}  # 49 equals 48; 40 to 47 share a passage and little else


def test_large_parties_are_compared_by_their_rarest_shingles(documents, monkeypatch):
    expected = {(r.doc_id, r.component_id) for r in similar_groups(documents).collect()}
    monkeypatch.setattr(jaccard_join, "SMALL_PARTY", 1)
    assert {(r.doc_id, r.component_id) for r in similar_groups(documents).collect()} == expected


def test_benchmark_passages(spark, documents, texts, nothing):
    items = [(1, " ".join(_words(texts[69])[100:140]).upper()), (2, "nothing like this stands in any of the texts"), (3, None), (4, "one"), (5, "")]
    changed = _words(texts[69])[400:460]
    changed[30] = "changed"
    items.append((7, " ".join(f"w{k}" for k in range(70_000))))
    items.append((6, " ".join(changed)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_passages(documents, benchmark).collect()}
    assert set(found) == {(69, 1), (69, 6), (65, 4), (66, 4)}
    exact = found[69, 1]
    assert (exact.similarity, exact.first_word, exact.n_words) == (1.0, 100, 40)
    assert 0.8 <= found[69, 6].similarity < 1
    assert benchmark_passages(nothing, benchmark).count() == benchmark_passages(documents, nothing.withColumnRenamed("doc_id", "item_id")).count() == 0
