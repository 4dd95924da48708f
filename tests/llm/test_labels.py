"""Learnt labels on made-up texts, and personal data against plain patterns."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from chainsift.llm.html_text import block_scores, compose_page, extract_main_text, leaf_blocks, train_labeller, vectors
from chainsift.llm.language_id import identify_languages, language_dictionaries
from chainsift.llm.quality import TABLE_BITS, _scores, average_models, good_documents, score_quality, train_quality
from chainsift.llm.sanitise import find_personal_data, sanitise


def test_quality_of_held_out_texts(spark, documents, texts, nothing):
    rng = random.Random(1)
    good = [" ".join(rng.choices(str(texts[69]).split(), k=80)) for _ in range(300)]
    bad = [" ".join(f"{w}$$$" for w in g.upper().split()) for g in good]
    rows = [(k, t, int(k % 2 == 0)) for k, t in enumerate(t for pair in zip(good, bad, strict=True) for t in pair)]
    labelled = spark.createDataFrame([*rows, (9999, "no label", None), (9998, None, 1)], "doc_id long, text string, quality int")
    scores = score_quality(labelled.where("doc_id between 400 and 599"), train_quality(labelled, labelled.where("doc_id < 400 or doc_id > 9000")))
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in scores.collect())
    model = train_quality(labelled, labelled)
    scored = {r.doc_id for r in score_quality(documents, model).collect() if r.score >= 0.4}
    kept = good_documents(documents, model, 0.4)
    assert kept.schema == documents.schema and {r.doc_id for r in kept.collect()} == scored
    assert good_documents(nothing, model, 0.4).count() == 0
    untrained = train_quality(labelled, labelled.limit(0))
    assert {r.score for r in score_quality(documents, untrained).collect()} == {0.5}
    assert score_quality(nothing, untrained).count() == 0


def test_models_of_many_tasks_become_one(spark):
    models = [(part, task, task + 1, np.full(3, task, np.float32).tobytes()) for task in range(50) for part in range(2)]
    rows = average_models(spark.createDataFrame(models, "slice long, task long, n long, weights binary")).collect()
    assert sorted(r.slice for r in rows) == [0, 1]
    mean = sum(k * (k + 1) for k in range(50)) / sum(range(51))
    assert all(np.allclose(np.frombuffer(r.weights, np.float32), [mean] * 3) for r in rows)


def test_memory_for_scoring_is_bounded():
    text = " ".join(f"word{k * 7919 % 100003}" for k in range(700))
    tracemalloc.start()
    scored = sum(len(scores) for _, scores in _scores(np.zeros((1 << TABLE_BITS) + 1, np.float32), pa.array([text] * 600)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scored == 600 and peak < 64 << 20


def test_languages(spark, documents, nothing):
    rng = random.Random(2)
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(300)] for lang, letters in (("xa", "aeklmno"), ("xb", "bdfgiru"))}
    rows = [(k, " ".join(rng.choices(words[lang], k=60)), lang) for k, lang in enumerate(["xa", "xb"] * 60)]
    frame = spark.createDataFrame([*rows, (900, None, "xa"), (901, "12 -- 34", "xb"), (902, "kola mena", None)], "doc_id long, text string, lang string")
    known = language_dictionaries(frame.where("doc_id < 60 or doc_id >= 900"))
    found = {r.doc_id: r for r in identify_languages(frame, known).collect()}
    assert all(found[k].lang_pred == lang and found[k].reliable for k, _, lang in rows[60:])
    assert [(found[k].lang_pred, found[k].score) for k in (900, 901)] == [("und", 0.0)] * 2
    assert {r.lang_pred for r in identify_languages(documents, {}).collect()} == {"und"}
    assert identify_languages(nothing, known).count() == 0


def test_personal_data_equals_plain_patterns(spark, nothing):
    """The values are random and belong to nobody."""
    rng = random.Random(4)
    parts = ["a", "b@", "@", ".", "-", "c.d", "%", "1", "23", "4111 1111 1111 1111", "255", "256", ".1", "+", " ", "+1 (22", "é😀", "x@y.z", "..", "0", ")"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)] + [None, "", "a@b" + ".c" * 30_000 + " 1" * 30_000, "a@b.cd 1.2.3.4\n" * 3_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    mail = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    for row in find_personal_data(frame).collect():
        text = texts[row.doc_id] or ""
        assert [(s.start, s.end) for s in row.email] == [m.span() for m in mail.finditer(text)]
        assert [(s.start, s.end) for s in row.ip] == [m.span() for m in address.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [(s.start, s.end) for s in row.phone] == [m.span() for m in phone.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    assert find_personal_data(nothing).count() == 0


def test_terms_that_disclose_a_value(spark):
    """The person and the address are made up."""
    near = [(k, f"note {k} zorblatt wrote from zed@mail.example about the {'abcdefgh'[k]}{'stuvwxyz'[k]}qq matter") for k in range(8)]
    far = [(k, f"the matter was about {k} other things and the note was long") for k in range(10, 90)]
    frame = spark.createDataFrame([*near, *far, (99, "Zorblatt came later")], "doc_id long, text string")
    found = find_personal_data(frame)
    assert {r.doc_id for r in found.where(F.size("term") > 0).collect()} >= {0, 7, 99}
    clean = {r.doc_id: r.text for r in sanitise(found).collect()}
    assert clean[99] == "[TERM] came later"
    assert "[EMAIL]" in clean[0] and "zed@" not in clean[0]
    assert clean[10] == far[0][1]


def test_short_and_distant_terms_disclose_a_value(spark):
    """The people and the addresses are made up."""
    filler = "and then the long note went on for much more than sixty characters before it came to an end. "
    lee = [f"Lee saw the {'abcdefgh'[k]}qq matter {filler}Write to box@mail.example" for k in range(8)]
    wang = [f"{'天地玄黄宇宙洪荒'[k]}请联系王小明{'日月盈昃辰宿列张'[k]} {filler}wxm@mail.example" for k in range(8)]
    above = [f"{'abcdefgh'[k]}zz\nUmarov\nub@mail.example" for k in range(8)]
    far = [f"the matter was {k} and then the long note went on for much more than sixty characters before it came to an end. Write to" for k in range(150)]
    last = ["Then Lee came, not Leeds", "昨天王小明来了", "Umarov too"]
    frame = spark.createDataFrame(list(enumerate([*lee, *wang, *above, *far, *last])), "doc_id long, text string")
    clean = [r.text for r in sanitise(find_personal_data(frame)).orderBy("doc_id").collect()]
    assert clean[-3:] == ["Then [TERM] came, not Leeds", "昨天[TERM]来了", "[TERM] too"]
    assert clean[24] == far[0]


def test_main_text_of_pages(spark):
    rng = np.random.default_rng(8)
    words = np.array([f"w{k}" for k in range(500)], object)
    net = train_labeller(list(words))
    right = total = 0
    for _ in range(60):
        html, labels = compose_page(words, rng)
        scores = block_scores(net, [vectors(leaf_blocks(html))])[0]
        right, total = right + int(((scores >= 0.5) == labels).sum()), total + len(labels)
    assert right / total > 0.98
    page = (
        "<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li>Home<li>News</ul></nav>"
        "<article><h1>A  &amp;\n title</h1><p>First <b>par</b>agraph is long enough to be read by people.<p>Second &lt;one&gt;&nbsp;follows it here.</article>"
        "<footer>&copy; all rights</footer></body></html>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert texts == {1: "A & title\n\nFirst paragraph is long enough to be read by people.\n\nSecond <one> follows it here.", 2: "", 3: ""}
    assert extract_main_text(pages.limit(0)).count() == 0
