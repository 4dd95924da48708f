"""Personal data in texts, and terms that give it away.

Patterns find the protected values themselves: mail addresses, IP addresses,
payment cards and phone numbers.  Terms that stand near a value may disclose
it even where it is removed.  How much a term t tells about a value c follows
from how often they occur together in the corpus: the pointwise mutual
information of t and c as a share of the information content of c, which is 1
where t never occurs without c.  Terms above a threshold are found wherever
they stand.  Copies of a passage count as one observation.

All work is done by SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsift.session import cut_lineage

#: Contexts of a value that hold a term, at least, and share of the value's
#: information content that the term gives away.
SUPPORT, DISCLOSURE = 3, 0.8
#: The context of a value is all lines that it or so many characters before
#: and after it touch, as a name often stands in the line above an address.
CONTEXT = 60
#: Letters of scripts that put no spaces between words, and all others.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}&&[\p{L}\p{M}]]"
SPACED = rf"[\p{{L}}\p{{M}}&&[^{UNSPACED}]]"
#: The scripts above begin with Thai.
BEYOND = r"[^\x00-\u0DFF]"
#: Lengths of the pieces of unspaced text that are terms, besides whole runs.
PIECES = (2, 3, 4)

# The quantifiers are possessive and the repeated groups one character wide,
# so that matching takes linear time and no stack; matches are the same as of
# the plain patterns in the comments.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?=\.[A-Za-z0-9-])"
    r"(?:(?!\.(?![A-Za-z0-9-]))[A-Za-z0-9.-])++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:(?![\x20-](?![0-9]))[0-9\x20-])++",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda match: F.lit(True),
    "ip": lambda match: match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": lambda match: F.length(_digits(match)).between(13, 19) & F.call_function("luhn_check", _digits(match)),
    "phone": lambda match: F.length(_digits(match)).between(9, 15),
}
#: A character that every text with a match has, to skip most texts at once.
_NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_SPANS = "array<struct<start:int,end:int,value:string>>"
#: Spans that are gathered at a time.
RUN = 100
#: Terms that are sent to all executors at most; more are joined by a shuffle.
BROADCAST_TERMS = 100_000


def find_spans(text: Column, pattern: Column, valid: Callable[[Column], Column]) -> Column:
    """Places (``start``, ``end``) in characters and values of the valid
    matches: lengths of what lies between matches and of the matches add up."""
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    steps = F.zip_with(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)),
        matches,
        lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size"), match.alias("value")),
    )

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + x["size"]
        span = F.array(F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value")))
        return F.struct(end.alias("at"), F.when(valid(x["value"]), F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    def of_run(run: Column, at: Column) -> Column:
        begin = F.struct(at.alias("at"), F.array().cast(_SPANS).alias("spans"))
        return F.aggregate(run, begin, step, lambda done: done["spans"])

    def of_runs(runs: Column) -> Column:
        sizes = F.transform(runs, lambda run: F.aggregate(run, F.lit(0), lambda sum, x: sum + x["gap"] + x["size"]))
        begins = F.aggregate(sizes, F.array(F.lit(0)), lambda done, size: F.concat(done, F.array(F.element_at(done, -1) + size)))
        return F.flatten(F.zip_with(runs, F.slice(begins, F.lit(1), F.size(runs)), of_run))

    # An array is copied whenever it grows, so spans are gathered in short runs.
    def in_runs(every: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(every) - 1) / RUN).cast("int"))
        return F.transform(numbers, lambda k: F.slice(every, k * RUN + 1, F.lit(RUN)))

    def let(value: Column, body: Callable[[Column], Column]) -> Column:  # computes the value once
        return F.transform(F.array(value), body)[0]

    return let(steps, lambda every: F.when(F.size(every) == 0, F.array().cast(_SPANS)).otherwise(let(in_runs(every), of_runs)))


def _terms(text: Column) -> Column:
    """Distinct words of any length.  Where words are not spaced, a name is
    found as a piece of the text, and a longer one as several."""
    words = F.regexp_extract_all(text, F.lit(f"{SPACED}++|{UNSPACED}++"), F.lit(0))
    pieces = [F.regexp_extract_all(text, F.lit(f"(?=({UNSPACED}{{{n}}}))"), F.lit(1)) for n in PIECES]
    # Most texts have no letter of these scripts, and need a simple pattern only.
    unspaced = text.rlike(BEYOND) & text.rlike(UNSPACED)
    plain = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]++"), F.lit(0))
    return F.array_distinct(F.when(unspaced, F.concat(words, *pieces)).otherwise(plain))


def _few(terms: DataFrame) -> DataFrame:
    """The terms, broadcast if they are few, so that a join with all terms of
    all texts filters them before anything is shuffled."""
    return F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms


def _disclosing_terms(found: DataFrame) -> DataFrame:
    """Terms (``term``) that disclose a protected value of ``found``."""
    value = F.explode_outer(F.concat("email", "ip", "card", "phone")).alias("span")
    near = found.select("text", value).select(
        F.lower("span.value").alias("value"),
        F.concat_ws(
            " ",
            F.expr(f"""substring_index(substring(text, 1, greatest(0, span.start - {CONTEXT})), '\n', -1)
                || substring(text, greatest(1, span.start + 1 - {CONTEXT}), least(span.start, {CONTEXT}))"""),
            F.expr(f"""substring(text, span.end + 1, {CONTEXT})
                || substring_index(substring(text, span.end + 1 + {CONTEXT}), '\n', 1)"""),
        ).alias("context"),
    )
    # Most values are rare: only those with enough contexts need their words.
    values = near.select("value", F.xxhash64("context")).distinct().groupBy("value").agg(F.count(F.lit(1)).alias("contexts"))
    values = cut_lineage(values.where(F.col("value").isNotNull() & (F.col("contexts") >= SUPPORT)))
    if values.isEmpty():
        return values.select(F.col("value").alias("term"))
    together = (
        near.join(values, "value", "left_semi")
        .distinct()
        .select("value", F.explode_outer(_terms(F.lower("context"))).alias("term"))
        .groupBy("value", "term")
        .agg(F.count(F.lit(1)).alias("both"))
        .where(F.col("both") >= SUPPORT)
    )
    together = cut_lineage(together)
    if together.isEmpty():
        return together.select("term")
    texts = found.select(F.lower("text").alias("text"))
    total = texts.select(F.xxhash64("text")).distinct().count()
    words = texts.select(F.xxhash64("text").alias("copy"), F.explode_outer(_terms(F.col("text"))).alias("term"))
    wanted = _few(together.select("term").distinct())
    spread = words.join(wanted, "term").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("texts"))
    known = F.log(F.lit(float(total)) * F.col("both") / (F.col("contexts") * F.greatest("texts", "both")))
    content = F.log(F.lit(float(total)) / F.col("contexts"))
    return (
        together.join(spread, "term").join(values, "value").where((content > 0) & (known >= DISCLOSURE * content)).select("term").distinct()
    )


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data and disclosing terms of each whole text.

    Returns one row per row of ``documents``: ``doc_id``, ``text``, and for
    each of ``email``, ``ip``, ``card``, ``phone`` and ``term`` an array of
    spans (``start``, ``end`` exclusive, in characters from 0, and ``value``)
    in order.  A null text counts as an empty one.  Rows with the same doc_id
    are searched for each other's terms.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    none = F.array().cast(_SPANS)
    numbers = F.col("text").rlike("[0-9]").alias("numbers")
    found = texts.select("*", numbers)
    for kind, pattern in PATTERNS.items():
        may = F.contains(F.col("text"), F.lit(_NEEDS[kind]))
        if kind != "email":
            may = F.col("numbers") & may
        found = found.withColumn(kind, F.when(may, find_spans(F.col("text"), F.lit(pattern), VALID[kind])).otherwise(none))
    found = found.drop("numbers")
    terms = cut_lineage(_disclosing_terms(found))
    if terms.isEmpty():
        return found.withColumn("term", none)
    word = F.explode_outer(_terms(F.lower("text"))).alias("term")
    where = texts.select("doc_id", word).join(_few(terms), "term").groupBy("doc_id").agg(F.sort_array(F.collect_set("term"), asc=False).alias("terms"))

    def any_of(wanted: Callable[[Column], Column]) -> Column:  # longer terms come before their beginnings
        return F.array_join(F.concat(F.array(F.lit("(?!)")), F.filter("terms", wanted)), "|")

    spaced, unspaced = any_of(lambda t: ~t.rlike(UNSPACED)), any_of(lambda t: t.rlike(UNSPACED))
    own = F.concat(F.lit(f"(?iu)(?<!{SPACED})(?:"), spaced, F.lit(f")(?!{SPACED})|"), unspaced)
    spans = F.when(F.col("terms").isNotNull(), find_spans(F.col("text"), own, lambda match: F.lit(True))).otherwise(none)
    return found.join(where, "doc_id", "left").withColumn("term", spans).drop("terms")


def _labelled(kind: str) -> Column:
    return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def sanitise(found: DataFrame) -> DataFrame:
    """Replace the spans of ``find_personal_data`` by the names of their
    kinds: one row (``doc_id``, ``text``) per row.  Of spans that overlap, the
    one that starts first is replaced, and what sticks out of it is removed."""
    spans = F.array_sort(F.concat(*(_labelled(kind) for kind in (*PATTERNS, "term"))))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        mark = F.when(s["start"] >= done["at"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["out"], gap, mark).alias("out"))

    rest = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        step,
        lambda done: F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))),
    )
    return found.select("doc_id", rest.alias("text"))
