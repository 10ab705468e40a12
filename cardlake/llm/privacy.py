"""Find personal data, and the words in the same texts that would give it away.

Addresses and numbers are found by their form. Removing them is not enough when
a word of the same text, such as a name, appears almost only together with them:
whoever reads the word can tell the number. How much a word reveals about an
entity is measured on the whole corpus, as their pointwise mutual information
relative to the information of the entity itself: 1 means the word gives the
entity away completely, 0 that it says nothing. Words over a threshold are
reported as spans too, and can be removed with the entities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import stored

LOCAL = "A-Za-z0-9._%+-"
# A match can only start where the run of characters before it starts, or where the last match ended.
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
TERM = r"\p{L}+"
DISCLOSURE = 0.9
TOGETHER = 3
SPANS = "array<struct<start:int,end:int,value:string>>"


def _located(text: Column, pattern: str, terms: Column | None = None) -> Column:
    """All matches with their places in code points; with ``terms``, only the matches that are one of these in lower case."""
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def add(so_far: Column, step: Column) -> Column:
        start = so_far["at"] + F.char_length(step["gap"])
        end = start + F.char_length(step["value"])
        span = F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value"))
        found = F.concat(so_far["spans"], F.array(span)).cast(SPANS)
        if terms is not None:
            found = F.when(F.array_contains(terms, F.lower(step["value"])), found).otherwise(so_far["spans"])
        return F.when(step["value"].isNull(), so_far).otherwise(F.struct(end.alias("at"), found.alias("spans")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(steps, start, add, lambda x: x["spans"])).otherwise(F.array().cast(SPANS))


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    value = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        F.element_at(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), c.cast("int") + 1)))
    return F.aggregate(value, F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.char_length(digits).between(12, 19) & passes_luhn(digits)
    return F.char_length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _entities(text: Column, kind: str) -> Column:
    """The valid matches of one kind, with the place of the kind in ``KINDS``."""
    valid = F.filter(_located(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
    return F.transform(valid, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))


def _texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return documents.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))


def _same_text(a: str, b: str) -> Column:
    return F.col(f"{a}.id").eqNullSafe(F.col(f"{b}.id")) & (F.col(f"{a}.version") == F.col(f"{b}.version"))


def _revealing_terms(found: DataFrame, disclosure: float, together: int) -> DataFrame:
    """(id, version, terms): the places of the words that give away an entity of the same text.

    Words count wherever they stand in a text, but not inside an entity.
    """
    rest = F.aggregate("spans", F.col("text"), lambda text, s: F.overlay(
        text, F.repeat(F.lit(" "), s["end"] - s["start"]), s["start"] + 1, s["end"] - s["start"]))
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("rest"), F.lit(TERM), F.lit(0)))).alias("term")
    with_term = found.select(rest.alias("rest")).select(words).groupBy("term").agg(F.count("*").alias("with_term"))

    entities = found.select("id", "version", F.explode("spans.value").alias("entity")).distinct()
    with_entity = stored(entities.groupBy("entity").agg(F.count("*").alias("with_entity")).where(F.col("with_entity") >= together), "entities-of-several-texts")
    holding = entities.join(with_entity, "entity").groupBy("id", "version").agg(F.collect_list("entity").alias("entities"))
    texts = stored(found.alias("f").join(holding.alias("h"), _same_text("f", "h")).select("f.id", "f.version", "entities", rest.alias("rest"))
                   .dropDuplicates(["id", "version"]), "texts-with-entities")

    pairs = stored(texts.select("entities", words).select("term", F.explode("entities").alias("entity")).groupBy("entity", "term")
                   .agg(F.count("*").alias("both")).where(F.col("both") >= together), "words-with-entities")
    n = F.lit(float(found.count()))
    mutual = F.log(n * F.col("both") / F.col("with_term") / F.col("with_entity"))
    revealing = pairs.join(with_term, "term").join(with_entity, "entity").where(mutual >= disclosure * F.log(n / F.col("with_entity"))).where(mutual > 0)
    of_entity = revealing.groupBy("entity").agg(F.collect_list("term").alias("terms"))
    of_text = texts.select("id", "version", F.explode("entities").alias("entity")).join(of_entity, "entity").groupBy("id", "version").agg(
        F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    located = _located(F.col("rest"), TERM, F.col("terms"))
    return texts.alias("t").join(of_text.alias("o"), _same_text("t", "o")).select("t.id", "t.version", F.transform(located, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index("term")).alias("kind"), s["end"].alias("end"))).alias("terms"))


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", disclosure: float = DISCLOSURE,
                       together: int = TOGETHER) -> DataFrame:
    """One row per distinct (id, text): ``id_col``, version (a hash of the text) and spans.

    ``spans`` is an array of (start, kind, end) in code points, sorted; ``kind``
    is a place in ``KINDS``. Addresses of mail and network, card numbers with a
    right check digit and phone numbers with a country code are found by their
    form. A term is a word that shares at least ``together`` texts with an entity
    and whose disclosure reaches ``disclosure``; it is reported wherever it stands
    in the texts that hold the entity. Null texts count as empty and have no spans.
    Other columns are not read.
    """
    texts = _texts(documents, id_col, text_col)
    by_kind = [_entities(F.col("text"), kind) for kind in PATTERNS]
    rows = stored(texts.select("id", "version", F.concat(*by_kind).alias("spans"), "text"), "entities")
    found = rows.select("id", "version", "spans").dropDuplicates(["id", "version"])
    terms = _revealing_terms(rows, disclosure, together)
    own = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    joined = found.alias("f").join(terms.alias("t"), _same_text("f", "t"), "left")
    spans = F.sort_array(F.when(F.col("terms").isNull(), own).otherwise(F.concat(own, "terms")))
    return joined.select(F.col("f.id").alias(id_col), F.col("f.version").alias("version"), spans.alias("spans"))


def remove_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", disclosure: float = DISCLOSURE,
                         together: int = TOGETHER) -> DataFrame:
    """``documents`` with each entity replaced by its kind, such as [email], and revealing terms left out.

    See ``find_personal_data``. Of overlapping spans the first counts. Null texts come back empty.
    """
    spans = find_personal_data(documents, id_col, text_col, disclosure, together).select(F.col(id_col).alias("of"), "version", "spans")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), F.col(id_col).alias("id"),
                            F.xxhash64(text).alias("hash"), text.alias("text"))
    names = F.array(*[F.lit("" if k == "term" else f"[{k}]") for k in KINDS])

    def cut(so_far: Column, span: Column) -> Column:
        kept = F.substring(F.col("text"), so_far["at"] + 1, span["start"] - so_far["at"])
        return F.when(span["start"] < so_far["at"], so_far).otherwise(F.struct(
            span["end"].alias("at"), F.concat(so_far["out"], kept, F.element_at(names, span["kind"] + 1)).alias("out")))

    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                        lambda x: F.concat(x["out"], F.substring(F.col("text"), x["at"] + 1, F.char_length("text"))))
    joined = rows.join(spans, F.col("id").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("version")))
    return joined.select(*[clean.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in documents.columns])
