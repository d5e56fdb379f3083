"""Personal data in texts: by form, and by the contexts that known cases teach.

Four forms are known from the start (:data:`FORMS`).  Every text is also cut
into identifier-like words.  The word before a known case is a pattern; the
patterns and the values they stand before make a graph, over which scores run
to and fro: a pattern is as good for a kind as the values behind it, and a
value as good as the patterns before it.  Values with good scores teach further
patterns in the next round.  Patterns that stay reliable name
further values that have none of the known forms: e-mail addresses without a
dot, and numbers, also those in several groups of digits.

Only built-in SQL functions are used.  A text is cut once by each expression,
into the matches and what lies between them; positions are sums of lengths.
Possessive quantifiers keep the expressions linear on very long runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import whole_text
from salesmart.operators.materialize import materialize

#: Each kind with its expression.  A match starts where the last one ended or where its first run begins.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_DIGIT = r"[^\s\"=:0-9@]*+[0-9]"  # the next digit of a word
#: Words with an @ or with four digits, from their first character.  Groups of digits parted by single spaces count as one word.
_WORD = (r"(?:\G|(?<=[\s\"=:]))(?:[^\s\"=:@]*+@[^\s\"=:]*+"
         rf"|(?={_DIGIT}(?:(?:(?<=[0-9])\x20(?=[0-9]))?+{_DIGIT}){{3}})[^\s\"=:]++"
         r"(?:(?<=[0-9])\x20[0-9][0-9-]*+(?![^\s\"=:]*+[0-9@]))*+)")
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_KINDS = [*FORMS, "word"]


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.char_length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.char_length(digits).between(8, 15)
    return F.lit(True)


def _may_be(kind: Column, value: Column) -> Column:
    """Whether an identifier-like word can be of a kind: an e-mail address has an @ within, all others have digits."""
    return F.when(kind == _KINDS.index("email"), value.rlike(r"[^@]@[^@]")).otherwise(
        ~value.contains("@") & (F.char_length(F.regexp_replace(value, "[^0-9]", "")) >= 4))


def _cut(text: Column, kind: str) -> Column:
    """The matches of a kind, each with the text before it since the last one; then the rest of the text."""
    pattern = F.lit(FORMS.get(kind, _WORD))
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                        F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))


def _context(gap: Column) -> Column:
    """The last word of a gap in lower case, digits as 0; null if there is none."""
    word = F.regexp_extract(F.right(gap, F.lit(40)), r"([^\s\"=:]+)[\s\"=:]*$", 1)
    return F.nullif(F.regexp_replace(F.lower(word), "[0-9]", "0"), F.lit(""))


def _found(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every match of every kind: the document's ``row``, ``kind``, ``start``, ``end``, ``value``, ``context``."""
    def lengths(kind: str) -> Column:
        cut = _cut(F.col("_llm_text"), kind)
        return F.transform(cut, lambda m: F.struct(
            F.char_length(m["gap"]).alias("skip"), F.char_length(m["value"]).alias("length"), m["value"].alias("value"),
            F.when(m["value"].isNotNull(), _context(m["gap"])).alias("context")))

    # The row number is stored with what was cut, so it stays when tasks are repeated.
    rows = materialize(docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("_llm_text"))
                       .where(F.col("_llm_text").rlike("[0-9@]"))
                       .select(F.monotonically_increasing_id().alias("row"), "id", F.array(*[
                           F.struct(F.lit(k).alias("kind"), lengths(kind).alias("matches"))
                           for k, kind in enumerate(_KINDS)]).alias("kinds")))
    each = (rows.select("row", "id", F.explode("kinds").alias("k"))
            .select("row", "id", "k.kind", F.posexplode("k.matches").alias("n", "m")).where("m.value IS NOT NULL"))
    # One document's matches of one kind, in order.
    so_far = Window.partitionBy("row", "kind").orderBy("n")
    end = F.sum(F.col("m.skip").cast("long") + F.col("m.length")).over(so_far)
    placed = each.select("row", "id", "kind", end.alias("end"), "m.*")
    known = F.lit(False)
    for k, kind in enumerate(_KINDS):
        known = known | ((F.col("kind") == k) & _valid(kind, F.col("value")))
    return placed.where(known).select("row", "id", "kind", (F.col("end") - F.col("length")).alias("start"), "end",
                                      "value", "context")


def _unknown_words(found: DataFrame) -> DataFrame:
    """Identifier-like words that overlap no known case."""
    word = len(FORMS)
    # For each word, how far the known cases that start before its end reach; both run in text order.
    before = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(1, Window.unboundedFollowing)
    marked = found.withColumns({
        "reach": F.max(F.when(F.col("kind") < word, F.col("end"))).over(before),
        "next": F.first(F.when(F.col("kind") < word, F.col("start")), ignorenulls=True).over(after)})
    return marked.where((F.col("kind") == word) & (F.coalesce("reach", F.lit(0)) <= F.col("start"))
                        & F.coalesce(F.col("next") >= F.col("end"), F.lit(True))).drop("reach", "next")


def learn_patterns(known: DataFrame, unknown: DataFrame, rounds: int = 3, least_score: float = 0.8,
                   least_cases: int = 5) -> DataFrame:
    """Reliable patterns: ``context`` and the ``kind`` it announces.

    ``known`` and ``unknown`` hold ``context`` and ``value``, ``known`` also
    ``kind``.  A pattern needs ``least_cases`` different values of its kind, known
    ones or such as scored ``least_score`` in the round before.
    """
    cases = materialize(known.select("context", "value", "kind").unionByName(
        unknown.select("context", "value", F.lit(None).cast("int").alias("kind")))
        .where("context IS NOT NULL").groupBy("context", "value").agg(F.min("kind").alias("seed")))
    seeds = cases.where("seed IS NOT NULL").select("context", F.col("seed").alias("kind"))
    others = cases.where("seed IS NULL").select("context", "value")
    values = None
    for step in range(rounds + 1):
        taught = seeds if values is None else seeds.unionByName(
            others.join(values.where(F.col("by_pattern") >= least_score), "value").select("context", "kind"))
        able = taught.groupBy("context", "kind").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_cases).drop("n")
        pairs = cases.join(able, "context")
        pairs = (pairs.withColumn("by_pattern", F.lit(0.0)) if values is None
                 else pairs.join(values, ["value", "kind"], "left")).select(
            "context", "value", "kind", "seed", F.when(F.col("seed").isNull(), F.coalesce("by_pattern", F.lit(0.0)))
            .otherwise((F.col("seed") == F.col("kind")).cast("double")).alias("score"))
        patterns = materialize(pairs.groupBy("context", "kind").agg(F.avg("score").alias("score")))
        if step < rounds:
            values = materialize(others.join(patterns, "context").where(_may_be(F.col("kind"), F.col("value"))).groupBy("value", "kind")
                                 .agg(F.avg("score").alias("by_pattern")))
    return patterns.where(F.col("score") >= least_score).groupBy("context").agg(
        F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind"))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """All spans of personal data, and the patterns learned.

    Spans: the id, ``kind``, ``start``, ``end`` (code points, end exclusive) and
    ``learned`` (found by a pattern, not by form).  Null and empty texts have
    none; rows that share an id each give theirs.  Patterns: see :func:`learn_patterns`.
    """
    found = materialize(_found(docs, id_col, text_col))
    known, unknown = found.where(F.col("kind") < len(FORMS)), materialize(_unknown_words(found))
    patterns = materialize(learn_patterns(known, unknown))
    learned = unknown.drop("kind").join(patterns, "context").where(_may_be(F.col("kind"), F.col("value")))
    names = F.array(*map(F.lit, FORMS))
    spans = known.withColumn("learned", F.lit(False)).unionByName(learned.withColumn("learned", F.lit(True))).select(
        F.col("id").alias(id_col), F.get(names, F.col("kind")).alias("kind"), "start", "end", "learned")
    return spans, patterns


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind, as in ``<email>``.

    All rows and columns stay, and so do texts without personal data; null texts stay null.
    """
    _, patterns = personal_data(docs, id_col, text_col)
    names = list(FORMS)
    text = F.col(text_col)

    def cleaned(kind: str) -> Callable[[Column], Column]:
        def clean(m: Column) -> Column:
            value, gap = m["value"], m["gap"]
            if kind == "word":
                announced = F.try_element_at(F.col("_llm_learned"), _context(gap))
                new = F.when(_may_be(announced, value), F.get(F.array(*[F.lit(f"<{n}>") for n in names]), announced))
            else:
                new = F.when(value.isNotNull() & _valid(kind, value), F.lit(f"<{kind}>"))
            return F.concat(gap, F.coalesce(new, value, F.lit("")))
        return clean

    def replaced(df: DataFrame, kind: str) -> DataFrame:
        return df.withColumn(text_col, F.when(text.rlike("[0-9@]"), F.array_join(
            F.transform(_cut(text, kind), cleaned(kind)), "")).otherwise(text))

    out = docs.withColumn("_llm_row", F.monotonically_increasing_id())
    for kind in FORMS:
        out = replaced(out, kind)
    out = materialize(out)
    # Each text gets the patterns that occur in it, however many there are in all.
    contexts = out.where(text.rlike("[0-9@]")).select("_llm_row", F.explode(F.array_distinct(
        F.transform(_cut(text, "word"), lambda m: _context(m["gap"])))).alias("context"))
    learned = contexts.join(patterns, "context").groupBy("_llm_row").agg(
        F.map_from_entries(F.collect_list(F.struct("context", "kind"))).alias("_llm_learned"))
    return replaced(out.join(learned, "_llm_row", "left"), "word").select(*docs.columns)
