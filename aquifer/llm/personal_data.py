"""Personal data in documents, and the words that would give it away.

Email addresses, IP addresses, payment cards and phone numbers are found by their
form. Hiding them is not enough if other words of the text still identify them: a
name that occurs only in texts with one phone number reveals that number. How strongly
a term reveals an entity is measured over the whole corpus, as the part of the entity's information
(its self-information less the mutual information with the term) that stays unknown to someone who knows the term. Terms
that leave almost nothing unknown are hidden as well. Everything is a column expression or a join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifer.llm.quality import let
from aquifer.session import stage, table_path

# Matches start where a run of their characters starts, or right after another
# match, and never give characters back, so that long runs take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Share of the documents with a term that must hold an entity for the term to reveal it. Knowing the term then leaves
#: at most -log2(0.8), a third of a bit, of the entity's information.
REVEALING = 0.8
_TERM = r"[\p{L}\p{N}]+"
_NO_TERM = r"[^\p{L}\p{N}]+"
#: A capital in the middle of a sentence.
_NAME = r"(?<=[\p{L}\p{N},;:][ \t])\p{Lu}[\p{L}\p{N}]*"
#: Letters with digits, as in user names, and long numbers.
_IDENTIFIER = r"\p{L}[\p{L}\p{N}]*[0-9]|[0-9][\p{L}\p{N}]*\p{L}|[0-9]{5}"

_SPANS = "array<struct<kind:string,start:int,end:int,match:string>>"


def _spans(text: Column, pattern: Column, kind: str, wanted: Callable[[Column], Column] | None = None) -> Column:
    """Matches of a pattern with their places, in characters: array of kind, start, end and match.

    With ``wanted``, only the matches for which it is true.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(found: Column, step: Column) -> Column:
        begin = found["at"] + F.length(step["gap"])
        end = begin + F.length(step["match"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), step["match"].alias("match"))
        spans = F.concat(found["spans"], F.array(span))
        return F.struct(end.alias("at"), (spans if wanted is None else F.when(wanted(step["match"]), spans).otherwise(found["spans"])).alias("spans"))

    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    steps = let(matches, lambda found: F.zip_with(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
        lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")),
    ))
    return F.aggregate(steps, start, add, lambda found: found["spans"])


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """True if the check digit of a card number is right."""
    values = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda k: let(
        F.substring(F.reverse(digits), k, F.lit(1)).cast("int") * F.when(k % 2 == 0, 2).otherwise(1),
        lambda value: F.when(value > 9, value - 9).otherwise(value),
    ))
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def personal_spans(text: Column) -> Column:
    """Email, IP, card and phone spans of a text, by kind in this order, then by place."""
    none = F.array().cast(_SPANS)
    email = F.when(F.contains(text, F.lit("@")), _spans(text, F.lit(EMAIL), "email")).otherwise(none)
    ip = F.filter(_spans(text, F.lit(IP), "ip"), lambda s: s["match"].rlike(rf"^{_PART}(?:\.{_PART}){{3}}\z"))
    long_run = text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}")
    card = F.when(long_run, F.filter(_spans(text, F.lit(CARD), "card"), lambda s: let(_digits(s["match"]), lambda digits: F.when(
        F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)))).otherwise(none)
    phone = F.when(F.contains(text, F.lit("+")), F.filter(
        _spans(text, F.lit(PHONE), "phone"), lambda s: F.length(_digits(s["match"])).between(8, 15))).otherwise(none)
    return F.concat(email, ip, card, phone)


def _terms(text: Column) -> Column:
    """The different terms of a text in lower case, each once, and whether it stands there in lower case (``plain``)."""

    def marked(terms: Column, plain: bool) -> Column:
        return F.transform(terms, lambda term: F.struct(term.alias("term"), F.lit(plain).alias("plain")))

    def both(words: Column) -> Column:
        plain = F.filter(words, lambda word: (word == F.lower(word)) & (word != ""))
        other = F.transform(F.filter(words, lambda word: word != F.lower(word)), lambda word: F.lower(word))
        return F.concat(marked(plain, True), marked(F.array_except(other, plain), False))

    return let(F.array_distinct(F.split(text, _NO_TERM)), both)


def revealing_terms(documents: DataFrame, holders: DataFrame) -> DataFrame:
    """Columns ``content`` (hash of a text) and ``term``, in lower case: the terms of a text that reveal one of its entities.

    ``holders`` are the documents with entities: ``content``, ``text`` and ``found``. A term reveals an entity if most documents with the
    term hold it. Two different texts that share both are evidence for any term. In a
    single text, or copies of it, any rare word would do so by chance; there only names (never written
    in lower case in ``documents``) and identifiers count.
    """
    totals = documents.select(F.explode(_terms(F.col("text").cast("string"))).alias("found")).groupBy(F.col("found.term").alias("term")).agg(
        F.count("*").alias("n_term"), F.count_if("found.plain").alias("n_plain")
    )
    texts = holders.groupBy("content").agg(F.first("text").alias("text"), F.first("found").alias("found"), F.count("*").alias("copies"))
    names = F.transform(F.regexp_extract_all("text", F.lit(_NAME), F.lit(0)), lambda name: F.struct(F.lower(name).alias("term"), F.lit(False).alias("identifier")))
    identifiers = F.transform(
        F.filter(F.split("text", _NO_TERM), lambda word: word.rlike(_IDENTIFIER)),
        lambda word: F.struct(F.lower(word).alias("term"), F.lit(True).alias("identifier")),
    )
    named = texts.select("content", "copies", F.explode(F.array_distinct(F.concat(names, identifiers))).alias("name")).select("content", "copies", "name.*")

    entities = texts.select("content", F.explode(F.array_distinct(F.transform("found", lambda s: s["match"]))).alias("entity"))
    shared = entities.join(entities.groupBy("entity").agg(F.count("*").alias("n_texts")).where("n_texts > 1"), "entity")
    pairs = shared.join(texts, "content").select("content", "copies", "entity", F.explode(_terms(F.col("text"))["term"]).alias("term"))
    together = pairs.groupBy("entity", "term").agg(F.count("*").alias("n_texts"), F.sum("copies").alias("n_both")).where("n_texts > 1")

    # Both kinds are rated in one join, so that the terms of all documents are counted once.
    rated = named.withColumnRenamed("copies", "n_both").unionByName(
        together.select("entity", "term", "n_both", F.lit(True).alias("identifier")), allowMissingColumns=True
    ).join(totals, "term").where((F.col("n_both") >= REVEALING * F.col("n_term")) & (F.col("identifier") | (F.col("n_plain") == 0)))
    rated = stage(rated.select("content", "entity", "term"), "revealing")
    often = pairs.join(rated.where("entity is not null").select("entity", "term"), ["entity", "term"])
    return rated.where("content is not null").select("content", "term").unionByName(often.select("content", "term")).distinct()


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data of every whole text, and the text with it and its revealing terms hidden.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``n_term``,
    ``base_spans`` and ``all_spans`` (arrays of kind, start and end, in characters, end
    exclusive, by kind and place) and ``clean_text``, where each span is replaced by its
    kind. A null text counts as empty and has no spans. Rows that repeat a ``doc_id``
    are each returned. Only texts with personal data are shuffled.
    """
    found = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    ).withColumn("found", personal_spans(F.col("text")))
    holders = stage(found.where(F.size("found") > 0).withColumn("content", F.xxhash64("text")), "holders")
    revealing = revealing_terms(documents, holders).groupBy("content").agg(F.collect_set("term").alias("revealing"))
    terms = F.when(F.col("revealing").isNotNull(), F.filter(
        _spans(F.col("text"), F.lit(_TERM), "term", lambda word: F.array_contains("revealing", F.lower(word))),
        lambda term: ~F.exists("found", lambda base: (base["start"] < term["end"]) & (term["start"] < base["end"])),
    )).otherwise(F.array().cast(_SPANS))
    hidden = holders.join(revealing, "content", "left").select("doc_id", "text", "found", terms.alias("terms"))
    both = hidden.unionByName(found.where(F.size("found") == 0).withColumn("terms", F.array().cast(_SPANS)))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return both.select(
        "doc_id", count("email"), count("ip"), count("card"), count("phone"), F.size("terms").cast("long").alias("n_term"),
        places(F.col("found")).alias("base_spans"), places(F.concat("found", "terms")).alias("all_spans"),
        _hidden(F.col("text"), F.concat("found", "terms")).alias("clean_text"),
    )


def _hidden(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans are joined."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def add(now: Column, span: Column) -> Column:
        gap = F.substring(text, now["at"] + 1, F.greatest(span["start"] - now["at"], F.lit(0)))
        mark = F.when(span["start"] >= now["at"], F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.greatest(span["end"], now["at"]).alias("at"), F.concat(now["done"], gap, mark).alias("done"))

    replaced = F.aggregate(ordered, first, add, lambda now: F.concat(now["done"], F.substring(text, now["at"] + 1, F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(replaced)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of the table ``documents``: counts, spans as text, and the hidden text.

    ``spans`` lists kind:start:end of all spans, ``base_sha256`` is the SHA-256 of that
    list without the revealing terms.
    """

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return find_personal_data(spark.read.parquet(table_path(tables_dir, "documents"))).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2(listed("base_spans"), 256).alias("base_sha256"),
        listed("all_spans").alias("spans"), "n_term", "clean_text",
    )
