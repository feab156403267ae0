"""Remove personal data, and the words that would give it away, with built-in Spark SQL functions only.

Patterns find the protected entities: e-mail and network addresses, payment cards and phone
numbers. A text without them can still point to one, for instance by a name that otherwise
only stands beside a certain number. How strongly a term reveals an entity is what seeing
the term tells about it, their pointwise mutual information, as a share of all there is to
tell, the entity's information content:

    disclosure = ln(p(term, near entity) / (p(term) p(near entity))) / -ln p(near entity)

It is 1 for a term that only occurs near the entity. All probabilities come from the corpus.
They count different surroundings rather than occurrences, so that copies of a document are
no evidence. Terms above one threshold are generalised, those above a higher one removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immostat.llm.license_scan import words_of
from immostat.llm.text import stored
from immostat.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast

#: What each kind looks like. Possessive quantifiers and the look behind keep long runs of letters or digits from being read again and again.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM = "term"
BYTE_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

#: Words to either side of an entity that count as near it.
NEAR = 5
#: Different surroundings in which a term must stand near an entity.
MIN_SURROUNDINGS = 3
#: Different surroundings as a share of all places; edited copies of one page differ in few of them.
MIN_VARIETY = 0.5
GENERALISE_FROM = 0.95
REMOVE_FROM = 0.99


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match is what it looks like: parts of an address up to 255, a card's check digit, the length of a phone number."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    card = F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    return F.when(kind == "ip", value.rlike(BYTE_PARTS)).when(kind == "card", card).when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True)


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Rows (id, version, text); the version is a hash of the text, for rows that share an id."""
    text = F.coalesce(text_column, F.lit(""))
    return docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))


def _placed(texts: DataFrame, patterns: dict[str, Column]) -> DataFrame:
    """All matches: rows (id, version, kind, value, start, end, before, after), with up to ``NEAR`` + 1 words to either side.

    A match starts where the pieces and matches before it end, so a running sum gives its
    place. Only matches are shuffled. Rows repeated in the table count once.
    """
    match = lambda kind, pattern: F.struct(F.lit(kind).alias("kind"), pattern.alias("pattern"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("values"))
    kinds = F.filter(F.array(*(match(kind, pattern) for kind, pattern in patterns.items())), lambda found: F.size(found["values"]) > 0)
    found = texts.select("id", "version", "text", F.explode(kinds).alias("found")).select("id", "version", "found.*", F.split("text", F.col("found.pattern"), -1).alias("pieces"))
    pairs = F.arrays_zip(F.col("values").alias("value"), F.slice("pieces", F.lit(1), F.size("values")).alias("piece"), F.slice("pieces", F.lit(2), F.size("values")).alias("next"))
    rows = found.select("id", "version", "kind", F.posexplode(pairs).alias("at", "pair")).select(
        "id", "version", "kind", "at", "pair.value", F.length("pair.piece").alias("gap"),
        F.reverse(F.slice(F.reverse(words_of(F.col("pair.piece"))), 1, NEAR + 1)).alias("before"), F.slice(words_of(F.col("pair.next")), 1, NEAR + 1).alias("after"),
    )
    in_text = Window.partitionBy("id", "version", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.length("value")).over(in_text)
    once = rows.repartition("id", "version", "kind").dropDuplicates(["id", "version", "kind", "at"])
    return once.withColumn("end", end).select("id", "version", "kind", "value", (F.col("end") - F.length("value")).alias("start"), "end", "before", "after")


def entities(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every protected entity in the texts: rows (id, version, kind, value, start, end, before, after), places in code points."""
    found = _placed(_keyed(docs, id_column, text_column), {kind: F.lit(pattern) for kind, pattern in PATTERNS.items()})
    return found.where(_valid(F.col("kind"), F.col("value")))


def _surroundings(words: Column) -> Column:
    """Each word with a hash of its neighbours."""
    return F.transform(words, lambda word, at: F.struct(word.alias("term"), F.xxhash64(F.when(at > 0, F.get(words, at - 1)), F.get(words, at + 1)).alias("surroundings")))


def revealing_terms(docs: DataFrame, found: DataFrame, text_column: str = "text") -> DataFrame:
    """Terms of the corpus that reveal an entity of ``found``: rows (term, disclosure), the highest over all entities."""
    before, after = F.least(F.size("before"), F.lit(NEAR)), F.least(F.size("after"), F.lit(NEAR))
    window = found.select("kind", "value", "before", "after", _surroundings(F.concat("before", words_of(F.col("value")), "after")).alias("words"))
    beside = F.concat(F.slice("words", F.size("before") - before + 1, before), F.slice("words", F.size("words") - F.size("after") + 1, after))
    near = window.select("kind", "value", F.inline(beside))
    pairs = near.groupBy("kind", "value", "term").agg(F.approx_count_distinct("surroundings").alias("n_both"), F.count(F.lit(1)).alias("n_places"))
    pairs = pairs.where((F.col("n_both") >= MIN_SURROUNDINGS) & (F.col("n_both") >= MIN_VARIETY * F.col("n_places")))
    pairs = stored(docs.sparkSession, pairs, "near-entities")
    terms = pairs.select("term").distinct()
    if pairs.isEmpty():
        return terms.withColumn("disclosure", F.lit(1.0))
    by_entity = near.groupBy("kind", "value").agg(F.approx_count_distinct(F.xxhash64("term", "surroundings")).alias("n_near"))

    words = docs.select(words_of(F.col(text_column)).alias("words"))
    n_words = words.agg(F.sum(F.size("words"))).first()[0]
    corpus = words.select(F.inline(_surroundings(F.col("words"))))
    if fits_broadcast(terms, DEFAULT_BROADCAST_ROWS):
        corpus = corpus.join(F.broadcast(terms), "term", "left_semi")
    by_term = corpus.groupBy("term").agg(F.approx_count_distinct("surroundings").alias("n_term"))
    share = F.least(F.lit(1.0), F.col("n_both") / F.col("n_term"))
    disclosure = 1 + F.ln(share) / F.ln(F.greatest(F.lit(2.0), F.lit(float(n_words)) / F.col("n_near")))
    joined = pairs.join(by_term, "term").join(by_entity, ["kind", "value"])
    return joined.groupBy("term").agg(F.max(disclosure).alias("disclosure")).where(F.col("disclosure") >= GENERALISE_FROM)


def _with_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """The texts that hold revealing terms, with a pattern of their own terms and the list of those to remove."""
    words = texts.select("id", "version", F.explode(F.array_distinct(words_of(F.col("text")))).alias("term"))
    held = words.join(F.broadcast(terms) if fits_broadcast(terms, DEFAULT_BROADCAST_ROWS) else terms, "term").groupBy("id", "version").agg(
        F.collect_set("term").alias("terms"), F.collect_set(F.when(F.col("disclosure") >= REMOVE_FROM, F.col("term"))).alias("removed")
    )
    inside = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    pattern = F.concat(F.lit(f"(?i)(?<!{inside})(?:"), F.array_join("terms", "|"), F.lit(f")(?!{inside})"))
    held = held.select(F.struct("id", "version").alias("of"), pattern.alias("pattern"), "removed")
    held = F.broadcast(held) if fits_broadcast(held, DEFAULT_BROADCAST_ROWS) else held
    return texts.join(held, F.struct("id", "version").eqNullSafe(F.col("of"))).drop("of")


def personal_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Everything that should not be published: rows (id, version, kind, start, end) for entities and revealing terms."""
    found = stored(docs.sparkSession, entities(docs, id_column, text_column), "entities")
    terms = stored(docs.sparkSession, revealing_terms(docs, found, text_column), "revealing-terms")
    spans = found.select("id", "version", "kind", "start", "end")
    if terms.isEmpty():
        return spans
    return spans.union(_placed(_with_terms(_keyed(docs, id_column, text_column), terms), {TERM: F.col("pattern")}).select(spans.columns))


def span_summary(docs: DataFrame, spans: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: how many entities of each kind, a digest of their places, and all places as ``kind:start:end``.

    NULL and empty texts have none. Repeated rows each have their row, and rows that share
    an id but not a text have the places of their own text.
    """
    order = F.array_position(F.array(*(F.lit(kind) for kind in (*PATTERNS, TERM))), F.col("kind"))
    place = F.struct(order.alias("order"), "start", "end", F.concat_ws(":", "kind", "start", "end").alias("place"))
    joined = lambda places: F.array_join(F.transform(F.array_sort(places), lambda p: p["place"]), ",")
    by_text = spans.groupBy(F.struct("id", "version").alias("of")).agg(
        *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in PATTERNS),
        joined(F.collect_list(F.when(F.col("kind") != TERM, place))).alias("base"), joined(F.collect_list(place)).alias("spans"),
    )
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(F.coalesce(text_column, F.lit(""))).alias("version"))
    return texts.join(by_text, F.struct("id", "version").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias(id_column), *(F.coalesce(f"n_{kind}", F.lit(0).cast("long")).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(F.coalesce("base", F.lit("")).cast("binary"), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"),
    )


def _replaced(rows: DataFrame, pattern: Column, replacement) -> DataFrame:
    """Put ``replacement(match)`` for every match of the pattern in ``text``."""
    cut = rows.withColumn("_values", F.regexp_extract_all("text", pattern, F.lit(0))).withColumn("_pieces", F.split("text", pattern, -1))
    parts = F.zip_with("_pieces", "_values", lambda piece, value: F.concat(piece, F.when(value.isNull(), "").otherwise(replacement(value))))
    return cut.withColumn("text", F.array_join(parts, "")).drop("_values", "_pieces")


def sanitised(docs: DataFrame, terms: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (id, text) fit to publish: entities give way to their kind, revealing terms to "[word]" or "[number]", or go.

    ``terms`` is what ``revealing_terms`` found. A NULL text is empty.
    """
    texts = _keyed(docs, id_column, text_column)
    for kind, pattern in PATTERNS.items():
        texts = _replaced(texts, F.lit(pattern), lambda value, kind=kind: F.when(_valid(F.lit(kind), value), f"[{kind}]").otherwise(value))
    texts = texts.withColumn("version", F.xxhash64("text"))
    general = lambda value: F.when(value.rlike("[0-9]"), "[number]").otherwise("[word]")
    lower = lambda value: F.get(words_of(value), F.lit(0))
    marked = _with_terms(texts.dropDuplicates(["id", "version"]), terms)
    cleaned = _replaced(marked, F.col("pattern"), lambda value: F.when(F.array_contains("removed", lower(value)), "").otherwise(general(value)))
    cleaned = cleaned.select(F.struct("id", "version").alias("of"), F.col("text").alias("cleaned"))
    return texts.join(cleaned, F.struct("id", "version").eqNullSafe(F.col("of")), "left").select(F.col("id").alias(id_column), F.coalesce("cleaned", "text").alias(text_column))
