"""I-Match document fingerprints.

Terms that are neither common nor very rare carry a document's identity: those within a
band of inverse document frequency form the lexicon. A document's signature is a hash of
its distinct lexicon terms in sorted order. One changed term changes it, so further
signatures are taken over random subsets of the lexicon, from half of it down to a
small part: the sparser the subset, the larger the edit that it outlives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.tables import load

IDF_BAND = (2.5, 12.0)
LEXICON_BITS = 22
#: Chains of lexicon subsets: the first keeps one term in four, each further one half of the last.
CHAINS = 4
CHAIN_SUBSETS = 9
#: Documents of a block, and the most blocks: cuts between blocks pass through the driver.
BLOCK_DOCUMENTS, MOST_BLOCKS = 1024, 10_000


def terms(text: Column) -> Column:
    """The distinct terms of a text, as 64-bit hashes: lower-case, split at all ASCII but letters and digits."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    return F.array_remove(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))), F.xxhash64(F.lit("")))


def _slot(term: Column) -> Column:
    return term.bitwiseAND(F.lit((1 << LEXICON_BITS) - 1))


def lexicon(documents: DataFrame, band: tuple[float, float] = IDF_BAND, text: str = "text") -> Column:
    """The lexicon as a constant array of numbers with a bit for each of 2^22 term slots.

    Each term's document frequency is counted over all documents, and the terms within
    the band set their slots. A corpus has at most e^12 such terms for each term of an
    average document, however large it is, so the slots do not fill up with rare terms.
    A term outside the band counts as listed only where it shares a slot with one inside.
    """
    seen = documents.select(F.explode(terms(F.col(text))).alias("term")).groupBy("term").count()
    total = documents.count()
    slots = seen.where(F.ln(F.lit(total) / F.col("count")).between(*band)).select(_slot(F.col("term")).alias("slot"))
    kept = slots.select(F.shiftright("slot", 6).alias("word"), F.expr("shiftleft(1L, cast(slot & 63 as int))").alias("bits"))
    words = dict(kept.groupBy("word").agg(F.bit_or("bits")).collect())
    numbers = ",".join(str(words.get(i, 0)) for i in range(1 << (LEXICON_BITS - 6)))
    return F.split(F.lit(numbers), ",").cast("array<bigint>")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, without a column of its own."""
    return F.transform(F.array(value), use)[0]


def signatures(text: Column, lexicon_bits: Column) -> Column:
    """An array of signatures: the whole lexicon's first, then one for each subset.

    A text without lexicon terms is known by all its terms. A subset that holds none of
    a text's terms gives null.
    """

    def listed(term: Column) -> Column:
        word = F.element_at(lexicon_bits, (F.shiftright(_slot(term), 6) + 1).cast("int"))
        return F.getbit(word, term.bitwiseAND(F.lit(63)).cast("int")) == 1

    def chain(part: Column, number: int, step: int = 0) -> Column:
        # Each step looks at bits of its own, above those that choose a slot.
        low = LEXICON_BITS + number * (CHAIN_SUBSETS + 1) + step + bool(step)
        drawn = F.filter(part, lambda t: t.bitwiseAND(F.lit((1 if step else 3) << low)) == 0)

        def signed(kept: Column) -> Column:
            own = F.array(F.when(F.size(kept) > 0, F.xxhash64(kept)))
            return F.concat(own, chain(kept, number, step + 1)) if step + 1 < CHAIN_SUBSETS else own

        return _let(drawn, signed)

    def signed(known: Column) -> Column:
        return F.concat(F.array(F.xxhash64(known)), *[chain(known, i) for i in range(CHAINS)])

    def known(found: Column) -> Column:
        return _let(F.filter(found, listed), lambda x: F.array_sort(F.when(F.size(x) > 0, x).otherwise(found)))

    return _let(_let(terms(text), known), signed)


def likeness(a: Column, b: Column) -> Column:
    """The share of equal signatures among those that either text has, from 0 to 1."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), lambda e: e))
    either = F.size(F.filter(F.zip_with(a, b, lambda x, y: x.isNotNull() | y.isNotNull()), lambda e: e))
    return (equal / either).cast("double")


def as_text(signatures: Column) -> Column:
    """Signatures as hexadecimal digits; an empty subset is a dash."""
    return F.array_join(F.transform(signatures, lambda s: F.coalesce(F.lower(F.hex(s)), F.lit("-"))), ":")


def blocks(rows: DataFrame, key: str, n: int) -> DataFrame:
    """Add ``_block``, the number of the row's block of consecutive keys, to ``n`` rows that all have a key."""
    parts = min(MOST_BLOCKS, -(-n // BLOCK_DOCUMENTS))
    cuts = rows.approxQuantile(key, [i / parts for i in range(1, parts)], 1 / (4 * parts)) if parts > 1 else []
    splits = [-float("inf"), *sorted({0.0, *cuts}), float("inf")]
    return Bucketizer(splits=splits, inputCol=key, outputCol="_block").transform(rows)


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row with the next smaller key; the last row gets the first's.

    Rows that share a key follow one another by their values of ``columns``. Rows without
    a key get the first's too, or their own where no row has a key.

    Rows meet in blocks of consecutive keys, about ``BLOCK_DOCUMENTS`` each however the keys
    are spread, and only a block's first row is looked up by the block before it.
    """
    high, n, total = rows.agg(F.max(key), F.count(key), F.count(F.lit(1))).first()
    if not n:
        return rows.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    payload = F.struct(*[F.col(c) for c in columns])
    blocked = rows.where(F.col(key).isNotNull()).withColumn("_row", payload)
    blocked = blocks(blocked, key, n)
    heads = blocked.groupBy("_block").agg(F.max(F.struct(key, "_row")).getField("_row").alias("_head"))
    down = Window.orderBy(F.desc("_block"))
    first = F.max("_block").over(Window.partitionBy())
    after = blocked.select("_block").distinct().select("_block", F.coalesce(F.lead("_block").over(down), first).alias("_after"))
    follow = after.join(heads.withColumnRenamed("_block", "_after"), "_after").drop("_after")
    in_block = Window.partitionBy("_block").orderBy(F.desc(key), F.desc("_row"))
    found = blocked.withColumn("_next", F.lead("_row").over(in_block)).join(follow, "_block")
    following = F.coalesce("_next", "_head")
    found = found.select(*rows.columns, *[following[c].alias(f"next_{c}") for c in columns])
    if n == total:
        return found
    first = rows.where(F.col(key) == high).orderBy(*[F.desc(c) for c in columns]).limit(1).select(*[F.col(c).alias(f"next_{c}") for c in columns])
    return found.unionByName(rows.where(F.col(key).isNull()).crossJoin(F.broadcast(first)))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint every document and the same text with its second half overwritten.

    The second half comes from the start of the document with the next smaller id. The
    likeness of the two fingerprints, and that of the next document's, show how far
    signatures follow an edit. A document without an id takes its second half from the one
    with the largest id. Null texts are empty; an empty table gives no rows.
    """
    rows = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    bits = lexicon(rows)
    marked = with_next(rows.withColumn("signatures", signatures(F.col("text"), bits)), "doc_id", ["text", "signatures"])
    marked = marked.withColumn("n_chars", F.length("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - half), F.substring("next_text", F.lit(1), half))
    marked = marked.withColumn("edited", edited).drop("text", "next_text")
    marked = marked.withColumn("edited_signatures", signatures(F.col("edited"), bits))
    return marked.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("signatures")).alias("fingerprint"),
        as_text(F.col("edited_signatures")).alias("edited_fingerprint"),
        likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprint_documents(load(spark, folder, "documents"))
