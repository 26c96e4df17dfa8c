"""Licence scans by canonical digest.

A text is reduced to what a licence means by: case, punctuation, white space, copyright
notices and spelling variants go, and the rest is hashed. Equal digests are equal licences,
so a scan is one hash join of texts with known licences.
"""

from __future__ import annotations

import json
import pkgutil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.tables import load

#: Spellings that licence texts use for one another, without punctuation, and the one that is kept.
EQUIVALENT_SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sub license": "sublicense", "non commercial": "noncommercial",
    "non infringement": "noninfringement", "copyright holder": "copyright owner", "copyright holders": "copyright owners",
    "favour": "favor", "organisation": "organization", "wilful": "willful", "version 2 0": "version 2",
    "version 3 0": "version 3", "https": "http",
}

#: How a copyright notice begins, in lower case: the word or sign with a year or a place for one.
DATED = r"(?:copyright\s*(?:\(c\)|©|[\[<{]?(?:\d{4}|yyyy|year))|©|\(c\)\s*[\[<{]?(?:\d{4}|yyyy))"
#: The same without a year: the word before a holder's name, not before a word of the licence itself.
UNDATED = r"\bcopyright(?!s|ed|able|\W+(?:(?:notice|line|holder|owner|law|licen[sc]e|interest|statement|claim|disclaimer|material)s?|permission|protection|treaty|also|and|or|in|on|by|to|is|the)\b)"
#: What follows the notices in a licence, however its lines are wrapped.
OPENING = (
    r"(?:permission\s+(?:is|to)\b|redistribution\s+and\s+use|everyone\s+is\s+permitted|(?:licen[sc]ed|released)\s+under"
    r"|this\s+(?:program|library)\s+(?:is|comes)\b|gnomovision\s+comes|this\s+software\s+is\s+provided\s+\W*as\b|all\s+rights\s+reserved"
    r"|gnu\s+(?:\w+\s+){1,2}(?:public|documentation)\s+licen[sc]e|boost\s+software\s+licen[sc]e|apache\s+licen[sc]e|mozilla\s+public\s+licen[sc]e)"
)
#: Words of terms, which no holder's name has: where they come, a notice has ended.
TERMS = r"\b(?:this|these|must|may|shall|can|cannot|not|is|are|use[ds]?|only|without|provided|prohibited|forbidden)\b"
#: The end of a sentence, but for a full stop after an initial or a company's form.
SENTENCE_END = r"(?<!\b(?:inc|ltd|co|corp|jr|al|[a-z]))[.!?;]\s"
NAME = rf"(?!{TERMS}|{SENTENCE_END})"
#: A notice goes as far as the licence itself, or else to the end of its line or sentence.
NOTICE = (
    rf"(?:(?m:^)[^\w\n©]*+)?(?:{DATED}|{UNDATED})(?:{NAME}[\s\S])*?(?={OPENING})"
    rf"|(?:{DATED}|(?m:^)[^\w\n©]*+{UNDATED})(?:{NAME}[^\n])*+[.!?;]?"
)

#: A name amid the text, up to the words that follow it.
HOLDER = rf"(?:(?!{TERMS}).)+?"
#: Where licences name their holder amid the text, and one name for all.
HOLDERS = {
    rf" neither the names? {HOLDER} may be used to endorse ": " neither the names of the owners may be used to endorse ",
    rf" provided by {HOLDER} as is and any express ": " provided by the owners as is and any express ",
    rf" in no event shall {HOLDER} be liable for any ": " in no event shall the owners be liable for any ",
}

#: What ends the terms of licences that go on with advice on their use, which copies may leave out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

#: Names of licences and single lines that grant them.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
]


def canonical(text: Column) -> Column:
    """The text without copyright notices, case, punctuation and spelling variants."""
    kept = F.regexp_replace(F.lower(text), NOTICE, " ")
    words = F.concat(F.lit(" "), F.regexp_replace(kept, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for variant, spelling in EQUIVALENT_SPELLINGS.items():
        words = F.replace(words, F.lit(f" {variant} "), F.lit(f" {spelling} "))
    words = F.replace(words, F.lit(" all rights reserved"), F.lit(""))
    for named, name in HOLDERS.items():
        words = F.regexp_replace(words, named, name)
    return F.trim(F.replace(words, F.lit("  "), F.lit(" ")))


def digest(text: Column) -> Column:
    """SHA-256 of the canonical text; null where nothing is left of it."""
    left = canonical(text)
    return F.when(left != "", F.sha2(left.cast("binary"), 256))


def entire_licences() -> list[tuple[str, str]]:
    """(licence, text) of each form in which the library knows entire licences: with a title or advice on use, or without."""
    found = []
    for line in pkgutil.get_data(__package__, "licences.jsonl").decode().splitlines():
        known = json.loads(line)
        terms, end, _ = known["text"].partition(END_OF_TERMS)
        for text in dict.fromkeys([known["text"], terms + end, terms]):
            found += [(known["licence"], f"{title}\n{text}") for title in ["", *known["titles"]]]
    return found


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, text) of the licences that the library knows: entire texts and one-line notices."""
    return spark.createDataFrame(entire_licences() + NOTICES, "licence string, text string")


def scan(documents: DataFrame, licences: DataFrame) -> DataFrame:
    """(doc_id, digest, licence, notices) of every document.

    ``licence`` names the known licence that the entire text is, or null. ``notices`` are
    the licences that a whole line of the text names. ``licences`` has licence and text;
    of licences with one digest the first by name counts. Null and empty texts have a null
    digest and no licence; repeated rows stay.
    """
    known = licences.select(digest(F.col("text")).alias("digest"), "licence").where("digest is not null")
    known = known.groupBy("digest").agg(F.min("licence").alias("licence"))
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    whole = texts.select("row", "doc_id", digest(F.col("text")).alias("digest")).join(known, "digest", "left")
    marked = r"(?i)(licen[sc]e|copyright|permission|redistribut|public domain|warrant)"
    lines = texts.where(F.col("text").rlike(marked)).select("row", F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.where(F.col("line").rlike(marked)).select("row", digest(F.col("line")).alias("digest"))
    notices = lines.join(known, "digest").groupBy("row").agg(F.sort_array(F.collect_set("licence")).alias("notices"))
    none = F.array().cast("array<string>")
    return whole.join(notices, "row", "left").select("doc_id", "digest", "licence", F.coalesce("notices", none).alias("notices"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences of all documents."""
    return scan(load(spark, folder, "documents"), known_licences(spark))
