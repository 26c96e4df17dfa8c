"""Secret scans whose false positives a random forest removes.

Long runs of key-like characters are candidates, and so is any value of six characters or
more that a name such as "password" is given. Most are ordinary words, numbers, digests or
paths. The forest tells them from secrets by the candidate's length and
character transitions, by how much of it common words cover, and by its path and
neighbouring words.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.tables import load

SHORTEST = 6
DISTINCTIVE = 16
SPACE = r"[\x20\x09-\x0D]+"
SECRET_NAMES = r"(?i:token|secret|passw|pwd|api.?key|access.?key|private|credential|auth|bearer)"
#: A secret-like name up to the sign that gives it a value.
ASSIGNED = SECRET_NAMES + r"""[\w-]{0,30}[\\"'\])]{0,3} ?[=:]{1,2}>?"""
#: The whole value: up to the closing quote, or without quotes up to a space, closing punctuation or the next name.
QUOTED = [rf"(?<={q})(?<={ASSIGNED}\\{{0,1}}{q})(?:(?!\\?{q})\S){{{SHORTEST},}}+" for q in "\"'"]
CLOSING = r"""[&,;.)}\]"']*+(?:\s|$)"""
BARE = (
    rf"""(?<=[=:>])(?<={ASSIGNED})(?![\\"'=:>]|//)"""
    rf"""(?:[^\s"'<>&,;.)}}\]]|[.)}}\]](?!{CLOSING})|[&,;](?!{CLOSING}|["']?[\w.-]+["']?[=:])){{{SHORTEST},}}+"""
)
VALUE = "|".join([*QUOTED, BARE, r"[A-Za-z0-9+/_-]{16,}={0,2}"])
HARMLESS_NAMES = r"(?i)(commit|sha-?\d|md5|digest|checksum|uuid|etag|revision|card|order|isbn|example|sample|dummy)"
HARMLESS_PATHS = r"(?i)(test|example|sample|fixture|mock|vendor|\.lock)"
DICTIONARY_WORDS = 400
EXAMPLES = 6000
TREES, DEPTH = 20, 7
THRESHOLD = 0.5
REDACTED = "[secret]"
FEATURES = [
    "length", "transitions", "distinct", "digits", "capitals", "coverage", "separators",
    "address", "secret_name", "harmless_name", "harmless_path",
]

#: Made-up findings to learn from: the words around a value, the value, and whether it is a
#: secret. The letters stand for random values drawn anew for each example.
EXAMPLE_FINDINGS = [
    ('token = "', "hex40", '"', 1), ("password=", "hex18", "", 1), ("", "AKIA{upper16}", "", 1),
    ("api_key: ", "mixed32", "", 1), ("secret ", "mixed40", "", 1), ("Authorization: Bearer ", "mixed40", "", 1),
    ("pwd=", "mixed16", "", 1), ("", "ghp_{mixed36}", "", 1), ("the ", "mixed40", "", 1), ('KEY = "', "upper32", '"', 1),
    ("commit ", "hex40", "", 0), ("sha256:", "hex64", "", 0), ("md5 ", "hex32", "", 0), ("", "digits16", "", 0),
    ("card ", "digits16", "", 0), ("order ", "digits18", "", 0), ("uuid ", "uuid", "", 0), ("see /usr/", "path", "", 0),
    ("https://example.com/", "path", "", 0), ("password=", "xxxxxxxxxxxxxxxx", "", 0), ("token: ", "your-token-goes-here", "", 0),
    ("", "words", "", 0), ("", "words", ".", 0), ("the ", "words", ",", 0), ("token ", "words", "", 0), ("", "WORDS", "!!", 0),
    ("", "Words", "", 0), ("the ", "Words", ".", 0), ("", "rare words", ".", 0), ("", "Rare words", "", 0),
    ("the ", "RARE WORDS", "", 0),
    ("", "word_case", "()", 0), ("write to ", "words", "@example.com", 0),
    ("password=", "Word42!", "", 1), ("password: ", "W0rd&3", "", 1), ('"pwd":"', "mixed10", '"', 1), ("secret=", "mi!xe#d", "", 1),
    ("passwd = ", "word427", "", 1), ("https://site.org/?token=", "mixed32", "", 1), ("https://site.org/?password=", "W0rd&3", "", 1),
    ("password: ", "two words", "", 0), ("Token: ", "Two words", ",", 0), ("author: ", "Name", "", 0), ("private: ", "name", "", 0),
    ("token=", "words()", "", 0), ("password=", "${WORDS}", "", 0), ("secret: ", "word.word_word", "", 0), ("password: ", "********", "", 0),
]


def dictionary(documents: DataFrame, size: int = DICTIONARY_WORDS) -> Column:
    """The ``size`` most frequent words of two to seven letters over all documents, as a pattern."""
    words = documents.select(F.explode(F.split(F.lower("text"), r"[^a-z]+")).alias("word"))
    common = words.where(F.length("word").between(2, 7)).groupBy("word").count()
    top = [r["word"] for r in common.orderBy(F.desc("count"), "word").limit(size).collect()]
    return F.lit("|".join(sorted(top, key=lambda w: (-len(w), w))) or "the")


def candidates(documents: DataFrame, path: str | None = "source") -> DataFrame:
    """(doc_id, place, value, before, after, path): each possible secret with its neighbours.

    ``place`` is the number of the white-space separated word that holds it. A word may
    hold several; ``before`` and ``after`` then reach to the next one of the word.
    """
    located = F.col(path).cast("string") if path else F.lit(None).cast("string")
    rows = documents.where(F.col("text").rlike(rf"""[A-Za-z0-9+/_-]{{16}}|{SECRET_NAMES}[\w-]{{0,30}}[\\"'\])]{{0,3}}\s*[=:]""")).select(
        "doc_id", located.alias("path"), F.split("text", SPACE).alias("words")
    )

    def finding(word: Column, i: Column) -> Column:
        near = F.array_join(F.slice("words", F.greatest(i - 1, F.lit(1)), F.least(i, F.lit(2))), " ")
        last = F.get("words", i - 1)
        named = (last.endswith("=") | last.endswith(":") | last.endswith(">")) & near.rlike(f"{ASSIGNED}$")
        # A name in the words before counts as if it stood in this one.
        whole = F.when(named, F.concat(F.lit("secret="), word)).otherwise(word)
        parts = F.struct(i.alias("place"), whole.alias("word"), near.alias("near"), F.get("words", i + 1).alias("next"))
        likely = (F.length(word) >= 16) | word.contains("=") | word.contains(":") | named
        return F.when(likely, F.when(whole.rlike(VALUE), parts))

    # Only the findings are exploded: a long text full of them is not copied for each.
    found = F.filter(F.transform("words", finding), lambda x: x.isNotNull())
    rows = rows.select("doc_id", "path", F.explode(found).alias("found")).select("doc_id", "path", "found.*")
    return _runs(rows)


def _runs(rows: DataFrame) -> DataFrame:
    """One row for each possible secret in ``word``, with the text between it and its neighbours."""
    rows = rows.withColumns({"value": F.regexp_extract_all("word", F.lit(VALUE), F.lit(0)), "gaps": F.split("word", VALUE)})
    between = F.slice("gaps", F.lit(2), F.size("value") - 1)
    before = F.concat(F.array(F.concat_ws(" ", "near", F.get("gaps", F.lit(0)))), between)
    after = F.concat(between, F.array(F.concat_ws(" ", F.element_at("gaps", -1), "next")))
    runs = F.arrays_zip("value", before.alias("before"), after.alias("after"))
    rows = rows.select("doc_id", "place", "path", F.explode(runs).alias("run"))
    return rows.select("doc_id", "place", "run.value", "run.before", "run.after", "path")


def with_features(findings: DataFrame, common_words: Column) -> DataFrame:
    """Add the forest's features to findings."""
    value, size = F.col("value"), F.length("value")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]", "a"), "[A-Z]", "B"), "[0-9]", "0")
    runs = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1"))
    uncovered = F.length(F.regexp_replace(F.lower(value), common_words, ""))
    return findings.withColumns(
        {
            "length": F.least(size, F.lit(200)).cast("double"),
            "transitions": (runs - 1) / size,
            "distinct": F.size(F.array_distinct(F.split(value, ""))) / F.least(size, F.lit(64)),
            "digits": F.regexp_count(value, F.lit("[0-9]")) / size,
            "capitals": F.regexp_count(value, F.lit("[A-Z]")) / size,
            "coverage": 1 - uncovered / size,
            "separators": F.regexp_count(value, F.lit("[/_-]")) / size,
            "address": (F.col("before").rlike("(://|/|@)[^ ]*$") | F.col("after").startswith("@")).cast("double"),
            "secret_name": F.col("before").rlike(SECRET_NAMES).cast("double"),
            "harmless_name": F.col("before").rlike(HARMLESS_NAMES).cast("double"),
            "harmless_path": F.coalesce(F.col("path").rlike(HARMLESS_PATHS), F.lit(False)).cast("double"),
        }
    )


def example_findings(spark: SparkSession, common_words: Column, n: int = EXAMPLES) -> DataFrame:
    """``n`` labelled findings in the form of ``candidates``, with random values.

    Long words are put together from the corpus's own common words.
    """
    text = F.concat(*[F.sha2(F.concat_ws("-", "id", F.lit(i)).cast("binary"), 256) for i in range(3)])
    mixed = F.regexp_replace(F.base64(F.unhex(text)), "[+/=]", "7")
    vocabulary = F.split(common_words, r"\|")
    chosen = F.transform(
        F.sequence(F.lit(0), (7 + F.col("id") % 5).cast("int")),
        lambda i: F.element_at(vocabulary, (F.pmod(F.xxhash64("id", i), F.size(vocabulary)) + 1).cast("int")),
    )
    digits = F.translate(text, "abcdef", "123456")
    made = {
        "hex18": F.left(text, F.lit(18)), "hex32": F.left(text, F.lit(32)), "hex40": F.left(text, F.lit(40)),
        "hex64": F.left(text, F.lit(64)), "digits16": F.left(digits, F.lit(16)), "digits18": F.left(digits, F.lit(18)),
        "mixed16": F.left(mixed, F.lit(16)), "mixed32": F.left(mixed, F.lit(32)), "mixed40": F.left(mixed, F.lit(40)),
        "upper32": F.left(F.upper(mixed), F.lit(32)), "AKIA{upper16}": F.concat(F.lit("AKIA"), F.left(F.upper(mixed), F.lit(16))),
        "ghp_{mixed36}": F.concat(F.lit("ghp_"), F.left(mixed, F.lit(36))),
        "uuid": F.regexp_replace(F.left(text, F.lit(32)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"),
        "path": F.array_join(chosen, "/"), "words": F.array_join(chosen, ""), "WORDS": F.upper(F.array_join(chosen, "")),
        "Words": F.initcap(F.array_join(chosen, "")),
        "word_case": F.array_join(chosen, "_"),
    }
    # Words that the dictionary covers in part, as in any language but the most frequent one.
    syllables = F.translate(text, "0123456789abcdef", "aeiouaeinrstlhdm")
    rare = F.concat(F.left(syllables, F.lit(5)), F.array_join(F.slice(chosen, 1, 4), ""), F.substring(syllables, 6, 5))
    made |= {"rare words": rare, "Rare words": F.initcap(rare), "RARE WORDS": F.upper(rare)}
    # Short values, as people choose them, and what else stands after a secret's name.
    two, name = F.array_join(F.slice(chosen, 1, 2), ""), F.left(syllables, (6 + F.col("id") % 5).cast("int"))
    made |= {
        "Word42!": F.concat(F.initcap(two), F.left(digits, F.lit(2)), F.lit("!")), "word427": F.concat(name, F.left(digits, F.lit(3))),
        "W0rd&3": F.concat(F.translate(F.initcap(name), "aeio", "4310"), F.lit("&"), F.left(digits, F.lit(1))),
        "mixed10": F.left(mixed, F.lit(10)), "mi!xe#d": F.concat(F.left(mixed, F.lit(4)), F.lit("!"), F.substring(mixed, 5, 3), F.lit("#"), F.substring(mixed, 8, 2)),
        "two words": two, "Two words": F.initcap(two), "name": name, "Name": F.initcap(name), "words()": F.concat(two, F.lit("()")),
        "${WORDS}": F.concat(F.lit("${"), F.upper(two), F.lit("}")), "word.word_word": F.concat(F.element_at(chosen, 3), F.lit("."), F.array_join(F.slice(chosen, 1, 2), "_")),
    }
    templates = F.array(
        *[
            F.struct(
                F.lit(before).alias("before"), made.get(kind, F.lit(kind)).alias("value"), F.lit(after).alias("after"),
                F.lit(float(label)).alias("label"),
            )
            for before, kind, after, label in EXAMPLE_FINDINGS
        ]
    )
    rows = spark.range(n).select("id", F.element_at(templates, (F.col("id") % len(EXAMPLE_FINDINGS) + 1).cast("int")).alias("x"))
    return rows.select("x.*", F.lit(None).cast("string").alias("path")).where(F.length("value") >= SHORTEST)


def train(findings: DataFrame, common_words: Column, seed: int = 11) -> RandomForestClassificationModel:
    """Fit the forest on labelled findings: rows of ``candidates`` with a ``label`` of 0 or 1."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(findings, common_words))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, featureSubsetStrategy="sqrt")
    return forest.fit(rows.select("features", "label"))


def scan(
    documents: DataFrame, labelled: DataFrame | None = None, path: str | None = "source"
) -> DataFrame:
    """(doc_id, place, value, score, secret) of every candidate in every whole text.

    ``labelled`` findings train the forest; without them made-up examples do. Texts that
    are null, empty or without candidates give no rows, repeated rows each their own.
    """
    common = dictionary(documents)
    model = train(labelled if labelled is not None else example_findings(documents.sparkSession, common), common)
    found = with_features(candidates(documents, path), common)
    judged = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found))
    score = vector_to_array("probability")[1]
    return judged.select("doc_id", "place", "value", score.alias("score"), (score >= THRESHOLD).alias("secret"))


def redact(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """The documents with every secret's value replaced by ``REDACTED``.

    A value shorter than ``DISTINCTIVE`` may be part of an ordinary word, and is replaced
    only where no letter or digit adjoins it.
    """
    secrets = findings.where("secret").groupBy("doc_id").agg(F.collect_set("value").alias("_secrets"))
    longest_first = F.array_sort(
        "_secrets", lambda a, b: F.when(F.length(a) != F.length(b), F.length(b) - F.length(a)).when(a < b, -1).when(a > b, 1).otherwise(0)
    )

    def replaced(text: Column, value: Column) -> Column:
        exact = F.concat(F.lit(r"(?<![A-Za-z0-9])"), F.regexp_replace(value, r"([^A-Za-z0-9])", r"\\$1"), F.lit(r"(?![A-Za-z0-9])"))
        alone = F.regexp_replace(text, exact, F.lit(REDACTED))
        return F.when(F.length(value) < DISTINCTIVE, alone).otherwise(F.replace(text, value, F.lit(REDACTED)))

    clean = F.aggregate(longest_first, F.col("text"), replaced)
    secrets = secrets.withColumnRenamed("doc_id", "_doc_id")
    rows = documents.join(secrets, F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left").withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(clean))
    if "n_chars" in documents.columns:
        n_chars = F.when(F.col("_secrets").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        rows = rows.withColumn("n_chars", n_chars.cast(documents.schema["n_chars"].dataType))
    return rows.select(*documents.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """All candidates in all documents, with the forest's verdict; of a value a quarter is shown, four characters at most."""
    found = scan(load(spark, folder, "documents"))
    shown = F.concat(F.left("value", F.least(F.lit(4), F.floor(F.length("value") / 4).cast("int"))), F.lit("…")).alias("shown")
    return found.select("doc_id", "place", shown, F.length("value").alias("length"), "score", "secret")
