"""Documents with similar word shingles, by an exact set-similarity join that skips by set relations.

A document's set holds its distinct shingles as 64-bit hashes. Two sets link when their
intersection holds ``percent`` per cent of their union or more.

1. Equal sets are one set from here on.
2. Index: of a set's smallest hashes (``SKETCH`` of them, or all) the rarest go into
   inverted lists, as many as it takes for linked sets to share one. Two linked sets of
   more hashes miss each other with probability below 2^-64, the chance at which two
   shingle hashes collide.
3. Each list is cut into groups of near sizes, and each group's smallest set, its
   leader, is compared with the group's others. What links is one component.
4. The answers of the leader decide other pairs of a group: sets of one component need
   no comparison, and the overlaps with the leader bound the overlap with each other.
   Positions in the lists bound it too. What stays open is compared along a spanning
   forest of the open pairs first, which joins most of them, and then pair by pair.

Every set also has a parity: bit h says whether an odd number of its hashes fall on h.
Two parities differ in no more bits than the sets differ in hashes, so most pairs that
cannot link are told apart before their texts are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.simhash import components
from rivulet.llm.storage import written
from rivulet.tables import load

SHINGLE_WORDS = 4
PERCENT = 85
SKETCH = 64
PARITY_BITS = 1024
BLOCK = 2048


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    A-Z are lower-cased and words split at ASCII white space. Fewer words than a shingle
    make one shingle of them all; no words, or a null text, give an empty set.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(tokens))
    mixed = np.full(len(tokens) - width + 1, width, np.uint64)
    for at in range(width):
        mixed = (mixed ^ hashes[at : at + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def least_shared(percent: int, size: int = SKETCH) -> int:
    """How many of the ``size`` smallest hashes of their union two linked sets share, but for odds of 2^-64."""
    p = percent / 100

    def log_odds(share: float) -> float:
        parts = [(share, p), (1 - share, 1 - p)]
        return -size * sum(a * math.log(a / max(b, 1e-300)) for a, b in parts if a)

    least = 0
    while least < size * p and log_odds(least / size) < -64 * math.log(2):
        least += 1
    return max(1, least)


def parity(hashes: np.ndarray) -> np.ndarray:
    """Which of ``PARITY_BITS`` bits an odd number of hashes fall on, as 64-bit numbers."""
    odd = np.bincount((hashes % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def shingle_sets(documents: DataFrame, key: str, words: int) -> DataFrame:
    """(key, n_shingles, digest, sketch, parity) of every document; the sketch holds its smallest hashes."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(x.as_py(), words) for x in batch["text"]]
            columns = [
                batch[key],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
                pa.array([parity(s) for s in sets], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "n_shingles", "digest", "sketch", "parity"])

    rows = documents.select(F.col(key).cast("long").alias(key), F.col("text").cast("string").alias("text"))
    fields = "n_shingles bigint, digest binary, sketch array<bigint>, parity array<bigint>"
    return rows.mapInArrow(hashed, f"`{key}` bigint, {fields}")


def inverted_lists(sets: DataFrame, percent: int) -> DataFrame:
    """(token, at, id, n, parity): each set's entries in the lists of its rarest sketch hashes, rarest first.

    Hashes of a single set come first and need no list. Common passages come last, so
    their long lists hold only sets made of little else.
    """
    tokens = sets.select("id", "n", F.explode("sketch").alias("token"))
    frequent = tokens.groupBy("token").count().where("count > 1")
    ordered = tokens.join(frequent, "token").groupBy("id", "n").agg(
        F.sort_array(F.collect_list(F.struct("count", "token"))).alias("shared")
    )
    whole = F.col("n") <= SKETCH * percent // 100  # all sets that may link are in their sketches as well
    need = F.when(whole, F.ceil(F.col("n") * percent / 100)).otherwise(least_shared(percent)).cast("int")
    kept = F.slice("shared", 1, F.greatest(F.lit(0), F.size("shared") - need + 1))
    alone = F.least("n", F.lit(SKETCH)).cast("int") - F.size("shared")
    entries = ordered.select("id", "n", alone.alias("alone"), F.posexplode(kept).alias("at", "entry"))
    placed = entries.select(F.col("entry.token").alias("token"), (F.col("at") + F.col("alone")).alias("at"), "id", "n")
    return placed.join(sets.select("id", "parity"), "id")


def shared_shingles(pairs: DataFrame, documents: DataFrame, key: str, words: int) -> DataFrame:
    """(a, b, n_a, n_b, common) for pairs of document ids, counted on whole texts."""
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"
    )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[int, np.ndarray] = {}
            found = []
            for a, b, text_a, text_b in zip(*(batch[c] for c in ("a", "b", "text_a", "text_b"))):
                left = shingle_set(text_a.as_py(), words)
                if b.as_py() not in known:
                    known = {b.as_py(): shingle_set(text_b.as_py(), words)}
                right = known[b.as_py()]
                at = np.searchsorted(right, left)
                common = int((right[np.minimum(at, len(right) - 1)] == left).sum()) if len(right) else 0
                found.append((len(left), len(right), common))
            counts = np.array(found, np.int64).reshape(-1, 3)
            columns = [batch["a"], batch["b"], *(pa.array(counts[:, i]) for i in range(3))]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "n_a", "n_b", "common"])

    return both.select("a", "b", "text_a", "text_b").mapInArrow(
        counted, "a bigint, b bigint, n_a bigint, n_b bigint, common bigint"
    )


def spanning_pairs(near, component: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(i, others) that connect what the pairs of ``near(i)`` connect, where equal components are connected."""
    untouched = np.ones(len(component), bool)
    for root in range(len(component)):
        frontier = [root] if untouched[root] else []
        untouched[root] = False
        while frontier:
            at = frontier.pop()
            same = np.flatnonzero(untouched & (component == component[at]))
            untouched[same] = False
            frontier.extend(same.tolist())
            others = np.flatnonzero(near(at) & untouched)
            others = others[np.unique(component[others], return_index=True)[1]]
            untouched[others] = False
            frontier.extend(others.tolist())
            yield at, others


def open_pairs(members: DataFrame, percent: int, spanning: bool = False, block: int = BLOCK) -> DataFrame:
    """Pairs (a, b) of a group that its leader's answers and their positions leave open.

    With ``spanning`` only as many as connect the components that open pairs connect.

    ``members`` holds token, step, id, n, at, parity, size_step, common (with the leader,
    null if not counted) and component. A group of more than ``block`` sets is split, and every two of its blocks
    are compared in a task of their own.
    """
    group = ["token", "step"]
    mixed = members.groupBy(*group).agg(
        F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts"),
        (F.min("component") < F.max("component")).alias("open"),
    ).where("open").drop("open")
    dealt = members.join(mixed, group).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    fields = ["id", "n", "at", "size_step", "common", "component"]
    cells = dealt.groupBy(*group, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).agg(
        *[F.collect_list(F.coalesce(F.col(c).cast("long"), F.lit(-1))).alias(c) for c in fields],
        F.flatten(F.collect_list("parity")).alias("parity"),
    )
    shared = least_shared(percent)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, n, at, size_step, common, component = (batch[c][row].values.to_numpy() for c in fields)
                bits = batch["parity"][row].values.to_numpy().view(np.uint64).reshape(len(ids), -1)
                step = batch["step"][row].as_py()

                def near(i: int) -> np.ndarray:
                    least = -(-percent * (n[i] + n) // (100 + percent))
                    most = np.minimum(common[i], common) + np.minimum(n[i] - common[i], n - common)
                    most[(common[i] < 0) | (common < 0)] = np.iinfo(np.int64).max
                    apart = np.bitwise_count(bits[i] ^ bits).sum(axis=1, dtype=np.int64)
                    largest = np.maximum(n[i], n)
                    ends = np.minimum(np.minimum(n[i], SKETCH) - at[i], np.minimum(n, SKETCH) - at)
                    return (
                        (component[i] != component)
                        & (np.minimum(size_step[i], size_step) == step)
                        & (100 * np.minimum(n[i], n) >= percent * largest)
                        & (most >= least)
                        & (apart <= n[i] + n - 2 * least)
                        & (np.minimum(at[i], at) + ends >= np.where(largest <= SKETCH, least, shared))
                    )

                each = ((i, i + 1 + np.flatnonzero(near(i)[i + 1 :])) for i in range(len(ids) - 1))
                for i, others in spanning_pairs(near, component) if spanning else each:
                    if len(others):
                        pair = np.minimum(ids[i], ids[others]), np.maximum(ids[i], ids[others])
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in pair], names=["a", "b"])

    return cells.select("step", "parity", *fields).mapInArrow(compared, "a bigint, b bigint").distinct()


def similar_documents(
    documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT, key: str = "doc_id"
) -> DataFrame:
    """(key, n_shingles, component_id) of every document.

    ``component_id`` is the smallest key that chains of links reach, the document's own
    included. Documents without words link with nothing. Repeated rows stay, and rows
    that share a key are one document to the links. A row without a key links with
    nothing and has no component. An empty table gives no rows.
    """
    marks = written(shingle_sets(documents, key, words), "shingle-sets")
    usable = marks.where((F.col("n_shingles") > 0) & F.col(key).isNotNull())
    firsts = usable.groupBy("digest").agg(F.min(F.struct(key, "n_shingles", "sketch", "parity")).alias("first"))
    sets = firsts.select(
        F.col(f"first.{key}").alias("id"), F.col("first.n_shingles").alias("n"), "first.sketch", "first.parity"
    )

    # Sets that link differ by less than a step in size, so they lie in one step or in two neighbours.
    size_step = F.floor(F.log(F.col("n").cast("double")) / -math.log(percent / 100) + 1e-9)
    lists = written(inverted_lists(sets, percent).withColumn("size_step", size_step), "inverted-lists")
    lists = lists.withColumn("step", F.explode(F.array("size_step", F.col("size_step") - 1)))
    leaders = lists.groupBy("token", "step").agg(
        F.min(F.struct("size_step", "n", "id", "parity")).alias("leader"), F.count(F.lit(1)).alias("members")
    ).where((F.col("members") > 1) & (F.col("leader.size_step") == F.col("step")))
    members = lists.join(leaders.drop("members"), ["token", "step"])
    both = F.col("n") + F.col("leader.n")
    apart = F.aggregate(
        F.zip_with("parity", "leader.parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y
    )
    near_leader = apart <= both - 2 * F.ceil(percent * both / (100 + percent))

    def linked(found: DataFrame) -> DataFrame:
        union = F.col("n_a") + F.col("n_b") - F.col("common")
        return found.where(100 * F.col("common") >= percent * union).select("a", "b")

    asked = members.where(near_leader & (F.col("id") != F.col("leader.id")))
    asked = asked.select(F.col("id").alias("a"), F.col("leader.id").alias("b")).distinct()
    answers = written(shared_shingles(asked, documents, key, words), "leader-answers")
    roots = components(linked(answers))
    known = answers.groupBy(F.col("b").alias("leader"), F.col("a").alias("id")).agg(F.max("common").alias("common"))
    members = members.withColumn("leader", F.col("leader.id")).join(known, ["leader", "id"], "left")
    members = members.withColumn("common", F.when(F.col("id") == F.col("leader"), F.col("n")).otherwise(F.col("common")))
    for spanning in (True, False):
        joined = members.join(roots.withColumnRenamed("node", "id"), "id", "left")
        pairs = open_pairs(joined.withColumn("component", F.coalesce("root", "id")), percent, spanning)
        links = linked(shared_shingles(pairs, documents, key, words))
        roots = components(links.union(roots.select("node", "root")))

    reached = firsts.select("digest", F.col(f"first.{key}").alias("node")).join(roots, "node", "left").select(
        "digest", F.coalesce("root", "node").alias("reached")
    )
    found = marks.join(reached, "digest", "left")
    own = F.when(F.col(key).isNotNull(), F.coalesce("reached", key))
    return found.select(key, "n_shingles", own.alias("component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and component of similar documents for every document."""
    return similar_documents(load(spark, folder, "documents"))
