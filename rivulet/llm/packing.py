"""Packing documents into fixed-length training sequences at a steady source mix.

Deficit round-robin over one queue per source: every window of sequences serves each
source its share of the tokens, the source's part of all tokens. What a source could
not be served in whole tokens is carried to the next window. Served quotas follow
from a token's place in its queue alone, so windows are filled in parallel and the
carry crosses both windows and partitions. Documents are cut only where a window's
quota or a sequence ends.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import written
from rivulet.tables import load

SEQUENCE_TOKENS = 4096
WINDOW_SEQUENCES = 64
END_OF_DOCUMENT = 2
CACHED_WORDS = 1_000_000

#: A mark after a letter or digit begins a token, so what stands before it is a word of its own.
_MARK = r"([\pL\pN])([.,;:!?])"
#: Tells whether a tokenizer's words can be encoded apart: spaces, marks, digits, letters and symbols in many orders.
_PROBE = "Hello, world! It's  3.14 (one-two)...\tna\u00efve Caf\u00e9;\nnew line: a_b@c.d \u4e2d\u6587 end. The end"


class WordTokens(dict):
    """Token ids of each white-space separated word, as little-endian 32-bit bytes.

    For tokenizers whose tokens cross neither white space nor the start of a punctuation
    mark, a text's ids are those of its words in a row. Words seen before cost a lookup;
    the table is emptied when it holds more than ``CACHED_WORDS`` words. With any other
    tokenizer, such as one whose tokens hold the space before a word, texts are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.parted = b"".join(self._ids(re.sub(r"(\w)([.,;:!?])", r"\1 \2", _PROBE).split())) == self._ids([_PROBE])[0]

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _learn(self, words: list[str]) -> None:
        """Add new words. Those of letters alone are encoded in one go and parted where a word ends."""
        letters = [w for w in words if w.isalpha()]
        for at in range(0, len(letters), 1000):
            part = letters[at : at + 1000]
            (ids,) = self._ids([" ".join(part)])
            stops = ((np.flatnonzero(self.ends_word[np.frombuffer(ids, "<u4")]) + 1) * 4).tolist()
            if len(stops) == len(part):
                self.update(zip(part, map(ids.__getitem__, map(slice, [0, *stops], stops))))
        rest = [w for w in words if w not in self]
        self.update(zip(rest, self._ids(rest)))

    def _of(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words, new ones learned together."""
        if len(self) > CACHED_WORDS:
            self.clear()
        self._learn([w for w in words if w not in self])
        return list(map(self.__getitem__, words))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text and the end id. Null texts are empty."""
        if not self.parted:
            end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
            return pa.array([ids + end for ids in self._ids(texts.fill_null("").to_pylist())], pa.binary())
        parted = pc.replace_substring_regex(texts.cast(pa.large_string()).fill_null(""), _MARK, r"\1 \2")
        split = pc.ascii_split_whitespace(parted)
        words = split.values.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._of(distinct), pa.large_binary()).take(words.indices)
        word_ends = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1) // 4
        ends = word_ends[split.offsets.to_numpy()]
        tokens = np.frombuffer(ids.buffers()[2] or b"", "<u4", word_ends[-1])
        tokens = np.insert(tokens, ends[1:], END_OF_DOCUMENT)
        offsets = ((ends + np.arange(len(ends))) * 4).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(tokens)])


_words: dict[str, WordTokens] = {}


def tokenized(documents: DataFrame, tokenizer: str, key: str = "doc_id") -> DataFrame:
    """(row, part, key, source, start, tokens, ids): each document's ids and an end id.

    ``row`` is unique, ``part`` numbers the task that read the document and ``start``
    counts the tokens of the same source before it there.
    """
    key_type = dict(documents.dtypes)[key]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if tokenizer not in _words:
            _words[tokenizer] = WordTokens(tokenizer)
        words = _words[tokenizer]
        served: dict[str | None, int] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                rows = batch.slice(at, 2048)
                ids = words.encode(rows["text"])
                tokens = pc.divide(pc.binary_length(ids), 4).cast(pa.int64())
                starts = []
                for source, n in zip(rows["source"].to_pylist(), tokens.to_pylist()):
                    starts.append(served.get(source, 0))
                    served[source] = starts[-1] + n
                yield pa.RecordBatch.from_arrays(
                    [rows["row"], rows["part"], rows[key], rows["source"], pa.array(starts, pa.int64()), tokens, ids],
                    names=["row", "part", key, "source", "start", "tokens", "ids"],
                )

    rows = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.spark_partition_id().alias("part"),
        key,
        F.col("source").cast("string").alias("source"),
        F.col("text").cast("string").alias("text"),
    )
    schema = f"row bigint, part int, `{key}` {key_type}, source string, start bigint, tokens bigint, ids binary"
    return rows.mapInArrow(encode, schema)


def planned(lengths: DataFrame, sequence_tokens: int, window_sequences: int) -> DataFrame:
    """Where every piece of every document lies: (row, pieces).

    ``lengths`` has row, part, source, start and tokens. A piece is a struct of start,
    length, sequence_id and offset. The quota of a source after w windows is the whole
    part of w times its share, so that each window holds a token less than its size per
    source at most and its documents are laid end to end without a look at others.
    """
    parts = lengths.groupBy("source", "part").agg(F.sum("tokens").alias("_tokens"))
    queue = Window.partitionBy("source")
    before = F.sum("_tokens").over(queue.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    everything = Window.partitionBy()
    sources = parts.groupBy("source").agg(F.sum("_tokens").alias("_queue"))
    sources = sources.withColumn("_all", F.sum("_queue").over(everything)).withColumn(
        "_sources", F.count(F.lit(1)).over(everything)
    )
    # Room for one token a source, in windows large enough for that to be next to nothing.
    sequences = F.greatest(F.lit(window_sequences), F.ceil(F.col("_sources") * 1024 / sequence_tokens))
    room = sequences * sequence_tokens - F.col("_sources")
    sources = sources.select(
        F.col("source").alias("_s"),
        sequences.alias("_sequences"),
        (room * F.col("_queue") / F.greatest(F.col("_all"), room)).alias("_share"),
    )
    places = (
        parts.select("source", "part", F.coalesce(before, F.lit(0)).alias("_before"))
        .join(sources, F.col("source").eqNullSafe(F.col("_s")))
        .select(F.col("_s"), F.col("part").alias("_p"), "_before", "_share", "_sequences")
    )
    rows = lengths.join(places, F.col("source").eqNullSafe(F.col("_s")) & (F.col("part") == F.col("_p")))
    rows = rows.withColumn("_from", F.col("_before") + F.col("start")).withColumn("_to", F.col("_from") + F.col("tokens"))
    first = F.floor(F.col("_from") / F.col("_share")) - 1
    last = F.floor(F.col("_to") / F.col("_share")) + 1
    cut = rows.withColumn("_window", F.explode(F.sequence(F.greatest(first, F.lit(0)), last)))
    served = F.floor(F.col("_window") * F.col("_share"))
    serves = F.floor((F.col("_window") + 1) * F.col("_share"))
    cut = cut.withColumn("_a", F.greatest("_from", served)).withColumn("_b", F.least("_to", serves)).where("_a < _b")
    turn = (F.col("_a") - served) / F.col("_share")
    in_window = Window.partitionBy("_window").orderBy("_turn", "_s", "_a")
    laid = cut.select("row", "_window", "_s", "_a", "_b", "_from", "_sequences", turn.alias("_turn")).withColumn(
        "_end", F.sum(F.col("_b") - F.col("_a")).over(in_window.rowsBetween(Window.unboundedPreceding, 0))
    )
    at = F.col("_end") - (F.col("_b") - F.col("_a"))
    laid = laid.withColumn("_at", at).withColumn(
        "_seq", F.explode(F.sequence(F.floor(at / sequence_tokens), F.floor((F.col("_end") - 1) / sequence_tokens)))
    )
    left = F.greatest("_at", F.col("_seq") * sequence_tokens)
    right = F.least("_end", (F.col("_seq") + 1) * sequence_tokens)
    piece = F.struct(
        (left - F.col("_at") + F.col("_a") - F.col("_from")).alias("start"),
        (right - left).alias("length"),
        (F.col("_window") * F.col("_sequences") + F.col("_seq")).alias("sequence_id"),
        (left - F.col("_seq") * sequence_tokens).alias("offset"),
    )
    return laid.groupBy("row").agg(F.collect_list(piece).alias("pieces"))


def pack(
    documents: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    sequence_tokens: int = SEQUENCE_TOKENS,
    window_sequences: int = WINDOW_SEQUENCES,
) -> DataFrame:
    """Pack all documents into sequences; one row per piece, with its token ids.

    Returns the key, source, start, length, doc_tokens, sequence_id, offset and ids
    (little-endian unsigned 32-bit). Null and empty texts are their end id alone, a
    null source is a source, repeated rows are packed each, and an empty table gives
    no rows. ``tokenizer`` is the path of a tokenizers file, the same on all executors.
    """
    tokens = written(tokenized(documents, tokenizer, key), "document-tokens")
    plan = planned(tokens.drop("ids", key), sequence_tokens, window_sequences)
    whole = tokens.select("row", key, "source", F.col("tokens").alias("doc_tokens"), "ids").join(plan, "row")
    pieces = whole.select(key, "source", "doc_tokens", "ids", F.explode("pieces").alias("piece"))
    first, length = F.col("piece.start") * 4 + 1, F.col("piece.length") * 4
    return pieces.select(
        key, "source", "piece.start", "piece.length", "doc_tokens", "piece.sequence_id", "piece.offset",
        F.substring("ids", first.cast("int"), length.cast("int")).alias("ids"),
    )


def packed_pieces(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The layout of packed sequences, with a CRC-32 in place of each piece's ids."""
    return packed.select(
        key, "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of at most 4096 tokens.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_pieces(pack(load(spark, folder, "documents"), path))
