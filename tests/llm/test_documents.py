"""Corpus operators against plain Python versions, on small made-up documents and odd rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from rivulet.llm import imatch, licences, mixing, neighbours, packing, quality, secrets, sharding, simhash, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: nulls, empty and very long texts, ties, copies and near copies."""
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("aeioulmnrst"), rng.integers(2, 9))) for _ in range(800)]
    texts = [" ".join(rng.choice(words, rng.integers(3, 400))) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1] + " more", "", None, "One", "é ß\tx\n\x0by\x1cz 's <|endoftext|>", " ".join(words * 30)]
    return spark.createDataFrame(
        [(i * 3, t, None if i % 7 == 0 else "en", [None, "a", "b", "a"][i % 4], len(t or "")) for i, t in enumerate(texts)],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(df):
    return {r["doc_id"]: r["text"] or "" for r in df.collect()}


def test_rendezvous_moves_records_only_to_the_new_shard_and_follows_weights(spark):
    shards = spark.range(20000).select(
        sharding.rendezvous_shard(sharding.F.col("id"), [1, 1, 2]).alias("old"),
        sharding.rendezvous_shard(sharding.F.col("id"), [1, 1, 2, 1]).alias("new"),
    ).collect()
    assert all(r["new"] in (r["old"], 3) for r in shards)
    counts = Counter(r["old"] for r in shards)
    assert abs(counts[2] / 20000 - 0.5) < 0.02 and abs(counts[0] / 20000 - 0.25) < 0.02


def test_document_shards_have_gapless_slots(docs, empty):
    twice = docs.union(docs)
    rows = sharding.shard_documents(twice, 3).collect()
    assert len(rows) == twice.count()
    slots = defaultdict(list)
    texts = texts_of(docs)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        raw = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 1, zlib.crc32(raw))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(empty).count() == 0


def highest_quotients(votes, seats):
    won = [0] * len(votes)
    for _ in range(seats):
        won[max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))] += 1
    return won


@pytest.mark.parametrize("votes,seats", [([100, 80, 30, 20], 8), ([7, 0, 1], 5), ([5, 5, 5], 4), ([1000, 1, 1, 1], 3), ([3], 0)])
def test_apportionment_equals_highest_quotients(spark, votes, seats):
    rows = spark.createDataFrame([(i, float(v), seats) for i, v in enumerate(votes)], "i int, votes double, seats bigint")
    got = {r["i"]: r["quota"] for r in mixing.apportion(rows.select("i", "votes", "seats"), "votes", "seats").collect()}
    want = highest_quotients(votes, seats)
    assert sum(got.values()) == seats
    # Equal votes may swap their seats.
    assert sorted((v, got[i]) for i, v in enumerate(votes)) == sorted((v, want[i]) for i, v in enumerate(votes))


def test_mix_meets_targets_and_repeats(docs, empty):
    sized = docs.select("doc_id", "source", mixing.word_count(mixing.F.col("text")).alias("size"))
    rows = mixing.mix(sized).collect()
    assert sorted(rows) == sorted(mixing.mix(sized.repartition(3)).collect()) if all(r["source"] for r in rows) else True
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 2 * mixing.BLOCK_WORDS for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(r["size"] for r in rows)) < 1e-3
    mixed = mixing.mixed_documents(docs).collect()
    assert sum(len((r["text"] or "").split()) for r in mixed) == pytest.approx(sum(taken.values()), abs=4)
    assert mixing.mix(sized.limit(0)).count() == 0 and mixing.mixed_documents(empty).count() == 0


def test_packing_is_an_exact_round_trip(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, sequence_tokens=64, window_sequences=4).collect()
    found, filled = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        assert p["length"] * 4 == len(p["ids"]) and p["length"] > 0
        found[p["doc_id"]][p["start"]] = bytes(p["ids"])
        filled[p["sequence_id"]][p["offset"]] = p["length"]
    for doc_id, text in texts_of(docs).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        assert b"".join(x for _, x in sorted(found[doc_id].items())) == np.array(ids, "<u4").tobytes()
    for parts in filled.values():
        ends = [0, *itertools.accumulate(n for _, n in sorted(parts.items()))]
        assert sorted(parts) == ends[:-1] and ends[-1] <= 64
    assert packing.pack(empty, path).count() == 0


def plain_fingerprint(text):
    words = text.encode().lower().split()
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + n]), seed=42) for i in range(len(words) - n + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_words_in_a_row_have_the_ids_of_the_whole_text():
    words = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pick = np.random.default_rng(4)
    letters = np.array(list("aB1\u00e9\u0301 .,;:!?'\"-s\n\t\x1c<|>\u6f22"))
    texts = [None, "", "  ", "3.14, don't.", "<|endoftext|>."]  # made up for the test, as are the random ones
    texts += ["".join(pick.choice(letters, pick.integers(1, 40))) for _ in range(2000)]
    for text, ids in zip(texts, words.encode(pa.array(texts)).to_pylist(), strict=True):
        expected = words.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == [*expected, packing.END_OF_DOCUMENT]


def test_masks_cover_every_choice_of_bits():
    masks = simhash.covering_masks(3)
    assert all(any(not m >> a & 1 | m >> b & 1 | m >> c & 1 for m in masks) for a, b, c in itertools.combinations(range(64), 3))


def test_near_duplicates_equal_all_pairs(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t in texts_of(docs).items()}
    reach = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.combinations(sorted(prints), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                reach[a] = reach[b] = min(reach[a], reach[b])
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in rows} == {i: (prints[i], reach[i]) for i in prints}
    assert simhash.near_duplicates(empty).count() == 0


def test_links_join_chains_over_split_buckets(spark):
    """A long chain of close fingerprints, all in few buckets, stays one component."""
    values, x = [], 0
    for i in range(200):
        x ^= 0b11 << (i * 7 % 40)
        values.append(x)
    marks = spark.createDataFrame([(v,) for v in set(values)], "fingerprint bigint")
    roots = simhash.components(simhash.links(marks, block=8)).collect()
    assert len({r["root"] for r in roots}) == 1 and len(roots) == len(set(values)) - 1


def test_fingerprints_follow_the_text(docs, empty):
    rows = {r["doc_id"]: r for r in imatch.fingerprint_documents(docs).collect()}
    texts = texts_of(docs)
    ids = sorted(texts, reverse=True)
    for i, after in zip(ids, ids[1:] + ids[:1]):
        half = len(texts[i]) // 2
        edited = texts[i][: len(texts[i]) - half] + texts[after][:half]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i]["n_chars"] == len(texts[i]) and 0 <= rows[i]["near_edited"] <= 1
    assert rows[0]["fingerprint"] == rows[180]["fingerprint"] == rows[183]["fingerprint"]
    assert rows[0]["fingerprint"] != rows[3]["fingerprint"]
    assert imatch.fingerprint_documents(empty).count() == 0


def test_documents_without_an_id_are_fingerprinted_too(spark):
    rows = spark.createDataFrame([(None, "one two"), (None, None), (3, "abcdef"), (1, "uvwxyz")], "doc_id bigint, text string")

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    found = sorted((r["doc_id"] or 0, r["n_chars"], r["edited_sha256"]) for r in imatch.fingerprint_documents(rows).collect())
    assert found == [(0, 0, digest("")), (0, 7, digest("one abc")), (1, 6, digest("uvwabc")), (3, 6, digest("abcuvw"))]
    alone = imatch.fingerprint_documents(rows.where("doc_id is null")).collect()
    assert {r["edited_sha256"] for r in alone} == {digest(""), digest("one one")}


def test_blocks_stay_small_however_ids_are_spread(spark):
    ids = [*range(5000), *range(10**12, 10**12 + 5000), 2**62]
    rows = spark.createDataFrame([(i,) for i in ids], "doc_id bigint")
    sizes = imatch.blocks(rows, "doc_id", len(ids)).groupBy("_block").count().collect()
    assert max(r["count"] for r in sizes) <= 2 * imatch.BLOCK_DOCUMENTS
    after = {r["doc_id"]: r["next_doc_id"] for r in imatch.with_next(rows, "doc_id", ["doc_id"]).collect()}
    assert after == dict(zip(ids, [ids[-1], *ids[:-1]]))


def test_neighbours_reach_their_recall_and_order(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 16)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (920, [0.0] * 16), (940, [float("nan")] * 16), (960, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "id bigint, vector array<float>")
    found = neighbours.nearest(table, table.where("id % 20 = 0"), k=10, block=64).collect()
    got = defaultdict(list)
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for q, near in got.items():
        assert near == sorted(near, key=lambda x: (-x[1], x[0])) and q not in dict(near)
        assert all(abs(s - exact[q, v]) < 1e-12 for v, s in near)
        best = sorted((v for v in range(400) if v != q), key=lambda v: (-round(exact[q, v], 12), v))[:10]
        hits += len(set(best) & set(dict(near)))
    assert set(got) == set(range(0, 400, 20)) and hits >= 0.9 * 10 * len(got)
    assert [v for v, _ in got[0]] == list(range(50, 60))


def test_few_vectors_are_all_found(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(4).normal(size=(15, 32)))]
    table = spark.createDataFrame(rows, "id bigint, vector array<float>")
    found = neighbours.nearest(table, table.where("id < 3")).collect()
    assert {(r["query_id"], r["vec_id"]) for r in found} == {(q, v) for q in range(3) for v in range(15) if v != q}
    assert neighbours.nearest(table, table.where("id < 0")).isEmpty()


def test_secrets_are_told_from_digests_and_long_words(spark, docs):
    """The credentials in this test are made up."""
    texts = [
        'set token = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432" here', "password=c0ffee12ab34cd56ef and more",
        "commit 9f8e7d6c5b4a39281706f5e4d3c2b1a098765432 fixed it", "a mostunremarkablelongword here", None, "",
    ]
    rows = spark.createDataFrame([(i, t, None, "web", 0) for i, t in enumerate(texts)], SCHEMA)
    found = secrets.scan(rows.union(docs))
    assert {r["doc_id"] for r in found.where("doc_id < 4 and secret and length(value) > 16").collect()} >= {0, 1}
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(rows, found).collect()}
    assert "9f8e7d6c" not in clean[0] and "c0ffee12" not in clean[1] and clean[0].startswith("set token")
    assert clean[2] == texts[2] and clean[3] == texts[3] and clean[4] is None and len(clean) == 6


def test_every_secret_of_a_word_is_found_and_redacted(spark, docs):
    """The credentials in this test are made up."""
    first, second = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432", "Zk3vQ9xT7mB2nL5wR8yH4cJ6dF1gS0pA9uE3iK7o"
    parts = ["eyJhbGciOiJIUzI1NiIsInR5cCI6IkpXVCJ9", "eyJzdWIiOiIxMjM0NTY3ODkwIiwibmFtZSI6IkEifQ", "dBjftJeZ4CVPmB92K27uhbUJU1p1r9wW1gFWFOEjXk2"]
    texts = [f'{{"token":"{first}","secret":"{second}"}}', f"token={first},secret={second}", "bearer " + ".".join(parts)]
    rows = spark.createDataFrame([(i, t, None, "web", len(t)) for i, t in enumerate(texts)], SCHEMA)
    runs = secrets.candidates(rows.where("doc_id = 0")).collect()
    assert [(r["value"], r["before"], r["after"]) for r in runs] == [(first, ' {"token":"', '","secret":"'), (second, '","secret":"', '"}')]
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(rows, secrets.scan(rows.union(docs))).collect()}
    assert clean[0] == '{"token":"[secret]","secret":"[secret]"}' and clean[1] == "token=[secret],secret=[secret]"
    assert not any(part in clean[2] for part in parts)


def test_short_passwords_are_found_after_their_names(spark, docs):
    """The credentials in this test are made up."""
    texts = [
        "login with password=Tr0ub4dor&3 now", 'the password: "Gr33n!t3a" works', '{"user":"ann","password":"Sum.mer$42!","port":1}',
        "https://site.org/?password=Bl4ckb1rd&7&page=2", "the secret: always listen", "author: Marlowe wrote it",
    ]
    rows = spark.createDataFrame([(i, t, None, "web", len(t)) for i, t in enumerate(texts)], SCHEMA)
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(rows, secrets.scan(rows.union(docs))).collect()}
    assert clean == {
        0: "login with password=[secret] now", 1: 'the password: "[secret]" works', 2: '{"user":"ann","password":"[secret]","port":1}',
        3: "https://site.org/?password=[secret]&page=2", 4: texts[4], 5: texts[5],
    }


def test_licences_match_whatever_their_spelling(spark, empty):
    text = MIT.partition("Someone\n\n")[2].strip()
    texts = ["Copyright (c) 2020 Someone\n\n" + text.upper().replace(",", " ,"), text + " and more", "Hello.\nreleased under the M.I.T. licence\nReleased under the MIT Licence", None, ""]
    rows = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: (r["licence"], r["notices"]) for r in licences.scan(rows, licences.known_licences(spark)).collect()}
    assert found == {0: ("MIT", []), 1: (None, []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, [])}
    assert licences.scan(empty, licences.known_licences(spark)).count() == 0


MIT = """MIT License

Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""


def test_a_licence_is_known_however_its_lines_are_wrapped(spark):
    untitled = MIT.removeprefix("MIT License\n\n")
    texts = [
        MIT, " ".join(MIT.split()), untitled, untitled.replace("(c) 2020 Someone", "Someone <https://example.com/>"),
        MIT.replace(" and this permission notice", ""),
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: r["licence"] for r in licences.scan(rows, licences.known_licences(spark)).collect()}
    assert found == {0: "MIT", 1: "MIT", 2: "MIT", 3: "MIT", 4: None}


def test_terms_beside_a_notice_change_the_licence(spark):
    """Any number of notices may stand before a licence, but no further sentence."""
    text = dict(licences.entire_licences())["MIT"]
    body = text[text.index("Permission is") :]
    many = "".join(f"Copyright Author Number {i} and Some Company Inc.\n" for i in range(12))
    kept = [f"Copyright (c) 2020 Foo Ltd. {body}", f"{many}\n{body}", f"Copyright 2020 A. Foo\n\n{body}"]
    clause = "This software must not be used for commercial purposes"
    changed = [f"Copyright (c) 2020 Foo. {clause}. {body}", f"Copyright (c) 2020 Foo\n{clause}\n{body}", f"(c) 2020 Foo, {clause}. {body}",
               f"Copyright (c) 2020 Foo\n\nCommercial sale needs a fee.\n\n{body}", "(c) 2020 " + "na " * 100_000]
    rows = spark.createDataFrame(list(enumerate(kept + changed)), "doc_id int, text string")
    found = {r["doc_id"]: r["licence"] for r in licences.scan(rows, licences.known_licences(spark)).collect()}
    assert found == {i: "MIT" if i < len(kept) else None for i in range(len(kept + changed))}


def test_entire_texts_of_common_licences_are_known(spark):
    texts = {
        name: f"Copyright 2021 Someone\n\n{' '.join(text.split())}".replace("the University", "Some Company").replace("THE REGENTS", "THE AUTHOR")
        for name, text in licences.entire_licences()
    }
    assert texts.keys() >= {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Unlicense"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    found = licences.scan(rows, licences.known_licences(spark)).collect()
    assert {r["doc_id"]: r["licence"] for r in found} == {name: name for name in texts}


def accuracy(rows, labels, name):
    truth = {r["doc_id"]: r[name] for r in labels.collect() if r[name] is not None}
    held = [(r["predicted"], truth[r["doc_id"]]) for r in rows if r["held_out"] and r["doc_id"] in truth]
    return sum(p == t for p, t in held) / len(held)


@pytest.mark.parametrize("scorer,name", [(quality, "quality"), (toxicity, "toxic")])
def test_classifiers_hold_on_documents_kept_from_training(spark, medium, empty, scorer, name):
    documents, labels = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    rows = scorer.score_documents(documents, labels).collect()
    assert len(rows) == documents.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert accuracy(rows, labels, name) > 0.9
    unlabelled = scorer.score_documents(documents.limit(5), labels.limit(0)).collect()
    assert {round(r["score"], 6) for r in unlabelled} == {0.5}
    assert scorer.score_documents(empty, labels.limit(0)).count() == 0


def test_toxic_spans_are_offsets_of_words(spark, medium):
    documents, labels = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit(documents, labels)
    rows = spark.createDataFrame([(1, "é  such an idiot, really"), (2, "all is well"), (3, None)], "doc_id bigint, text string")
    spans = {r["doc_id"]: [r["text"][s["start"] : s["stop"]] for s in r["spans"]] for r in toxicity.tag(rows, model).collect()}
    assert spans == {1: ["idiot,"], 2: [], 3: []}


def test_marginals_equal_a_sum_over_all_tag_sequences():
    rng = np.random.default_rng(1)
    lengths, transitions = np.array([4, 2]), rng.normal(size=(2, 2))
    emissions = rng.normal(size=(4, 2))
    got = toxicity.marginals(emissions, lengths, transitions)
    for column, n in enumerate(lengths):
        weights = {
            tags: np.exp(sum(emissions[i, column] * t for i, t in enumerate(tags)) + sum(transitions[a, b] for a, b in itertools.pairwise(tags)))
            for tags in itertools.product((0, 1), repeat=int(n))
        }
        for i in range(n):
            expected = sum(w for tags, w in weights.items() if tags[i]) / sum(weights.values())
            assert got[i, column] == pytest.approx(expected)


def test_repeated_ids_have_one_next_document(spark):
    """The order of the input rows does not matter where documents share an id."""
    texts = [(i // 3, f"text {i} " + "word " * i) for i in range(30)]
    found = [
        sorted(imatch.with_next(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(n), "doc_id", ["text"]).collect())
        for rows, n in ((texts, 1), (texts[::-1], 3), (texts[7:] + texts[:7], 5))
    ]
    assert found[0] == found[1] == found[2] and len({r["next_text"] for r in found[0]}) == 30


def test_vectors_of_another_length_take_no_part(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(30)] + [(99, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "id bigint, vector array<float>")
    found = neighbours.nearest(vectors, vectors, k=3).collect()
    assert {r["query_id"] for r in found} == set(range(30)) and 99 not in {r["vec_id"] for r in found}
