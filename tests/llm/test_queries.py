"""The corpus queries over the sample tables, column by column, against plain Python."""

import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from folders import data_dir
from pawstar.llm import html_text, long_passages, mixing, quality, queries, sharding, simhash, suffix_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def ids_of(texts, name, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return {d: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, end] for d, r in texts.items()}


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_passages(spark, folder, texts):
    raw = {d: (r.text or "").encode() for d, r in texts.items()}
    seen = Counter(hash(t[i : i + 400]) for t in raw.values() for i in range(len(t) - 399))
    expected = {}
    for d, t in raw.items():
        gone = np.zeros(len(t) + 2, int)
        for i in range(len(t) - 399):
            if seen[hash(t[i : i + 400])] > 1:
                gone[i + 1 : i + 401] = 1
        kept = bytes(np.frombuffer(t, np.uint8)[gone[1:-1] == 0])
        expected[d] = (len(t), int(gone.sum()), int((np.diff(gone) == 1).sum()), sha256(kept).hexdigest())
    found = by_id(queries.remove_repeated_passages(spark, folder))
    assert {d: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for d, r in found.items()} == expected


def test_packed_pieces(spark, folder, texts):
    ids, pieces, sequences = ids_of(texts, "word_bpe_49k.json", 1), defaultdict(list), defaultdict(list)
    for r in queries.pack_documents(spark, folder).collect():
        assert r.ids_crc32 == checksum(ids[r.doc_id][r.start : r.start + r.length]) and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for d, own in ids.items():
        ends = [0]
        for start, length in sorted(pieces[d]):
            assert start == ends[-1]
            ends.append(start + length)
        assert ends[-1] == len(own)
    for own in sequences.values():
        ((offset, length),) = own
        assert offset == 0 and length <= 2048 and length & (length - 1) == 0


def test_mix(spark, folder, texts):
    size = {d: len(WORD.findall(r.text or "")) for d, r in texts.items()}
    sources = sorted({r.source for r in texts.values()}, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sources)}
    of = {s: sum(size[d] for d, r in texts.items() if r.source == s) for s in sources}
    full, total = set(), 1.5 * sum(size.values())
    while True:
        free, left = total - 2 * sum(of[s] for s in full), sum(weight[s] for s in sources if s not in full)
        target = {s: 2 * of[s] if s in full else free * weight[s] / left for s in sources}
        over = {s for s in sources if s not in full and target[s] > 2 * of[s]}
        if not over:
            break
        full |= over
    found, taken = by_id(queries.mix_to_weights(spark, folder)), Counter()
    assert set(found) == set(texts)
    for d, r in found.items():
        assert (r["size"], r.source_size) == (size[d], of[texts[d].source]) and 0 <= r.taken <= 2 * size[d]
        assert r.target == pytest.approx(target[texts[d].source])
        taken[texts[d].source] += r.taken
    assert all(abs(taken[s] - target[s]) < 1 for s in sources)


def test_nearest_vectors(spark, folder):
    usable = lambda v: v is not None and all(x is not None and np.isfinite(x) for x in v)
    vectors = {r.vec_id: np.floor(np.array(r.embedding, float) * 1024).astype(int) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if usable(r.embedding)}
    expected = set()
    for q in (v for v in vectors if v % 100 == 0):
        best = sorted((-int(vectors[q] @ x), v) for v, x in vectors.items() if v != q and len(x) == len(vectors[q]))[:10]
        expected |= {(q, i, v, -s) for i, (s, v) in enumerate(best, 1)}
    assert {tuple(r) for r in queries.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect()} == expected


def test_quality(spark, folder, texts):
    for d, r in by_id(queries.judge_quality(spark, folder)).items():
        text = texts[d].text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_token_files(spark, folder, texts):
    ids, start, found = ids_of(texts, "byte_bpe_50k.json", 0), 0, by_id(queries.write_tokens(spark, folder))
    for d in sorted(ids):
        assert tuple(found[d]) == (d, start, len(ids[d]), checksum(ids[d]))
        start += len(ids[d])


def test_near_duplicates(spark, folder, texts):
    prints = {}
    for d, r in texts.items():
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        prints[d] = sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))
    root = {d: d for d in prints}

    def top(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 2:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    found = by_id(queries.group_near_duplicates(spark, folder))
    assert {d: (r.fingerprint, r.component_id) for d, r in found.items()} == {d: (f"{p:016x}", top(d)) for d, p in prints.items()}


def test_shards(spark, folder, texts):
    slots = defaultdict(list)
    for d, r in by_id(queries.shuffle_into_shards(spark, folder)).items():
        text = (texts[d].text or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(text) + 8, zlib.crc32(text), "rows", None)
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_toxicity_of_documents_held_out(spark):
    folder = data_dir("sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = [r for r in by_id(queries.find_toxic(spark, folder)).values() if zlib.crc32(str(r.doc_id).encode()) % 3 == 1]
    assert held and all(r.held_out and r.predicted == (r.score >= 0.7) for r in held)
    hits = Counter((labels.get(r.doc_id), r.predicted) for r in held)
    assert hits[1, 1] >= 0.9 * (hits[1, 1] + hits[1, 0]) and hits[0, 1] <= 0.01 * (hits[0, 0] + hits[0, 1])


# Every name that an operator gives a column of its own, beside the caller's.
NAMES = "copies part key _key own_id own_hash _text_hash text_hash _part number place _number _place shard slot given_0 given_1 _words n_words n_lines _counts _kept _spans _text copy size target".split()


@pytest.mark.parametrize(
    "operator, replaced",
    [
        (mixing.mix_sources, ()),
        (quality.good_documents, ()),
        (quality.measures, quality.COUNTS),
        (simhash.drop_near_duplicates, ()),
        (lambda docs: suffix_dedup.remove_repeated_passages(docs, 128), ()),
        (long_passages.remove_long_passages, ()),
        (lambda docs: sharding.assign_shards(docs, ["doc_id", "n_chars"]), ("shard", "slot")),
        (lambda docs: html_text.extract_text(docs, "text", "plain"), ()),
    ],
)
def test_columns_of_any_name_stay(unique_documents, operator, replaced):
    docs = unique_documents.drop("size").withColumns({name: F.concat(F.lit(f"{name} "), "doc_id") for name in NAMES})
    rows = operator(docs).collect()
    assert rows
    for r in rows:
        assert all(r[name] == f"{name} {r.doc_id}" for name in NAMES if name not in replaced)
