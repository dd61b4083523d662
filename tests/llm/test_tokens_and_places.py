"""Packing, token files, shards and mixing: exact round trips and their promises."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pawstar.llm import mixing, packing, sharding, token_files
from pawstar.session import scratch_path

VOCABULARIES = {"word_bpe_49k.json": 1, "byte_bpe_50k.json": 0}


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_sequences_hold_each_id_once_and_have_binary_lengths(unique_documents, name):
    tokenizer, end = Tokenizer.from_file(vocabulary(name)), VOCABULARIES[name]
    pieces = defaultdict(list)
    rows = packing.pack(unique_documents, vocabulary(name), end, longest=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for r in rows:
        assert r.length & (r.length - 1) == 0 and r.length <= 64 and len(r.ids) == 4 * r.length
        pieces[r.doc_id].append(r)
    for doc in unique_documents.collect():
        own = sorted(pieces.pop(doc.doc_id), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, end]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own[:-1])]).tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    assert not pieces


def test_token_files_round_trip(spark, unique_documents, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 300)
    folder, name = scratch_path(spark, "files"), vocabulary("byte_bpe_50k.json")
    token_files.write_token_files(unique_documents, folder, name, end_id=0, vocabulary_size=70_000)  # 17 bits
    tokenizer, every = Tokenizer.from_file(name), []
    read = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}
    for doc in sorted(unique_documents.collect(), key=lambda r: r.doc_id):
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0]
        assert (read[doc.doc_id].start, read[doc.doc_id].n_tokens) == (len(every), len(ids))
        assert np.frombuffer(read[doc.doc_id].ids, "<u4").tolist() == ids
        every += ids
    assert token_files.read_range(spark, folder, 300, 2000).tolist() == every[300:2300]
    empty = scratch_path(spark, "none")
    token_files.write_token_files(unique_documents.limit(0), empty, name, end_id=0, vocabulary_size=70_000)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_bits_round_trip():
    ids = np.random.default_rng(1).integers(0, 1 << 17, 1000)
    for bits in (17, 20, 32):
        assert token_files.unpack_bits(token_files.pack_bits(ids, bits), bits, 3, 900).tolist() == ids[3:903].tolist()


@pytest.mark.parametrize("rows", [0, 1, 2, 5, 100, 1237])
def test_shuffled_places_are_a_permutation(spark, rows):
    places = spark.range(rows).select(sharding.shuffled_place(F.col("id"), rows, 7).alias("p")).collect()
    assert sorted(r.p for r in places) == list(range(rows))


def test_shards_are_even_and_gapless(documents):
    placed = sharding.assign_shards(documents.select("doc_id", "size"), ["doc_id", "size"], shards=4)
    slots = defaultdict(list)
    for r in placed.collect():
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.assign_shards(documents.limit(0), ["doc_id"], shards=4).count() == 0


def test_mix_comes_near_its_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 7 % 40)), "abcd"[min(i % 9, 3)]) for i in range(3000)] + [(9000, None, None), (9001, "x y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_counts(docs).collect()
    assert sorted(r.doc_id for r in mixed) == sorted(r[0] for r in rows)
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in mixed:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies + r.part
        size[r.source] += r.size
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for source, wanted in target.items():
        assert wanted <= 2 * size[source] + 1e-6
        assert abs(taken[source] - wanted) < 1
    assert {(r.doc_id, r.copies) for r in mixed} == {(r.doc_id, r.copies) for r in mixing.mix_counts(docs.repartition(5)).collect()}


def test_targets_share_what_limits_cut_off(spark):
    sizes = spark.createDataFrame([("a", 10, 1), ("b", 1000, 1), ("c", 1000, 1), (None, 90, 1)], "source string, source_size long, n long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 1.5, 2.0).collect()}
    # 3150 in all; a and the nameless source are limited to 20 and 180, the rest is shared 2 to 1
    assert targets == pytest.approx({"a": 20, None: 180, "b": 2950 * 2 / 3, "c": 2950 / 3})


def test_mixed_rows_keep_their_columns(documents):
    mixed = mixing.mix_sources(documents)
    assert mixed.columns == documents.columns
    assert mixed.count() > 0
    assert mixing.mix_sources(documents.limit(0)).count() == 0
