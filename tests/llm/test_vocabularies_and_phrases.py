"""Token alignment, phrase mining and approximate search against plain versions."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pawstar.llm import alignment, bit_codes, phrases


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_alignment(texts: list) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    alphabet, names = alignment.byte_alphabet(), {i: t for t, i in first.get_vocab().items()}

    def spelled(i: int) -> bytes:
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    rows, documents = [], Counter()
    for text in texts:
        a = [(i, bytes(alphabet[c] for c in names[i])) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, spelled(i)) for i in second.encode(text)] if text else []
        if not text or not b"".join(x[1] for x in a) == b"".join(x[1] for x in b) == (" " + text).encode():
            rows.append(None)
            continue
        owner_a, owner_b = ([n for n, (_, x) in enumerate(own) for _ in x] for own in (a, b))
        links = [(a[i][0], b[j][0]) for i, j in dict.fromkeys(zip(owner_a, owner_b))]
        ends = [set(np.cumsum([len(x) for _, x in own]).tolist()) for own in (a, b)]
        groups, start = [], 0
        for end in sorted(ends[0] & ends[1]):
            groups.append("|".join(",".join(str(own[n][0]) for n in dict.fromkeys(owner[start:end])) for own, owner in ((a, owner_a), (b, owner_b))))
            start = end
        documents.update(set(links))
        rows.append((len(a), len(b), groups, links))
    highest = Counter()
    for (i, _), n in documents.items():
        highest[i] = max(highest[i], n)
    none = (0, 0, 0, 0, "", 0, 0)
    return [
        none if r is None else (r[0], r[1], len(r[2]), len(r[3]), ";".join(r[2]), sum(documents[x] == highest[x[0]] for x in r[3]), sum(documents[x] for x in r[3]))
        for r in rows
    ]


def test_alignment_matches_a_comparison_byte_by_byte(spark, documents, monkeypatch):
    odd = [(100, "a▁b"), (101, " "), (102, "ends with spaces   "), (103, "<s> \x00 <0x41> \U0001f600́ </s>"), (104, "zürich ﬁn x")]
    docs = documents.select("doc_id", "text").unionAll(spark.createDataFrame(odd, "doc_id long, text string")).withColumn("pack", F.lit(1))
    rows = docs.collect()
    expected = Counter((r.doc_id, *x) for r, x in zip(rows, plain_alignment([r.text for r in rows])))
    files = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    assert Counter(tuple(r) for r in alignment.align(docs, *files).collect()) == expected
    monkeypatch.setattr(alignment, "PACK_BYTES", 900)
    assert Counter(tuple(r) for r in alignment.align(docs, *files).collect()) == expected
    assert alignment.align(docs.limit(0), *files).count() == 0


def test_pieces_of_a_merge_stitch_together():
    draw = np.random.default_rng(2)
    for _ in range(200):
        end = int(draw.integers(1, 60))
        a, b = (np.append(np.flatnonzero(draw.random(end - 1) < p) + 1, end) for p in draw.random(2))
        whole = alignment.overlaps(a, b)
        assert whole[0].tolist() == sorted({*a.tolist(), *b.tolist()}) and set(whole[0][whole[3]].tolist()) == {*a.tolist()} & {*b.tolist()}
        for piece in (1, 2, 5):
            assert all((x == y).all() for x, y in zip(alignment.overlaps(a, b, piece), whole))


def plain_collocations(rows: list, most: int, least: int) -> set[tuple]:
    counts, sizes, out = defaultdict(Counter), Counter(), set()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        inside = {p[i : i + n] for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * frequent[p[i : i + n]]}
        found = []
        for p in frequent.keys() - inside:
            score, k = min((2_000_000 * count[p] // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:most], 1):
            out.add((lang, rank, p.decode(), -a, l, r, sizes[lang], -score))
    return out


@pytest.mark.parametrize("share", [0.0, 0.5, 1.0])
def test_phrases_match_a_count_of_all(spark, share):
    draw = random.Random(8)
    words = [*"The the of a bird sings at dawn in new york city ça É x\x1cy".split(" "), "two\tmore"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", ", ", ".\n"]) for _ in range(draw.randrange(90))) for _ in range(150)]
    texts += ["New York city never sleeps"] * 40 + [None, "", " \t ", "x" * 5000, "one " * 300]
    rows = [(t, None if i % 5 == 0 else f"l{i % 2}", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "text string, lang string, name long").repartition(3)
    found = phrases.collocations(docs, most=40, least=9, share=share)
    assert {tuple(r) for r in found.collect()} == plain_collocations([r[:2] for r in rows], 40, 9)


def test_no_phrases_without_texts(documents):
    assert phrases.collocations(documents.limit(0)).count() == 0


def test_similar_vectors_are_found(spark, monkeypatch):
    draw = np.random.default_rng(4)
    vectors = {i: draw.standard_normal(48) * draw.choice([0.01, 1, 50]) for i in range(3000)}
    vectors |= {i: vectors[7] for i in range(3000, 3900)}  # a large group of copies
    table = {i: v.tolist() for i, v in vectors.items()}
    odd = {5000: None, 5001: [], 5002: [0.0] * 48, 5003: [float("nan")] * 48, 5004: [None] * 48, 5005: [1.0, 2.0], 5006: [3.0, 1.0], 5007: [1e200] * 3}
    df = spark.createDataFrame([(i, v, 1) for i, v in (table | odd).items()], "vec_id long, vector array<double>, size int").repartition(4)
    index = bit_codes.build_index(df)
    monkeypatch.setattr(bit_codes, "QUERY_BLOCK", 100)
    found = defaultdict(list)
    for r in bit_codes.nearest(index, index.where("vec_id % 20 = 0 or vec_id > 5000"), k=10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert found.pop(5005) == [(5006, 5.0)] and found.pop(5006) == [(5005, 5.0)]
    ids, all_ = np.array(list(vectors)), np.array(list(vectors.values()))
    caught = 0
    assert set(found) == {i for i in vectors if i % 20 == 0}
    for query, own in found.items():
        scores = np.where(ids == query, -np.inf, all_ @ vectors[query])
        caught += len({i for i, _ in own} & set(ids[np.lexsort((ids, -scores.round(9)))[:10]].tolist()))
        assert len(own) == 10 and own == sorted(own, key=lambda x: (-x[1], x[0]))
        assert np.allclose([s for _, s in own], [vectors[query] @ vectors[i] for i, _ in own])
    assert caught >= 0.97 * 10 * len(found)
    assert bit_codes.nearest(bit_codes.build_index(df.limit(0)), index.limit(0)).count() == 0
