"""Repeated passages and near-duplicates against plain versions that compare everything."""

from collections import Counter

import xxhash

import corpus_pipeline
from pawstar.llm import long_passages, simhash, suffix_dedup


def repeated_bytes(texts: list[bytes], length: int) -> list[set[int]]:
    heads = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    return [{j for i in range(len(t) - length + 1) if heads[t[i : i + length]] > 1 for j in range(i, i + length)} for t in texts]


def test_repeated_passages_match_a_comparison_of_all_windows(documents):
    rows = [(r.key, (r.text or "").encode()) for r in documents.select(suffix_dedup.text_key().alias("key"), "text").collect()]
    found = {r.key: r for r in suffix_dedup.repeated_passages(documents, 150).collect()}
    for (key, text), marked in zip(rows, repeated_bytes([t for _, t in rows], 150)):
        spans = found[key].spans if key in found else []
        assert {j for s in spans for j in range(s.start, s.end)} == marked
        if key in found:
            assert bytes(found[key].kept) == bytes(b for j, b in enumerate(text) if j not in marked)


def test_ranges_agree_with_one_sort(documents, monkeypatch):
    whole = {r.key: r.spans for r in suffix_dedup.repeated_passages(documents, 150).collect()}
    monkeypatch.setattr(suffix_dedup, "RANGE_SUFFIXES", 50)
    monkeypatch.setattr(suffix_dedup, "CHUNK", 700)
    monkeypatch.setattr(suffix_dedup, "PACK_BYTES", 3000)
    assert {r.key: r.spans for r in suffix_dedup.repeated_passages(documents, 150).collect()} == whole


def test_cut_texts_stay_valid_and_all_rows_remain(documents):
    cut = suffix_dedup.remove_repeated_passages(documents, 151)
    assert cut.columns == documents.columns
    assert cut.count() == documents.count()
    assert suffix_dedup.remove_repeated_passages(documents.limit(0), 150).count() == 0


def test_long_passages_match_a_comparison_of_all_strings_of_words(documents):
    rows = [r.text or "" for r in documents.select("text").collect()]
    strings = [[" ".join(w[i : i + 51]) for i in range(len(w) - 50)] for w in (t.split(" ") for t in rows)]
    times = Counter(s for own in strings for s in own)
    plain = {t for t, own in zip(rows, strings) if "\n" not in t and any(times[s] > 1 for s in own)}
    cut = Counter(r.text or "" for r in long_passages.remove_long_passages(documents).collect())
    assert sum(cut.values()) == len(rows) and len(plain) > 2
    assert not plain & set(cut)
    assert {t for t, own in zip(rows, strings) if "\n" not in t} - plain <= set(cut)


def test_passages_are_cut_by_their_number_of_words(spark):
    def words(mark: str, n: int) -> str:  # made-up words of four letters
        return " ".join(mark + chr(97 + i // 26) + chr(97 + i % 26) + "é"[: i % 2] for i in range(n))

    caught, short, other = words("c", 51), words("s", 50), words("o", 40)
    assert len(caught.encode()) < 300
    texts = [f"One. ({caught}), two {short} {other} end", f"Three {caught}. Four {other} {short} stop"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    left = [(r.text, r.n_chars) for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").orderBy("doc_id").collect()]
    expected = [f"One. two {short} {other} end", f"Three Four {other} {short} stop"]
    assert left == [(t, len(t)) for t in expected]


def plain_fingerprint(text) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(documents):
    for r in simhash.with_fingerprint(documents).collect():
        assert r.fingerprint % (1 << 64) == plain_fingerprint(r.text)


def components(values: list[int], radius: int) -> dict[int, int]:
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= radius and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_links_connect_what_all_pairs_connect(spark, monkeypatch):
    import random

    draw, values = random.Random(3), set()
    for _ in range(12):  # clouds of fingerprints, chained by one to three differing bits
        at = draw.getrandbits(64)
        for _ in range(40):
            at ^= sum(1 << b for b in draw.sample(range(64), draw.choice([1, 2, 3])))
            values.add(at)
    values |= {0, (1 << 64) - 1, 1 << 63, 3}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    prints = spark.createDataFrame(signed, "fingerprint long")
    for limit in (1000, 3):  # the second deals every shard out again
        monkeypatch.setattr(simhash, "MAX_SHARD", limit)
        groups = {r.node % (1 << 64): r.component for r in simhash.connected_components(simhash.similar_fingerprints(prints, 2)).collect()}
        expected = components(sorted(values), 2)
        together = {}
        for v in values:
            together.setdefault(expected[v], set()).add(groups.get(v, v))
        assert all(len(names) == 1 for names in together.values())
        assert len({next(iter(n)) for n in together.values()}) == len(together)


def test_one_document_of_each_group_stays(documents):
    groups = {(r.doc_id, r.text_hash): r.component_id for r in simhash.near_duplicate_groups(documents).collect()}
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted({c for c in groups.values() if c is not None})
    assert simhash.drop_near_duplicates(documents.limit(0)).count() == 0
