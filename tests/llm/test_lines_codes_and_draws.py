"""Line removal, vector codes and importance draws against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import uuid
import zlib
from collections import Counter

import numpy as np
import pytest

from pitchlens.llm import codes, importance, lines, queries

TEXTS = [None, "", "\n", " \t\n\r\n", "a\nA \n\ta\nb", "B\n\nb\x0b", "no repeats here\n", "é\nÉ", "\x00\nx", "a b c " * 300 + "\nlast"]


def with_shared_lines(n: int, seed: int) -> list[str | None]:
    rng = random.Random(seed)
    pool = ["Home | About", " home | about\t", "subscribe", "x", "", *(f"line {k}" for k in range(60))]
    return TEXTS + ["\n".join(rng.choice(pool) for _ in range(rng.randint(1, 12))) for _ in range(n)]


def keys(text):
    bare = lambda line: re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\Z", "", line)
    return [re.sub("[A-Z]", lambda m: m[0].lower(), bare(line)) for line in (text or "").split("\n")]


def plainly_cleaned(all_texts, texts, least):
    count = Counter(k for t in all_texts for k in set(keys(t)))
    out = []
    for text in texts:
        own = (text or "").split("\n")
        kept = [line for line, k in zip(own, keys(text)) if not k or count[k] < least]
        out.append((len(own), len(own) - len(kept), "\n".join(kept)))
    return out


def cleaned(index, docs):
    return [tuple(r)[1:] for r in sorted(lines.without_common_lines(index, docs).collect())]


def test_common_lines_go_and_come_back_with_deletions(spark, documents, monkeypatch):
    monkeypatch.setattr(lines, "GROUP_CHARS", 2000)
    first, second = with_shared_lines(150, 1), with_shared_lines(80, 2)
    one, two = documents(first), documents(second)
    index = lines.add_documents(lines.empty_index(spark, 12), one)
    assert cleaned(index, one) == plainly_cleaned(first, first, 12)
    both = lines.add_documents(index, two)
    assert cleaned(both, two) == plainly_cleaned(first + second, second, 12)
    again = lines.delete_documents(both, one)
    assert cleaned(again, two) == plainly_cleaned(second, second, 12)
    none = lines.delete_documents(again, two)
    assert cleaned(none, two) == plainly_cleaned([], second, 12)
    with pytest.raises(ValueError, match="deleted from more documents"):
        lines.delete_documents(none, two)


def test_filters_are_dealt_anew_when_common_lines_outgrow_them(spark, documents, monkeypatch):
    monkeypatch.setattr(lines, "SHARD_LINES", 8)
    texts = with_shared_lines(200, 3)
    index = lines.add_documents(lines.empty_index(spark, 3), documents(texts))
    assert index.shards > 8
    assert cleaned(index, documents(texts)) == plainly_cleaned(texts, texts, 3)


def test_a_task_tests_the_lines_of_few_documents_however_many_there_are(spark, documents, monkeypatch, tmp_path):
    monkeypatch.setattr(lines, "GROUP_CHARS", 500)
    passing = lines._passing

    def noted(filters, asked):
        (tmp_path / uuid.uuid4().hex).write_text(str(asked.num_rows))
        return passing(filters, asked)

    monkeypatch.setattr(lines, "_passing", noted)
    texts = with_shared_lines(600, 4)
    docs = documents(texts)
    assert cleaned(lines.add_documents(lines.empty_index(spark, 12), docs), docs) == plainly_cleaned(texts, texts, 12)
    sizes = [int(file.read_text()) for file in tmp_path.iterdir()]
    assert sum(sizes) > 2000 and max(sizes) < sum(sizes) / 4


def test_no_documents_have_no_lines(spark, documents):
    docs = documents(["x"]).where("doc_id < 0")
    assert lines.without_common_lines(lines.add_documents(lines.empty_index(spark), docs), docs).count() == 0


def test_cuckoo_filter_forgets_only_what_is_removed():
    digests = np.random.default_rng(5).integers(0, 1 << 64, (1200, 2), np.uint64)
    table = lines.CuckooFilter(256)  # 512 places, so that most are moved to the overflow
    table.add(digests[:600])
    assert table.contains(digests[:600]).all()
    table.remove(digests[:300])
    table = lines.CuckooFilter(256, table.packed())
    assert table.contains(digests[300:600]).all()
    assert table.contains(digests[600:]).mean() < 0.02 and table.contains(digests[:300]).mean() < 0.02
    table.remove(digests[300:600])
    assert not table.table.any() and not table.overflow


def plain_codes(rows):
    """Codebooks, codes and errors by comparing every part with every entry."""
    kept = sorted((i, np.floor(4096 * np.array(v, float)).astype(int).reshape(8, -1)) for i, v in rows)
    books = [[v[p] for _, v in kept[:16]] for p in range(8)]
    near = lambda part, book: min((int(((part - e) ** 2).sum()), n) for n, e in enumerate(book))
    for _ in range(6):
        for p, book in enumerate(books):
            own = [near(v[p], book)[1] for _, v in kept]
            books[p] = [sum(v[p] for (_, v), o in zip(kept, own) if o == n) // own.count(n) if n in own else e for n, e in enumerate(book)]
    found = {i: [near(v[p], books[p]) for p in range(8)] for i, v in kept}
    return np.array(books), {i: (bytes(n for _, n in f).hex(), sum(d for d, _ in f)) for i, f in found.items()}


@pytest.mark.parametrize("n", [0, 5, 400])
def test_codes_equal_plain_search(spark, tmp_path, n):
    rng = np.random.default_rng(2)
    good = [(k, rng.normal(0, 0.2, 16).round(2).tolist(), int(k % 3) or None) for k in range(n)]
    good += [(1000 + k, good[k][1], 7) for k in range(n // 4)]
    bad = [(2000, None, 1), (2001, [float("nan")] * 16, 1), (2002, [None] * 16, 1), (2003, [], 1), (2004, [float("inf")] * 16, 1), (2005, [1e30] * 16, 1)]
    table = spark.createDataFrame(good + bad, "vec_id long, embedding array<double>, label int").repartition(4)
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = queries.vector_codes(spark, str(tmp_path)).collect()
    if not n:
        assert rows == []
        return
    books, expected = plain_codes([r[:2] for r in good])
    assert {r.vec_id: (r.code, r.error) for r in rows} == expected
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    by_label = Counter()
    for i, _, label in good:
        by_label[label] += expected[i][1]
    labels = {i: label for i, _, label in good}
    assert all(r.label_error == by_label[labels[r.vec_id]] and r.codebooks_sha256 == digest for r in rows)


def test_cells_remember_few_entries_of_many():
    rng = np.random.default_rng(3)
    memo = codes.CellMemo(rng.integers(-900, 900, (16, 2)))
    parts = rng.integers(-900, 900, (5000, 2))
    memo.nearest(parts)
    known = len(memo.cells)
    assert known < 500 and memo.useful.mean() < 0.5
    entry, distance = memo.nearest(parts)
    assert len(memo.cells) == known
    every = ((parts[:, None] - memo.codebook) ** 2).sum(2)
    assert (entry == every.argmin(1)).all() and (distance == every.min(1)).all()


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[k:k + n]).encode()) % 10000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def test_draw_equals_plain_counts(spark, documents, monkeypatch):
    monkeypatch.setattr(importance, "CHARS_AT_ONCE", 3000)
    rng = random.Random(4)
    words = ["Ünï", "the", "a", "x1", "word", "Long" * 30, "z" * 70_000, "\x00", "-"]
    odd = [None, "", "\n\n", "one", "a\nb\nc", "a b\nc\n\nd e f g h\ni", "a\r\nb\x85c d e"]
    texts = odd + ["".join(rng.choice(words[:6] * 20 + words) + rng.choice("   \n,") for _ in range(rng.randint(0, 60))) for _ in range(400)]
    target = ["a word of the x1", "x1 the\nthe a", None, "Ünï ünï"]
    source, wanted = Counter(b for t in texts for b in features(t)[1]), Counter(b for t in target for b in features(t)[1])
    all_source, all_wanted = source.total() + 10000, wanted.total() + 10000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * all_source / ((source[b] + 1) * all_wanted)))
    expected, able = {}, []
    for n, text in enumerate(texts):
        size, own = features(text)
        h = int(hashlib.sha256(f"42:{n}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own))
        expected[n] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        able += [(-expected[n][2], n)] if size >= 20 else []
    for rank, (_, n) in enumerate(sorted(able)[:5 * len(able) // 100]):
        expected[n][3] = rank + 1
    got = importance.importance_draw(documents(texts), spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r.doc_id: list(r)[1:] for r in got.collect()} == expected


def test_draw_from_no_documents(spark, documents):
    docs = documents(["x"])
    assert importance.importance_draw(docs.where("doc_id < 0"), docs).count() == 0
    assert [r["rank"] for r in importance.importance_draw(docs, docs.where("doc_id < 0")).collect()] == [None]
