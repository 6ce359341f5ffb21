import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from leasebook.llm.embedding_links import embedding_links, linked_pairs
from leasebook.llm.mixing import mixture
from leasebook.llm.shards import byte_shards


def expected_targets(sizes):
    """Reshare what exceeds three times a source's size until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        open_weight = sum(w for s, w in weight.items() if s not in full)
        target = {s: 3 * sizes[s] if s in full else rest * weight[s] / open_weight for s in order}
        over = {s for s in order if s not in full and target[s] > 3 * sizes[s] + 1e-9}
        if not over:
            return target
        full |= over


def test_mixture(docs, rows, nothing):
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes, taken, largest = Counter(), Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += words(text)
        largest[source] = max(largest[source], words(text))
    targets, source_of = expected_targets(sizes), {doc_id: source for doc_id, _, _, source in rows}
    got = mixture(docs).collect()
    assert Counter((r["doc_id"], r["size"]) for r in got) == Counter((i, words(text)) for i, text, *_ in rows)
    for r in got:
        source = source_of[r["doc_id"]]
        assert r["source_size"] == sizes[source] and abs(r["target"] - targets[source]) < 1e-6 * max(1, targets[source])
        assert 0 <= r["copies"] <= 3 and r["taken"] == r["copies"] * r["size"]
        taken[source] += r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 2 * largest[s] for s in sizes)
    assert Counter(map(tuple, mixture(docs.repartition(7)).collect())) == Counter(map(tuple, got))
    assert mixture(nothing).count() == 0 and {r["target"] for r in mixture(docs.where("text is null")).collect()} == {0.0}


def test_byte_shards(docs, rows, nothing):
    got = byte_shards(docs.where("doc_id not in (259, 261)"), shards=16).collect()  # without the two huge texts
    want = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows if i not in (259, 261))
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == want
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert sorted(sizes) == list(range(16)) and max(sizes.values()) - min(sizes.values()) <= 4 * max(r["size"] for r in got)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert byte_shards(nothing, shards=16).count() == 0
    assert byte_shards(docs, target_bytes=10**9).agg({"shard": "max"}).first()[0] == 0


def test_sources_with_a_common_beginning_part(spark):
    rows = [(i, f"text {i:04}", None, f"common_crawl_{'ab'[i % 2]}") for i in range(400)]
    got = byte_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), shards=2).collect()
    assert {(r["doc_id"] % 2, r["shard"]) for r in got} in ({(0, 0), (1, 1)}, {(0, 1), (1, 0)})


def test_linked_pairs_are_exact():
    rng = np.random.default_rng(2)
    a = rng.normal(size=(300, 48))
    b = a[rng.integers(0, 300, 400)] + rng.normal(size=(400, 48)) * 0.2 * rng.random((400, 1))
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    found = {(int(i), int(j)) for x, y in linked_pairs(a, b, 0.98) for i, j in zip(x, y)}
    assert found == set(zip(*(x.tolist() for x in np.nonzero(a @ b.T >= 0.98)))) and len(found) > 50


def test_embedding_links(spark):
    rng = np.random.default_rng(5)
    centres, data = rng.normal(size=(12, 16)), []
    for i in range(260):
        v = centres[i % 12] + rng.normal(size=16) * 0.12
        data.append([i, [float(np.float32(x)) for x in v], i % 3])
    for i in range(260, 300):
        data.append([i, data[7][1], 1])  # copies
    inf, nan = float("inf"), float("nan")
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [inf] + [1.0] * 15, [nan] + [1.0] * 15, [1.0, 0.0], [2.0, 0.0]]
    data += [[300 + i, v, 1] for i, v in enumerate(odd)] + [[320, data[7][1], None], [321, data[7][1], None]]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<float>, label int")
    good = {i: (label, np.array(v, float)) for i, v, label in data
            if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    near = defaultdict(set)
    for a, (label, v) in good.items():
        for b, (other, w) in good.items():
            if a != b and label == other and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                near[a].add(b)
    want = Counter()
    for i, *_ in data:
        seen, stack = {i}, [i]
        while stack:
            for y in near[stack.pop()] - seen:
                seen.add(y)
                stack.append(y)
        want[i, len(near[i]), min(seen), min(seen) == i] += 1
    for tile_rows in (2048, 20):
        assert Counter(map(tuple, embedding_links(frame, tile_rows=tile_rows).collect())) == want
    assert embedding_links(frame.where("vec_id < 0")).count() == 0


def test_embeddings_of_any_length_link(spark):
    rows = [(1, [1e200, 2e200], 1), (2, [1e-200, 2e-200], 1), (3, [1e200, -2e200], 1)]
    found = embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {tuple(r) for r in found} == {(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)}


def test_pipeline_stages_take_effect(spark, docs, tokenizers, tmp_path):
    benchmark = [(1, " ".join(docs.where("doc_id = 50").first()["text"].split()[:300]))]
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    folder, left, kept = str(tmp_path), docs, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, left, folder).write.parquet(f"{tmp_path}/{name}")
        left = spark.read.parquet(f"{tmp_path}/{name}")
        assert left.schema == docs.schema
        kept.append({row["doc_id"] for row in left.select("doc_id").collect()})
    languages, singles, clean, mixed = kept
    assert {253, 254, 255, 256, 257} & languages == set() and 258 in languages
    assert 220 in singles and singles & set(range(221, 250)) == set()
    assert 50 in singles and singles - clean == {50} and mixed <= clean
    assert corpus_pipeline.run(spark, folder).count() == left.count()


def test_pipeline_stages_tell_rows_with_equal_or_no_ids_apart(spark, tmp_path):
    # Texts made up for this test.
    words = lambda start, n=60: " ".join(f"w{i}x" for i in range(start, start + n))
    spark.createDataFrame([(1, words(5000))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = lambda stage, rows: Counter((r["doc_id"], r["text"]) for r in stage(
        spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), str(tmp_path)).collect())
    rows = [(1, words(0), "xx", "a"), (1, "12 34", "xx", "a"), (None, "56", "xx", "a"), (None, words(100), "xx", "a")]
    assert left(corpus_pipeline.keep_languages, rows) == Counter([(1, words(0)), (None, words(100))])
    rows = [(i, words(0), "xx", "a") for i in (7, 3, 3, 3, None, None)] + [(None, words(100), "xx", "a")] * 3 + [(3, words(200), "xx", "a")]
    assert left(corpus_pipeline.drop_near_duplicates, rows) == Counter([(3, words(0)), (None, words(100)), (3, words(200))])
    rows = [(1, words(0), "xx", "a"), (1, words(5000), "xx", "a"), (None, words(5000), "xx", "a"), (None, words(0), "xx", "a")]
    assert left(corpus_pipeline.drop_benchmark_leaks, rows) == Counter([(1, words(0)), (None, words(0))])
    rows = [(None if i % 2 else 5, words(i, 10), "xx", "ab"[i > 40]) for i in range(240)]
    mixed, targets = Counter(), expected_targets({"a": 410, "b": 1990})
    for (_, text), n in left(corpus_pipeline.mix_sources, rows).items():
        mixed["ab"[int(text[1:text.index("x")]) > 40]] += 10 * n
    assert all(abs(mixed[s] - targets[s]) <= 20 for s in targets)


def test_pipeline_fills_in_missing_languages(spark, docs, tmp_path):
    odd = docs.where("doc_id < 220").withColumns({"lang": F.expr("if(doc_id % 5 = 0, null, lang)"), "_metadata": F.lit(1), "lang_pred": F.lit("x")})
    odd.write.parquet(f"{tmp_path}/odd.parquet")
    odd = spark.read.parquet(f"{tmp_path}/odd.parquet")
    kept = corpus_pipeline.keep_languages(spark, odd, str(tmp_path))
    assert kept.schema == odd.schema
    was = {r["doc_id"]: r["lang"] for r in docs.collect()}
    long = [(r["lang"], was[r["doc_id"]]) for r in kept.collect() if len(r["text"]) > 40]
    assert len(long) > 100 and sum(a == b for a, b in long) >= 0.99 * len(long)
    assert corpus_pipeline.drop_near_duplicates(spark, odd, str(tmp_path)).schema == odd.schema


def test_pipeline_keeps_texts_without_any_labels(spark, tmp_path):
    rows = [(1, "some words"), (None, "漢字"), (3, None), (4, "12 + 3"), (5, "")]
    docs = spark.createDataFrame([(*row, None) for row in rows], "doc_id long, text string, lang string")
    assert {r["text"] for r in corpus_pipeline.keep_languages(spark, docs, str(tmp_path)).collect()} == {"some words", "漢字"}
