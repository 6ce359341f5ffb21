import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from leasebook.llm.queries import benchmark_search
from leasebook.llm.ranked_search import RANKED_SEARCH_SQL, ranked_search
from leasebook.llm.spelling_variants import near_pairs, spelling_variants
from leasebook.llm.warc import Bundle, page_archives, read_archives, read_record, write_archives
from tests.oracle import assert_same


def table(df):
    return Counter(tuple(row) for row in df.collect())


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best_by_scores_of_all(rows, items, k):
    counts = [(row[0], Counter(terms(row[1]))) for row in rows]
    n_docs, n_all = sum(bool(found) for _, found in counts), sum(found.total() for _, found in counts)
    holding = Counter(term for _, found in counts for term in found)
    want = Counter()
    for item_id in {item_id for item_id, _ in items}:
        wanted = {term for i, text in items if i == item_id for term in terms(text)}
        scores = []
        for doc_id, found in counts:
            norm = 10 + 90 * found.total() * n_docs // n_all
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10**9 * found[t] // (1000 * found[t] + 8 * norm)) for t in wanted if t in found)
            if score > 0:
                scores.append((-score, doc_id))
        want.update((item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1))
    return want


def test_ranked_search_equals_scoring_every_document(spark, docs, rows, nothing):
    rng = random.Random(5)
    texts = [" ".join(rng.sample((rows[i][1] or "").split() or ["x"], 1) * 2 + (rows[i + 1][1] or "").split()[:12])
             for i in range(0, 150, 5)]
    items = [*enumerate(texts), (3, texts[3]), (3, "a second row of one item"), (40, None), (41, " ., "), (42, "nowhereseen"),
             (43, rows[222][1]), (44, "漢字 É ab")]
    bench = spark.createDataFrame([(*item, 1) for item in items], "item_id long, text string, rank int")
    want = best_by_scores_of_all(rows, items, 7)
    assert table(ranked_search(docs, bench, k=7)) == want and len(want) > 150
    assert ranked_search(nothing, bench).count() == ranked_search(docs, bench.where("item_id > 99")).count() == 0


def test_benchmark_search_matches_sql(spark, sf_dir):
    assert assert_same(benchmark_search(spark, sf_dir), RANKED_SEARCH_SQL, sf_dir) > 0


def test_documents_without_an_id_rank_last_among_equals(spark):
    docs = spark.createDataFrame([(None, "red kite"), (7, "red kite"), (2, "red kite"), (3, "blue")], "doc_id long, text string")
    found = ranked_search(docs, spark.createDataFrame([(1, "kite")], "item_id long, text string"))
    assert [r["doc_id"] for r in sorted(found.collect(), key=lambda r: r["rank"])] == [2, 7, None]


def differ_by_one_letter(a, b):
    short, long = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_near_pairs_equal_comparing_all_words():
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("abcé", k=rng.randint(2, 9))) for _ in range(600)} | {"a" * n for n in (5, 6, 7, 8)})
    every = np.ones(len(words), bool)
    found = Counter(tuple(sorted((words[a], words[b]))) for a, b in zip(*near_pairs(words, every, every)))
    assert found == Counter((a, b) for a in words for b in words if a < b and differ_by_one_letter(a, b))


@pytest.mark.parametrize("block_words", [30_000, 40])
def test_spelling_variants_equal_brute_force(spark, nothing, monkeypatch, block_words):
    monkeypatch.setattr("leasebook.llm.spelling_variants.BLOCK_WORDS", block_words)
    rng = random.Random(2)
    stems = ["".join(rng.choices("abeé", k=rng.randint(5, 9))) for _ in range(25)]
    texts = []
    for stem in stems:  # invented words with invented misspellings
        at = rng.randrange(len(stem))
        shorter = stem[:at] + stem[at + 1:]
        for word, n in ((stem, 150), (shorter, 28), (shorter + "o", 5), (stem[:at] + "b" + stem[at:], 5), (stem[:at] + "e" + stem[at + 1:], 5)):
            texts += [f"{word.upper()},{word}-{word}1"] * (n // 3) + [word] * (n % 3)
    texts += [None, "", "x" * 50_000, " ".join(["É" * 6] * 5), "kurz 123"]
    docs = spark.createDataFrame([(text, "clash") for text in texts], "text string, word string")
    n = Counter(word for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    n = {word: count for word, count in n.items() if len(word) >= 6 and count >= 5}
    near = {word: [other for other in n if differ_by_one_letter(word, other)] for word in n}
    form = {word: min(near[word], key=lambda x: (-n[x], x), default=None) for word in n}
    form = {word: other for word, other in form.items() if other and n[other] >= 5 * n[word]}

    def root(word):
        return root(form[word]) if word in form else word

    want = Counter((word, form.get(word), root(word), n[word], len(near[word]), n.get(form.get(word))) for word in n)
    assert table(spelling_variants(docs)) == want
    assert any(other in form for other in form.values())  # some chains are longer than one step
    assert spelling_variants(nothing).count() == 0


def made_up_pages():
    rng = random.Random(4)
    page = lambda: "<p>" + " ".join(rng.choices(["näh", "ab", "漢", "x\r\n\r\ny"], k=rng.choice([3, 60, 900]))) + "</p>"
    pages = [(i, f"http://a.example/{i}", page()) for i in range(60)]
    copied = "<p>" + "copied " * 40 + "</p>"
    pages += [(i, "http://b.example/\r\nX: 1", copied) for i in range(90, 60, -1)]
    return pages + [(100, None, None), (101, "u", ""), (102, "u", "short"), (103, "u", "short"), (104, "u", "é" * 2_000_000),
                    (61, "http://b.example/", copied), (None, "u", copied), (None, "u", "only " * 50), (None, "u", "only " * 50)]


def described(pages):
    first = {}
    for page_id, _, html in pages:
        if len((html or "").encode()) >= 100 and page_id is not None:
            first[html] = min(page_id, first.get(html, page_id))
    out = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        other = first.get(html) if first.get(html) != page_id else None
        out[page_id, len(payload), hashlib.sha256(payload).hexdigest(), "response" if other is None else "revisit", other] += 1
    return out


def test_page_archives_give_every_page_back(spark, tmp_path):
    pages = made_up_pages()
    df = spark.createDataFrame([(*page, "clash") for page in pages], "page_id long, url string, html string, digest string").repartition(3)
    records = write_archives(df, f"file://{tmp_path}/archives")
    assert table(read_archives(records)) == described(pages)
    html = {page_id: text or "" for page_id, _, text in pages}
    for row in records.where("page_id is not null").collect():
        record = read_record(row["path"], row["frame"], row["offset"])
        assert record.page_id == row["page_id"]
        if record.record_type == "response":
            assert record.payload == html[record.page_id].encode()
        else:
            assert record.payload is None and html[record.refers_to] == html[record.page_id]
    assert max(len(Bundle(row["path"]).places) for row in records.select("path").distinct().collect()) > 1
    assert page_archives(df.where("page_id < 0")).count() == 0
