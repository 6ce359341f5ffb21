import os
import random
import re
import struct
import unicodedata
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import xxhash
from tokenizers import Tokenizer

from leasebook.llm import languages
from leasebook.llm.benchmark_leaks import benchmark_leaks, greedy_tiles
from leasebook.llm.fingerprints import near_duplicates, near_pairs
from leasebook.llm.languages import detect_languages, learn_languages
from leasebook.llm.licenses import Scanner, license_scan
from leasebook.llm.personal_data import personal_data
from leasebook.llm.token_counts import token_counts
from leasebook.llm.token_files import Encoder, open_shard, read_sequence, read_token_files, token_files, write_token_files


def table(df):
    return Counter(tuple(row) for row in df.collect())


def test_token_files_hold_every_document_in_order(docs, rows, nothing, tokenizers):
    file = os.path.join(tokenizers, "byte_bpe_50k.json")
    tokenizer, want, start = Tokenizer.from_file(file), Counter(), 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want[doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))] += 1
        start += len(ids)
    assert table(token_files(docs, file)) == want
    assert token_files(nothing, file).count() == 0


def test_token_sequences_are_equal_long_slices(docs, tokenizers, tmp_path):
    file = os.path.join(tokenizers, "byte_bpe_50k.json")
    shards = write_token_files(docs, file, 2, f"file://{tmp_path}/tokens", sequence_length=64)
    assert read_token_files(shards).count() == docs.count()
    for shard in shards.collect():
        sequences, listed = open_shard(shard["path"])
        all_rows = sequences.read_all()
        ids, real, ends = (np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in column.chunks])
                           for column in all_rows.columns)
        assert all_rows.schema.field("input_ids").type.list_size == 64 and len(ids) == 64 * len(all_rows)
        assert real.sum() == shard["n_tokens"] and real[:shard["n_tokens"]].all()
        assert (np.flatnonzero(ends) + 1 == np.cumsum(listed["n_tokens"].to_numpy())).all()
        for i in {0, len(all_rows) // 2, len(all_rows) - 1}:
            one = [part.to_numpy(zero_copy_only=False) for part in read_sequence(sequences, i)]
            assert all((part == whole[64 * i:64 * i + 64]).all() for part, whole in zip(one, (ids, real, ends)))


def test_token_encoder_keeps_its_ids_when_it_forgets(rows, tokenizers, monkeypatch):
    monkeypatch.setattr("leasebook.llm.token_files.KNOWN_PIECES", 300)
    file = os.path.join(tokenizers, "byte_bpe_50k.json")
    encoder, tokenizer = Encoder(file), Tokenizer.from_file(file)
    texts = [text or "" for _, text, *_ in rows] + ["one, two, one. two! é, A, ,, ?. x.. don't. 5. a\u0301, ßa;"]
    for start in range(0, 2 * len(texts), 7):
        some = (texts * 2)[start:start + 7]
        ids, lengths = encoder.encode(some)
        want = [tokenizer.encode(text, add_special_tokens=False).ids for text in some]
        assert lengths.tolist() == [len(x) for x in want] and ids.tolist() == [i for x in want for i in x]


def test_token_encoder_learns_words_apart_from_marks(tokenizers):
    file = os.path.join(tokenizers, "byte_bpe_50k.json")
    encoder, tokenizer = Encoder(file), Tokenizer.from_file(file)
    # Made-up texts with uneven gaps and marks.
    texts = ["a bend%%% bend!!! bend.", "", " ", "  ", "a  b", "a   b", "a \n b", "a\n  b ", " a's b' ", "é, x\u3000 \u3000y  ", "\n a"]
    ids, lengths = encoder.encode(texts)
    want = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert ids.tolist() == sum(want, []) and lengths.tolist() == [len(w) for w in want]
    assert " bend" in encoder.known


def test_token_counts_equal_the_library(docs, rows, nothing, tokenizers):
    file = os.path.join(tokenizers, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    want = Counter()
    for doc_id, text, *_ in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        want[doc_id, len((text or "").encode()), n, n > 2048] += 1
    assert table(token_counts(docs, file)) == want
    assert token_counts(nothing, file).count() == 0


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reach(nodes, linked):
    """Smallest node each node reaches, by repeated search."""
    label = {}
    for node in sorted(nodes):
        stack = [node] * (node not in label)
        while stack:
            x = stack.pop()
            if x not in label:
                label[x] = node
                stack += [y for y in nodes if y not in label and linked(x, y)]
    return label


def test_near_duplicates_equal_brute_force(docs, rows, nothing):
    prints = {doc_id: fingerprint(text) for doc_id, text, *_ in rows}
    label = reach(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    want = Counter((doc_id, f"{prints[doc_id]:016x}", label[doc_id]) for doc_id, *_ in rows)
    assert table(near_duplicates(docs)) == want
    assert near_duplicates(nothing).count() == 0


def test_near_pairs_miss_nothing(spark):
    rng = np.random.default_rng(1)
    some = rng.integers(-2**63, 2**63 - 1, 40, np.int64).tolist() + [0, -1, -2**63, 2**63 - 1]
    flipped = [(x ^ 1 << int(rng.integers(0, 63)) ^ 1 << int(rng.integers(0, 63))) for x in some for _ in range(8)]
    values = sorted({*some, *flipped})
    found = near_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long")).distinct()
    apart = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert table(found) == Counter((a, b) for a in values for b in values if a < b and apart(a, b) <= 2)


def test_cells_of_fingerprints_are_never_broadcast(spark):
    """A fingerprint lies in up to 33 cells, and few fingerprints look small enough to broadcast."""
    prints = spark.createDataFrame([(1,), (3,), (-9,)], "fingerprint long")
    assert "BroadcastHashJoin" not in near_pairs(prints)._jdf.queryExecution().executedPlan().toString()


def test_names_of_fingerprints_are_never_broadcast(docs):
    """They grow with the documents."""
    assert "BroadcastHashJoin" not in near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()


def test_languages_on_texts_not_learned_from(docs, rows, nothing):
    learned = learn_languages(docs.where("doc_id % 4 != 2"))
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in detect_languages(docs, learned).collect()}
    held = [(found[i][0], lang) for i, text, lang, _ in rows if i % 4 == 2 and i < 220 and len(text) > 40]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)
    for doc_id, text, *_ in rows:
        assert (found[doc_id][0] == "und") == (not any(x.isalpha() for x in text or ""))
        assert 0 <= found[doc_id][1] <= 1
    assert {r["lang_pred"] for r in detect_languages(docs, learn_languages(nothing)).collect()} == {"und"}


def test_profiles_equal_adding_up_every_sequence(monkeypatch):
    monkeypatch.setattr("leasebook.llm.languages.SEQUENCES", 50)
    rng = random.Random(8)
    texts = ["One two, one; TWO", "造", "怠 造", "", "12 3", "é\u0301 a", "".join(rng.choices("abcdeéœ漢 -", k=900))]
    vectors = languages._letter_vectors()[2]
    for text, got in zip(texts, languages.profiles(texts)):
        words = "".join(x if unicodedata.category(x)[0] == "L" else " " for x in text.lower()).split()
        places = [0, *(place for word in words for place in [*(1 + ord(x) % 4095 for x in word), 0])]
        want = sum((np.roll(vectors[a], 2) * np.roll(vectors[b], 1) * vectors[c] for a, b, c in zip(places, places[1:], places[2:])),
                   np.zeros(languages.DIMENSIONS))
        assert np.allclose(got, want / (np.linalg.norm(want) or 1), atol=1e-5) and got.any() == bool(words)


def test_tiles_cover_reordered_passages():
    item = list(range(30))
    assert sum(n for *_, n in greedy_tiles(item, [99, *item[15:], 98, *item[:15]], 5)) == 30
    assert greedy_tiles(item, [*item[:4], 99, *item[4:8]], 5) == []
    assert greedy_tiles([7] * 12, [7] * 40, 5) == [(0, 0, 12)]


def test_benchmark_leaks(spark, nothing):
    words = [f"w{i}" for i in range(40)]
    item, other = " ".join(words), " ".join(f"v{i}" for i in range(40))
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "too short"), (5, "")], "item_id long, text string")
    texts = {10: f"before {item} after", 11: " ".join(["so", *words[20:], "and", *words[:20]]).upper(), 12: " ".join(words[:30]),
             13: ", ".join(words), 14: "too short", 15: None, 16: "", 17: item + " " + other, 18: " ".join(reversed(words))}
    found = benchmark_leaks(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), benchmark)
    assert table(found.select("doc_id", "item_id")) == Counter([(10, 1), (11, 1), (13, 1), (14, 4), (17, 1), (17, 2)])
    assert benchmark_leaks(nothing, benchmark).count() == 0
    assert benchmark_leaks(nothing, benchmark.where("item_id < 0")).count() == 0


def test_short_items_are_found_whole(spark):
    # Made up for this test.
    items = [(1, "name that old tune"), (2, "who now"), (3, "tell me why")]
    texts = [(1, "They asked: name that OLD tune!"), (2, "name that tune"), (3, "Who, now?"), (4, "and who now or never"), (5, "why me tell me, why")]
    found = benchmark_leaks(*(spark.createDataFrame(rows, f"{name} long, text string") for rows, name in ((texts, "doc_id"), (items, "item_id"))))
    assert table(found) == Counter([(1, 1, 4, 1.0), (3, 2, 2, 1.0), (5, 3, 3, 1.0)])


def test_benchmark_leaks_equal_tiling_every_pair(spark):
    rng = random.Random(6)
    words = lambda n: [rng.choice("abcdefgh") for _ in range(n)]
    items = [(i, words(rng.choice([5, 8, 20, 40]))) for i in range(12)]
    texts = []
    for i in range(120):
        item, text = rng.choice(items)[1], words(rng.choice([3, 30, 200]))
        cut = rng.randrange(len(item))
        texts.append((i, [*text, *item[cut:], *words(i % 3), *item[:cut], *text[:9]]))
    want = Counter()
    for doc_id, text in texts:
        for item_id, item in items:
            n = sum(length for *_, length in greedy_tiles([ord(x) for x in item], [ord(x) for x in text], 5))
            if n >= 0.8 * len(item):
                want[doc_id, item_id, n, n / len(item)] += 1
    found = benchmark_leaks(*(spark.createDataFrame([(i, " ".join(x)) for i, x in rows], f"{name} long, text string")
                              for rows, name in ((texts, "doc_id"), (items, "item_id"))))
    assert table(found) == want and len(want) > 80


def test_benchmark_leaks_in_any_script(spark):
    # Sentences made up for this test.
    items = ["水在标准大气压下的沸点是多少度？", "日本で一番高い山は何ですか。", "เมืองหลวงของประเทศไทยคืออะไร", "«Où est né l’auteur» — demande Zoé…"]
    texts = [f"前文，{items[0]}后文", f"まず「{items[1]}」と聞く", f"ถามว่า{items[2]}ครับ", "où est né l'auteur, demande zoé", "水是什么？山在哪里？"]
    found = benchmark_leaks(*(spark.createDataFrame(list(enumerate(x)), f"{name} long, text string")
                              for x, name in ((texts, "doc_id"), (items, "item_id"))))
    assert table(found.select("doc_id", "item_id")) == Counter((i, i) for i in range(4))


def test_repeated_benchmark_rows_count_once(spark, monkeypatch):
    monkeypatch.setattr("leasebook.llm.benchmark_leaks.BLOCK_BYTES", 100)
    item = "one two three four five six"
    benchmark = spark.createDataFrame([(1, item)] * 50 + [(2, item)] * 2, "item_id long, text string")
    found = benchmark_leaks(spark.createDataFrame([(7, item)], "doc_id long, text string"), benchmark)
    assert table(found.select("doc_id", "item_id")) == Counter([(7, 1), (7, 2)])


PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def test_license_scan(spark, docs, nothing):
    # Texts made up for this test around well-known licence notices.
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this font and its files (the \"Software\"), to deal"
           " in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,"
           " distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do"
           " so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all"
           " copies or substantial portions of the Software.")
    texts = ["x Apache License\napache-license; MIT License", "CC BY-NC 4.0 cc by", mit, mit.replace("merge", "melt"), None, "", "éCC BY CC BY",
             "This work is licensed under the GNU General Public License, version 3.", "licensed under the terms of the GNU General Public License"]
    got = license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for row, text in zip(got, texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hits = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                if words[i:i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in hits] or [None]
        assert tuple(row)[:6] == (row["doc_id"], len(words), len(hits), min(places), max(places), ",".join(sorted({x for _, x in hits})))
    assert [row["labels"] for row in got][2:4] == ["mit-text", ""]
    assert got[7]["labels"] == "gpl,gpl-3.0" and got[8]["labels"] == "gpl"
    assert license_scan(docs).count() == docs.count() and license_scan(nothing).count() == 0


def test_published_license_notices():
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as"
           " published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    mpl = ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed"
           " with this file, You can obtain one at https://mozilla.org/MPL/2.0/.")
    scan = lambda text: Scanner().scan(text.encode())
    for name, version, label in (("General", "2", "gpl,gpl-2.0"), ("General", "3", "gpl,gpl-3.0"), ("Lesser General", "2.1", "lgpl-2.1"),
                                 ("Lesser General", "3", "lgpl-3.0"), ("Affero General", "3", "agpl-3.0")):
        found = scan(gnu.format(name, version))
        assert (found["labels"], found["score"]) == (label, 1.0)
    assert scan(mpl)["labels"] == "mpl-2.0"
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    names = """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    disclaimer = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
    assert scan(bsd + disclaimer)["labels"] == "bsd-2-clause,bsd-text"
    assert scan(bsd + names + disclaimer)["labels"] == "bsd-3-clause,bsd-text"
    assert (scan(bsd)["labels"], scan(bsd)["score"]) == ("bsd-text", 0.5)


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text):
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(x) <= 255 for x in v.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda v, d: 13 <= len(d) <= 19 and luhn(d)),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15)]
    return [(kind, m.start(), m.end()) for kind, pattern, good in rules for m in re.finditer(pattern, text or "")
            if good(m[0], re.sub("[^0-9]", "", m[0]))]


def test_personal_data(spark, docs, nothing):
    # Addresses and numbers made up for this test.
    texts = ["𝒳 mail a.b@c.example_d@e.example, 10.0.0.1 and 10.0.0.256; 1.2.3.4.5.6.7.8", "4111 1111 1111 1111 and 4111-1111-1111-1112", None, "",
             "+1 (555) 010-2030, call 555-010-2030 or (555) 010-9999 now", "a@b a@b.c.", "write to jane [at] mail [dot] com",
             "+1 (555) 010-2030" * 3, "010.000.000.0255 0000000000000", "x@y.z" + "a" * 20_000 + "@b.c", "a@b" + ".c" * 9_000, "1" * 20_000]
    texts += [" ".join([f"user{i}@mail.example 8.8.4.{i}"] * (i % 4)) for i in range(40)]
    frame = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (0, "another a@b.c"), (None, "a@b.c")], "doc_id long, text string")
    want, got = Counter(), personal_data(frame).collect()
    for row in frame.collect():
        spans = base_spans(row["text"])
        kinds, listed = Counter(kind for kind, *_ in spans), ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        want[row["doc_id"], *(kinds[k] for k in ("email", "ip", "card", "phone")), sha256(listed.encode()).hexdigest()] += 1
    assert Counter(tuple(row)[:6] for row in got) == want
    spans = defaultdict(str, {row["doc_id"]: row["spans"] for row in got})
    assert spans[4] == "phone:0:17,phone:24:36,phone:40:54" and spans[6].startswith("email:9:")
    assert personal_data(nothing).count() == 0 and personal_data(docs).count() == docs.count()


def test_the_classifier_decides_on_doubtful_spans(spark):
    """Every kind has a doubtful value that counts and one that does not.  All values are made up."""
    real = {"email": "write an email to ann [at] mill [dot] com", "ip": "the host 2001:db8::17 answered", "card": "paid by card 4111.1111.1111.1111 today",
            "phone": "call our phone 020 7946 0958 now"}
    false = {"email": "release x1 [at] serial [dot] zzz", "ip": "version 1::2 of the part", "card": "serial 9111.1111.1111.1110 of the order",
             "phone": "serial 00 11 22 33 44 of the order"}
    sure = ["email ann@mill.com", "from host 8.8.4.4", "credit card 4111 1111 1111 1111", "phone +44 20 7946 0958"]
    wrong = ["release a@b.zzz", "version 0.0.1.2", "serial 9111 1111 1111 1110", "order +0 00 11 22 33 44"]
    texts = [*real.values(), *false.values(), "phone 06 12 34 56 78", "card 4111\u20131111\u20131111\u20131111"] + (sure + wrong) * 12
    found = {r["doc_id"]: r["spans"] for r in personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i].split(":")[0] for i in range(4)] == list(real)
    assert [found[i] for i in range(4, 8)] == [""] * 4
    assert found[8] == "phone:6:20" and found[9] == "card:5:24"
