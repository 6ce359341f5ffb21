import os
import random

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Python workers import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, key string, section int, `copies.n` int"


def made_up_documents():
    """Invented texts in two invented languages, with copies, gaps and odd rows."""
    rng = random.Random(3)
    words = {"xx": ["".join(rng.choices("abdeiknorst", k=rng.randint(2, 7))) for _ in range(300)],
             "yy": ["".join(rng.choices("çèuvwxyzlmop", k=rng.randint(2, 7))) for _ in range(300)]}
    texts = []
    for i in range(220):
        lang = "xx" if i % 3 else "yy"
        text = rng.choice(["  ", "", "\n"]).join([" ".join(rng.choices(words[lang], k=rng.choice([1, 2, 3, 30, 200])))
                                                for _ in range(3)])
        texts.append((text, lang))
    base = texts[5][0] + " " + " ".join(rng.choices(words["xx"], k=400))
    texts += [(base, "xx")] * 30  # exact copies
    texts += [(base.replace(" ", "  ", 1), "xx"), (base + " end", "xx"), ("new " + base, "xx")]
    texts += [(None, None), (None, "xx"), ("", "xx"), (" \t\n", "yy"), ("12 + 34 = 46 !!", "xx"), ("a", "xx"),
              ("x" * 30_000, "xx"), ("é　漢字 <|endoftext|> \x1c\x85 z  ", None), ("ab " * 40_000, "xx")]
    rows = [(i, text, lang, [None, "big", "a", "b", "ß"][min(i % 9, 4)], None, "clash", "clash", 1, 1)
            for i, (text, lang) in enumerate(texts)]
    return rows + [rows[0]]  # one row twice


@pytest.fixture(scope="session")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs"))
    spark.createDataFrame(made_up_documents(), SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    return spark.read.parquet(f"{path}/documents.parquet")


@pytest.fixture(scope="session")
def rows(docs):
    return [(row["doc_id"], row["text"], row["lang"], row["source"]) for row in docs.collect()]


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.where("doc_id < 0")


@pytest.fixture(scope="session")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
