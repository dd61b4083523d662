"""Small tables, made up for these tests, with odd rows of every kind."""

import random

import pytest

WORDS = "the of and to in that with for plain river stone garden window market winter letter silver music paper".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + (str(draw.randrange(400)) if draw.random() < 0.5 else "") for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    shared = prose(1, 120)
    texts = [
        None, "", "   \n", "word", "two words", prose(2, 200), prose(2, 200), prose(2, 199) + " changed",
        prose(3, 90) + " " + shared + " " + prose(4, 90), shared + "\n" + prose(5, 70), "ab" * 500, "é" * 450 + prose(6, 20),
        prose(7, 30_000), "A\tB\x0bC\x0cD\r\nE\x1cF", "line one\nline one\nline two\n" * 30, "# $ % & * | < >" * 20, prose(8, 60) + " <|endoftext|> x",
    ]
    rows = [(i, t, "en", None if i % 7 == 3 else f"s{i % 3}", len(t or ""), i) for i, t in enumerate(texts)]
    rows += [rows[5], rows[0], (None, "no id but some words here", None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size long").repartition(3)


@pytest.fixture(scope="session")
def unique_documents(documents):
    return documents.where("doc_id is not null").dropDuplicates(["doc_id"])
