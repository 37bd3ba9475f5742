import random

import pytest


@pytest.fixture(scope="session")
def odd_texts():
    """Invented texts: null, empty, white space only, repeats, near copies, one very long text, shared
    passages and personal data made up for the test."""
    draw = random.Random(7)
    syllables = ["the", "ing", "on", "er", "éa", "ch", "ó", "st", "ti", "wh"]
    words = ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(4000)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    shared, base = prose(60), prose(300)
    near = base.split()
    near[150] = "changed"
    return [None, "", " \t\n", "a", prose(200), prose(200), base, base, base, " ".join(near), base + " ", shared, f"{prose(50)}\n{shared}\t{prose(40)}",
            f"{prose(30)} {shared}  {shared}", prose(40000), "x" * 5000, "ab " * 400, "漢字 ½ <|endoftext|> don't  stop now", "123 456 !!", None, "a",
            f"{prose(5)} mail me.you+1@mail.example.com, 10.0.0.255 or 999.1.1.1; +1 (555) 010-9999 and 4111 1111 1111 1111. {prose(5)}",
            *(prose(draw.randint(1, 400)) for _ in range(40))]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts as a table of several partitions, with other columns whose names operators use."""
    rows = [(i, t, "xx", None, i * 10, "n") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, block string, score double, row long, local string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")
