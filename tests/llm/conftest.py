"""Small corpora invented for the tests: near copies, shared passages, odd rows."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, key int"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(["ka", "lo", "mi", "été", "Ru", "s"], k=rng.randint(1, 3))) for _ in range(n)]


@pytest.fixture(scope="session")
def corpus(spark):
    """Rows with NULLs, empty and long texts, copies, near copies, shared passages and clashing column names."""
    rng = random.Random(5)
    texts = [" ".join(words(rng, rng.randint(12, 150))) for _ in range(60)]
    for i in range(12):  # near copies: one word in about sixty replaced
        copy = texts[i].split(" ")
        for at in range(5, len(copy), 60):
            copy[at] = "changed"
        texts.append(" ".join(copy))
    texts += texts[:5] + [texts[7] + "\n" + texts[8], "x" + texts[9][20:], "", " \n\t ", "one", "one", "two words", None, None]
    texts += ["ab" * 400, "na " * 300, "\n".join([texts[20], texts[21], texts[20], "", texts[20]]), " ".join(words(rng, 20_000))]
    rows = [(i * 3 + 1, t, "en", None if i % 17 == 0 else f"s{i % 4}", len(t or ""), "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def repeated(spark, corpus):
    """The corpus with repeated rows and with NULLs in every column."""
    return corpus.union(corpus.where("doc_id < 40")).union(spark.createDataFrame([(None,) * 7, (None, "no id here", *[None] * 5)], SCHEMA))


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
