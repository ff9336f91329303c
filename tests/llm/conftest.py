import random

import pytest

# Invented words: the texts below are made up for the tests.
WORDS = ["ora", "Tel", "mi,", "dés", "una", "KO", "pla.", "ring", "x1", "et"]


@pytest.fixture(scope="session")
def corpus():
    """Rows (doc_id, text) with shared passages, near and exact copies, and odd texts."""
    rng = random.Random(4)

    def words(n):
        return [rng.choice(WORDS) + rng.choice(["", "a", "b", "c", "d"]) for _ in range(n)]

    passage, base = words(60), words(150)
    texts = [" ".join(words(rng.randint(30, 120))) for _ in range(25)]
    texts += [" ".join(words(20) + passage[k:] + words(15)) for k in range(5)]
    for _ in range(12):
        near = list(base)
        near[rng.randrange(150)] = "changed"
        texts.append("  ".join(near))
    texts += [texts[0], texts[0], None, None, "", " \n\t ", "one", "a few words", "a few words", "!!", "ñ" * 300]
    texts += ["na " * 400, " ".join(words(6000))]
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """The corpus with additional columns named like columns that the operators make."""
    rows = [(i, t, None, i, 0.5, "x") for i, t in corpus]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, block long, score double, component string")
