import random

import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: nulls, blanks, repeats, copies, a long one and passages that several texts share."""
    rng = random.Random(3)
    def prose(n, words="the of cat sat mat on a dog ran far hill über naïve 12 x1"):
        return " ".join(rng.choice(words.split()) for _ in range(n))
    shared = prose(70)
    texts = [None, "", " \n\t ", "one", "one", prose(5), prose(49), prose(50), prose(50), prose(3000)]
    texts += [texts[7], texts[9], shared, "before " + shared, shared + " after\n" + prose(60), prose(80) + "\n" + shared[:200]]
    texts += [prose(120, "same") for _ in range(2)] + ["\n".join(prose(8) for _ in range(12)) for _ in range(4)]
    texts += [texts[-1] + "\nan added line of some words", texts[-2].replace("cat", "cow")]
    return texts


@pytest.fixture
def documents(spark, odd_texts):
    """The texts as a table, with a missing id and columns whose names operators use for results."""
    rows = [(i if i != 5 else None, t, "x", -1.0, i % 3) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, labels string, score double, lines int").repartition(3)


@pytest.fixture
def no_documents(documents):
    return documents.filter(F.lit(False))
