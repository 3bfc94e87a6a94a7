import pytest
from pyspark.sql import functions as F

#: Texts made up for the tests, odd ones among them; the credentials open nothing.
ODD_TEXTS = [None, "", " \t\n", "one", "One", "a b\n\tc", "a b c", "é" * 3000, "word " * 5000, 'token = "0123456789abcdef"', "▁ mark ▁▁"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, the last row twice, and columns named like those the operators add."""
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(len(ODD_TEXTS) - 1, ODD_TEXTS[-1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for name in ("ids", "score", "cell", "part", "body", "good", "point", "toxic"):
        docs = docs.withColumn(name, F.lit(1))
    return docs


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
