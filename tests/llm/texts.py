"""Made-up texts for the tests of the corpus operators."""

import random

DOCS = "doc_id long, text string"


def word_pool(seed: int, letters: str, n: int = 300) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n)]


def table(spark, texts, parts: int = 3):
    """A table of documents numbered from 0, dealt over several partitions."""
    return spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(parts)


def by_id(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]]
            for r in df.collect()}
