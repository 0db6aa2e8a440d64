"""Small made-up documents for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, n_words string"


def documents(spark, count: int = 60, seed: int = 3):
    """Random sentences with exact and near copies, a shared passage, and odd texts.

    The column n_words clashes on purpose with a name that operators return.
    """
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = [None, "", " \n\t ", "one", "two words", "x " * 300]
    while len(texts) < count:
        words = rng.choices(vocabulary, k=rng.randint(30, 200))
        kind = rng.random()
        if kind < 0.15 and texts[-1]:
            texts.append(texts[-1])
        elif kind < 0.35 and len((texts[-1] or "").split()) > 20:
            near = texts[-1].split()
            near[rng.randrange(len(near))] = "changed"
            texts.append("\n".join([" ".join(near[:9]), " ".join(near[9:])]))
        elif kind < 0.5:
            texts.append(f"{' '.join(words[:20])}\n{passage}\n{' '.join(words[20:])}")
        else:
            texts.append(" ".join(words).capitalize() + " café.")
    rows = [(k, text, "en", None if k % 9 == 0 else f"s{min(k % 7, 3)}", len(text or ""), "x")
            for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
