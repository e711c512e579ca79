"""Small document tables made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, found string, gram int, rest string, n_chars long, unit int"


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """doc_id and text with further columns whose names the operators use inside."""
    return spark.createDataFrame([(d, t, "x", 1, None, 0, None) for d, t in rows], SCHEMA)


def odd_rows() -> list[tuple]:
    """Invented prose with shared passages, copies, near copies, and odd rows."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(300)]

    def prose(n: int) -> list[str]:
        return draw.choices(words, k=n)

    shared, base = prose(60), prose(200)
    rows: list[tuple] = [(i, " ".join(prose(30) + shared[: 25 + i] + prose(20))) for i in range(25)]
    for i in range(30, 42):  # near copies with a few words changed
        copy = list(base)
        for _ in range(i - 30):
            copy[draw.randrange(200)] = "changed"
        rows.append((i, " ".join(copy)))
    line = "  All Rights RESERVED \\t"
    rows += [(50 + i, f"{' '.join(prose(9))}\n{line}\n\n{' '.join(prose(8))}\n") for i in range(11)]
    rows += [(70, "a " * 400), (71, " ".join(prose(9000))), (72, "one two"), (73, "One\ttwo"), (74, "")]
    return [*rows, (75, None), (None, " ".join(base)), (None, None), (76, " \n "), rows[0], rows[0], (0, "other text")]
