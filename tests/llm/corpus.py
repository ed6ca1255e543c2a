"""Small invented texts with the odd rows that every operator must take."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, score double, shard int, component_id string"


def prose(seed: int, words: int, syllables: str = "ba ke li mo nu ra se ti vo zu") -> str:
    """Invented words of two to four syllables."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(syllables.split(), k=chance.randint(2, 4))) for _ in range(words))


def table(spark: SparkSession, texts: list[tuple[int, str | None]], langs: dict[int, str] | None = None) -> DataFrame:
    """Documents with further columns whose names operators use for their own results."""
    rows = [(i, text, (langs or {}).get(i), 0.5, 1, "x") for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[tuple[int, str | None]]:
    """Null, empty, blank, letterless and very long texts, runs of white space, and a repeated row."""
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "42 !!!   7"), (5, prose(5, 30_000)), (6, "one"), (6, "one"),
        (7, "two  spaces   and\n\n lines   é ́a don't. <|endoftext|> end"), (8, "ba ke " * 500), (9, None),
    ]
