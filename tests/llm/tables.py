"""Small tables for the tests. Their texts are made up."""

import random


def words(count: int, seed: int, letters: str = "abcdefghij") -> list[str]:
    """Random words, the same for the same seed."""
    deal = random.Random(seed)
    return ["".join(deal.choices(letters, k=deal.randint(2, 7))) for _ in range(count)]


def text(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def documents(spark, rows: list[tuple], columns: str = "doc_id long, text string"):
    return spark.createDataFrame(rows, columns)


ODD_TEXTS = [None, "", " \n\t", "x", "Ünï çødé 😀\x1c\x85end", "ab" * 5000, "don't  stop\r\n\r\n 123abc ١٢ ²"]
