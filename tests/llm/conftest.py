import os
import random

import pytest

TABLE = "doc_id long, text string, lang string, source string, size string, row int"


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def rows():
    """Made-up documents: plain, repeated, empty, NULL and very long ones,
    with extra columns whose names the operators also use."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeiou", k=pick.randint(2, 8))) for _ in range(400)]
    text = lambda n: " ".join(pick.choices(words, k=n)) + "."
    made = [text(pick.randint(5, 120)) for _ in range(60)]
    made += [None, "", "  \n ", "one", made[0], made[0], text(30_000), (text(6) + "\n") * 9,
             text(9) + "\nReleased under the MIT License.", "A  b<|endoftext|>\t\tc  d \n e", "é ñ\r\n" * 40]
    docs = [(i, t, pick.choice(["en", "de", None]), pick.choice(["a", "a", "b", None]), "x", 1)
            for i, t in enumerate(made)]
    return docs + [docs[3], (None, made[5], None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, TABLE)


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], TABLE)
