import os

import pytest


@pytest.fixture(scope="session")
def work(spark, tmp_path_factory):
    """A new folder for what an operator stores."""
    from sentinela.session import checkpoint_root

    checkpoint_root(spark)
    return lambda name: str(tmp_path_factory.mktemp("llm") / name)


@pytest.fixture(scope="session")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, empty and long texts, repeated rows and columns named like results."""
    long = " ".join(f"word{i % 977} tail," for i in range(30_000))
    rows = [
        (1, "The cat sat on the mat.\nShared line\nand more", "en", "a", 40), (2, None, "en", "b", None), (3, "", None, None, 0),
        (4, " \n\t ", "de", "b", 4), (5, long, "en", "a", len(long)), (5, long, "en", "a", len(long)), (None, "no id here", None, "c", 10),
        (6, "Straße über Élan, ça va? ١٢ 漢字 🎉", "de", None, 30), (7, "Shared line", "en", "c", 11),
    ]
    return spark.createDataFrame([(*r, 1, 2, 3) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, size int, block int, shard int")
