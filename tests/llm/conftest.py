from __future__ import annotations

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from texts, with an extra column whose name the operators use inside."""

    def make(texts, sources=None):
        rows = [(n, t, "en", (sources or ["s"] * len(texts))[n], None if t is None else len(t), "extra") for n, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, found string").repartition(3)

    return make
