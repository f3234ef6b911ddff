import os
from functools import cache
from pathlib import Path

import pandas as pd
import pytest
import sentencepiece
import tokenizers


@pytest.fixture(scope="session")
def stored(data_dir):
    """Return a cached loader that reads a sample table by name into a pandas DataFrame."""
    return cache(lambda name: pd.read_parquet(f"{data_dir}/{name}.parquet"))


@pytest.fixture(scope="session")
def library_encoder():
    """Return a cached loader that maps a tokenizer file name to a reference encode function.

    The function encodes a full, unsegmented text with the tokenizer's native library.
    """

    @cache
    def load_encoder(name):
        path = str(Path(os.environ["TOKENIZER_DIR"], name))
        if name.endswith(".model"):
            return sentencepiece.SentencePieceProcessor(model_file=path).encode
        hf_tokenizer = tokenizers.Tokenizer.from_file(path)
        return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids

    return load_encoder
