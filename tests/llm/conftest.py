import os

import pytest


@pytest.fixture(scope="session", autouse=True)
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of vocabulary files")
