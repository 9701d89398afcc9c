import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_folder():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "TOKENIZER_DIR does not name the folder of vocabularies"
    )
