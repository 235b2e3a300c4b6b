import pytest
from tokenizers import Tokenizer

from carelake.llm.bpe import BytePairTokenizer, default_tokenizer_path
from carelake.llm.pii import train_detector
from carelake.llm.pii_examples import generate_synthetic_examples
from carelake.llm.tables import read_corpus


@pytest.fixture(scope="session")
def tokenizer() -> BytePairTokenizer:
    return BytePairTokenizer()


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="session")
def detector(spark, small_data):
    return train_detector(
        generate_synthetic_examples(read_corpus(spark, small_data, "documents"))
    )
