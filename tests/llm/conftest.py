import pytest

from tests.llm.corpora import odd_corpus, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), odd_corpus())


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), {})
