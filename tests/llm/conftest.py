from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _part string"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from texts, with an extra column whose name an operator also
    uses inside."""
    def make(texts, ids=None):
        ids = list(range(len(texts))) if ids is None else ids
        return spark.createDataFrame(
            [(i, t, None, "s", None if t is None else len(t), "x") for i, t in zip(ids, texts)], SCHEMA)
    return make


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory):
    """A folder of Parquet tables."""
    def make(**tables):
        folder = tmp_path_factory.mktemp("tables")
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}.parquet")
        return str(folder)
    return make
