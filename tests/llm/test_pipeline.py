"""The corpus pipeline from a folder of documents to token ids."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(spark, work):
    """Writes rows as the documents table of a new folder."""

    def write(rows):
        path = work("tables")
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
        return path

    return write


def test_pipeline_drops_what_its_stages_reject(spark, folder, tokenizer):
    """Made-up documents: one copy of a text stays, one without letters goes, and ids decode to what was kept."""
    text = lambda i: " ".join(f"the cat number {i * 50 + j} sat on mat {i + j * 7}" for j in range(12))
    rows = [(i, text(i), "en", "ab"[i % 2], len(text(i))) for i in range(1, 21)]
    rows += [(50, text(3), "en", "a", len(text(3))), (51, "12 34 !!", None, "b", 8), (52, None, None, None, None)]
    found = corpus_pipeline.run(spark, folder(rows)).collect()
    kept = {r.doc_id for r in found}
    assert kept <= set(range(1, 21)) and len(kept) >= 10
    texts = {r[0]: r[1] for r in rows}
    assert all(list(r.ids) == tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids for r in found)


def test_pipeline_of_no_documents(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).count() == 0
