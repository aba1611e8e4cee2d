import corpus_pipeline
from tidyledger.llm.queries import table


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = table(spark, folder, "documents")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.schema == docs.schema, name
        docs = after
    rows = docs.collect()
    assert 0.4 * before < len(rows) < before
    assert all(r.n_chars == len(r.text) for r in rows)


def test_stages_take_odd_rows(spark, data_root):
    # made-up documents: missing, empty and repeated rows, and columns named as a stage might name its own
    good = "The ferry leaves the harbour at nine. It reaches the island before noon.\n" * 3
    rows = [(1, good, 1, "x", "x"), (1, good, 1, "x", "x"), (2, None, None, None, None), (3, "", 0, "y", None), (None, good + "Yes.", 9, "z", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, score string, leaks string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for given in (docs, docs.limit(0)):
            found = stage(spark, given, f"{data_root}/sf0.001")
            assert found.schema == docs.schema, name
            assert found.count() <= given.count(), name
    packed = corpus_pipeline.packed_sequences(spark, docs, f"{data_root}/sf0.001").collect()
    assert len(packed) == len(rows) and sum(r.doc_id == 1 for r in packed) == 2


def test_run_leaves_only_its_result(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "output_path", lambda _, name: str(tmp_path / name))
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert packed.count() > 0 and {"doc_id", "sequence_id", "offset", "tokens"} <= set(packed.columns)
    assert [p.name for p in tmp_path.iterdir()] == ["packing"]
