"""The corpus pipeline from documents to sequences, on made-up texts with odd rows."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, spans string, counts int, copy_of long, row string, item_id long"


def test_whole_chain_keeps_what_it_should(spark, tmp_path):
    rng = random.Random(11)
    known = ["".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(3, 8))) for _ in range(3000)]
    text = lambda n=90: " ".join(rng.choice(known) for _ in range(n))
    question = text(40)
    texts = {at: text() for at in range(60)}
    texts |= {100: texts[3], 101: texts[4] + " more", 102: f"{text()} {question} {text()}", 103: f"{text()} a.b@example.org {text()}"}
    texts |= {104: None, 105: "", 106: "too short", 107: text(9000), 108: "again and again " * 40, 109: texts[5] + "\n"}
    rows = [(i, value, "en" if i % 2 else None, "web" if i % 3 else None, len(value or ""), "own", 1, i, "row", 7) for i, value in texts.items()]
    rows.append(rows[10])  # a row that was read twice
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    limits = {name: spark.conf.get(name) for name in corpus_pipeline.BATCH_LIMITS}
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {name: spark.conf.get(name) for name in limits} == limits
    assert {piece.doc_id for piece in pieces} == {*range(60), 103, 107}
    assert sum(piece.doc_id == 107 for piece in pieces) > 1
    filled = {}
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == filled.get(piece.sequence_id, 0)
        filled[piece.sequence_id] = piece.offset + piece.length
    assert max(filled.values()) <= 4096

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns


def test_chain_of_no_documents(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
