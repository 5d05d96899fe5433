"""The corpus pipeline on rows made up for the test, with columns that its operators also make."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    rng = random.Random(12)
    item = "A farmer named Anna has 12 red apples and gives 12 green pears to Boris before the market opens."

    def prose(n: int) -> str:
        return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(n))

    shared = prose(6)
    texts = [prose(80) + "\n" + shared for _ in range(12)]
    texts += ["other " + texts[0].split(" ", 1)[1], texts[1] + " " + item, "#$%& " * 60]
    names = ["score", "n_lines", "n_dropped", "size", "target", "source_size", "copies", "copy"]
    rows = [(k, text, "web", *[f"{name} {k}" for name in names]) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(k, int(k < 14), 0) for k in range(15)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == [*docs.columns, "copy_"]
    rows = mixed.collect()
    assert {r.doc_id for r in rows} >= set(range(2, 12)) and not {13, 14} & {r.doc_id for r in rows}
    assert len({r.doc_id for r in rows} & {0, 12}) == 1
    assert all(r[name] == f"{name} {r.doc_id}" for r in rows for name in names)
    assert sum(shared in r.text for r in rows if r.copy_ == 1) == 1
