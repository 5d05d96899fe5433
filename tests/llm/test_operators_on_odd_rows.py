"""Every operator on nulls, empty and very long texts, repeated rows, clashing columns and empty tables."""

import pytest
from pyspark.sql import functions as F

from tradewire.llm import (chat_format, decontamination, line_dedup, mixing, near_duplicates, passages,
                           quality_classifier, quality_rules, secret_scan, toxicity)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, score string, secrets string, copies string"
LONG = " ".join(f"word{i}" for i in range(60_000))


@pytest.fixture(scope="module")
def odd(spark):
    texts = [(1, "one shared line of text\nown words here"), (2, "one shared line of text\nother words there"),
             (3, None), (4, ""), (5, " \t\n "), (None, "text without a number"), (None, None), (6, LONG),
             (7, "repeated row of five words"), (7, "repeated row of five words"), (7, "same number, another text"), (8, "é")]
    rows = [(i, t, None if i == 2 else "en", None if i == 3 else "web", 0, "x", "x", "x", "x") for i, t in texts]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def operators(spark):
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (3, 1, 1)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, "a question of more than eight ordinary words, once"), (2, None)], "item_id long, text string")
    return {
        "mixing": mixing.mix_sources,
        "lines": line_dedup.drop_repeated_lines,
        "quality": lambda d: quality_classifier.score_quality(d, quality_classifier.fit_quality(d, labels)),
        "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.fit_toxicity(d, labels)),
        "rules": quality_rules.judge_quality,
        "secrets": secret_scan.find_secrets,
        "decontamination": lambda d: decontamination.remove_contaminated(d, benchmark),
        "groups": near_duplicates.near_duplicate_groups,
    }


@pytest.mark.parametrize("name", ["mixing", "lines", "quality", "toxicity", "rules", "secrets", "decontamination", "groups"])
def test_every_row_gets_a_result(operators, odd, name):
    assert operators[name](odd).count() == odd.count()
    assert operators[name](odd.limit(0)).count() == 0


def test_passages_and_single_documents(odd):
    assert passages.repeated_passages(odd).count() == 0
    assert passages.repeated_passages(odd.limit(0)).count() == 0
    kept = near_duplicates.keep_one_of_each_group(odd)
    assert kept.columns == odd.columns
    assert kept.where("doc_id = 7").count() == 2  # the repeated row once, the other text
    assert kept.where("text is null or trim(text) = ''").count() >= 3  # nothing links texts without words


def test_chat_of_no_rows(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_format.formatted_conversations(none).count() == 0


def test_lines_of_null_and_empty_texts(odd):
    rows = {(r.doc_id, r.text): r for r in line_dedup.drop_repeated_lines(odd).select("doc_id", "text", "n_lines", "n_dropped").collect()}
    assert (rows[3, None].n_lines, rows[4, ""].n_lines) == (1, 1)
    assert rows[2, "other words there"].n_dropped == 1
    assert (1, "one shared line of text\nown words here") in rows


def test_mix_meets_targets_with_a_null_source(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("a b c d").alias("text"),
                                    F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 3)).alias("source"))
    mixed = mixing.mix_sources(docs).groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"))
    got = {r.source: (r.target, r.taken) for r in mixed.collect()}
    assert got["s1"][0] == pytest.approx(12_000 * 5 / 8) and got[None][0] == pytest.approx(12_000 / 8)
    assert all(abs(taken - target) <= 4 for target, taken in got.values())
