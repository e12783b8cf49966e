"""All stages of the corpus pipeline on made-up documents, with odd rows and clashing columns."""

import random
import zlib

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, leaks int, n_lines int, document string"
# Made up for the test: a few words of two languages.
WORDS = {
    "en": "the river water of and people who live there with some more than other towns have taken what they need from it".split(),
    "de": "der fluss wasser und die leute welche dort wohnen haben mit anderen orten genommen was sie davon brauchen nicht".split(),
}
LINE = "the same line stands in many of these documents"


def sentence(seed, n, lang="en"):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) for _ in range(n))


def test_stages_keep_what_they_should(spark, tmp_path):
    texts = {i: sentence(i, 60, "de" if i % 2 else "en") for i in range(40)}
    for i in range(12):
        texts[i] += "\n" + LINE
    item = sentence(99, 30)
    texts |= {50: texts[20], 51: texts[21] + " und", 52: sentence(52, 40) + " " + item, 53: "12 34", 54: "", 55: None, 56: "中文 字" * 20}
    rows = [(i, t, None if i % 7 == 0 else ("de" if i % 2 else "en"), "s", len(t or ""), "kept", 7, 8, "own") for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), "stage")
        found = docs.collect()
        assert docs.columns == [c.split()[0] for c in DOCUMENTS.split(", ")]
        assert {(r["score"], r["leaks"], r["n_lines"], r["document"]) for r in found} == {("kept", 7, 8, "own")}
        assert all(r["n_chars"] == len(r["text"]) for r in found)
        left[name] = {r["doc_id"]: r["text"] for r in found}
    assert left["language"].keys() == texts.keys() - {53, 54, 55, 56}
    assert sum(LINE in t for t in left["lines"].values()) == 1 and left["lines"].keys() == left["language"].keys()
    assert left["near copies"].keys() == left["lines"].keys() - {50, 51}
    assert left["benchmark leaks"].keys() == left["near copies"].keys() - {52}

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == left["benchmark leaks"].keys()
    assert all(len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"] for r in packed)


def test_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
