"""The whole pipeline on documents with planted faults. All texts are made up for the test."""

import random

import pytest

import corpus_pipeline

SOURCES = ["src0", "src1", "src10"]


@pytest.fixture(scope="module")
def words():
    rng = random.Random(9)
    return ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 8))) for _ in range(3000)]


def write(spark, folder, docs, labels, items, id_type="long"):
    spark.createDataFrame(docs, f"doc_id {id_type}, text string, lang string, source string, _id int, _hash int,"
                                " _key int, row int, key int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, f"doc_id {id_type}, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_planted_faults_go_and_clean_documents_stay(spark, words, tmp_path):
    rng = random.Random(1)

    def prose(*more):
        return " ".join(rng.choices(words, k=60) + list(more) + rng.choices(words, k=60))

    texts = {n: prose() for n in range(150)} | {n: prose(*["vileword"] * 4) for n in range(200, 260)}
    texts |= {300 + n: texts[n] for n in range(10)}
    item = " ".join(rng.choices(words, k=14))
    texts |= {400 + n: prose(item) for n in range(10)}
    docs = [(n, text, "en", SOURCES[n % 3], n, -n, 7, 8, 9) for n, text in texts.items()]
    labels = [(n, int(n >= 200)) for n in [*range(100), *range(200, 250)]]
    folder = write(spark, str(tmp_path / "in"), docs, labels, [(1, item)])
    kept = {row["doc_id"]: row for row in corpus_pipeline.run(spark, folder).collect()}
    assert not any(200 <= n < 260 or n >= 300 for n in kept)
    # The mix takes nine tenths of the tokens that are left.
    assert len(kept) >= 125
    assert all(tuple(kept[n])[:9] == doc for n, *_ in docs if n in kept for doc in docs if doc[0] == n)
    assert {row["shard"] for row in kept.values()} <= set(range(24))


def test_no_documents_and_rows_of_nulls(spark, tmp_path):
    empty = write(spark, str(tmp_path / "empty"), [], [], [])
    assert corpus_pipeline.run(spark, empty).count() == 0
    odd = write(spark, str(tmp_path / "odd"), [(None,) * 9] * 3 + [(None, "some text", None, None, 1, 1, 1, 1, 1)],
                [(None, 1), (5, None)], [(1, None), (None, "")])
    assert corpus_pipeline.run(spark, odd).count() <= 2
