"""Stages of the corpus pipeline on rows with missing and repeated ids."""

import os

import pytest

from corpus_pipeline import STAGES, clean_documents, first_runs, good_documents, one_of_each_group, tokens

COPIED, OTHER, THIRD = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_row_of_each_group_stays(spark, documents):
    rows = [(1, COPIED), (1, COPIED), (2, f"{COPIED} more"), (2, OTHER), (None, COPIED), (None, THIRD), (None, f"{THIRD} more"), (3, ""), (4, ""), (5, None)]
    got = kept(one_of_each_group(spark, documents([t for _, t in rows], [i for i, _ in rows]), ""))
    thirds = [row for row in got if row[1] and row[1].startswith(THIRD)]
    assert len(thirds) == 1 and thirds[0][0] is None
    assert [row for row in got if row not in thirds] == sorted([(1, COPIED), (2, OTHER), (3, ""), (4, ""), (5, None)], key=str)


def test_only_texts_with_items_go(spark, documents, tmp_path):
    spark.createDataFrame([(1, COPIED)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"see {COPIED}"), (1, OTHER), (None, COPIED), (None, THIRD), (2, None)]
    got = kept(clean_documents(spark, documents([t for _, t in rows], [i for i, _ in rows]), str(tmp_path)))
    assert got == sorted([(1, OTHER), (None, THIRD), (2, None)], key=str)


def test_rejected_documents_go_and_others_stay_as_they_are(spark, documents, tmp_path):
    good, junk = ["plain words in a row, as people write them. " * 5 + str(i) for i in range(60)], [f"$$$ ### {i} !!! @@@ " * 9 for i in range(60)]
    table = documents(good + junk)
    spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    got = good_documents(spark, table, str(tmp_path))
    assert got.schema == table.schema
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, table.limit(60).collect()))


def test_later_runs_go_and_lengths_follow(spark, documents):
    run = "\n".join(f"{COPIED} {i}" for i in range(2))
    table = documents([run, run, f"own words\n{run}", "", None])
    got = {r.doc_id: (r.text, r.n_chars) for r in first_runs(spark, table, "").collect()}
    assert got == {0: (run, len(run)), 2: ("own words", 9), 3: ("", 0), 4: (None, 0)}


def test_tokens_say_what_they_stand_for(spark, documents):
    got = tokens(spark, documents(["Hello, world", None]), "").collect()
    assert sorted((r.doc_id, r.n_tokens, len(r.ids)) for r in got) == [(0, 3, 3), (1, 0, 0)]


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_every_stage_takes_an_empty_table(spark, documents, tmp_path, name, stage):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(os.path.join(tmp_path, "labels.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    assert stage(spark, documents([]), str(tmp_path)).collect() == [], name
