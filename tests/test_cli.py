"""The command-line entry lists and runs jobs."""

import os

import pytest

from encore.__main__ import jobs, main


def test_lists_every_job():
    names = jobs()
    assert {"artist_play_ranking", "category_goods_counts", "stream_hot_words", "artist_recommendations"} <= set(names)


def test_runs_a_job_into_a_new_folder(spark, sf0001, scratch):
    out = os.path.join(scratch, "ranking")
    assert main(["artist_totals_by_id", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_passes_the_lateness_bound_to_a_window_ranking_job(spark, odd_dir, scratch):
    out = os.path.join(scratch, "hot")
    assert main(["stream_hot_words", odd_dir, "--out", out, "--lateness-seconds", "0"]) == 0
    rows = spark.read.parquet(out).collect()
    keys = [(r.window_start, r.place) for r in rows]
    assert keys and len(keys) == len(set(keys))


def test_runs_on_a_spool_folder_and_resumes(spark, scratch):
    os.makedirs(f"{scratch}/spool")
    command = ["spool_top_tokens", "--spool", f"{scratch}/spool", "--job-folder", f"{scratch}/job"]
    for i, text in enumerate(["a,b\na\n", "b\nb,c\n"]):  # made-up lines
        with open(f"{scratch}/spool/{i}.log", "w") as file:
            file.write(text)
        assert main([*command, "--out", f"{scratch}/{i}"]) == 0
    counts = {}
    for row in spark.read.parquet(f"{scratch}/1").collect():
        counts[row.word] = counts.get(row.word, 0) + row.n
    assert counts == {"a": 2, "b": 3, "c": 1}


def test_live_sources_and_a_folder_exclude_each_other(sf0001):
    for wrong in ([], [sf0001, "--spool", "x"], ["--topics", "x"]):
        with pytest.raises(SystemExit):
            main(["spool_top_tokens", *wrong])
