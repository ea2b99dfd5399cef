"""Line runs against a plain search through all earlier runs."""

import random

from ledgerlens.llm.repeated_lines import without_repeated_runs


def brute(rows, least):
    """Delete each line that lies in a run of enough words which occurs earlier."""
    first, out = {}, {}
    for doc, text in sorted(rows):
        lines = text.split("\n")
        kept = [(n, tuple(line.lower().split())) for n, line in enumerate(lines) if line.split()]
        gone = set()
        for i in range(len(kept)):
            total = 0
            for j in range(i, len(kept)):
                total += len(kept[j][1])
                if total >= least:
                    run = tuple(w for _, w in kept[i : j + 1])
                    origin = first.setdefault(run, (doc, kept[i][0], kept[j][0]))
                    if origin[:2] != (doc, kept[i][0]):
                        start = kept[i][0] if origin[0] != doc else max(kept[i][0], origin[2] + 1)
                        gone |= set(range(start, kept[j][0] + 1))
        left = "\n".join(line for n, line in enumerate(lines) if n not in gone)
        out[doc] = (left if left.split() else "" if gone else text, len(gone))
    return out


def test_later_runs_go(spark):
    rng = random.Random(8)
    line = lambda: " ".join(f"w{rng.randrange(500)}" for _ in range(rng.choice((1, 3, 8, 15, 60))))
    shared = [[line() for _ in range(rng.randrange(1, 9))] for _ in range(6)] + [["same line again"] * 40]
    rows = []
    for d in range(80):
        lines = []
        for _ in range(rng.randrange(5)):
            lines += rng.choice(shared) if rng.random() < 0.5 else [line() for _ in range(3)]
            lines += rng.choice(([], [""], [" "]))
        rows.append((d, "\n".join(lines).replace("w1", rng.choice(("w1", "W1")))))
    rows += [(90, ""), (91, "\n\n"), (92, rows[5][1]), (93, "ends\n")]
    df = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, first string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in without_repeated_runs(df, 20).collect()}
    assert got == brute(rows, 20)


def test_short_lines_at_both_ends_of_a_run_go(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    run = "\n".join((words("a", 10), words("b", 60), words("c", 40)))
    rows = [(1, f"{run}\nfirst"), (2, f"second\n{run}\nlast"), (3, run)]
    got = without_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in got} == {1: (rows[0][1], 0), 2: ("second\nlast", 3), 3: ("", 3)}


def test_nulls_and_repeated_rows(spark):
    run = " ".join(f"w{i}" for i in range(60))
    rows = [(None, run), (1, run), (1, run), (1, f"{run}\nmore"), (2, None)]
    got = without_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, ((r.doc_id, r.text) for r in got))) == sorted(map(str, [(None, run), (1, ""), (1, ""), (1, "more"), (2, None)]))


def test_no_documents(spark):
    assert without_repeated_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_column_with_the_name_of_the_count_is_replaced(spark):
    run = " ".join(f"w{i}" for i in range(60))
    df = spark.createDataFrame([(1, "old", run), (2, "old", f"{run}\nmore")], "doc_id long, removed_lines string, text string")
    got = without_repeated_runs(df)
    assert got.columns == ["doc_id", "text", "removed_lines"]
    assert sorted(map(tuple, got.collect())) == [(1, run, 0), (2, "more", 1)]
