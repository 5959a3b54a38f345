from collections import defaultdict

from kinship.llm import repeated_lines as r

SPACES = " \t\n\x0b\f\r"
SCHEMA = "doc_id long, text string, id long, pos int, kept string"


def key(line):
    return "".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in line.strip(SPACES))


def plain(rows):
    """Result for (doc_id, text) rows by plain Python; a null id is smaller than any other."""
    rank = {i: -1 if i is None else i for i, _ in rows}
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(rank[i])
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(holders[key(line)]) < 3 or rank[i] == max(holders[key(line)])]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def result(docs, **options):
    got = r.drop_shared_lines(docs, **options).select("row.doc_id", "n_lines", "n_dropped", "kept")
    return sorted(map(tuple, got.collect()), key=str)


def test_odd_rows_equal_plain_version(spark):
    menu, note = "Home | About us | Contact", "  All rights RESERVED everywhere\r"
    texts = [f"{menu}\nfirst\n{note}", f"{menu.upper()}\n{menu}\n\n", f"x\n{menu}\t", note, note.lower(), None, "", "\n",
             "ÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉ", "éééééééééééééééééééé", "ÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉ", "short\nshort", "short",
             "\n".join(f"{menu}\nline number {i} of a long text" for i in range(100_000))]
    rows = [(i, text) for i, text in enumerate(texts)] + [(None, menu), (None, "other\n" + menu), (1, texts[1]), (1, note), (None, "y" * 25),
                                                          (3, "y" * 25), (2, "y" * 25 + "\n" + "y" * 25)]
    docs = spark.createDataFrame([(i, text, 1, 2, "k") for i, text in rows], SCHEMA).repartition(3)
    assert result(docs) == plain(rows)
    assert result(docs, batches=1) == plain(rows)
    assert result(docs.limit(0)) == []


def test_sample_table_equals_plain_version(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = [tuple(row) for row in docs.select("doc_id", "text").collect()]
    want = plain(rows)
    assert result(docs, batches=7) == want
    assert sum(n for _, _, n, _ in want) > 0


def test_settled_lines_stay_out_of_later_runs(spark, tmp_folder):
    runs = r.Runs(spark, tmp_folder)
    runs.add(spark.createDataFrame([(1, 1, i) for i in (7, 8, 9)] + [(2, 2, 7)], "h1 long, h2 long, id long"))
    runs.add(spark.createDataFrame([(1, 1, 5), (2, 2, 5)], "h1 long, h2 long, id long"))
    assert [len(level) for level in runs.levels] == [0, 1]
    runs.add(spark.createDataFrame([(1, 1, 3), (2, 2, 3)], "h1 long, h2 long, id long"))
    assert [tuple(row) for row in spark.read.parquet(runs.levels[0][0]).collect()] == [(2, 2, 1, 3)]
    runs.add(spark.createDataFrame([(1, 1, 10)], "h1 long, h2 long, id long"))
    assert {tuple(row) for row in runs.shared().collect()} == {(1, 1, 10), (2, 2, 7)}
