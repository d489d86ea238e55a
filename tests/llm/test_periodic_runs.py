"""Periodic runs against a direct search over all periods."""

from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.periodic_runs import collapse, find_periodic_runs, periodic_runs


def plain_runs(words, repeats, least_words):
    found, taken = [], set()
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            length = end - start
            # The smallest period of a stretch is found first.
            if length >= max(least_words, repeats * period) and (start, end) not in taken:
                taken.add((start, end))
                found.append((start, length, period))
            start = max(end - period + 1, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def pieces():
    block = st.tuples(st.text("abc", min_size=1, max_size=5), st.integers(1, 9)).map(lambda b: b[0] * b[1])
    return st.lists(block, max_size=6).map("".join)


@settings(max_examples=1500, deadline=None)
@given(pieces(), st.integers(3, 4), st.integers(2, 24))
def test_runs_against_direct_search(text, repeats, least_words):
    words = [c.encode() for c in text]
    runs = periodic_runs(words, repeats, least_words)
    assert runs == plain_runs(words, repeats, least_words)
    repeated = {k for start, length, period in runs for k in range(start + period, start + length)}
    assert collapse(words, runs) == [w for k, w in enumerate(words) if k not in repeated]


def test_long_text_of_one_word():
    assert periodic_runs([b"ha"] * 60_000 + [b"end"]) == [(0, 60_000, 1)]


def test_rows_and_columns_are_kept(spark):
    chorus = "la la\tli " * 9
    rows = [(1, f"so {chorus}end", "x"), (1, f"so {chorus}end", "x"), (2, None, "y"), (3, "", None), (None, " \n", "z"),
            (4, "une fois encore", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string").withColumnRenamed("found", "meta.url")
    docs = docs.selectExpr("*", "1 as found", "2 as runs")
    out = find_periodic_runs(docs)
    assert out.columns == ["doc_id", "text", "meta.url", "found", "runs", "collapsed"]
    got = sorted(((r["doc_id"] or 0, [tuple(x) for x in r["runs"]], r["collapsed"]) for r in out.collect()))
    run = [(1, 27, 3)]
    assert got == [(0, [], ""), (1, run, "so la la li end"), (1, run, "so la la li end"), (2, [], ""), (3, [], ""),
                   (4, [], "une fois encore")]
    assert find_periodic_runs(docs.limit(0)).count() == 0
