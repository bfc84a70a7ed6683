"""Repetition measures against counts over plain lists of words."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tillcast.llm.repetition import (
    MAX_REPEATED_SHARE,
    MEASURES,
    WORD,
    keep_unrepetitive,
    measure,
    repetition_report,
)

NAMES = [part.split()[0] for part in MEASURES.split(", ")]
CLEAN = " ".join(f"w{i}" for i in range(60))


def expected(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    chars = sum(map(len, words))

    def marked(n, first_too):
        runs = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
        counts, seen, found = Counter(runs), set(), set()
        for i, run in enumerate(runs):
            if counts[run] > 1 and (first_too or run in seen):
                found.update(range(i, i + n))
            seen.add(run)
        return found

    windows = len(marked(8, True))
    failed = len(words) < 20 or 100 * windows > 30 * len(words)
    shares = [sum(len(words[i]) for i in marked(n, False)) / max(1, chars)
              for n in MAX_REPEATED_SHARE]
    return (len(words), chars, sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)),
            windows, failed), shares


@settings(max_examples=200, deadline=None)
@given(st.text("ab \n\t#é\x1c\u3000", max_size=200) | st.text("a \n", max_size=300))
def test_measures_equal_plain_counts(text):
    found = measure(text)
    counts, shares = expected(text)
    assert found[:6] == counts
    assert all(abs(a - b) < 1e-12 for a, b in zip(found[8:], shares, strict=True))


def test_verdicts():
    kept = NAMES.index("kept")
    assert measure(CLEAN)[kept]
    assert not measure(f"{CLEAN}\n{CLEAN}")[kept]
    assert not measure("few words")[kept]
    assert measure(None) == measure("")
    repeated_line = "\n".join([CLEAN, *["one two three four five"] * 4])
    assert not measure(repeated_line)[kept] and not measure(repeated_line)[NAMES.index("base_failed")]


def test_rows_and_columns_stay(spark):
    rows = [(1, CLEAN, 5), (1, CLEAN, 5), (2, None, None), (3, "short", 1), (4, "x " * 300_000, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    assert repetition_report(docs).count() == 5
    assert keep_unrepetitive(docs).collect() == docs.where("n_words = 5").collect()
    assert keep_unrepetitive(docs.limit(0)).count() == 0
