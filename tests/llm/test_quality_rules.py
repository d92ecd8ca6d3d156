from collections import Counter

import pytest

from tripflow.llm.quality_rules import COUNTS, keep_good, measure_text, quality_report

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def by_hand(text):
    words = text.encode().split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return (len(words), sum(len(word.decode()) for word in words), sum(c in "#*$%&|<>" for c in text),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(covered), len(lines))


@pytest.mark.parametrize("text", ["", " \n", "a", "a a a a a", "a b c\na b c\n\n \nx # é|", "one two three", "a b c d a b c e b c d"])
def test_counts_equal_a_plain_count(text):
    assert measure_text(text) == by_hand(text)


def good(at):
    return " ".join(f"word{at}x{i} of" if i % 3 else f"plain{at}y{i}" for i in range(60))


def test_groups_judge_their_own(spark):
    rows = [(i, good(i), "en", "a", 1) for i in range(40)]
    rows += [(100, good(100).replace(" ", "### "), "en", "a", 1), (101, None, None, None, None), (102, "", "en", "b", 0),
             (103, "same words here " * 40, "en", "a", 1), (104, good(7), None, "z", 1), (104, good(7), None, "z", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("n_chars", "counts")
    found = {row.doc_id: row for row in quality_report(docs).collect()}
    assert {i for i, row in found.items() if not row.kept} == {100, 101, 102, 103}
    assert found[103].base_failed and not found[100].base_failed
    kept = keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == 42
    assert keep_good(docs.limit(0)).count() == 0 and quality_report(docs.limit(0)).count() == 0
    assert len(COUNTS) == 6
