"""Rule counts against a plain Python count; host verdicts on made-up hosts."""

import re
from collections import Counter

import pytest

from cardsieve.llm import quality_rules as rules

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), failed)


TEXTS = [None, "", " \t\r\n ", "one", "a b", "a b c", "a a a a", "a b c a b c", "a b c x a b c a b",
         " x  y\x0bz", "line\n\nline\n line\nline \n", "é𝄞 # é𝄞 # é𝄞 #", "x$y*** <b> | & %\r\n",
         " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i % 40}" for i in range(80)),
         " ".join("the of and".split() * 4000), "\n".join(f"row {i % 7} of the text" for i in range(90))]


def test_counts_match_a_plain_count(spark):
    rows = [(i, t, "en", "a", 1) for i, t in enumerate(TEXTS)]
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
           for r in rules.count_rules(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: expected(t) for i, t in enumerate(TEXTS)}


def good(i):
    return " ".join(f"w{i}x{k}" for k in range(60))


def test_failing_host_takes_its_documents_along(spark):
    rows = [(i, good(i) if i % 10 else "short", "en", f"fine{i // 10}", 1) for i in range(200)]
    rows += [(1000 + i, good(i) if i % 10 == 0 else "short", "en", "bad", 1) for i in range(200)]
    rows += [(2000, "short", "en", "tiny", 1), (2001, good(1), "en", None, 1), (2002, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    hosts = {r.host: r for r in rules.host_verdicts(rules.count_rules(docs)).collect()}
    assert [h for h, r in hosts.items() if r.host_rejected] == ["bad"]
    assert hosts["tiny"].failure_rate < 1  # one document alone doesn't decide
    kept = {r.doc_id for r in rules.judge_documents(docs).filter("kept").collect()}
    assert kept == {i for i in range(200) if i % 10} | {2001}


def test_symbols_and_repeated_lines_reject_a_document_of_a_good_host(spark):
    rows = [(i, good(i), "en", "fine", 1) for i in range(50)]
    rows += [(100, good(100) + " " + "#" * 62, "en", "fine", 1), (101, good(101) + "\nend" * 9, "en", "fine", 1),
             (102, good(102) + " " + "#" * 61, "en", "fine", 1), (103, good(103) + "\nend" * 7, "en", "fine", 1)]
    judged = {r.doc_id: r for r in rules.judge_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert not any(r.base_failed for r in judged.values())
    assert {i for i, r in judged.items() if not r.kept} == {100, 101}


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)] * 2])
def test_empty_and_null_rows(spark, rows):
    judged = rules.judge_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert [r.kept for r in judged] == [False] * len(rows)
