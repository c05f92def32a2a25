"""Quality rules against direct counting in Python."""

import re

from hhsurv.llm.quality_rules import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = " ".join(f"word{i}x{{0}}" for i in range(20)) + "."

#: Texts made up for the test.
TEXTS = [
    "\n".join(PROSE.format(i) for i in range(5)),
    "\n".join([PROSE.format(1)] * 5),
    "\n".join(PROSE.format(i) for i in range(5)) + "\nHome | About | News | Contact\nPlease accept cookies to go on.\nno end mark",
    "Home | About | News | Contact\n" * 20,
    " ".join(f"w{i}$$$ x{i}&&&" for i in range(60)) + ".",
    " ".join(f"LOUD{i}!!" for i in range(80)),
    "a b c a b c d a b", "a a a a", "one two", "x", "", None, " \t\n ", "É ü\x0b日本   #*$%&|<>", "same\nsame \nsame\n\n\nother", "word " * 20000,
]


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = {}
    for w in windows:
        times[w] = times.get(w, 0) + 1
    covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    base_failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), base_failed


def test_measures_and_verdicts(spark, sample_dir):
    more = [r.text for r in spark.read.parquet(f"{sample_dir}/documents.parquet").select("text").collect()]
    rows = list(enumerate(TEXTS + more))
    got = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for doc, text in rows:
        r = got[doc]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measures(text)
    assert [got[i].kept for i in range(6)] == [True, False, True, False, False, False]
    assert not any(r.kept and r.base_failed for r in got.values())
    assert got[2].clean_text == TEXTS[0]


def test_clashing_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", 5, "x"), (1, "a", 5, None)], "doc_id long, text string, kept int, words string")
    assert quality_rules(docs).count() == 2
    assert quality_rules(docs).columns[:3] == ["doc_id", "text", "words"]
    assert quality_rules(docs.limit(0)).count() == 0
