import random

from cohortlab.llm.quality import clean_lines
from tests.llm.samples import WORD, random_words


def counts(text):
    w, text = WORD.findall(text or ""), text or ""
    windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    again = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(w) < 10 or 100 * len(again) > 20 * len(w)
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again), failed)


def test_counts_match_brute_force(spark):
    """Made-up texts with repeated windows and lines, odd white space and null rows."""
    rng = random.Random(2)
    texts = [None, "", " \n\x0b ", "a b c d e", "a b c d e a b c d e", "x " * 30, "a\n a\na\n\n\n", "é😀 #|<", "a b \x85c"]
    for _ in range(80):
        w = random_words(rng, rng.randint(1, 60))
        w += w[:rng.randint(0, len(w))] + rng.choice([[], w])
        texts.append("".join(x + rng.choice([" ", "  ", "\n", "\t", "\r\n", " | "]) for x in w))
    docs = spark.createDataFrame([(i or None, t, 1, "l") for i, t in enumerate(texts)] * 2,
                                 "doc_id long, text string, w int, lines string")
    got = {}
    for r in clean_lines(docs).collect():
        got.setdefault(r.doc_id, []).append(tuple(r)[1:7])
    assert got == {(i or None): [counts(t)] * 2 for i, t in enumerate(texts)}


def test_lines_and_documents_that_go(spark):
    prose = "The river rose in the night, and by morning the lower fields were under water."
    menu = "Home | News | Sport | Weather | About us | Contact"
    noise = "The### river*** rose%%% in$$$ the&&& night### and*** by%%% morning$$$ it&&& fell"
    shout = "THE!! RIVER!! ROSE!! IN!! THE!! NIGHT!! AND!! BY!! MORNING!! IT!! FELL!!"
    cookie = "We use it: accept all cookies to go on."
    long_prose = "At noon the road was gone too. They waited (three hours) for help! It cost $5 & more; who knew?"
    docs = spark.createDataFrame([(1, prose), (2, f"{menu}\n{prose}\n{long_prose}\n{cookie}"), (3, noise), (4, shout), (5, menu),
                                  (6, long_prose)], "doc_id long, text string")
    got = {r.doc_id: (r.kept, r.clean_text) for r in clean_lines(docs).collect()}
    assert got[1] == (True, prose) and got[6] == (True, long_prose)
    assert got[2] == (True, f"{prose}\n{long_prose}")
    assert [got[i] for i in (3, 4, 5)] == [(False, "")] * 3
