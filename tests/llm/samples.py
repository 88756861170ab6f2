"""Made-up text for the tests of the corpus operators."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def random_words(rng, n):
    return ["".join(rng.choice(["ba", "lo", "ti", "ren", "sk", "ém", "or"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]
