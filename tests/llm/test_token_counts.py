import os
import random

from tokenizers import Tokenizer

from cohortlab.llm.token_counts import count_tokens
from tests.llm.samples import random_words


def test_same_counts_as_the_library(spark):
    """Made-up texts with every kind of run, special strings and chunks cut anywhere."""
    rng = random.Random(8)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["a", " ", "\n", "\x1c", "'s", "'", "12", "É", "é", "日本", " ", "İ", "ΑΣ", "<|endoftext|>", "<|startoftext|>",
           "!!", "LL", "|", "x's", "ing", "the", "\u0085", "😀", "ß", "ǅ"]
    texts = [None, "", " ", "|", "a" * 700, "ab" * 300, "it's we'll  go\n\n now ", "!" * 400, "<|endoftext|>"]
    texts += ["".join(rng.choice(odd) for _ in range(rng.randint(1, 200))) for _ in range(200)]
    texts += [" ".join(random_words(rng, 150)) for _ in range(20)] * 2
    texts += ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(1, 30))) for _ in range(800)]
    docs = spark.createDataFrame([(i if i else None, t, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_tokens int").repartition(4)
    library = Tokenizer.from_file(path)
    want = {(i if i else None): (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
            for i, t in enumerate(texts)}
    for chunk in (50, 1 << 18):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, path, chunk=chunk).collect()}
        wrong = {i: (texts[i or 0], got[i], want[i]) for i in want if got[i] != want[i]}
        assert not wrong, list(wrong.values())[:3]
