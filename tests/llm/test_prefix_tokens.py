"""Token counts of all prefixes against the tokenizer library, which encodes each prefix anew."""

import os
import random

import pytest
import regex
from tokenizers import Tokenizer

from foglamp.llm import token_counts
from foglamp.llm.prefix_tokens import PrefixCounter


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def count(tokenizer):
    library = Tokenizer.from_str(tokenizer)
    return lambda text: len(library.encode(text, add_special_tokens=False).ids)


def test_every_prefix_of_a_word(tokenizer, count):
    counter, draw = PrefixCounter(tokenizer), random.Random(2)
    parts = ["the", "tion", "ing", "Er", "x", "é", "ß", "'re", "'ll", "'", "!?", "--", "42", "中文", "İ", "한",
             " ", "\U0001f469‍\U0001f680", "lllll", "www.", "http", "Σ", "ﬁ", "<|endoftext|>"]
    words = ["".join(draw.choice(parts) for _ in range(draw.randrange(1, 14))) for _ in range(400)]
    words += ["internationalisation", "a" * 60, "".join(draw.choice("abcdeinorst") for _ in range(300)), "it're", "'r", "''re"]
    for word in words:
        ends = [m.end() for m in regex.finditer(r"\X", word)]
        assert counter.counts(word) == [(k, count(word[:k])) for k in ends], word


def test_texts_are_cut_to_a_budget(spark, tokenizer, count, odd_documents, odd_rows, no_documents):
    draw = random.Random(3)
    chinese = "".join(chr(draw.randrange(0x4e00, 0x5fff)) for _ in range(4000))
    rows = [(1, " one  two internationalisationofthings three "), (2, chinese), (3, None), (4, "one two \n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for budget in (0, 1, 3, 50):
        for doc_id, chars, tokens in map(tuple, token_counts.cut_to_budget(docs, tokenizer, budget).collect()):
            text = dict(rows)[doc_id] or ""
            assert tokens == count(text[:chars]) <= budget
            fitting = [k for k in range(min(len(text), 200) + 1) if count(text[:k]) <= budget]
            assert text[chars:max(fitting)].strip() == "" and (budget < 3 or doc_id != 2 or chars > 0)
    got = token_counts.cut_to_budget(odd_documents, tokenizer, 1000).collect()
    assert len(got) == len(odd_rows) and all(r["n_tokens"] <= 1000 for r in got)
    assert token_counts.cut_to_budget(no_documents, tokenizer, 5).count() == 0
