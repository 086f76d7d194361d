"""Token ids against the tokenizer that defines the vocabulary."""

import os

import numpy as np
from tokenizers import Tokenizer

from kinesync.llm.packing import token_pieces

FOLDER = os.environ["TOKENIZER_DIR"]


def test_ids_equal_those_of_the_tokenizer(spark):
    rng = np.random.default_rng(8)
    parts = ["<|endoftext|>", "<|endoftext", "|>", " ", "\n", "\t ", "it's", "WORD", "é", "🙂", "1234", "...", "日本", " ", "<|", "a b"]
    texts = ["", "<|endoftext|>", " <|endoftext|> ", "<|endoftext|><|endoftext|>"] + ["".join(rng.choice(parts, n)) for n in rng.integers(1, 60, 400)]
    own = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    want = [e.ids + [2] for e in own.encode_batch(texts, add_special_tokens=False)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = token_pieces(docs, os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).orderBy("doc_id", "piece").collect()
    assert [np.frombuffer(p.ids, "<u4").tolist() for p in pieces] == want
