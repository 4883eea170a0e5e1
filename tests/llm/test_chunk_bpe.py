import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from weft.llm import chunk_bpe

WORDS = "a sharing passage of words that documents have in common , naïve café 12 don't".split()
TEXTS = [
    None,
    "",
    " ",
    "word",
    "  two  spaces  and a tab\t here \n\n next ",
    "<|endoftext|> in the text <|endoftext|>",
    "été déjà à  b 　c 中文 字 emoji 😀 end",
    " ".join(f"{WORDS[i % 14]}{i}" for i in range(3000)),
    "other start " + " ".join(f"{WORDS[i % 14]}{i}" for i in range(3000)),
    "x" * 5000,
    "it's we'll 'tis ' s\u0085 t",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_and_decoded_text_equal_the_library(spark, path):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(3, "word", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    plain = Tokenizer.from_file(path)
    got = chunk_bpe.encode_texts(docs, path).collect()
    assert len(got) == len(rows)
    for row in got:
        ids = plain.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == plain.decode(ids, skip_special_tokens=False)


def test_shared_chunks_are_encoded_once(path):
    codec = chunk_bpe.ChunkCodec(path)
    texts = [np.frombuffer(t.encode(), np.uint8) for t in TEXTS[7:9]]
    first, second = (chunk_bpe.mark_cuts(t, np.array([0, len(t)])).tobytes() for t in texts)
    codec.encode(first)
    before = len(codec.chunks)
    codec.encode(second)
    assert before > 3
    assert len(codec.chunks) <= before + 2


def test_joins_that_disagree_are_merged(path):
    codec = chunk_bpe.ChunkCodec(path)
    marked = b"ab" + chunk_bpe.CHUNK_END + b"cd" + chunk_bpe.CHUNK_END + b"ef"
    codec._agree = lambda left, right, first: not right.startswith(b"cd")
    assert codec.encode(marked) == codec.ids(b"ab cd ef")


def test_empty_table(spark, path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert chunk_bpe.encode_texts(docs, path).count() == 0
