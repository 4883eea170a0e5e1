import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from weft.llm import token_blocks as t


def test_frames_give_back_their_ids():
    rng = np.random.default_rng(1)
    phrase = rng.integers(0, 49408, 50)
    for ids in (np.zeros(0, int), np.array([65535]), np.arange(65536), np.zeros(70_000, int), rng.zipf(1.3, 5000) % 49408, np.tile(phrase, 60)):
        frame = t.pack(ids)
        assert np.array_equal(t.unpack(frame), ids)
    assert len(frame) < 2 * len(ids) / 2  # repeated phrases cost under half of two bytes an id
    with pytest.raises(ValueError, match="damaged"):
        t.unpack(frame[:-30] + bytes([frame[-30] ^ 255]) + frame[-29:])


def test_written_files(spark, tmp_path, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [(5, "Ünder the İstanbul  bridge\n12.5 don't"), (2, None), (9, ""), (7, "a b " * 900), (7, "again <|endoftext|> x"), (1, "ΑΣ é")]
    docs = spark.createDataFrame([(i, x, 0) for i, x in texts], "doc_id long, text string, start int")
    monkeypatch.setattr(t, "FRAME_IDS", 500)
    t.write_token_files(docs, str(tmp_path / "ids"), path, 1)
    rows = sorted(t.read_token_files(spark.read.parquet(str(tmp_path / "ids"))).collect(), key=lambda r: r.start)
    plain = Tokenizer.from_file(path)
    want = {(i, *plain.encode(x or "", add_special_tokens=False).ids, 1) for i, x in texts}
    assert {(r.doc_id, *r.token_ids) for r in rows} == want
    assert [r.doc_id for r in rows] == [1, 2, 5, 7, 7, 9]
    assert [r.start for r in rows] == [0, *np.cumsum([len(r.token_ids) for r in rows])[:-1].tolist()]
    t.write_token_files(docs.limit(0), str(tmp_path / "none"), path, 1)
    assert t.read_token_files(spark.read.schema(t.FRAMES).parquet(str(tmp_path / "none"))).count() == 0
