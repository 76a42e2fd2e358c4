import os
import random

import pytest
from tokenizers import Tokenizer

from webtally.llm import bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    """Made-up texts: empty, special strings, odd spaces, long runs and random letters."""
    rnd = random.Random(5)
    texts = [None, "", " ", "a" * 5000, "ab" * 700, "   \n\n x", "\x1c\x1d hi\x85　", "<|endoftext|> a<|endoftext|>b<|endof",
             "he's we'll DON'T 'S", "日本語😀😀 é é", "!" * 3000, " 12345 67,8"]
    return texts + ["".join(rnd.choice("aabt heing.,'sn\n é") for _ in range(rnd.randint(1, 90))) for _ in range(600)]


def test_same_ids_as_the_tokenizers_library_and_exact_round_trip(spark, path):
    texts = odd_texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string")
    got = bpe.decode(bpe.encode(df, path), path).collect()
    library = Tokenizer.from_file(path)
    assert len(got) == len(texts)
    for row in got:
        assert row.ids == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.decoded == (texts[row.doc_id] or "")


def test_forgetting_pieces_changes_nothing(path, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    codec, fresh = bpe.Codec(bpe.read_tokenizer(path)), Tokenizer.from_file(path)
    for text in odd_texts()[1:60]:
        assert list(memoryview(codec.encode(text)).cast("i")) == fresh.encode(text, add_special_tokens=False).ids


def test_no_rows(spark, path):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert bpe.decode(bpe.encode(empty, path), path).collect() == []
