import os

import pytest
import sentencepiece
import tokenizers

from webtally.llm import token_counts


def library(path):
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


#: Made-up texts: empty, special strings, odd spaces, accents in two forms, and long runs.
TEXTS = [None, "", " ", "hello world", "hello  world", "hello world", "<s> a </s><unk>", "á á", "日本語😀", "x\x00y", "\r\n",
         "<|endoftext|>", "ab" * 50_000, "one two " * 20_000]


def rows_of(spark, texts, start=0):
    return spark.createDataFrame([(i, t, "x", b"y") for i, t in enumerate(texts, start)],
                                 "doc_id bigint, text string, n_tokens string, content binary")


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_same_counts_as_the_library(spark, tmp_path, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encode = library(path)
    got = token_counts.count(rows_of(spark, TEXTS), path, str(tmp_path)).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        assert r.n_tokens == len(encode(TEXTS[r.doc_id] or "")) and r.content == b"y"


@pytest.mark.parametrize("most", [0, token_counts.MAX_BROADCAST])
def test_only_new_texts_are_encoded(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(token_counts, "MAX_BROADCAST", most)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    folder = str(tmp_path)

    def cached():
        return spark.read.parquet(folder).count()

    token_counts.count(rows_of(spark, TEXTS), path, folder).collect()
    distinct = len({t or "" for t in TEXTS})
    assert cached() == distinct
    more = [*TEXTS, "new", "new", "newer"]
    assert token_counts.count(rows_of(spark, more), path, folder).count() == len(more)
    assert cached() == distinct + 2
    token_counts.count(rows_of(spark, more), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder)
    assert cached() == 2 * (distinct + 2)


def test_no_rows(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert token_counts.count(rows_of(spark, []), path, str(tmp_path)).collect() == []
