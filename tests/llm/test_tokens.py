import os
from itertools import groupby

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm import packing, sentencepiece

FOLDER = os.environ["TOKENIZER_DIR"]
# made-up texts: white space runs, other scripts, a special token's name, a long text
TEXTS = [None, "", " ", "  a  b\n c ", "é́a ½5 a½5 can't's a_b", "😀😀 ab 漢字漢", "<|endoftext|> <s> it's", "a <|endoftext|> b", "x \n y", "x\n ", "a  b   c  ", "a \u3000 b\u3000 c", "aaaaaaaa !!!!!!", "a b, c. " * 3000,
         "the same text", "the same text", "tab\t\tend\n\n"]


def frame(spark, texts):
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")


def test_pieces_hold_every_id_once(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(frame(spark, TEXTS).repartition(2), path).collect()
    for k, text in enumerate(TEXTS):
        own = sorted((r.start, r.length, r.ids, r.doc_tokens) for r in rows if r.doc_id == k)
        ids = np.concatenate([np.frombuffer(ids, "<u4") for *_, ids, _ in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [s for s, *_ in own] == np.cumsum([0, *(n for _, n, *_ in own)])[:-1].tolist()
        assert {n for *_, n in own} == {len(ids)}
    for _, own in groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in own:
            assert r.offset == end
            end += r.length
        assert end <= 1024


def test_packing_balances_cost_and_fills_sequences():
    sizes = np.random.default_rng(1).integers(1, 3000, 500).tolist()
    pieces = packing.pack(sizes, 1024)
    used = np.bincount([q for *_, q in pieces], [n for _, _, n, _ in pieces])
    assert sum(n for _, _, n, _ in pieces) == sum(sizes) and used.max() <= 1024
    assert len(used) == -(-sum(sizes) // 1024)
    assert packing.pack([], 1024) == []


def test_ids_are_those_of_the_model(spark):
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    encoded = sentencepiece.encode(frame(spark, TEXTS), path)
    rows = sentencepiece.decode(encoded, path, text_col="back").collect()
    assert [r.ids for r in rows] == [model.encode(t or "") for t in TEXTS]
    assert [r.back for r in rows] == [t or "" for t in TEXTS]


def test_empty_table(spark):
    empty = frame(spark, TEXTS).limit(0)
    assert packing.pack_documents(empty, os.path.join(FOLDER, "byte_bpe_50k.json")).count() == 0
    assert sentencepiece.encode(empty, os.path.join(FOLDER, "piece_bpe_32k.model")).count() == 0
