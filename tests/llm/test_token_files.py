import os
import tempfile
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from stayflow.llm.token_files import BLOCK, WordEncoder, pack, read_token_files, tokenized_documents, unpack, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(deadline=None)
@given(st.lists(st.one_of(st.integers(0, 1), st.integers(0, 50_000), st.integers(0, 2**60 - 1)), max_size=60), st.integers(1, 90))
def test_packing_is_exact(ids, repeats):
    ids = np.array(ids * repeats, np.uint64)
    words, blocks = pack(ids)
    assert (unpack(words, blocks, len(ids)) == ids).all() and len(unpack(words, blocks, len(ids))) == len(ids)
    if len(blocks) > 1:
        second = unpack(words[blocks[1] : blocks[2] if len(blocks) > 2 else None], np.array([0]), min(BLOCK, len(ids) - BLOCK))
        assert (second == ids[BLOCK : 2 * BLOCK]).all()


def test_narrow_ids_share_words():
    assert len(pack(np.zeros(960, np.uint64))[0]) == 16
    assert len(pack(np.full(960, 40_000, np.uint64))[0]) == 320
    assert len(pack(np.array([2**40, 1, 2**59], np.uint64))[0]) == 3


def expected(rows, end_id):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    out, start = [], 0
    for name, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4")
        out.append((name, start, ids.tobytes()))
        start += len(ids)
    return out


def test_files_give_back_what_the_tokenizer_gives(spark):
    texts = ["It's a test.", None, "", " \n\t", "Ünïcode it’s 12,345 é <|endoftext|>x", "日本語 ok \U0001f600\x1c \x85a\u2028b\x1f", "word " * 30_000, "it's 'll 'S"]
    rows = [(i * 7 % 40 - 5, t) for i, t in enumerate(texts * 5)] + [(None, "no id"), (3, "same id"), (3, "same id")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, ids string")
    folder = tempfile.mkdtemp(prefix="stayflow-tokens-")
    files = write_token_files(docs.repartition(3), folder, TOKENIZER, 1)
    found = sorted(map(tuple, read_token_files(files, folder).collect()), key=lambda r: r[1])
    assert [(a, b, bytes(c)) for a, b, c in found] == expected(rows, 1)
    spread = write_token_files(spark.range(4000).selectExpr("id as doc_id", "'a, b' as text"), folder, TOKENIZER, 1, file_ids=3000)
    assert [r.start for r in read_token_files(spread, folder).orderBy("doc_id").collect()] == list(range(0, 16_000, 4)) and spread.count() > 3
    none = write_token_files(docs.limit(0), folder, TOKENIZER, 1)
    assert none.count() == 0 and read_token_files(none, folder).count() == 0


def test_every_document_is_described(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    found = sorted(map(tuple, tokenized_documents(spark, sf0001).collect()))
    assert found == sorted((name, start, len(ids) // 4, zlib.crc32(ids)) for name, start, ids in expected(rows, 1))


def test_words_that_the_tokenizer_parts_keep_all_ids(tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "ab": 1, "x": 2, "cd": 3}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Whitespace(), pre_tokenizers.Split("x", "isolated")])
    tokenizer.save(str(tmp_path / "parts.json"))
    ids, lengths = WordEncoder(str(tmp_path / "parts.json"))(pa.array(["abxcd, ab", None, "cd\nabx"]))
    assert ids.tolist() == [1, 2, 3, 0, 1, 3, 1, 2] and lengths.tolist() == [5, 0, 3]
