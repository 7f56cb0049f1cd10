"""Record files against the tokenizer itself, known checksums and deliberate damage."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelrank.llm import records


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], records.TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def plain_checksum(data):
    """Bit by bit."""
    total = 2**32 - 1
    for byte in data:
        total ^= byte
        for _ in range(8):
            total = (total >> 1) ^ (records.POLYNOMIAL if total & 1 else 0)
    total ^= 2**32 - 1
    return ((total >> 15 | total << 17) + records.MASK_SHIFT) % 2**32


def test_checksums():
    random.seed(1)
    pieces = [random.randbytes(n) for n in (0, 1, 2, 4, 5, 59, 60, 63, 64, 65, 500, 9, 4097)] + [b"123456789"]
    got = records.masked_checksums(np.frombuffer(b"".join(pieces), np.uint8), np.cumsum([len(p) for p in pieces]))
    assert got.tolist() == [plain_checksum(p) for p in pieces]
    unmasked = (int(got[-1]) - records.MASK_SHIFT) % 2**32
    assert ((unmasked >> 17 | unmasked << 15) % 2**32) == 0xE3069283
    assert records.unframe(records.frame(pieces), [len(p) for p in pieces]) == pieces


def test_documents_come_back_in_order(spark, tokenizer, tmp_path):
    random.seed(2)
    # Invented texts with odd blanks, marks, scripts and the name of a special token.
    odd = [None, "", "  ", " a  b \n c", "it.\n's a_b²!?\nc\n\nd\n", "l\n" * 9_000, "\x1c\x85 é　ü\n\n  z's 'll  don't", "<|endoftext|> x", "a" * 70_000, "word " * 50_000]
    texts = odd + ["".join(random.choices("etao 's'é漢1 \n\t .", k=300)) for _ in range(200)]
    rows = [(i * 11 % 210, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", "clash"), (3, "again", "clash"), (3, "again", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string").repartition(5)
    index = records.write_records(docs, tokenizer, str(tmp_path / "all"), end_id=0)
    whole = Tokenizer.from_str(tokenizer)
    whole.encode_special_tokens = True
    expected = sorted(((i is not None, i or 0), [*whole.encode(t or "", add_special_tokens=False).ids, 0]) for i, t, _ in rows)
    back = records.read_records(index, str(tmp_path / "all")).orderBy("start").collect()
    found = [((r.doc_id is not None, r.doc_id or 0), np.frombuffer(r.tokens, "<u4").tolist()) for r in back]
    assert sorted(found) == expected and [i for i, _ in found] == sorted(i for i, _ in found)
    assert [r.start for r in back] == [0, *np.cumsum([r.n_tokens for r in back])[:-1].tolist()]
    shuffled = records.read_records(index.orderBy("n_tokens"), str(tmp_path / "all")).select("start", "tokens").collect()
    assert {r.start: r.tokens for r in shuffled} == {r.start: r.tokens for r in back}
    assert records.read_records(records.write_records(docs.limit(0), tokenizer, str(tmp_path / "none")), str(tmp_path / "none")).count() == 0


def test_damage_is_found(spark, tokenizer, tmp_path):
    index = records.write_records(spark.createDataFrame([(1, "some words")], "doc_id long, text string"), tokenizer, str(tmp_path / "r"))
    (path,) = (tmp_path / "r" / "records").iterdir()
    data = bytearray(path.read_bytes())
    data[13] ^= 1
    path.write_bytes(data)
    with pytest.raises(Exception, match="damaged record"):
        records.read_records(index, str(tmp_path / "r")).collect()


def test_query(spark, tokenizer, sf01):
    whole = Tokenizer.from_str(tokenizer)
    texts = {r.doc_id: r.text for r in records.common.documents(spark, sf01).select("doc_id", "text").collect()}
    start = 0
    for r in records.records_of_documents(spark, sf01).orderBy("doc_id").collect():
        ids = np.array([*whole.encode(texts.pop(r.doc_id) or "", add_special_tokens=False).ids, 0], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not texts
