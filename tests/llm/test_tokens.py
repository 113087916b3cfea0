from __future__ import annotations

import base64

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from repoflux.llm import byte_bpe, token_blocks
from tests.llm.made_up import documents, prose

TEXTS = [
    None,
    "",
    "It's THE end, isn't it?  Ça va... déjà-vu!\n\n  x y   z\t",
    "İstanbul ΑΣ, ΑΣ. \x1c\x1f a\x1cb <|endoftext|> 12345 \U0001f600\U0001f600",
    "é ́a  " + "ab" * 3000,
    prose(5, 300),
    " lead", "trail ", "\n", "a \n b",
]


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 24])
def test_packing_round_trip_and_random_access(bits):
    ids = np.random.default_rng(1).integers(0, 1 << bits, 1001).astype(np.uint32)
    packed = token_blocks.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    for start, stop in ((0, 1001), (3, 3), (17, 400), (1000, 1001)):
        assert (token_blocks.unpack(packed, bits, start, stop) == ids[start:stop]).all()


def test_blocks_hold_what_the_tokenizer_gives(spark, scratch, monkeypatch):
    path = token_blocks.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    docs = documents(spark, TEXTS).repartition(3)
    token_blocks.write_token_blocks(docs, f"{scratch}/blocks", path)
    start = 0
    rows = token_blocks.document_checksums(token_blocks.read_token_blocks(spark, f"{scratch}/blocks"))
    for row in sorted(rows.collect()):
        ids = [*tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens) == (start, len(ids)), TEXTS[row.doc_id]
        assert row.ids_crc32 == token_blocks.zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert rows.count() == len(TEXTS)


def test_byte_bpe_matches_the_public_library_and_decodes(spark):
    path = byte_bpe.default_ranks()
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(documents(spark, TEXTS), path).cache()
    for row in encoded.collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(TEXTS[row.doc_id] or "")
    for row in byte_bpe.decode_ids(encoded, path).collect():
        assert row.bytes.decode() == (TEXTS[row.doc_id] or "")


def test_byte_bpe_keeps_no_chunks_beyond_a_task():
    encoder, known = byte_bpe.ByteEncoder(byte_bpe.default_ranks(), byte_bpe.PATTERN), {}
    before = dict(vars(encoder))
    ids = encoder.encode("one two one", known)
    assert ids == b"".join(known[chunk] for chunk in ("one", " two", " one"))
    assert vars(encoder) == before == {"merges": encoder.merges}
