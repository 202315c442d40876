"""Token blocks: exact round trips of made-up texts and ids."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tarmac.llm.token_blocks import LEAST_PRECISION, STEPS, Coder, read_tokens, shared_frequencies, write_tokens


@pytest.mark.parametrize("size, kinds", [(1, 1), (300, 1), (255, 40), (70_001, 900), (1_500_000, 50_000)])
def test_blocks_decode_from_any_checkpoint(size, kinds):
    random = np.random.default_rng(size)
    ids = (random.zipf(1.3, size) % kinds).astype("<u4")
    coder = Coder(shared_frequencies(dict(zip(*(x.tolist() for x in np.unique(ids, return_counts=True))))))
    block = coder.encode(ids)
    assert np.array_equal(coder.decode(block, size), ids)
    for first, stop in [(0, 1), (size // 3, size // 2), (size - 1, size), (size // 2, size // 2)]:
        assert np.array_equal(coder.decode(block, size, first, stop), ids[first:stop])
    if kinds == 900:  # close to the entropy of the ids
        share = np.unique(ids, return_counts=True)[1] / size
        assert len(block["words"]) * 8 < 1.02 * size * -(share * np.log2(share)).sum()


def test_damage_is_noticed():
    ids = np.arange(STEPS * 1000, dtype="<u4") % 500
    coder = Coder(shared_frequencies({k: 1 for k in range(500)}))
    block = coder.encode(ids)
    words = bytearray(block["words"])
    words[len(words) // 2] ^= 1
    with pytest.raises(ValueError, match="of a block do not match|words end"):
        coder.decode(block | {"words": bytes(words)}, len(ids))


def test_frequencies_add_up():
    counts = {7: 1, 9: 10**12, 50_000: 3} | {k: 2 for k in range(100, 900)}
    shares = shared_frequencies(counts)
    assert sum(shares.values()) == 1 << LEAST_PRECISION and min(shares.values()) == 1 and shares.keys() == counts.keys()


def test_documents_round_trip(spark, tmp_dir):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [(5, "Two  words\n\n"), (3, None), (9, ""), (5, "An earlier row's text"), (None, "no id"), (4, "é <|endoftext|> 漢字 " * 40_000), (9, "")]
    rows = spark.createDataFrame([(k, t, 1, 2) for k, t in texts], "doc_id int, text string, start int, part int").repartition(3)
    write_tokens(rows, f"{tmp_dir}/tokens")
    found = read_tokens(spark, f"{tmp_dir}/tokens").orderBy("start").collect()
    start = 0
    for row, (key, text) in zip(found, sorted(texts, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or "")), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, row.n_tokens) == (key, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_no_documents(spark, tmp_dir):
    write_tokens(spark.createDataFrame([], "doc_id bigint, text string"), f"{tmp_dir}/tokens")
    assert read_tokens(spark, f"{tmp_dir}/tokens").collect() == []
