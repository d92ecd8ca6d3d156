import os
import random
import zlib
from array import array

import pytest
from tokenizers import Tokenizer

from tripflow.llm.packing import encoder, pack, plan_slots


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


ODD = [None, "", " ", "Plain words, here.", "it's we'll 'tis", "É è Ñandú ÜBER straße İstanbul", "a b c", "é ́x",
       "<|endoftext|> x", "a<|endoftext|>b<|startoftext|>, <|other|>", "x1y2 3.14 a-b_c", "ΑΣ σς ǅ", "tab\tnew\nline\x0bv\x1cw\x85z", "日本語 🙂🙂"]


@pytest.mark.parametrize("text", ODD)
def test_ids_equal_those_of_the_whole_text(vocabulary, text):
    ids = Tokenizer.from_file(vocabulary).encode(text or "", add_special_tokens=False).ids
    assert encoder(vocabulary).encode(text) == array("I", ids).tobytes()


def test_plan_places_every_piece_once():
    rng = random.Random(4)
    lengths = {length: rng.randrange(1, 60) for length in rng.sample(range(1, 101), 50)}
    filled: dict[int, list] = {}
    for length, first, n, sequence, each, offset in plan_slots(lengths, 100):
        for k in range(n):
            filled.setdefault(sequence + k // each, []).append((offset + k % each * length, length))
    placed = [length for pieces in filled.values() for _, length in pieces]
    assert {length: placed.count(length) for length in lengths} == lengths
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 100
    total = sum(length * n for length, n in lengths.items())
    assert len(filled) <= total / 100 * 1.05 + 1


def test_pieces_and_their_places(spark, vocabulary):
    rows = [(1, "many words " * 60), (2, None), (3, ""), (4, "short one"), (4, "short one"), (None, "no id")]
    found = pack(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary, 32).collect()
    own = sorted((row.piece, row.start, row.length, row.ids_crc32) for row in found if row.doc_id == 1)
    ids = encoder(vocabulary).encode(rows[0][1]) + array("I", [1]).tobytes()
    assert own == [(k, k * 32, len(part) // 4, zlib.crc32(part)) for k, part in
                   enumerate(ids[at : at + 128] for at in range(0, len(ids), 128))]
    assert [row.length for row in found if row.doc_id in (2, 3)] == [1, 1]
    assert len({(row.sequence_id, row.offset) for row in found}) == len(found) == len(own) + 5
    assert pack(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
