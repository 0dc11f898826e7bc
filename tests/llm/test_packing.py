"""Token ids against the tokenizer's own, and packed sequences against their documents."""

import os
import random
import zlib

import pytest
from tokenizers import Tokenizer

from epipanel.llm import packing

TEXTS = [
    "", " ", "\n\n", "One two  three\nFOUR five.", "it's they'll don't 's", "Ünïcödé straße Äpfel ÉTÉ", "a,b;c--d ... !?", "x" * 400,
    "tab\tand\x0bodd blanks here", "日本語のテキスト 中文", "12 345 6.7e8 a1b2", "<|endoftext|> <|startoftext|>", "é combined", "😀 ok😀",
    "ends, with. marks; (so) \"quoted\""]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _ids(codes):
    return [int.from_bytes(codes[i:i + 4], "little") for i in range(0, len(codes), 4)]


def test_ids_equal_the_tokenizers_own(vocabulary, monkeypatch):
    monkeypatch.setattr(packing, "WORDS_KEPT", 40)  # so that words move between generations
    tokenizer, chosen = Tokenizer.from_file(vocabulary), random.Random(3)
    letters = "aeinrstlodABCxyz"
    made = [" ".join("".join(chosen.choices(letters, k=chosen.randint(1, 14))) for _ in range(60)) for _ in range(40)]
    for texts in ([*TEXTS, *made], made[::-1], TEXTS):
        for text, codes in zip(texts, packing.encoded(texts, vocabulary)):
            assert _ids(codes) == tokenizer.encode(text, add_special_tokens=False).ids, text[:50]


def test_words_that_differ_in_case_or_closing_signs_are_merged_once(vocabulary):
    words, tokenizer = packing._Words(vocabulary), Tokenizer.from_file(vocabulary)
    made = ["Été,", "ÉTÉ", "été...", "Word!", "wORD", "İl.", "ŉ;", "a\u0301.", "ǅx)", "no|<", "it's", "<|endoftext|>", "Ÿ\u00adz"]
    known = words.with_words(set(made))
    assert {"été", "word", ",", "...", "!"} <= known.keys()
    for word in made:
        assert _ids(known[word]) == tokenizer.encode(word, add_special_tokens=False).ids, word


def test_every_document_is_packed_whole(spark, vocabulary):
    tokenizer, chosen = Tokenizer.from_file(vocabulary), random.Random(4)
    texts = [None, "", *(" ".join(["word"] * n) for n in (63, 64, 65, 200)), *(" ".join(["so it is"] * chosen.randrange(30)) for _ in range(60))]
    rows = [*enumerate(texts), (3, "a repeated id"), (None, "no id")]
    table = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, length int")
    got = packing.packed(table, vocabulary, 64).collect()
    want = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = ids[start:start + 64]
            want.append((doc_id, piece, start, len(part), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part))))
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(want, key=str)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    rooms = []  # best fit, one piece after another
    for length in sorted((w[3] for w in want), reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 64) - length)
    assert len(sequences) == len(rooms)
    assert packing.packed(table.limit(0), vocabulary, 64).count() == 0
