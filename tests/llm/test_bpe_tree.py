import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from hirescope.llm import bpe_tree, jobs


@pytest.fixture(scope="module")
def encoder():
    return bpe_tree.TreeEncoder(jobs.default_tokenizer())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def joined(encoder, text, leaf):
    return encoder.join_all([encoder.encode(part) for part in bpe_tree.halves(text, leaf)]).tolist()


ALPHABETS = ["ab", "aA1 ", "the cat's won't ", "  \n\t x", "'slre v", "=-=--_", "1234567890", "日本語の文字列", "é́ñ👩‍👩", "<|endoftext|> x",
             "a.b/c1'd ", " 　 a", "\x1c\x85\x0b a1"]


@pytest.mark.parametrize("alphabet", ALPHABETS)
def test_joined_halves_equal_the_whole(encoder, library, alphabet):
    """Made-up texts, cut in awkward places."""
    rng = random.Random(alphabet)
    for length in (0, 1, 2, 37, 300, 2000):
        for _ in range(8):
            text = "".join(rng.choice(alphabet) for _ in range(length))
            expected = library.encode(text, add_special_tokens=False).ids
            for leaf in (1, 7, 100):
                assert joined(encoder, text, leaf) == expected, (text, leaf)


@pytest.mark.parametrize("unit", ["a", "ab", " ", "\n", "'", "hello", "world ", "<|endoftext|>", "語", "👍", "0", "'s", "1a", "==="])
def test_long_unsplit_texts(encoder, library, unit):
    text = "x " + unit * 3000 + "'ll do"
    assert joined(encoder, text, 64) == library.encode(text, add_special_tokens=False).ids


def test_real_texts(spark, encoder, library, sf001):
    for row in jobs.read_table(spark, sf001, "documents").select("text").where("text is not null").limit(150).collect():
        assert joined(encoder, row.text, 50) == library.encode(row.text, add_special_tokens=False).ids


def test_every_character(encoder, library):
    for start in range(0, 0x110000, 1 << 12):
        text = "".join(f"{chr(c)}a{chr(c)}{chr(c)} " for c in range(start, start + (1 << 12)) if not 0xD800 <= c < 0xE000)
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, hex(start)


def test_table_round_trip(spark, library, tmp_path):
    texts = [None, "", " ", "same", "same", "one<|endoftext|>two", "word " * 9000, "x" * 40_000, "naïve\u0000\r\n" * 10]
    frame = spark.createDataFrame([(i % 8, t, "z") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r) for r in jobs.token_round_trip(spark, str(tmp_path)).collect())
    expected = []
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        expected.append((i % 8, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256(back.encode()).hexdigest()))
    assert got == sorted(expected)
    assert bpe_tree.encode_texts(frame.where("doc_id > 99"), jobs.default_tokenizer()).collect() == []
