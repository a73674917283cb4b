"""Encoding against the tokenizers library, lengths, and token files read back by key."""

import hashlib
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tests.llm.texts import by_id, table
from tillroll.llm import bpe, token_files, token_lengths, words
from tillroll.llm.word_tokens import WordTokens
from tillroll.session import shared_folder


def mixed_texts():
    rng = random.Random(5)
    parts = ["the", " ", "  ", "\n", "naïve", "don't", "123", "…", "日本", "é", "\t", "<|endoftext|>",
             "Übergröße", "x" * 60, "!?", " ", "ing", "\U0001f600", "\r\n", "I'll"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(150)]


def test_bpe_equals_the_library(spark):
    texts = mixed_texts()
    source = words.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(source)
    ids = [library.encode(t, add_special_tokens=False).ids for t in texts]
    raw = [np.array(i, "<u4").tobytes() for i in ids]
    text = [library.decode(i, skip_special_tokens=False) for i in ids]
    found = by_id(bpe.encode_documents(table(spark, texts), source),
                  "n_tokens", "ids_sha256", "decoded_sha256", "token_ids")
    assert found == {k: (len(i), hashlib.sha256(r).hexdigest(),
                         hashlib.sha256(t.encode()).hexdigest(), r)
                     for k, (i, r, t) in enumerate(zip(ids, raw, text))}


def test_long_words_equal_the_library():
    rng = random.Random(7)
    source = words.tokenizer_file("byte_bpe_50k.json")
    library, own = Tokenizer.from_str(source), bpe.ByteBpe(source)
    for text in ("".join(rng.choices("etaoinsh", k=100_000)), "a" * 3_001, "the" * 400, "日本語" * 200):
        assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == library.encode(
            text, add_special_tokens=False).ids


def test_length_table_answers_every_limit(spark):
    lengths = [0, 0, 3, 3, 3, 7, 5000, 9000, 9000]
    rows = token_lengths.length_table(
        spark.createDataFrame([(n,) for n in lengths] + [(None,)], "n_tokens long")).collect()
    assert sorted(r.context_limit for r in rows) == sorted(set(lengths))
    for r in rows:
        within = [n for n in lengths if n <= r.context_limit]
        assert (r.n_documents, r.documents_within, r.tokens_within, r.documents_longer) == (
            lengths.count(r.context_limit), len(within), sum(within), len(lengths) - len(within))
        assert r.truncated_tokens == sum(min(n, r.context_limit) for n in lengths)
        assert abs(r.quantile - len(within) / len(lengths)) < 1e-12


def test_token_files_round_trip_and_keyed_access(spark):
    texts = [t.replace("<|endoftext|>", " ") for t in mixed_texts()]
    source = words.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(source)
    ids = [np.array([*library.encode(t, add_special_tokens=False).ids, 1], "<u4") for t in texts]
    starts = np.cumsum([0, *map(len, ids)])
    shards = token_files.write_token_files(table(spark, texts), source,
                                           shared_folder(spark, "token-files"))
    found = by_id(token_files.read_token_files(shards), "start", "n_tokens", "ids_crc32")
    assert found == {k: (starts[k], len(i), zlib.crc32(i.tobytes())) for k, i in enumerate(ids)}
    shard = token_files.TokenShard(shards.first().file)
    own = int(shard.doc_ids[-1])
    place, foreign = shard.find(np.array([own, 10_000_000]))
    assert foreign == -1 and shard.ids(place).tolist() == ids[own].tolist()


def test_words_encode_as_the_whole_tokenizer_does():
    rng = random.Random(6)
    letters = "aAbéÉß'sST ÿŒœÆµ²½ªº×÷<|>.,!-_İŉſΣσς한字\U0001f600́ \t\n0123٣ǅ"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 12))) for _ in range(4_000)] + mixed_texts()
    source = words.tokenizer_file("word_bpe_49k.json")
    library, own = Tokenizer.from_str(source), WordTokens(source, 2)
    assert own.pattern
    for text in texts:
        found = b"".join(own(words.blank_free_pieces(text)))
        assert np.frombuffer(found, "<u2").tolist() == library.encode(text, add_special_tokens=False).ids


def test_document_lengths_equal_the_library(spark):
    texts = mixed_texts()
    source = words.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(source)
    lengths = token_lengths.document_lengths(table(spark, texts), source).collect()
    assert sorted(r.n_tokens for r in lengths) == sorted(
        len(library.encode(t, add_special_tokens=False).ids) for t in texts)
