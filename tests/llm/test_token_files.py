"""Token files hold what the published tokenizer gives, in order, over several shards."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from mirrorline.llm import token_files
from mirrorline.llm.token_files import OTHER_SCRIPT, Shard, VocabularyTokenizer, read_token_files, write_token_files

SCHEMA = "doc_id long, text string, id string, ids string, tie int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts, some very long, null or empty, one id on several rows."""
    pick = random.Random(1)
    texts = [" ".join(pick.choices(["word", "Größe", "x\n ", "  two", "日本", "it's", "<|endoftext|>"], k=pick.randint(1, 60)))
             for _ in range(300)]
    texts += [None, "", " \n ", "long text " * 50_000]
    ids = [i * 37 % 1009 - 200 for i in range(len(texts))]
    return [(i, x, "a", "b", 1) for i, x in zip(ids, texts, strict=True)] + [(None, "no id", None, None, None)] + [
        (5000, "same", None, None, None)] * 3


def test_round_trip(spark, rows, tmp_path):
    published = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    folder = str(tmp_path)
    shards = write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(5), folder)
    expected, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*published.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted((tuple(r) for r in read_token_files(shards, folder).collect()), key=lambda r: r[1]) == expected

    numbers = sorted(r["shard"] for r in shards.collect())
    first = Shard(folder, numbers[0])
    assert isinstance(first.ids, np.memmap) and first.ids.dtype == np.uint16
    assert first[1][-1] == 0 and len(first[1]) == expected[1][2]
    assert {name.split(".")[1] for name in os.listdir(folder) if not name.startswith(".")} == {"ids", "offsets", "documents"}
    assert len([name for name in os.listdir(folder) if not name.startswith(".")]) == 3 * len(numbers)


def test_empty_table(spark, tmp_path):
    shards = write_token_files(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert read_token_files(shards, str(tmp_path)).count() == 0


@pytest.fixture
def tokenizer():
    return VocabularyTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_words_are_remembered_without_their_punctuation(tokenizer, monkeypatch):
    tokenizer.ids("été, été. (été)\nété!")
    assert set(tokenizer.known) == {"été", ",", " été", ".", " (", ")", "\n", "!"}
    monkeypatch.setattr(token_files, "REMEMBERED", 10)
    tokenizer.ids(" ".join(map(str, range(100))) + "x" * 1000)
    assert len(tokenizer.known) <= 10 and max(map(len, tokenizer.known)) <= token_files.LONGEST


def test_every_common_character_is_cut_as_published(tokenizer):
    common = [c for c in map(chr, range(0x3000)) if not OTHER_SCRIPT.search(c)]
    texts = [f"a{c}b 1{c}2 .{c}. {c} {c}{c}x\n{c}" for c in common] + ["日本 語、x  y", "x \u3000 y", "ꙮ 1½ é"]
    for text in texts:
        ids = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokenizer.ids(text), "<u4").tolist() == ids
