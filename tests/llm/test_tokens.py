import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import DOCUMENT_SCHEMA, get_physical_plan, random_text
from tillflow.llm.queries import VOCABULARY, read_table, token_counts
from tillflow.llm.tokens import (
    _JsonVocabulary,
    _PieceVocabulary,
    count_tokens,
    tokenizer_path,
)

FRAGMENTS = [
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
        "\u2003",
        "\u2028",
        "\u3000",
    ],
    *[
        "word",
        "It",
        "'s",
        "'ll",
        "'",
        "12",
        ".",
        "!?",
        "à",
        "e\u0301",
        "\u0301",
        "мир",
        "世界",
        "😀",
        "▁",
        "Σ",
    ],
    *["<|endoftext|>", "<|endof", "<s>", ",", "。", "、", "々"],
]


def reference_token_counts(tokenizer_name: str, texts: list) -> list[int]:
    path, texts = str(tokenizer_path(tokenizer_name)), [text or "" for text in texts]
    if tokenizer_name.endswith(".model"):
        return [
            len(ids) for ids in SentencePieceProcessor(model_file=path).encode(texts)
        ]
    return [
        len(tokens.ids)
        for tokens in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_splitting_and_batching_preserve_token_counts(spark, name):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " ",
        "x" * 20_000,
        " " * 5000,
        random_text(rng, 20_000),
        "twice",
        "twice",
    ]
    texts += [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(3000)
    ]
    documents = spark.createDataFrame(
        list(enumerate(texts)), DOCUMENT_SCHEMA
    ).selectExpr("*", "'old' AS n_tokens")
    rows = sorted(
        count_tokens(documents, tokenizer_path(name), batch_bytes=4000).collect()
    )
    assert [row.n_tokens for row in rows] == reference_token_counts(name, texts)
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]


def test_splitting_is_enabled_only_for_supported_vocabularies():
    assert _JsonVocabulary.read(tokenizer_path("byte_bpe_50k.json")).can_cut
    assert _PieceVocabulary.read(tokenizer_path("piece_bpe_32k.model")).can_cut
    assert not _JsonVocabulary.read(tokenizer_path("word_bpe_49k.json")).can_cut


def test_query_counts_tokens_in_single_pass(spark, medium):
    ids, texts = zip(
        *read_table(spark, medium, "documents").select("doc_id", "text").collect()
    )
    result_df = token_counts(spark, medium)
    expected = {
        doc_id: (count, count > 512)
        for doc_id, count in zip(ids, reference_token_counts(VOCABULARY, texts))
    }
    assert {
        row.doc_id: (row.n_tokens, row.over_limit) for row in result_df.collect()
    } == expected
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_table_and_null_text(spark, name, rows):
    counts_df = count_tokens(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), tokenizer_path(name)
    )
    assert [row.n_tokens for row in counts_df.collect()] == [0] * len(rows)
