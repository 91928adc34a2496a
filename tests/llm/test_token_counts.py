import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from forgepulse.llm.queries import token_counts
from forgepulse.llm.token_counts import count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, table
from tests.support import rows


def reference_token_counts(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("sample_documents", [0, 2000])
def test_counts_match_reference_tokenizer_regardless_of_sample_size(
    spark, tokenizer_file, sample_documents
):
    rng = random.Random(0)
    parts = [
        *"  \n\n\t\r\x1c\x85\xa0\u3000''!.1²é日\u0558\U0001f600",
        "s",
        "ll",
        "S",
        "the",
        "<|endoftext|>",
        "<|",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)
    ] + EDGE_CASE_TEXTS
    texts += [
        f"{chr(codepoint)}'s a{chr(codepoint)}1" for codepoint in range(0x20, 0xD800, 7)
    ]
    counts_df = count_tokens(
        make_documents(spark, texts), tokenizer_file, sample_documents
    )
    assert [
        count for _, count in rows(counts_df, "doc_id", "n_tokens")
    ] == reference_token_counts(tokenizer_file, texts)
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_documents(spark, ["text"]),
            str(Path(tokenizer_file).with_name("word_bpe_49k.json")),
        )


def test_token_counts_report_matches_reference_tokenizer(spark, small, tokenizer_file):
    docs = table(small)
    counts = reference_token_counts(tokenizer_file, [doc["text"] for doc in docs])
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), n, n > 1024)
        for doc, n in zip(docs, counts)
    ]
    assert rows(token_counts(spark, small)) == sorted(expected)
