import os
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodmill.llm import jobs
from moodmill.llm.token_counts import ATTRIBUTION_RULES, count_tokens, split_sentences
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_df,
    collect_documents,
    generate_text,
)

FIELDS = [
    ["Hello wo", "rld and", " more"],
    ["inform", "", None, "a", "tion"],
    ["wo", "rd"],
    ["日本", "語 😀", " é  \n", "\n it's"],
    [" " * 700, " " * 70 + "x" + "\n" * 515, "y" + "\n" * 600],
    [None],
    [],
    None,
]


@pytest.fixture(scope="module")
def tokenizer():
    """Load the same vocabulary with Hugging Face Tokenizers to get independent reference offsets."""
    hf_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def reference_token_counts(tokenizer, parts, rule):
    parts = [part or "" for part in parts or []]
    part_spans = list(pairwise(accumulate(map(len, parts), initial=0)))
    offsets = tokenizer.encode("".join(parts)).offsets
    part_tokens, n_crossing = [0.0] * len(parts), 0
    for start, end in offsets:
        overlaps = [
            max(min(end, part_end) - max(start, part_start), 0)
            for part_start, part_end in part_spans
        ]
        overlapping_parts = [part for part, overlap in enumerate(overlaps) if overlap]
        n_crossing += len(overlapping_parts) > 1
        part_by_rule = {
            "first": overlapping_parts[0],
            "last": overlapping_parts[-1],
            "most": overlaps.index(max(overlaps)),
        }
        for part in overlapping_parts:
            fraction = overlaps[part] / (end - start)
            part_tokens[part] += (
                fraction if rule == "split" else part == part_by_rule[rule]
            )
    return len(offsets), n_crossing, part_tokens


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attribution_rules_match_brute_force(spark, tokenizer, rule):
    fields_df = make_df(
        spark, [(parts,) for parts in FIELDS], "fields ARRAY<STRING>", tasks=1
    )
    rows = count_tokens(fields_df, F.col("fields"), rule=rule).collect()
    assert len(rows) == len(FIELDS)
    for row in rows:
        n_tokens, n_crossing, part_tokens = reference_token_counts(
            tokenizer, row.fields, rule
        )
        assert (row.n_tokens, row.n_crossing) == (n_tokens, n_crossing)
        assert row.part_tokens == pytest.approx(part_tokens)


def test_split_sentences_preserves_all_characters(spark):
    text = "One. Two?! v1.2\n\nlast"
    assert spark.range(1).select(split_sentences(F.lit(text))).first()[0] == [
        "One. ",
        "Two?! ",
        "v1.2\n",
        "\n",
        "last",
    ]


def test_handles_edge_cases_and_long_texts(spark, tokenizer):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, generate_text(1, 40_000)),
        (2, "a." * 50_000),
        (3, "<|endoftext|>"),
    ]
    docs_df = make_documents_df(spark, rows).selectExpr("*", "'x' AS n_tokens")
    result_df = count_tokens(docs_df, split_sentences("text"))
    assert collect_documents(result_df) == Counter(rows)
    for row in result_df.collect():
        assert (
            row.n_tokens
            == sum(row.part_tokens)
            == len(tokenizer.encode(row.text or ""))
        )


def test_handles_long_whitespace_run(spark):
    docs_df = make_documents_df(spark, [(1, " " * 1_200_000 + "x")])
    assert count_tokens(docs_df, F.array("text")).first().n_tokens == 1_200_000


def test_empty_table(spark):
    assert not collect_documents(
        count_tokens(make_documents_df(spark, []), split_sentences("text"))
    )


def test_job_matches_brute_force(spark, sample, sample_rows, tokenizer):
    rows_by_id = {
        row.doc_id: row
        for row in jobs.sentence_token_counts(spark, sample.folder).collect()
    }
    for document in sample_rows("documents"):
        row = rows_by_id.pop(document["doc_id"])
        token_counts = list(map(int, row.sentence_tokens.split(",")))
        assert (
            row.n_tokens == sum(token_counts) == len(tokenizer.encode(document["text"]))
        )
        assert row.n_sentences == len(token_counts)
    assert not rows_by_id
