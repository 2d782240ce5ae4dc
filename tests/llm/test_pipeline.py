"""The stages one by one and together. The password here is made up for the test."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import recipe
from tallyhouse.sources.scratch import stage
from tests.comparison import to_sorted_tuples, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    junk,
    generate_text,
    with_conflicting_columns,
    words,
)


@pytest.fixture(scope="module")
def texts():
    rng = Random(10)
    clean_texts = [generate_text(rng, rng.randrange(40, 900)) for _ in range(60)]
    text_with_secret = f"{generate_text(rng, 50)} password=madeup123 here."
    text_with_navbar = f"Home | News | Shop\n{generate_text(rng, 80)}"
    duplicates = [
        clean_texts[0],
        clean_texts[1].replace(" ", "  "),
        f"{clean_texts[2]}\nAll rights reserved.",
    ]
    return [
        *clean_texts,
        text_with_secret,
        text_with_navbar,
        *duplicates,
        *(junk(rng, kind) for kind in range(8)),
        *EDGE_CASE_TEXTS,
    ]


def test_each_stage_and_full_pipeline_produce_expected_output(spark, texts, tmp_path):
    raw_df = documents(spark, texts, ["web", "web", "books", None, "code"])
    df = with_conflicting_columns(raw_df)
    stage_outputs = []
    for _, apply in corpus_pipeline.STAGES[:-1]:
        input_df = df
        df = stage(apply(spark, df, "unused"))
        assert df.dtypes == input_df.dtypes
        assert_columns_preserved(df)
        assert df.filter("n_chars != length(text)").isEmpty()
        stage_outputs.append(to_sorted_tuples(df.select("doc_id", "text")))
    cleaned, deduplicated, redacted, mixed = stage_outputs

    assert cleaned == list(
        enumerate([*texts[:61], texts[61].partition("\n")[2], *texts[62:64], texts[2]])
    )
    assert deduplicated == cleaned[:62]
    assert redacted == [
        (doc_id, text.replace("madeup123", "[SECRET]")) for doc_id, text in deduplicated
    ]
    assert set(mixed) <= set(redacted) and set(Counter(mixed).values()) == {1, 2}
    word_counts = [
        sum(len(words(text)) for _, text in rows) for rows in (redacted, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.03)

    raw_df.write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(recipe.tokenizer_file())
    packed_tokens = Counter()
    for doc_id, start, token_ids in to_tuples(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "start", "token_ids")
    ):
        packed_tokens.update(
            (doc_id, *indexed_token)
            for indexed_token in enumerate(
                np.frombuffer(token_ids, "<u4").tolist(), start
            )
        )
    assert packed_tokens == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in mixed
        for indexed_token in enumerate([*tokenizer.encode(text).ids, 0])
    )


@pytest.mark.parametrize("apply", [apply for _, apply in corpus_pipeline.STAGES])
def test_stage_handles_edge_cases_and_empty_input(spark, apply):
    edge_case_df = documents(spark, EDGE_CASE_TEXTS, ["web", None]).selectExpr(
        "nullif(doc_id, 3) AS doc_id", "text", "source"
    )
    min_rows, max_rows = {
        "clean": (0, 0),
        "deduplicate": (9, 9),
        "redact_secrets": (22, 22),
    }.get(apply.__name__, (22, 44))
    assert (
        min_rows
        <= apply(spark, edge_case_df.union(edge_case_df), "unused").count()
        <= max_rows
    )
    assert apply(spark, documents(spark, []), "unused").count() == 0
