"""Test the corpus jobs against the sample tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm import queries
from tests.comparison import assert_same_rows, to_tuples
from tests.support import read_rows

SCORES_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
RESULT_SCHEMAS = {
    "packed_sequences": """doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint,
        sequence_id bigint, offset bigint, cost double""",
    "shuffled_shards": """doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint,
        grown_shard int""",
    "quality_verdicts": """doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
        n_repeat_words bigint, base_failed boolean, kept boolean, lost_share double""",
    "toxicity_scores": SCORES_SCHEMA,
    "url_verdicts": """page_id bigint, host string, path string, rule string, verdict string, matched_tokens string,
        confidence double""",
    "nearest_neighbours": "query_id bigint, rank int, vec_id bigint, score double",
    "near_duplicate_groups": "doc_id bigint, fingerprint string, component_id bigint",
    "source_mixture": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "quality_scores": SCORES_SCHEMA,
    "secret_findings": """doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string,
        spans string""",
}


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def results(spark, data):
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                RESULT_SCHEMAS,
                pool.map(
                    lambda name: getattr(queries, name)(spark, data).toArrow(),
                    RESULT_SCHEMAS,
                ),
            )
        )


@pytest.fixture(scope="module")
def texts(data):
    return {row["doc_id"]: row["text"] or "" for row in read_rows(data, "documents")}


@pytest.mark.parametrize("name", RESULT_SCHEMAS)
def test_job_output_matches_schema_and_covers_input_ids(results, data, name):
    expected_schema = to_arrow_schema(StructType.fromDDL(RESULT_SCHEMAS[name]))
    result = results[name]
    assert (result.schema.names, result.schema.types) == (
        expected_schema.names,
        expected_schema.types,
    )
    source_table, id_column, modulus = {
        "page_id": ("pages", "page_id", 1),
        "query_id": ("embeddings", "vec_id", 20),
    }.get(expected_schema.names[0], ("documents", "doc_id", 1))
    assert set(result[0].to_pylist()) == {
        row[id_column]
        for row in read_rows(data, source_table)
        if row[id_column] % modulus == 0
    }


def test_source_mixture_meets_every_target(results):
    mixture = results["source_mixture"].to_pandas()
    totals = mixture.groupby(["source_size", "target"]).taken.sum().reset_index()
    assert (mixture.taken <= 2 * mixture["size"]).all() and (
        totals.taken - totals.target
    ).abs().max() <= 0.5
    assert totals.target.sum() == pytest.approx(1.5 * mixture["size"].sum())


@pytest.mark.parametrize(
    "name, label, folds, fold",
    [("toxicity_scores", "toxic", 4, 2), ("quality_scores", "quality", 3, 1)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, results, data, tmp_path, name, label, folds, fold
):
    scored_by_id = {row[0]: row for row in to_tuples(results[name])}
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        for doc_id, held_out, _, _ in scored_by_id.values()
    )
    labels = read_rows(data, "labels")
    is_correct = [
        scored_by_id[row["doc_id"]][3] == row[label]
        for row in labels
        if scored_by_id[row["doc_id"]][1]
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)

    flipped_labels = [
        (row["doc_id"], row[label] ^ scored_by_id[row["doc_id"]][1]) for row in labels
    ]
    spark.createDataFrame(flipped_labels, f"doc_id bigint, {label} int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    text_df = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text")
    text_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(getattr(queries, name)(spark, str(tmp_path)), results[name])
