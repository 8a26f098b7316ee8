"""End-to-end tests for the corpus pipeline, from documents to tokens."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.comparing import collect_rows
from tests.llm.corpora import documents, generate_prose, table, with_clashing_columns
from tillflow.llm.inputs import PSEUDONYM_KEY_CONF
from tillflow.llm.pieces import PieceCodec
from tillflow.llm.tables import stage


@pytest.fixture
def session(spark):
    isolated_session = spark.newSession()
    # Dummy key, for tests only.
    isolated_session.conf.set(PSEUDONYM_KEY_CONF, "made-up key")
    return isolated_session


def write_inputs(spark, data_dir, docs_df, label_rows=(), benchmark_rows=()):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, label_rows, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_affects_only_expected_documents(session, tmp_path):
    rng = random.Random(1)
    benchmark_text, texts = generate_prose(rng, 30), {
        doc_id: generate_prose(rng, 120) for doc_id in range(100)
    }
    # The insult and the IP address are synthetic test data.
    texts |= {doc_id: f"{texts[doc_id]} idiot" for doc_id in range(20)}
    texts |= {
        100: f"{generate_prose(rng, 50)} 1d10t",
        101: texts[50],
        102: f"{texts[51]} edited",
    }
    texts |= {
        103: f"{generate_prose(rng, 50)} {benchmark_text}",
        104: "from 192.0.2.41",
        105: None,
        106: "",
    }
    texts[107] = generate_prose(rng, 60_000)
    docs_df = with_clashing_columns(
        documents(session, [*texts.items(), (60, texts[60]), (None, "no id")])
    )
    docs_df = docs_df.selectExpr(
        "*", "bigint(length(text)) AS n_chars", "string(NULL) AS lang"
    )
    label_rows = [(doc_id, int(doc_id < 20)) for doc_id in range(100)]
    data_dir = write_inputs(
        session, tmp_path, docs_df, label_rows, [(1, benchmark_text)]
    )

    dropped_ids, input_dtypes = [], docs_df.dtypes
    for _, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        previous_df = docs_df
        docs_df = stage(transform(session, docs_df, data_dir))
        dropped_df = previous_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        dropped_ids.append(sorted(doc_id for (doc_id,) in collect_rows(dropped_df)))
    assert dropped_ids == [[*range(20), 100], [60, 101, 102], [103], [], []]

    doc_ids, token_ids = zip(*collect_rows(docs_df, "doc_id", "token_ids"))
    decoded = dict(
        zip(doc_ids, PieceCodec().decode(pa.array(token_ids, pa.list_(pa.int32()))))
    )
    changed_ids = [
        doc_id for doc_id, text in decoded.items() if text != (texts.get(doc_id) or "")
    ]
    assert set(changed_ids) == {104, None} and decoded[104].startswith("from ")


def test_empty_input_returns_no_rows(session, tmp_path):
    data_dir = write_inputs(session, tmp_path, documents(session, []))
    assert collect_rows(corpus_pipeline.run(session, data_dir)) == []
