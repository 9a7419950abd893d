"""Test the queries and the pipeline end to end on a generated corpus."""

from __future__ import annotations

import hashlib
import html
import random
import re
import zlib

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    apply_random_edits,
    random_text,
)
from tests.llm.test_near_dedup import brute_force_groups
from tests.llm.test_pii import plain_spans
from tests.support import run_concurrently
from tripstrata.llm import queries
from tripstrata.llm.pruning import PruningConfig
from tripstrata.llm.style_tree import extract_main_text
from tripstrata.session import materialized

QUERY_NAMES = """near_duplicates personal_data toxicity_scores embedding_duplicates benchmark_contamination
    document_shards quality_scores page_texts packed_pieces document_languages""".split()


@pytest.fixture(scope="module")
def folder(data) -> str:
    return str(data / "sf0.01")


@pytest.fixture(scope="module")
def table(folder):
    return lambda name: pd.read_parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def result(spark, folder):
    futures = run_concurrently(
        QUERY_NAMES,
        lambda name: getattr(queries, name)(spark, folder).toArrow().to_pandas(),
    )
    return lambda name: futures[name].result()


def article_of(page: str) -> str:
    blocks = re.split(
        "<p>|</h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n".join(filter(None, texts))


@pytest.mark.parametrize(
    "name, label", [("toxicity_scores", "toxic"), ("quality_scores", "quality")]
)
def test_classifier_balanced_accuracy_on_held_out_documents(result, table, name, label):
    held_out = result(name).query("held_out").merge(table("labels"))
    assert len(result(name)) == len(table("documents"))
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().mean() > 0.85


def test_language_identification_accuracy_on_held_out_documents(result, table):
    held_out = result("document_languages").query("held_out").merge(table("documents"))
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98


def test_near_duplicates_match_brute_force(result, table):
    rows = table("documents")[["doc_id", "text"]].to_numpy().tolist()
    assert sorted(result("near_duplicates").itertuples(index=False)) == sorted(
        brute_force_groups(rows, 4)
    )


def test_every_vector_is_in_exactly_one_group(result, table):
    assert sorted(result("embedding_duplicates").vec_id) == sorted(
        table("embeddings").vec_id
    )


def test_detects_all_verbatim_benchmark_items(result, table):
    marked = result("benchmark_contamination").merge(table("documents"))
    items = table("benchmark").text
    is_verbatim = marked.text.map(lambda text: any(item in text for item in items))
    assert is_verbatim.any() and marked.contaminated[is_verbatim].all()
    assert marked.contaminated[~is_verbatim].mean() < 0.01


def test_pii_digests_match_reference_rules(result, table):
    for row in result("personal_data").merge(table("documents")).itertuples():
        expected_spans = [":".join(map(str, span)) for span in plain_spans(row.text)]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected_spans)
        assert set(expected_spans) <= set(row.spans.split(","))


def test_shards_and_packed_chunks_cover_every_document(result, table):
    shards = result("document_shards").merge(table("documents"), on="doc_id")
    assert (
        shards.text_crc32 == shards.text.map(lambda text: zlib.crc32(text.encode()))
    ).all()
    assert set(shards.shard.value_counts()) <= {
        len(shards) // 16,
        len(shards) // 16 + 1,
    }
    chunks_by_doc = result("packed_pieces").groupby("doc_id")
    assert (chunks_by_doc.length.sum() == chunks_by_doc.doc_tokens.first()).all()
    assert len(shards) == chunks_by_doc.ngroups == len(table("documents"))


def test_page_texts_match_article_content(result, table):
    pages = result("page_texts").merge(table("pages"))
    assert list(pages.text) == list(pages.html.map(article_of))


def test_style_tree_extracts_most_articles_without_markup_hints(spark, data):
    pages_df = queries.read_table(spark, str(data / "sf0.1"), "pages")
    extracted = (
        extract_main_text(pages_df, pruning=PruningConfig(markup_hints=False))
        .toArrow()
        .to_pandas()
    )
    assert (extracted.text == extracted.html.map(article_of)).mean() > 0.9


def test_each_stage_removes_only_expected_documents(spark, folder, table):
    rng = random.Random(11)
    # The insults and the email address are synthetic test data.
    clean_text, toxic_text, contaminated_text, pii_text = (
        random_text(rng, 150) for _ in range(4)
    )
    rows = [
        (1, clean_text),
        (2, f"{toxic_text} idiot moron scum trash loser clown stupid"),
        (3, apply_random_edits(rng, clean_text, 1)),
        (4, f"{contaminated_text}\n{table('benchmark').text[0]}"),
        (5, f"{pii_text} someone@example.com"),
        *EDGE_CASE_ROWS,
    ]
    docs, removed_ids = (
        make_documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars"),
        [],
    )
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        output_df = materialized(stage(spark, docs, folder), name)
        assert output_df.dtypes == docs.dtypes
        removed_ids.append(
            sorted(
                row[0]
                for row in docs[["doc_id"]].exceptAll(output_df[["doc_id"]]).collect()
            )
        )
        docs = output_df
    assert removed_ids == [[2], [3, 9006], [4], []]
    redacted = docs.where("doc_id = 5").first()
    assert (redacted.text, redacted.n_chars) == (
        f"{pii_text} [EMAIL]",
        len(pii_text) + 8,
    )
    assert pack(spark, docs, folder).where("start = 0").count() == docs.count()


def test_pipeline_handles_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        df = queries.read_table(spark, folder, name)
        df.limit(0 if name == "documents" else 9).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
